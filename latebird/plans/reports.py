"""Reporting extracts and summaries: previews, traffic, punctuality and delay distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from latebird.features.airports import filter_airports_with_state, explode_route_sides
from latebird.functions.columns import all_present
from latebird.functions.labels import is_disrupted, threshold_label
from latebird.operators.ordering import first_rows, last_rows
from latebird.operators.quantiles import approx_quartiles, grouped_box_stats
from latebird.plans.inputs import FLIGHT_ID, read_flights
from latebird.sources.tables import read_table


def first_and_last_flights(
    spark: SparkSession, data_dir: str, first: int = 5, last: int = 3
) -> DataFrame:
    """Preview the first and last flights in schedule order, excluding those with a null date."""
    order = ["flight_date", "crs_dep_time", FLIGHT_ID]
    columns = [
        FLIGHT_ID,
        "flight_date",
        "crs_dep_time",
        "unique_carrier",
        "origin",
        "dest",
    ]
    flights = (
        read_flights(spark, data_dir).select(*columns).filter(isnotnull("flight_date"))
    )
    head = first_rows(flights, first, order).withColumn("side", lit("first"))
    tail = last_rows(flights, last, order).withColumn("side", lit("last"))
    row_num = row_number().over(
        Window.partitionBy("side").orderBy(*map(asc_nulls_last, order))
    )
    return head.unionByName(tail).select("side", row_num.alias("place"), *columns)


def disrupted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all cancelled or diverted flights for inspection."""
    disrupted = read_flights(spark, data_dir).filter(is_disrupted())
    return disrupted.select(
        FLIGHT_ID,
        "flight_date",
        "unique_carrier",
        "flight_num",
        "origin",
        "dest",
        "cancelled",
        "cancellation_code",
        "diverted",
        "arr_delay",
    )


def state_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and airports per origin and destination state, and find the busiest airport."""
    airports = filter_airports_with_state(read_table(spark, data_dir, "airports"))
    busiest_first = struct(-col("flights"), "iata")
    return (
        explode_route_sides(read_flights(spark, data_dir))
        .groupBy("side", "iata")
        .agg(count("*").alias("flights"))
        .join(airports, "iata")
        .groupBy("side", "state_code")
        .agg(
            F.sum("flights").alias("flight_count"),
            count("*").alias("airports_used"),
            min_by("iata", busiest_first).alias("top_airport"),
            F.max("flights").alias("top_airport_flights"),
        )
    )


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by delay rate within each month, with flight and disruption counts."""
    grain = ["flight_year", "flight_month", "unique_carrier"]
    carriers = read_table(spark, data_dir, "carriers")
    window = Window.partitionBy("flight_year", "flight_month")
    rank = F.rank().over(window.orderBy(asc_nulls_last("late_rate")))
    return (
        read_flights(spark, data_dir)
        .filter(all_present(*grain))
        .groupBy(*grain)
        .agg(
            count("*").alias("flight_count"),
            count_if(is_disrupted()).alias("disrupted_count"),
            avg("arr_delay").alias("mean_delay"),
            avg(threshold_label("arr_delay")).alias("late_rate"),
        )
        .join(carriers, col("unique_carrier") == col("carrier_code"), "left")
        .select(
            *grain,
            "carrier_name",
            "flight_count",
            (100.0 * col("flight_count") / F.sum("flight_count").over(window)).alias(
                "share_pct"
            ),
            "disrupted_count",
            "mean_delay",
            "late_rate",
            when(isnotnull("late_rate"), rank).alias("punctuality_rank"),
        )
    )


def delay_spread_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of arrival delay by month and by weekday."""
    unpivoted = read_flights(spark, data_dir).unpivot(
        "arr_delay", ["flight_month", "day_of_week"], "grouped_by", "group_value"
    )
    return _delay_box_plot_stats(unpivoted, ["grouped_by", "group_value"])


def delay_spread_by_carrier(
    spark: SparkSession, data_dir: str, carriers: Sequence[str] = ("OO", "NW", "WN")
) -> DataFrame:
    """Compute exact box-plot statistics of arrival delay for each of the given carriers."""
    flights = read_flights(spark, data_dir).filter(
        col("unique_carrier").isin(*carriers)
    )
    return _delay_box_plot_stats(flights, ["unique_carrier"])


def _delay_box_plot_stats(flights: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    stats = grouped_box_stats(flights, group_cols, "arr_delay")
    return stats.withColumnRenamed("row_count", "flight_count")


def approx_delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of arrival delay per origin and month, with at most 0.5% rank error."""
    quartiles = approx_quartiles("arr_delay", rank_error=0.005)
    return (
        read_flights(spark, data_dir)
        .filter(all_present("origin", "flight_month", "arr_delay"))
        .groupBy("origin", "flight_month")
        .agg(
            count("*").alias("flight_count"),
            F.min("arr_delay").alias("min_delay"),
            *(estimate.alias(name) for name, estimate in quartiles.items()),
            F.max("arr_delay").alias("max_delay"),
        )
    )
