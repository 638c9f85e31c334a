"""Data quality checks on the input tables: missing data, anomalies and feature validation."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from latebird.features.aircraft import AIRCRAFT_ATTRIBUTES
from latebird.features.airports import ROUTE_SIDES, filter_airports_with_state
from latebird.features.schedule import departure_traffic
from latebird.functions.labels import is_disrupted
from latebird.functions.temporal import is_clock_time, iso_weekday, raw_hour
from latebird.operators.joins import (
    LookupTable,
    attach_aggregate,
    enrich_endpoints,
    find_missing_keys,
)
from latebird.operators.profiling import (
    count_nulls_by_subset,
    profile_columns,
    count_distinct_values,
    value_counts,
)
from latebird.operators.reshape import summarise, union_all
from latebird.plans.inputs import FLIGHT_ID, read_flights
from latebird.runtime import checkpoint
from latebird.sources.tables import FLIGHT_FIELDS, read_table, read_tables, table_path

SKETCHED_COLUMNS = {
    "tail_nums": "tail_num",
    "flight_nums": "flight_num",
    "dep_times": "crs_dep_time",
    "arr_times": "crs_arr_time",
}
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and nulls of every stored column in flights, airports and planes."""
    return union_all(
        profile_columns(spark.read.parquet(table_path(data_dir, name))).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("flights", "airports", "planes")
    )


def null_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether cancellations and diversions explain the nulls in each flight column."""
    return disruption_null_report(read_table(spark, data_dir, "flights"))


def disruption_null_report(flights: DataFrame) -> DataFrame:
    """Count the nulls in each flight column for disrupted and non-disrupted flights."""
    return count_nulls_by_subset(
        flights, list(FLIGHT_FIELDS), is_disrupted()
    ).withColumnsRenamed(
        {
            "subset_null_count": "disrupted_null_count",
            "subset_rows": "disrupted_flights",
        }
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality of each flight column, to decide which to bin or drop."""
    columns = [*FLIGHT_FIELDS, "dep_hour", "arr_hour"]
    return count_distinct_values(read_flights(spark, data_dir), columns)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft, flight numbers and scheduled times, per carrier and overall.

    The overall row merges the per-carrier HyperLogLog sketches, so flights are scanned only once.
    """
    # Prefix the values so that empty strings, which the sketch would ignore, are counted.
    sketches = (
        hll_sketch_agg(concat(lit("="), col(column).cast("string")), _SKETCH_BITS)
        for column in SKETCHED_COLUMNS.values()
    )
    by_carrier = checkpoint(
        read_table(spark, data_dir, "flights")
        .groupBy("unique_carrier")
        .agg(count("*"), *sketches)
        .toDF("unique_carrier", "flight_count", *SKETCHED_COLUMNS)
    )
    overall = by_carrier.agg(
        lit("all").alias("scope"),
        lit("ALL").alias("unique_carrier"),
        zeroifnull(F.sum("flight_count")).alias("flight_count"),
        *(hll_union_agg(name).alias(name) for name in SKETCHED_COLUMNS),
    )
    carriers = by_carrier.dropna(subset=["unique_carrier"]).withColumn(
        "scope", lit("carrier")
    )
    estimates = {name: hll_sketch_estimate(name) for name in SKETCHED_COLUMNS}
    return overall.unionByName(carriers).withColumns(estimates)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct years, raw hours and countries, to detect hour 24 and foreign airports."""
    airports = filter_airports_with_state(read_table(spark, data_dir, "airports"))
    countries = LookupTable.of_table(airports.select("iata", "country"), ["iata"])
    flights = enrich_endpoints(
        read_table(spark, data_dir, "flights"), countries, ROUTE_SIDES
    ).withColumns(
        {
            "raw_dep_hour": raw_hour("crs_dep_time"),
            "raw_arr_hour": raw_hour("crs_arr_time"),
        }
    )
    attributes = [
        "flight_year",
        "raw_dep_hour",
        "raw_arr_hour",
        "origin_country",
        "dest_country",
    ]
    return (
        value_counts(flights, attributes)
        .select(col("column_name").alias("attribute"), "value_text")
        .fillna({"value_text": "NA"})
        .distinct()
    )


def missing_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airport codes and tail numbers in flights that are missing from the dimension tables."""
    return missing_key_report(
        *read_tables(spark, data_dir, "flights", "airports", "planes")
    )


def missing_key_report(
    flights: DataFrame, airports: DataFrame, planes: DataFrame
) -> DataFrame:
    """Return each unmatched key with its flight count and its column's number of missing keys."""
    valid_airports = filter_airports_with_state(airports)
    dims = dict.fromkeys(ROUTE_SIDES, (valid_airports, "iata")) | {
        "tail_num": (planes, "tailnum")
    }
    missing = checkpoint(
        union_all(
            find_missing_keys(flights, column, dim, key).withColumn(
                "key_column", lit(column)
            )
            for column, (dim, key) in dims.items()
        )
    )
    totals = missing.groupBy("key_column").agg(count("*").alias("missing_keys"))
    return attach_aggregate(missing, totals, ["key_column"]).select(
        "key_column",
        "key_value",
        col("row_count").alias("flight_count"),
        "missing_keys",
    )


def aircraft_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights missing each aircraft attribute, to check if the register is usable."""
    return coverage_report(*read_tables(spark, data_dir, "flights", "planes"))


def coverage_report(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """For each attribute, count flights with no matching aircraft and those with a null value."""
    tail_counts = flights.groupBy("tail_num").agg(count("*").alias("flights"))
    is_matched = isnotnull("tailnum")

    def count_flights_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("flights"))))

    records = (
        {
            "attribute": name,
            "flight_count": count_flights_where(lit(True)),
            "unmatched_count": count_flights_where(~is_matched),
            "blank_count": count_flights_where(is_matched & isnull(name)),
        }
        for name in AIRCRAFT_ATTRIBUTES
    )
    joined = tail_counts.join(planes, col("tail_num") == col("tailnum"), "left")
    missing_count = col("unmatched_count") + col("blank_count")
    report = summarise(joined, records)
    return report.withColumn(
        "missing_fraction", try_divide(missing_count, "flight_count")
    )


def flight_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check feature assumptions: valid dates, weekdays and times; no unexplained null delays."""
    violations = {
        "no_date": isnull("flight_date"),
        "wrong_weekday": iso_weekday("flight_date") != col("day_of_week"),
        "bad_dep_time": ~is_clock_time("crs_dep_time"),
        "bad_arr_time": ~is_clock_time("crs_arr_time"),
        "unexplained_missing_delay": isnull("arr_delay") & ~is_disrupted(),
    }
    records = (
        {
            "rule_name": rule,
            "flight_count": count_if(is_violation),
            "first_flight_id": F.min(when(is_violation, col(FLIGHT_ID))),
            "passed": count_if(is_violation) == 0,
        }
        for rule, is_violation in violations.items()
    )
    return summarise(read_flights(spark, data_dir), records)


def adjacent_hour_spot_check(
    spark: SparkSession,
    data_dir: str,
    origin: str = "ORD",
    day: datetime.date = datetime.date(2004, 1, 12),
    hour: int = 6,
) -> DataFrame:
    """Verify the congestion feature for one airport, day and hour against a direct count.

    Raises ``ValueError`` on a mismatch. ``passed`` is null if no flight departs in that hour. The
    feature is computed per airport and day, so that filter is pushed down to the scan.
    """
    flights = read_flights(spark, data_dir).filter(
        (col("origin") == origin)
        & (col("flight_year") == day.year)
        & (col("flight_month") == day.month)
        & (col("day_of_month") == day.day)
    )
    in_hour = col("dep_hour") == hour
    is_adjacent = col("dep_hour").isin(hour - 1, hour + 1)
    expected_count = col("direct_count") - col("unnumbered_count")
    report = checkpoint(
        departure_traffic(flights)
        .attach(flights, "feature")
        .agg(
            count_if(in_hour).alias("slice_flights"),
            F.max(when(in_hour, col("feature"))).alias("feature_value"),
            count_if(is_adjacent).alias("direct_count"),
            count_if(is_adjacent & isnull("flight_num")).alias("unnumbered_count"),
        )
        .withColumn("passed", col("feature_value") == expected_count)
    )
    result = report.first()
    if result.passed is False:
        raise ValueError(
            f"Congestion of {origin} on {day} at {hour}:00 is wrong: {result}"
        )
    return report
