"""Streaming aggregations of flight records into hourly traffic and origin delay history.

Both tables grow with the number of airports and days, not flights, and are partitioned by month.
Each micro-batch reads and rewrites only the partitions it can affect; the new version reuses the
rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from latebird.features.delays import ORIGIN_HISTORY, delay_series
from latebird.features.schedule import (
    ORIGIN_HOUR,
    count_departures_by_hour,
    with_adjacent_departures,
    with_schedule,
)
from latebird.functions.temporal import month_number
from latebird.runtime import checkpoint
from latebird.sources.store import Store
from latebird.streaming.batches import replay_table, start_stream

HOURLY_TRAFFIC = "hourly_traffic"
ORIGIN_DAYS = "origin_history"


def track_hourly_traffic(
    flights: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update departure and adjacent-hour counts per origin, day and hour."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = checkpoint(count_departures_by_hour(with_schedule(batch_df)))
        affected_months = batch_counts.agg(
            collect_set(month_number("flight_date"))
        ).first()[0]
        merged_counts = (
            _read_months(store, HOURLY_TRAFFIC, batch_counts.schema, affected_months)
            .unionByName(batch_counts)
            .groupBy(*ORIGIN_HOUR)
            .agg(F.sum("departures").alias("departures"))
        )
        _replace_months(
            store, HOURLY_TRAFFIC, with_adjacent_departures(merged_counts), batch_id
        )

    return start_stream(flights, store, HOURLY_TRAFFIC, merge_batch, every)


def track_origin_history(
    flights: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each origin's daily totals and 90-day history, including late data."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(ORIGIN_HISTORY.daily_totals(with_schedule(batch_df)))
        affected_months, required_months = ORIGIN_HISTORY.months_reached(batch_totals)
        existing_df = _read_months(
            store, ORIGIN_DAYS, batch_totals.schema, required_months
        )
        _replace_months(
            store,
            ORIGIN_DAYS,
            ORIGIN_HISTORY.refresh(existing_df, batch_totals, affected_months),
            batch_id,
        )

    return start_stream(flights, store, ORIGIN_DAYS, merge_batch, every)


def _read_months(
    store: Store, name: str, schema: StructType, months: list[int]
) -> DataFrame:
    parts = store.parts(name)
    return store.read_parts(
        schema, (parts[month] for month in map(str, months) if month in parts)
    )


def _replace_months(store: Store, name: str, rows: DataFrame, batch_id: int) -> None:
    """Publish a version that overwrites the month partitions present in ``rows``.

    ``rows`` must contain the complete data for each of those months.
    """
    rebalanced_df = rows.withColumn("month", month_number("flight_date")).hint(
        "rebalance", "month"
    )
    new_parts = store.write_parts(name, rebalanced_df, "month")
    store.publish(name, rows.schema, store.parts(name) | new_parts, batch_id)


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the flights as a stream into the hourly traffic table, and return that table."""
    store = Store(spark, output_dir)
    track_hourly_traffic(
        replay_table(spark, data_dir, "flights", store), store
    ).awaitTermination()
    return store.read(HOURLY_TRAFFIC)


def stream_origin_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the flights as a stream into the origin history, and return its daily series."""
    store = Store(spark, output_dir)
    track_origin_history(
        replay_table(spark, data_dir, "flights", store), store
    ).awaitTermination()
    return delay_series(store.read(ORIGIN_DAYS), ORIGIN_HISTORY)
