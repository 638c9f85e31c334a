"""Incremental merges and upserts of incoming files into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when

from latebird.features.aircraft import typed_register
from latebird.features.delays import CARRIER_HISTORY, delay_series
from latebird.features.schedule import with_flight_date
from latebird.operators.changes import upsert, with_upsert_outcome
from latebird.operators.joins import LookupTable
from latebird.operators.reshape import create_small_df
from latebird.plans.ingest import load_lines
from latebird.plans.inputs import read_flights
from latebird.sources.lines import (
    BAD,
    FLIGHT_FORMAT,
    GOOD,
    PLANE_FORMAT,
    bad_lines,
    has_status,
)
from latebird.sources.sorted_lines import SortedLines
from latebird.sources.store import Store
from latebird.sources.tables import read_table

HISTORY_TABLE = "carrier_history"
INITIAL_REGISTER = "planes_initial"
MERGE_QUARANTINE = "carrier_history_quarantine"
_HISTORY_FIELDS = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "unique_carrier",
    "arr_delay",
)


def merge_carrier_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming flight files into the stored carrier history, updating earlier days.

    The first run initialises the history from the flights table. day_source indicates whether a
    day's flights come from that table ('stored'), from incoming files ('delivered') or from 'both'.
    """
    store = Store(spark, output_dir)
    if not store.has(HISTORY_TABLE):
        initialise_carrier_history(store, read_flights(spark, data_dir))
    history = merge_flight_lines(store, read_table(spark, data_dir, "flight_lines"))
    delivered_count = col("delivered_count")
    day_source = (
        when(delivered_count == 0, "stored")
        .when(delivered_count == col("row_count"), "delivered")
        .otherwise("both")
    )
    return delay_series(
        history.withColumn("day_source", day_source), CARRIER_HISTORY, "day_source"
    )


def initialise_carrier_history(store: Store, flights: DataFrame) -> None:
    """Write the initial carrier history from dated flights, with an empty merged-file manifest."""
    daily_totals = CARRIER_HISTORY.daily_totals(flights)
    history = CARRIER_HISTORY.history(
        daily_totals.withColumn("delivered_count", lit(0).cast("long"))
    )
    _write_history(
        store,
        history,
        create_small_df(store.spark, [], "file_name string, bad_part string"),
    )


def merge_flight_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Merge the unprocessed files in ``lines`` and return the stored history.

    The history and its merged-file manifest are committed as one version, so interrupted or
    repeated merges never double-count a file. ``carrier_history_quarantine`` holds the invalid
    lines from all merged files.
    """
    history, merged_files = _read_history(store)
    new_lines = LookupTable.of_table(merged_files, ["file_name"]).attach(
        lines, "left_anti"
    )
    unused_fields = [
        name for name in FLIGHT_FORMAT.fields if name not in _HISTORY_FIELDS
    ]
    written_lines = SortedLines.write(
        store, new_lines, FLIGHT_FORMAT, [*unused_fields, "line_id"]
    )
    if written_lines.parts:
        flights = with_flight_date(written_lines.parsed.filter(has_status(GOOD)))
        new_totals = CARRIER_HISTORY.daily_totals(flights)
        new_files = written_lines.parsed.select(
            "file_name", lit(written_lines.parts.get(BAD))
        ).distinct()
        _write_history(
            store,
            CARRIER_HISTORY.merge(
                history, new_totals.withColumn("delivered_count", col("row_count"))
            ),
            merged_files.union(new_files),
        )
    history, merged_files = _read_history(store)
    quarantine_parts = merged_files.agg(collect_set("bad_part")).first()[0]
    store.publish(
        MERGE_QUARANTINE,
        bad_lines(written_lines.parsed).schema,
        dict(zip(quarantine_parts, quarantine_parts)),
    )
    return history


def _write_history(store: Store, days: DataFrame, merged_files: DataFrame) -> None:
    with store.new_version(HISTORY_TABLE) as version_dir:
        days.write.parquet(f"{version_dir}/days")
        merged_files.write.parquet(f"{version_dir}/files")


def _read_history(store: Store) -> tuple[DataFrame, DataFrame]:
    version_dir = store.current(HISTORY_TABLE)
    return store.spark.read.parquet(f"{version_dir}/days"), store.spark.read.parquet(
        f"{version_dir}/files"
    )


def upsert_aircraft_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming aircraft lines into the stored register, keyed by tail number.

    The first run initialises the register from the planes table.
    """
    store = Store(spark, output_dir)
    store.write_once(
        INITIAL_REGISTER, typed_register, read_table(spark, data_dir, "planes")
    )
    return upsert_plane_lines(store, read_table(spark, data_dir, "plane_lines"))


def upsert_plane_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert a batch of lines into ``planes`` and return the updated table. No rows are deleted.

    The outcome column compares each aircraft with ``planes_initial``, so the upsert is idempotent.
    The previous register stays readable until the new version is complete. The quarantine and the
    ledger retain entries from earlier batches, except for redelivered files.
    """

    def apply_upsert(updates: DataFrame) -> DataFrame:
        register = upsert(read_register(store), typed_register(updates), "tailnum")
        return with_upsert_outcome(register, store.read(INITIAL_REGISTER), "tailnum")

    return load_lines(store, lines, PLANE_FORMAT, apply_upsert, cumulative=True)


def read_register(store: Store) -> DataFrame:
    """Read the register as of the last completed upsert, falling back to the initial snapshot."""
    table_name = (
        PLANE_FORMAT.table if store.has(PLANE_FORMAT.table) else INITIAL_REGISTER
    )
    return store.read(table_name).drop("outcome")
