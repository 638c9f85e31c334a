"""Streaming ingestion of flight CSV files from a landing directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from latebird.sources.files import (
    file_count,
    restore_files,
    scan_lines,
    with_original_file_names,
)
from latebird.sources.lines import FLIGHT_FORMAT, line_counts, parse_lines
from latebird.sources.sorted_lines import SortedLines
from latebird.sources.store import Store
from latebird.sources.tables import read_table
from latebird.streaming.batches import REPLAY_BATCHES, file_stream, start_stream

ROWS = "streamed_flights"
QUARANTINE = "streamed_quarantine"
LEDGER = "streamed_files"


def watch_flight_files(
    store: Store,
    landing_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new file exactly once, appending to the flights, quarantine and ledger tables."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = with_original_file_names(
            batch_df.select("file_name", "line_text"), landing_dir
        )
        staged_lines = SortedLines.write(store, lines_df, FLIGHT_FORMAT)
        if not store.has_batch(ROWS, batch_id):
            staged_lines.publish_rows(ROWS, batch_id)
        if not store.has_batch(QUARANTINE, batch_id):
            staged_lines.publish_quarantine(QUARANTINE, batch_id)
        store.write(LEDGER, _build_ledger_entries(staged_lines.parsed), batch_id)

    stream_df = scan_lines(file_stream(store.spark, files_per_batch), landing_dir)
    return start_stream(stream_df, store, LEDGER, append_batch, every)


def _build_ledger_entries(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("file_name").agg(
        *line_counts(),
        count("arr_delay").alias("known_delays"),
        zeroifnull(F.sum("arr_delay")).alias("total_delay"),
    )


def read_ledger(store: Store) -> DataFrame:
    """Return one row of summed metrics per ingested file, as a file's parts can span batches."""
    if not store.has(LEDGER):
        empty_df = store.spark.createDataFrame([], "file_name string, line_text string")
        return _build_ledger_entries(parse_lines(empty_df, FLIGHT_FORMAT))
    ledger_df = store.read_appended(LEDGER)
    metric_cols = ledger_df.drop("file_name").columns
    return ledger_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def stream_flight_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived flight files as a stream, each exactly once, and return the ledger."""
    store = Store(spark, output_dir)
    if not store.has("landing"):
        with store.new_version("landing") as version_dir:
            restore_files(
                read_table(spark, data_dir, "flight_lines"),
                version_dir,
                compression="none",
            )
    landing_dir = store.current("landing")
    num_files = file_count(scan_lines(spark.read, landing_dir))
    watch_flight_files(
        store, landing_dir, math.ceil(num_files / REPLAY_BATCHES)
    ).awaitTermination()
    return read_ledger(store)
