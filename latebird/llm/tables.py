"""Shared helpers for reading corpus tables, deduplicating by id and checkpointing results."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from latebird.llm.batches import limit_arrow_batch_size
from latebird.operators.joins import LookupTable
from latebird.runtime import checkpoint
from latebird.sources.tables import table_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the documents, labels, benchmark, pages or embeddings table."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def deduplicate_by_id(df: DataFrame, key: str, *order_columns: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per id.

    Keeps the row with the greatest ``order_columns``, with nulls sorting lowest; a hash of the whole
    row breaks ties. Uniqueness is checked on the ids alone first, so full rows are not shuffled if
    there are no duplicates.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if (
        non_null_df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .isEmpty()
    ):
        return non_null_df
    row = struct("*")
    max_row = max_by(row, struct(*order_columns, xxhash64(to_json(row))))
    return non_null_df.groupBy(key).agg(max_row.alias("_row")).select("_row.*")


def document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty, and apply ``deduplicate_by_id``."""
    limit_arrow_batch_size(docs.sparkSession)
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text), "doc_id", "text"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and anti-join with ``excluded`` on doc_id, preserving all columns."""
    excluded_ids = LookupTable.of_aggregate(excluded.select("doc_id"), ["doc_id"])
    rows = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", struct("*").alias("row")
    )
    return excluded_ids.attach(rows, "left_anti").select("row.*")


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark delete its upstream shuffle files.

    Spark would otherwise keep them on the executors' disks until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)
