"""Test helpers for building and checking small synthetic corpora."""

import random
import re
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from latebird.sources.tables import table_path
from tests.support import explain_plan

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node size score digest row _row _rows label_ kind bucket shard length ids tokens given parts"
).split()


def random_text(seed, num_words, vocabulary=5000):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        str(n).translate(str.maketrans("0123456789", "aeiouktnsé")) for n in word_ids
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = "x" + random_text(rng.random(), 1)
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents(spark, texts, num_partitions=2):
    """Build a DataFrame from (doc_id, text) pairs or a dict, adding ``CONFLICTING_COLUMNS``."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return with_conflicting_columns(df)


def with_edge_case_rows(texts):
    """Return the (doc_id, text) pairs plus edge-case rows that must not affect the result.

    Adds a null ID, an exact duplicate, and a duplicate ID with null text.
    """
    sample_row = next(pair for pair in texts.items() if pair[1])
    return [*texts.items(), (None, sample_row[1]), sample_row, (sample_row[0], None)]


def by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row)[1:] for row in rows}


def connected_component_ids(neighbors):
    """Map each node in an adjacency list to the smallest ID in its connected component."""
    component_ids = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return component_ids


def has_python_operator(df):
    """Return whether the query plan has a Python operator, excluding scans of local test data."""
    return bool(re.search("EvalPython|InArrow|InPandas", explain_plan(df)))


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by dropping shuffle output and cached blocks after each checkpoint."""
    df_class = type(spark.range(0))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_checkpoint = df_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    with mock.patch.object(df_class, "checkpoint", autospec=True) as mock_checkpoint:
        mock_checkpoint.side_effect = checkpoint_with_executor_loss
        yield
    assert mock_checkpoint.called


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql_on_documents(data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return pa.table(connection.sql(query))
