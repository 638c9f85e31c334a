"""Test helpers for building small inputs and comparing results."""

import contextlib
import io
import math
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from latebird.sources.store import Store
from latebird.sources.tables import TABLES, table_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, table, rows):
    """Write dicts as a Parquet file with an input table's schema; missing keys become null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(table_path(data_dir, name), name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        if Path(documents_path := table_path(data_dir, "documents")).exists():
            connection.read_parquet(documents_path).create_view("documents")
        return pa.table(connection.sql(query))


def sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def sort_key(row):
        exact = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        rounded = [round(value, 6) for value in row if isinstance(value, float)]
        return [value is None for value in row], exact, rounded

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual, expected):
    """Compare two results as multisets, with a tolerance for floating-point sums."""
    actual, expected = (
        x if isinstance(x, pa.Table) else x.toArrow() for x in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"\n{actual_row}\n!=\n{expected_row}"


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def pairwise_auc(labels, scores):
    """Compute AUC as the fraction of positive-negative pairs ranked correctly; ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    count_lt, count_le = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return (count_lt + count_le).mean() / 2 / len(negatives)


def r_squared(pdf, prediction_col):
    """Compute R-squared of ``prediction_col`` against delay_minutes in a pandas DataFrame."""
    return 1 - np.mean((pdf[prediction_col] - pdf.delay_minutes) ** 2) / np.var(
        pdf.delay_minutes
    )


def explain_plan(df, mode="formatted"):
    """Return the query plan printed by ``df.explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextlib.contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stopped_while_writing(table, batch_id=None, after_commit=False):
    """Inject a crash just before or after ``table`` is committed and assert the block raises."""
    original = Store.new_version

    @contextlib.contextmanager
    def new_version(store, name, batch=None):
        is_target = (name, batch) == (table, batch_id)
        with original(store, name, batch) as version_dir:
            yield version_dir
            if is_target and not after_commit:
                raise SimulatedCrash("stopped on purpose")
        if is_target:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(Store, "new_version", new_version):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield
