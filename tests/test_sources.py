"""Tests for file I/O, line parsing, the versioned store and the shared checkpoint directory."""

import bz2
import gzip
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from latebird.operators.profiling import require_no_nulls
from latebird.operators.reshape import create_small_df
from latebird.runtime import run_concurrently, new_scratch_path, ensure_shared_folder
from latebird.sources.files import scan_csv, read_export, read_lines, write_export
from latebird.sources.store import Store
from latebird.sources.tables import read_table
from tests.support import assert_same_rows, sorted_rows, settings

SPECIAL_CHARS = '"\\ \t\r\0#a\ufeff\uffff\u2028'


def short_texts(alphabet):
    return [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]


def test_plain_and_compressed_files_yield_same_lines_when_split(spark, tmp_path):
    lines = [f"line {number}" if number % 50 else "" for number in range(3000)]
    content = "\n".join(lines).encode()
    encoders = {"a b+%.csv": bytes, "a.csv.bz2": bz2.compress, "a.gz": gzip.compress}
    encoders["crlf.csv"] = lambda data: data.replace(b"\n", b"\r\n")
    for name, encode in encoders.items():
        (tmp_path / name).write_bytes(encode(content))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        pdf = read_lines(spark, str(tmp_path)).orderBy("line_id").toPandas()
    assert pdf.groupby("file_name").line_text.agg(list).to_dict() == dict.fromkeys(
        encoders, lines
    )


@pytest.mark.parametrize(
    ("name", "pack"), [("t.csv", bytes), ("t.csv.bz2", bz2.compress)]
)
def test_csv_scan_infers_schema_and_parses_nulls(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack(b'name,n,x\n"a, ""b""",NA,1.5\nNA,,2\n,3,NA\n'))
    for schema in (None, "name string, n int, x double"):
        df = scan_csv(spark, str(tmp_path / name), schema)
        assert df.dtypes == [("name", "string"), ("n", "int"), ("x", "double")]
        assert df.collect() == [
            ('a, "b"', None, 1.5),
            (None, None, 2.0),
            (None, 3, None),
        ]


def test_export_round_trip_preserves_text(spark):
    texts = [*short_texts(SPECIAL_CHARS + ",\n"), "NA", "text", "x" * 100_000]
    df = create_small_df(
        spark, [(text, 1, text) for text in texts], "text string, n int, z string"
    )
    export_path = new_scratch_path(spark, "export")
    write_export(df, export_path)
    assert_same_rows(read_export(spark, export_path, df.schema), df)


def test_store_reads_latest_committed_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert not store.has("numbers")
    with pytest.raises(FileNotFoundError):
        store.read("numbers")

    store.write("numbers", spark.range(2))
    store.write("numbers", store.read("numbers").withColumn("id", col("id") + 10))
    with pytest.raises(SparkRuntimeException, match="Nulls remain in id"):
        store.write(
            "numbers",
            require_no_nulls(spark.range(2).selectExpr("nullif(id, 1) AS id")),
        )
    assert sorted_rows(Store(spark, tmp_path).read("numbers")) == [(10,), (11,)]

    assert sorted_rows(store.write_once("numbers", pytest.fail)) == [(10,), (11,)]
    assert sorted_rows(store.write("numbers", spark.range(1))) == [(0,)]
    assert [Path(version_path).name for version_path in store.versions("numbers")] == [
        "v000004",
        "v000002",
        "v000001",
    ]


def test_store_defaults_to_configured_checkpoint_dir(spark):
    assert Store(spark).folder.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
