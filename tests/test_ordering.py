"""Tests for distributed running totals, row numbering, content keys and top-N selection."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id
from latebird.operators.ordering import (
    first_rows,
    last_rows,
    with_row_number,
    with_subset_row_number,
    running_totals,
    with_content_key,
)
from latebird.operators.reshape import create_small_df
from tests.support import assert_same_rows, sorted_rows


def test_running_totals_match_window_functions(spark, as_if_large):
    rng = random.Random(1)
    groups = [None, None, "hot", "hot", "hot", *"abcdefg"]
    rows = [
        (rng.choice(groups), position, rng.randint(0, 9)) for position in range(2000)
    ]
    df = create_small_df(spark, rows, "g string, place int, n long")
    group_window = Window.partitionBy("g")
    expected_df = df.select(
        "*",
        F.sum("n").over(group_window.orderBy(desc("place"))).alias("n_running"),
        F.sum("n").over(group_window).alias("n_total"),
    )
    assert_same_rows(running_totals(df, ["g"], [desc("place")], ["n"]), expected_df)


def test_row_numbering_spreads_large_group_across_tasks(spark, as_if_large):
    numbered_df = with_row_number(spark.range(20_000), [], ["id"], "n")
    pdf = numbered_df.withColumn("task", spark_partition_id()).toPandas()
    assert (pdf.n == pdf.id + 1).all()
    assert pdf.task.value_counts().max() < 20_000 / 4


def test_content_keys_are_unique_and_independent_of_partitioning(spark):
    rows = [("copy", 1)] * 25 + [(None, 1), ("1", None), (None, None), (None, None)]
    df = create_small_df(spark, rows, "a string, b int")
    keyed_df = with_content_key(df, "key", block=4)
    assert_same_rows(keyed_df.drop("key"), df)
    assert keyed_df.select("key").distinct().count() == len(rows)
    assert_same_rows(keyed_df, with_content_key(df.repartition(5), "key"))


def test_first_and_last_rows_sort_nulls_last(spark):
    df = create_small_df(spark, [(2,), (None,), (1,), (3,)], "x int")
    assert sorted_rows(first_rows(df, 2, ["x"])) == [(1,), (2,)]
    assert sorted_rows(last_rows(df, 2, ["x"])) == [(3,), (None,)]


def test_bitmask_row_numbers_match_window_row_numbers(spark):
    keys = [-(2**63), 2**63 - 1, *random.Random(5).sample(range(-300, 300), 400)]
    df = create_small_df(spark, [(key % 2, key) for key in keys], "file int, key long")
    ranked_df = df.withColumn(
        "n", count("*").over(Window.partitionBy("file").orderBy("key"))
    )
    actual_df = with_subset_row_number(
        df.filter("key % 3 <> 0"), df, ["file"], "key", "n"
    )
    assert_same_rows(actual_df, ranked_df.filter("key % 3 <> 0"))
