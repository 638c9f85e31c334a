"""Tests for sampling, dataset splits, feature encoding and scaling."""

import math

import pytest
from pyspark.sql.functions import col, floor

from latebird.operators.encoding import (
    frequency_encode,
    label_encode,
    robust_scale,
    count_unseen_values,
)
from latebird.operators.reshape import create_small_df
from latebird.operators.splits import random_split, sample_rows, stratified_split
from latebird.sources.tables import read_table
from tests.support import assert_same_rows, sorted_rows


def assert_near_share(count, fraction, total_rows):
    assert abs(count - fraction * total_rows) <= 2 * math.sqrt(total_rows) + 2


def test_stratified_split_has_exact_counts_per_class(spark):
    class_sizes = {0: 800, 1: 200, 2: 100, 3: 2, 4: 1}
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    df = create_small_df(spark, list(enumerate(labels)), "key long, label int")
    split_df = stratified_split(df, "label", "key")
    counts_df = (
        split_df.groupBy("label")
        .pivot("split", ["test", "validation", "train"])
        .count()
    )
    assert sorted(sorted_rows(counts_df.fillna(0))) == [
        (0, 56, 53, 691),
        (1, 14, 14, 172),
        (2, 7, 7, 86),
        (3, 1, 1, 0),
        (4, 1, 0, 0),
    ]
    assert_same_rows(split_df, stratified_split(df.repartition(7), "label", "key"))
    assert sorted_rows(split_df) != sorted_rows(
        stratified_split(df, "label", "key", seed=1)
    )


def test_sample_and_split_are_uniform_deterministic_and_independent(spark):
    keys_df = spark.range(100_000)
    sample_df = sample_rows(keys_df, 0.1, "id")
    assert_same_rows(sample_df, sample_rows(keys_df.repartition(3), 0.1, "id"))
    for _, count in sorted_rows(sample_df.groupBy(floor(col("id") / 10_000)).count()):
        assert_near_share(count, 0.1, 10_000)
    for df in (keys_df, sample_df):
        counts = dict(sorted_rows(random_split(df, "id").groupBy("split").count()))
        for split, fraction in {
            "test": 0.07,
            "validation": 0.0651,
            "train": 0.8649,
        }.items():
            assert_near_share(counts[split], fraction, sum(counts.values()))


@pytest.mark.parametrize("inline_limit", [500, 2])
def test_label_encoding_follows_native_sort_order_of_training_values(
    spark, inline_limit
):
    schema = "number int, text string"
    train_rows = [(10, "a"), (2, "𝔸"), (-1, "B"), (2, "ﬀ"), (None, None)]
    df = create_small_df(spark, [*train_rows, (7, "a ")], schema)
    encoded_df = label_encode(
        create_small_df(spark, train_rows, schema), df, ["number", "text"], inline_limit
    )
    assert set(
        sorted_rows(encoded_df.select("number", "text", "number_code", "text_code"))
    ) == {
        (10, "a", 2, 1),
        (2, "𝔸", 1, 3),
        (-1, "B", 0, 0),
        (2, "ﬀ", 1, 2),
        (None, None, None, None),
        (7, "a ", None, None),
    }
    unseen_df = count_unseen_values(encoded_df, ["number", "text"])
    assert sorted_rows(unseen_df) == [("number", "7", 1), ("text", "a ", 1)]


def test_robust_scale_leaves_zero_iqr_flag_unchanged(spark):
    df = create_small_df(
        spark, [(x, int(x == 5)) for x in range(1, 6)], "x int, rare int"
    )
    scaled_df = robust_scale(df, df, ["x", "rare"]).select("x_scaled", "rare_scaled")
    assert sorted_rows(scaled_df) == [
        (-1.0, 0.0),
        (-0.5, 0.0),
        (0.0, 0.0),
        (0.5, 0.0),
        (1.0, 1.0),
    ]
    assert (
        sorted_rows(robust_scale(df.limit(0), df, ["x"]).select("x_scaled"))
        == [(None,)] * 5
    )


def test_frequency_encoding_excludes_nulls(spark):
    df = create_small_df(spark, [("WN",)] * 3 + [("OO",), (None,)], "carrier string")
    assert dict(sorted_rows(frequency_encode(df, "carrier", "pct"))) == {
        "WN": 75,
        "OO": 25,
        None: None,
    }
