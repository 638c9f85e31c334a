"""Lookup joins return the same rows under any join strategy and spread hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from latebird.operators.changes import upsert, with_upsert_outcome
from latebird.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    LookupTable,
    attach_group_count,
    find_missing_keys,
    salted_join,
    size_in_bytes,
)
from latebird.operators.reshape import create_small_df
from tests.support import assert_same_rows, explain_plan, sorted_rows, settings


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows share one key and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(0, 24_000, numPartitions=12).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(500).select(
        col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_facts, names, as_if_large, how):
    assert_same_rows(
        salted_join(skewed_facts, names, ["key"], how),
        skewed_facts.join(names, "key", how),
    )


def test_salted_join_spreads_hot_keys_across_tasks(skewed_facts, names, as_if_large):
    joined_df = salted_join(skewed_facts, names, ["key"], "left")
    counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] <= 24_000 / 8


def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed_facts, names, as_if_large
):
    for limit, expect_broadcast in (
        (size_in_bytes(names), True),
        (size_in_bytes(names) - 1, False),
    ):
        with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            plan = explain_plan(
                LookupTable.of_table(names, ["key"]).attach(skewed_facts)
            )
        assert ("SortMergeJoin" not in plan) == expect_broadcast


@pytest.mark.parametrize(
    "wrapped",
    ["text", "array(text)", "struct(1, text)", "map(1, text)", "sequence(1, 1250)"],
)
def test_size_in_bytes_accounts_for_variable_length_values(spark, wrapped):
    df = (
        spark.range(3)
        .selectExpr("repeat('x', 10000) AS text")
        .selectExpr(f"{wrapped} AS value")
    )
    assert 30_000 <= size_in_bytes(df) < 31_000
    assert size_in_bytes(df.limit(0)) == 0


def test_null_group_rows_are_dropped_and_reported_as_missing_keys(spark):
    rows = [("ORD", "IL"), ("MDW", "IL"), ("ATL", "GA"), ("XXX", None)]
    airports_df = create_small_df(spark, rows, "code string, state string")
    counts_df = attach_group_count(airports_df, "state", "code", "n")
    assert sorted_rows(counts_df.select("code", "n")) == [
        ("ATL", 1),
        ("MDW", 2),
        ("ORD", 2),
    ]

    origins_df = create_small_df(
        spark, [("ORD",), ("XXX",), ("ZZZ",), ("ZZZ",), (None,)], "origin string"
    )
    assert sorted_rows(find_missing_keys(origins_df, "origin", counts_df, "code")) == [
        ("XXX", 1),
        ("ZZZ", 2),
    ]


def test_upsert_replaces_entire_rows(spark):
    schema = "key int, value string"
    target_df = create_small_df(spark, [(1, "kept"), (2, "old"), (3, None)], schema)
    updates_df = create_small_df(spark, [(2, None), (3, None), (4, "new")], schema)
    assert set(
        sorted_rows(
            with_upsert_outcome(upsert(target_df, updates_df, "key"), target_df, "key")
        )
    ) == {
        (1, "kept", "unchanged"),
        (2, None, "updated"),
        (3, None, "unchanged"),
        (4, "new", "inserted"),
    }


def test_salted_join_spreads_hot_key_from_single_input_partition(
    spark, names, as_if_large
):
    facts_df = spark.range(16_000, numPartitions=1).select(
        col("id").alias("row_id"), lit(7).alias("key")
    )
    joined_df = salted_join(facts_df.checkpoint(), names, ["key"], "left")
    counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert counts_df.agg(F.max("count")).first()[0] <= 16_000 / 3
