"""Tests for physical plan properties that determine how jobs scale to large inputs."""

import re

from latebird.plans import reports
from latebird.plans.inputs import derive_model_rows
from latebird.plans.preparation import stratified_split
from latebird.plans.timetable import through_flights
from latebird.runtime import checkpoint, estimate_size_in_bytes
from latebird.sources.tables import read_table
from tests.support import explain_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000
SHUFFLE_PATTERN = re.compile(r"(?<!Broadcast)(?<!Reused)Exchange")


def test_model_rows_use_single_pruned_scan_without_shuffle(spark, small_data):
    plan = explain_plan(derive_model_rows(spark, small_data))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 11
    assert not SHUFFLE_PATTERN.search(plan)
    assert "Python" not in plan


def test_stratified_split_does_not_shuffle_rows(spark, small_data):
    assert not SHUFFLE_PATTERN.search(explain_plan(stratified_split(spark, small_data)))


def test_through_flights_use_single_shuffle_for_typical_services(spark, small_data):
    plan = explain_plan(through_flights(spark, small_data), "simple")
    assert len(SHUFFLE_PATTERN.findall(plan)) == 1 and "Join" not in plan


def test_disruption_filter_is_pushed_down_to_scan(spark, small_data):
    plan = explain_plan(reports.disrupted_flights(spark, small_data))
    assert (
        "PushedFilters: [Or(EqualNullSafe(cancelled,1),EqualNullSafe(diverted,1))]"
        in plan
    )


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(10, numPartitions=1)
    for _ in range(4):
        df = checkpoint(df.join(df, "id").join(df, "id"))
    assert estimate_size_in_bytes(df) < 2**63
    assert df.count() == 10
