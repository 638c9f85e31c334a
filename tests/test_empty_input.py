"""Test that empty inputs produce empty results, while fixed-size reports keep their row count."""

import pytest

from latebird.catalog import jobs
from tests.support import sorted_rows

JOBS = jobs()


@pytest.mark.parametrize(
    "name",
    ["through_flights", "stream_flight_files"],
)
def test_result_is_empty(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).isEmpty()


@pytest.mark.parametrize(
    ("name", "rows", "figures"),
    [
        ("table_profile", 46, {"row_count": 0, "null_fraction": None}),
        ("null_attribution", 29, {"null_count": 0, "fully_explained": False}),
        ("distinct_counts", 31, {"distinct_count": 0}),
        ("approx_distinct_counts", 1, {"flight_count": 0, "tail_nums": 0}),
        ("aircraft_coverage", 5, {"flight_count": 0, "missing_fraction": None}),
        ("flight_rule_checks", 5, {"first_flight_id": None, "passed": True}),
        ("adjacent_hour_spot_check", 1, {"direct_count": 0, "passed": None}),
        (
            "approx_scaling_statistics",
            6,
            {"train_rows": 0, "median": None, "divisor": None},
        ),
    ],
)
def test_report_returns_fixed_rows_with_default_metrics(
    spark, empty_data, name, rows, figures
):
    report = JOBS[name](spark, empty_data).select(*figures)
    assert sorted_rows(report) == [tuple(figures.values())] * rows
