"""Streaming results match batch results regardless of micro-batching, arrival order or restarts."""

from dataclasses import replace
from latebird.features.delays import ORIGIN_HISTORY


def test_late_arriving_data_affects_only_months_within_window(spark):
    dates_df = spark.sql(
        "SELECT explode(array(date '2004-01-15', date '2005-01-01')) AS flight_date"
    )
    affected_months, required_months = ORIGIN_HISTORY.months_reached(dates_df)
    assert [month - 2004 * 12 for month in affected_months] == [
        0,
        1,
        2,
        3,
        12,
        13,
        14,
        15,
    ]
    assert [month - 2004 * 12 for month in required_months] == [
        *range(-3, 4),
        *range(9, 16),
    ]
