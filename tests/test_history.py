"""Tests for trailing means and adjacent-hour counts."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from latebird.operators.history import TrailingMean, trailing_daily_mean
from latebird.operators.neighbours import AdjacentBucketCounts, adjacent_bucket_count
from latebird.operators.reshape import create_small_df
from tests.support import assert_same_rows, sorted_rows

NEW_YEAR = datetime.date(2004, 1, 1)
TRAILING_WEEK_MEAN = TrailingMean(["key"], "day", "value", 7, "mean")
OBSERVATIONS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.integers(0, 30),
        st.none() | st.integers(-30, 300).map(float),
    ),
    min_size=3,
    max_size=30,
)
FEW_EXAMPLES = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def make_series(spark, rows):
    dated_rows = [
        (key, NEW_YEAR + datetime.timedelta(day), value) for key, day, value in rows
    ]
    return create_small_df(spark, dated_rows, "key string, day date, value double")


def means_by_day(df):
    return {
        (day - NEW_YEAR).days: mean
        for day, mean in sorted_rows(df.select("day", "mean"))
    }


def test_trailing_mean_respects_window_bounds_and_weights_days_equally(spark):
    delays = {
        0: [10.0, 20.0, 30.0],
        1: [0.0],
        2: [None],
        90: [5.0],
        91: [7.0],
        244: [1.0],
    }
    df = make_series(
        spark, [("k", day, delay) for day in delays for delay in delays[day]]
    )
    means_90d, means_120d = (
        means_by_day(
            trailing_daily_mean(df, ["key"], "day", "value", window_days, "mean")
        )
        for window_days in (90, 120)
    )
    assert means_90d == {0: None, 1: 20.0, 2: 10.0, 90: 10.0, 91: 2.5, 244: None}
    assert means_120d == means_90d | {91: 8.33}


def test_trailing_mean_excludes_current_and_future_days(spark):
    rows = [("k", day, float(day)) for day in range(10)]
    before, after = (
        means_by_day(
            TRAILING_WEEK_MEAN.history(
                TRAILING_WEEK_MEAN.daily_totals(make_series(spark, rows + extra_rows))
            )
        )
        for extra_rows in ([], [("k", 5, 999.0)])
    )
    assert [day for day in range(10) if before[day] != after[day]] == [6, 7, 8, 9]


def test_days_without_data_have_trailing_mean_until_window_expires(spark):
    totals_df = TRAILING_WEEK_MEAN.daily_totals(
        make_series(spark, [("k", 0, 4.0), ("k", 2, 8.0), ("k", 20, 1.0)])
    )
    assert means_by_day(
        TRAILING_WEEK_MEAN.lookup(TRAILING_WEEK_MEAN.with_idle_days(totals_df)).rows
    ) == {
        **dict.fromkeys([1, 2], 4.0),
        **dict.fromkeys(range(3, 8), 6.0),
        **dict.fromkeys([8, 9], 8.0),
        **dict.fromkeys(range(21, 28), 1.0),
    }


@FEW_EXAMPLES
@given(stored=OBSERVATIONS, added=OBSERVATIONS)
def test_incremental_merge_matches_full_recompute(spark, stored, added):
    def compute_totals(rows):
        return TRAILING_WEEK_MEAN.daily_totals(make_series(spark, rows))

    merged_df = TRAILING_WEEK_MEAN.merge(
        TRAILING_WEEK_MEAN.history(compute_totals(stored)), compute_totals(added)
    )
    assert_same_rows(
        merged_df, TRAILING_WEEK_MEAN.history(compute_totals(stored + added))
    )


def test_adjacent_hour_counts(spark):
    flights_and_expected = {
        ("ORD", 12, 5): (2, 1),
        ("ORD", 12, 6): (1, 5),
        ("ORD", 12, 7): (3, 1),
        ("ORD", 12, 9): (1, 0),
        ("ORD", 12, 23): (1, 0),
        ("ORD", 13, 0): (1, 0),
        ("ATL", 12, 6): (4, 0),
        ("ORD", 12, None): (1, 0),
        (None, 12, 5): (1, 0),
        (None, 12, 6): (1, 0),
    }
    rows = [
        (*key, expected)
        for key, (n, expected) in flights_and_expected.items()
        for _ in range(n)
    ]
    df = create_small_df(spark, rows, "origin string, day int, hour int, want long")
    result_rows = adjacent_bucket_count(
        df, ["origin", "day"], "hour", "want", "got"
    ).collect()
    assert len(result_rows) == len(rows)
    assert all(row.got == row.want for row in result_rows)


def test_adjacent_counts_handle_empty_buckets_and_page_boundaries(spark):
    rows = [(-1, 1), (23, 1), (23, None), (25, 1), (25, 1)]
    counts = AdjacentBucketCounts.of(
        create_small_df(spark, rows, "bucket int, id int"), [], "bucket", "id"
    )
    expected = {-2: 1, -1: 0, 0: 1, 22: 1, 23: 0, 24: 3, 26: 2, 48: 0}
    buckets_df = create_small_df(
        spark, [(bucket,) for bucket in expected], "bucket int"
    )
    assert dict(sorted_rows(counts.attach(buckets_df, "n"))) == expected
