"""The feature table: 18 features known at booking time and two labels per valid flight.

Flights are only scanned and joined to small daily tables; they are not shuffled unless one of those
tables exceeds the broadcast threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from latebird.features.airports import airport_lookup, with_route
from latebird.features.delays import CARRIER_HISTORY, ORIGIN_HISTORY
from latebird.features.schedule import departure_traffic, with_calendar, with_schedule
from latebird.functions.columns import all_present
from latebird.functions.labels import threshold_label
from latebird.models.feature_set import FeatureSet
from latebird.operators.joins import LookupTable
from latebird.operators.profiling import normalise_counts
from latebird.operators.reshape import summarise
from latebird.runtime import checkpoint, run_concurrently

FEATURES = FeatureSet(
    categorical=(
        "flight_month",
        "day_of_week",
        "dep_hour",
        "arr_hour",
        "unique_carrier",
        "is_holiday",
        "is_weekend",
        "is_extended_weekend",
        "week_of_month",
        "origin_state",
        "dest_state",
        "same_state",
    ),
    numeric=(
        "adjacent_hour_count",
        "origin_trailing_delay",
        "origin_state_airports",
        "distance_km",
        "carrier_share_pct",
        "carrier_trailing_delay",
    ),
)
IS_DELAYED, DELAY_MINUTES = LABELS = ("is_delayed", "delay_minutes")

# Cleaning steps in order, each mapped to the columns it requires to be non-null.
CLEANING_STEPS = {
    "origin_history": ("origin_trailing_delay",),
    "airports": ("origin_latitude", "dest_latitude"),
    "target": (DELAY_MINUTES,),
    "complete": FEATURES.names,
}


def build_feature_table(
    flights: DataFrame, airports: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table for ``flights``, with ``extra_columns`` first."""
    return select_valid_rows(with_features(flights, airports), extra_columns)


def with_features(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add features and labels to every flight, with nulls where they cannot be derived.

    Each statistic is defined over a specific population. Congestion and origin history are computed
    over all flights. Carrier share and history are computed over flights that have an origin
    history and coordinates for both airports, including cancelled flights.
    """
    spark = flights.sparkSession
    flights = with_schedule(flights)
    traffic, origin_history, airport_attributes = run_concurrently(
        spark,
        lambda: departure_traffic(flights),
        lambda: ORIGIN_HISTORY.lookup(ORIGIN_HISTORY.daily_totals(flights)),
        lambda: airport_lookup(airports),
    )
    enriched_df = with_route(origin_history.attach(flights), airport_attributes)

    eligible_df = enriched_df.filter(passes_cleaning_through("airports"))
    carrier_daily_totals = checkpoint(CARRIER_HISTORY.daily_totals(eligible_df))
    carrier_history, carrier_shares = run_concurrently(
        spark,
        lambda: CARRIER_HISTORY.lookup(carrier_daily_totals),
        lambda: _carrier_shares(carrier_daily_totals),
    )

    features_df = carrier_shares.attach(carrier_history.attach(enriched_df))
    features_df = with_calendar(traffic.attach(features_df, "adjacent_hour_count"))
    return features_df.withColumns(
        {IS_DELAYED: threshold_label("arr_delay"), DELAY_MINUTES: col("arr_delay")}
    )


def select_valid_rows(
    features_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the model columns from the ``with_features`` rows that pass all cleaning steps."""
    columns = [*FEATURES.names, *LABELS]
    return features_df.select(*extra_columns, *columns).filter(all_present(*columns))


def cleaning_funnel(features_df: DataFrame) -> DataFrame:
    """Count the ``with_features`` rows retained and dropped by each cleaning step, in one pass."""
    step_names = ["loaded", *CLEANING_STEPS]
    pass_flags = (passes_cleaning_through(step).alias(step) for step in CLEANING_STEPS)
    flagged_df = features_df.select(
        "flight_date", lit(True).alias("loaded"), *pass_flags
    )
    records = (
        {
            "step_number": number,
            "step_name": name,
            "rows_left": count_if(name),
            "rows_dropped": count_if(previous) - count_if(name),
            "first_date": F.min(when(col(name), col("flight_date"))),
        }
        for number, (previous, name) in enumerate(
            zip([step_names[0], *step_names], step_names), start=1
        )
    )
    return summarise(flagged_df, records)


def passes_cleaning_through(step: str) -> Column:
    """Return true for ``with_features`` rows that pass ``step`` and all earlier cleaning steps."""
    steps = list(CLEANING_STEPS)
    required_steps = steps[: steps.index(step) + 1]
    return all_present(
        *(column for name in required_steps for column in CLEANING_STEPS[name])
    )


def _carrier_shares(carrier_daily_totals: DataFrame) -> LookupTable:
    flight_counts = carrier_daily_totals.groupBy("unique_carrier").agg(
        F.sum("row_count").alias("flights")
    )
    shares = normalise_counts(flight_counts, "flights", 100, "carrier_share_pct")
    return LookupTable.of_aggregate(shares, ["unique_carrier"])
