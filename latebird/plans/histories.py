"""Rolling delay histories of airports, routes and carriers.

A history is the unweighted mean of the daily mean arrival delays before the flight date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from latebird.features.delays import CARRIER_HISTORY, ORIGIN_HISTORY, delay_series
from latebird.features.extras import ROUTE_KEYS, ROUTE_WINDOWS, with_delay_windows
from latebird.operators.joins import attach_aggregate
from latebird.operators.metrics import mae, rmse
from latebird.operators.reshape import summarise
from latebird.plans.inputs import FLIGHT_ID, read_flights

SWEEP_KEYS = {"origin": ("origin",), "unique_carrier": ("unique_carrier",)}


def origin_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's mean origin delay over the previous 90 days, and the day count used."""
    flights = read_flights(spark, data_dir)
    daily_history = ORIGIN_HISTORY.daily_totals(flights).select(
        *ORIGIN_HISTORY.grain,
        ORIGIN_HISTORY.days_used().alias("history_days"),
        ORIGIN_HISTORY.rounded().alias(ORIGIN_HISTORY.output),
    )
    return (
        attach_aggregate(flights, daily_history, ORIGIN_HISTORY.grain)
        .select(FLIGHT_ID, "history_days", ORIGIN_HISTORY.output)
        .fillna({"history_days": 0})
    )


def origin_daily_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each origin's daily delay series, with its mean delay over the previous 90 days."""
    totals = ORIGIN_HISTORY.daily_totals(read_flights(spark, data_dir))
    return delay_series(ORIGIN_HISTORY.history(totals), ORIGIN_HISTORY)


def carrier_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each carrier's daily delay series, with its mean delay over the previous 120 days."""
    totals = CARRIER_HISTORY.daily_totals(read_flights(spark, data_dir))
    return delay_series(CARRIER_HISTORY.history(totals), CARRIER_HISTORY)


def route_and_carrier_history(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = ROUTE_WINDOWS
) -> DataFrame:
    """Return each flight's rolling mean delays for every grouping in ``ROUTE_KEYS``."""
    flights = read_flights(spark, data_dir)
    columns = (f"{name}_delay_{days}" for name in ROUTE_KEYS for days in lengths)
    return with_delay_windows(flights, flights, ROUTE_KEYS, lengths).select(
        FLIGHT_ID, *columns
    )


def history_window_sweep(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (7, 30, 60, 90, 120, 180),
) -> DataFrame:
    """Compare window lengths by how well each rolling mean alone predicts a flight's delay."""
    arrived_flights = read_flights(spark, data_dir).filter(isnotnull("arr_delay"))
    records = (
        {
            "key_column": name,
            "window_days": days,
            "scored_flights": count(f"{name}_delay_{days}"),
            "mae": mae("arr_delay", f"{name}_delay_{days}"),
            "rmse": rmse("arr_delay", f"{name}_delay_{days}"),
        }
        for name in SWEEP_KEYS
        for days in lengths
    )
    with_histories = with_delay_windows(
        arrived_flights, arrived_flights, SWEEP_KEYS, lengths, rounded=False
    )
    return summarise(with_histories, records)
