"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from latebird.plans import (
    booking,
    classifiers,
    comparisons,
    datasets,
    enrichment,
    forecasts,
    histories,
    ingest,
    linear_models,
    maintenance,
    one_off_delays,
    preparation,
    quality,
    regressors,
    reports,
    retraining,
    study,
    timetable,
)
from latebird.streaming import aggregates, booking_scores, flight_files

_MODULES = (
    ingest,
    maintenance,
    quality,
    reports,
    timetable,
    histories,
    enrichment,
    datasets,
    preparation,
    classifiers,
    linear_models,
    regressors,
    one_off_delays,
    comparisons,
    retraining,
    study,
    forecasts,
    booking,
    flight_files,
    aggregates,
    booking_scores,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
