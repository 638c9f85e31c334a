"""Feature enrichment from the airport table and the aircraft registry."""

from pyspark.sql import DataFrame, SparkSession

from latebird.features.aircraft import (
    AIRCRAFT_ATTRIBUTES,
    typed_register,
    with_aircraft,
)
from latebird.features.airports import (
    ROUTE_SIDES,
    airport_lookup,
    with_route,
    with_state_airport_count,
)
from latebird.features.extras import RARE_STATE_FLIGHTS, with_state_groups
from latebird.plans.inputs import FLIGHT_ID, read_flights
from latebird.sources.tables import read_table


def airport_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport with a non-null state and the number of airports in that state."""
    airports = with_state_airport_count(read_table(spark, data_dir, "airports"))
    return airports.select("iata", "state_code", "state_airports")


def route_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's airport locations, great-circle distance and same-state flag."""
    airports = airport_lookup(read_table(spark, data_dir, "airports"))
    return with_route(read_flights(spark, data_dir), airports).select(
        FLIGHT_ID,
        *(
            f"{side}_{attribute}"
            for side in ROUTE_SIDES
            for attribute in ("city", "state", "country")
        ),
        "origin_state_airports",
        "same_state",
        "distance_km",
    )


def aircraft_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's aircraft attributes and age, joined on tail number."""
    registry = typed_register(read_table(spark, data_dir, "planes"))
    flights = with_aircraft(read_flights(spark, data_dir), registry)
    return flights.select(
        FLIGHT_ID, "is_registered", *AIRCRAFT_ATTRIBUTES, "aircraft_age"
    )


def state_grouping(
    spark: SparkSession, data_dir: str, min_flights: int = RARE_STATE_FLIGHTS
) -> DataFrame:
    """Group each flight's rare states as 'OTHER' and map its states to 'east' or 'west'.

    Origins and destinations are counted separately, so a state can be rare on one side only. Its
    region is based on the mean longitude of its airports.
    """
    flights = read_flights(spark, data_dir)
    airports = read_table(spark, data_dir, "airports")
    columns = (
        f"{side}_{name}"
        for side in ROUTE_SIDES
        for name in ("state_flights", "group", "region")
    )
    return with_state_groups(flights, flights, airports, min_flights).select(
        FLIGHT_ID, *columns
    )
