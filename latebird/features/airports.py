"""Airport and state features for a flight's origin and destination."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from latebird.functions.columns import same_value_flag
from latebird.functions.geo import great_circle_km
from latebird.operators.joins import LookupTable, attach_group_count, enrich_endpoints
from latebird.operators.reshape import explode_records

ROUTE_SIDES = ("origin", "dest")


def filter_airports_with_state(airports: DataFrame) -> DataFrame:
    """Drop airports with a null state, which the features treat as unknown."""
    return airports.dropna(subset=["state_code"])


def with_state_airport_count(airports: DataFrame) -> DataFrame:
    """Add state_airports, the airport count per state, dropping airports with no state."""
    return attach_group_count(airports, "state_code", "iata", "state_airports")


def airport_lookup(airports: DataFrame) -> LookupTable:
    """Build the lookup table of airport attributes used by ``with_route``."""
    attributes = with_state_airport_count(airports).select(
        "iata",
        "city",
        col("state_code").alias("state"),
        "country",
        "latitude",
        "longitude",
        "state_airports",
    )
    return LookupTable.of_aggregate(attributes, ["iata"])


def with_route(df: DataFrame, airports: LookupTable) -> DataFrame:
    """Add airport attributes (prefixed origin_ and dest_), same_state and distance_km."""
    distance = great_circle_km(
        "origin_latitude", "origin_longitude", "dest_latitude", "dest_longitude"
    )
    return enrich_endpoints(df, airports, ROUTE_SIDES).withColumns(
        {
            "same_state": same_value_flag("origin_state", "dest_state"),
            "distance_km": distance,
        }
    )


def state_lookup(airports: DataFrame) -> LookupTable:
    """Build a lookup table from IATA code to state."""
    states = filter_airports_with_state(airports).select(
        "iata", col("state_code").alias("state")
    )
    return LookupTable.of_table(states, ["iata"])


def explode_route_sides(flights: DataFrame, *columns: str) -> DataFrame:
    """Explode each flight into two rows with side ('origin' or 'dest'), iata and ``columns``."""
    return flights.select(
        *columns,
        explode_records({"side": side, "iata": col(side)} for side in ROUTE_SIDES),
    )


def with_state_metrics(
    flights: DataFrame, states: LookupTable, metrics: DataFrame
) -> DataFrame:
    """Join metrics keyed by side and state onto flights, prefixed origin_ and dest_."""
    metrics_lookup = LookupTable.of_aggregate(metrics, ["side", "state"])
    for side in ROUTE_SIDES:
        renames = {name: f"{side}_{name}" for name in metrics.drop("side").columns}
        side_lookup = metrics_lookup.where(col("side") == side).renamed(
            renames | {"state": "_state"}
        )
        flights_with_state = states.renamed({"iata": side, "state": "_state"}).attach(
            flights
        )
        flights = side_lookup.attach(flights_with_state).drop("_state")
    return flights
