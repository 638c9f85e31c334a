"""Schemas and readers for input tables, stored as ``<name>.parquet`` files or directories."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

FLIGHT_FIELDS = {
    "flight_year": "int",
    "flight_month": "int",
    "day_of_month": "int",
    "day_of_week": "int",
    "dep_time": "int",
    "crs_dep_time": "int",
    "arr_time": "int",
    "crs_arr_time": "int",
    "unique_carrier": "string",
    "flight_num": "int",
    "tail_num": "string",
    "actual_elapsed_time": "int",
    "crs_elapsed_time": "int",
    "air_time": "int",
    "arr_delay": "double",
    "dep_delay": "double",
    "origin": "string",
    "dest": "string",
    "distance": "int",
    "taxi_in": "int",
    "taxi_out": "int",
    "cancelled": "int",
    "cancellation_code": "string",
    "diverted": "int",
    "carrier_delay": "int",
    "weather_delay": "int",
    "nas_delay": "int",
    "security_delay": "int",
    "late_aircraft_delay": "int",
}

AIRPORT_FIELDS = {
    "iata": "string",
    "airport_name": "string",
    "city": "string",
    "state_code": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}

PLANE_FIELDS = {
    "tailnum": "string",
    "owner_type": "string",
    "manufacturer": "string",
    "issue_date": "string",
    "model_name": "string",
    "reg_status": "string",
    "aircraft_type": "string",
    "engine_type": "string",
    "manufacture_year": "string",
}

_LINE_FIELDS = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

TABLES = {
    "flights": {"flight_id": "bigint", **FLIGHT_FIELDS},
    "airports": AIRPORT_FIELDS,
    "planes": PLANE_FIELDS,
    "carriers": {"carrier_code": "string", "carrier_name": "string"},
    "flight_lines": _LINE_FIELDS,
    "airport_lines": _LINE_FIELDS,
    "plane_lines": _LINE_FIELDS,
    "booking_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "flight_date": "date",
        "crs_dep_time": "int",
        "crs_arr_time": "int",
        "unique_carrier": "string",
        "origin": "string",
        "dest": "string",
    },
    "forecast_log": {
        "forecast_id": "bigint",
        "flight_id": "bigint",
        "forecaster": "string",
        "quoted_chance": "double",
        "quoted_minutes": "double",
    },
    "weather_forecasts": {
        "weather_id": "bigint",
        "iata": "string",
        "forecast_date": "date",
        "issued_at": "timestamp_ntz",
        "sky": "string",
        "wind_kmh": "int",
    },
    "airport_capacity": {
        "capacity_id": "bigint",
        "iata": "string",
        "runways": "int",
        "hourly_capacity": "int",
    },
    "cities": {
        "city_id": "bigint",
        "city": "string",
        "state_code": "string",
        "population": "bigint",
        "is_business": "int",
    },
    "festivals": {
        "festival_id": "bigint",
        "state_code": "string",
        "festival_date": "date",
        "festival_name": "string",
    },
    "incident_log": {
        "incident_id": "bigint",
        "iata": "string",
        "incident_date": "date",
        "incident_kind": "string",
    },
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
