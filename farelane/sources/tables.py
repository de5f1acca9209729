"""Trip tables stored as Parquet under a root folder, and their schemas.

A root holds one ``{name}.parquet`` per table. Readers take the root as an
argument; nothing here names a concrete location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

YELLOW_TRIPS = "yellow_trips"
GREEN_TRIPS = "green_trips"
FHV_TRIPS = "fhv_trips"
TAXI_ZONES = "taxi_zones"
TRIP_FILES = "trip_files"
LOAD_REQUESTS = "load_requests"
LOAD_RUNS = "load_runs"

# Time columns of each colour.
PICKUP_COLUMN = {
    "yellow": "tpep_pickup_datetime",
    "green": "lpep_pickup_datetime",
    "fhv": "pickup_datetime",
}
DROPOFF_COLUMN = {
    "yellow": "tpep_dropoff_datetime",
    "green": "lpep_dropoff_datetime",
    "fhv": "dropoff_datetime",
}


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def _fields(spec: str) -> list[T.StructField]:
    """Nullable fields from a ``name type, name type`` list."""
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append(T.StructField(name, _TYPES[typ], True))
    return out


# Yellow monthly file as a CSV reader sees it: times still text.
YELLOW_TEXT_SCHEMA = T.StructType(
    _fields(
        "VendorID bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, "
        "passenger_count double, trip_distance double, RatecodeID double, "
        "store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, "
        "payment_type bigint, fare_amount double, extra double, mta_tax double, "
        "tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double"
    )
)

# Green monthly file as a CSV reader sees it: times still text.
GREEN_TEXT_SCHEMA = T.StructType(
    _fields(
        "VendorID bigint, lpep_pickup_datetime string, lpep_dropoff_datetime string, "
        "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, "
        "DOLocationID bigint, passenger_count double, trip_distance double, "
        "fare_amount double, extra double, mta_tax double, tip_amount double, "
        "tolls_amount double, ehail_fee string, improvement_surcharge double, "
        "total_amount double, payment_type bigint, trip_type double, "
        "congestion_surcharge double"
    )
)

# FHV monthly file as a CSV reader sees it.
FHV_TEXT_SCHEMA = T.StructType(
    _fields(
        "dispatching_base_num string, pickup_datetime string, dropoff_datetime string, "
        "PUlocationID bigint, DOlocationID bigint, sr_flag bigint, "
        "affiliated_base_number string"
    )
)

TEXT_SCHEMAS = {"yellow": YELLOW_TEXT_SCHEMA, "green": GREEN_TEXT_SCHEMA, "fhv": FHV_TEXT_SCHEMA}

ZONES_SCHEMA = T.StructType(
    _fields("LocationID bigint, Borough string, Zone string, service_zone string")
)


def parsed_schema(color: str) -> T.StructType:
    """Schema of a monthly file once its two time columns are parsed."""
    times = {PICKUP_COLUMN[color], DROPOFF_COLUMN[color]}
    return T.StructType(
        [
            T.StructField(f.name, T.TimestampNTZType() if f.name in times else f.dataType, True)
            for f in TEXT_SCHEMAS[color].fields
        ]
    )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table from a root folder."""
    return spark.read.parquet(table_path(root, name))
