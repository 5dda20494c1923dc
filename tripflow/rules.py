"""Schemas, column contracts and the tunable cleaning rules of the trip load."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Raw columns the load depends on, with the Spark type each one must carry.
RAW_CONTRACT: tuple[tuple[str, str], ...] = (
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "bigint"),
    ("total_amount", "double"),
)

# The full raw trip record as delivered, used when a stream or text file needs a schema.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Raw columns read from a delivered file: the trip identity plus the contract columns.
RAW_FILE_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType())]
    + [f for f in RAW_TRIP_SCHEMA.fields if f.name in dict(RAW_CONTRACT)]
)

# The processed trip table, in the order the downstream dashboards expect.
PROCESSED_COLUMNS: tuple[str, ...] = (
    "vendorid",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "total_amount",
    "trip_duration",
    "trip_category",
    "pickup_hour",
    "pickup_date",
    "pickup_month",
    "cost_per_minute",
    "cost_per_km",
)

# Columns carried after the processed ones: trip identity, the two zone ids the
# matrix joins on, and the batch the row arrived in.
DEFAULT_KEEP: tuple[str, ...] = ("trip_id", "pulocationid", "dolocationid", "run_date")

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

JOB_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("started_on", T.TimestampNTZType()),
        T.StructField("completed_on", T.TimestampNTZType()),
        T.StructField("state", T.StringType()),
        T.StructField("triggered_by", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("execution_time_s", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("envelope", T.StringType()),
    ]
)

# Job states after which a run no longer changes.
TERMINAL_STATES: tuple[str, ...] = ("SUCCEEDED", "FAILED", "STOPPED", "TIMEOUT")
# States of a run that has not finished yet.
UNFINISHED_STATES: tuple[str, ...] = ("RUNNING", "STARTING")
# States that count as a failed run in run statistics.
FAILED_STATES: tuple[str, ...] = ("FAILED", "ERROR", "STOPPED", "TIMEOUT")

# The daily trip load's job name in the run log.
DAILY_LOAD_JOB = "trip_etl_daily"


@dataclass(frozen=True)
class TripRules:
    """Column names and thresholds of the trip cleaning and enrichment.

    The defaults are the production rules: a trip needs a positive distance and
    complete core fields, durations up to 10 minutes are Short and up to 30 are
    Medium, and only pickups within the first quarter of 2024 are published.
    """

    pickup: str = "tpep_pickup_datetime"
    dropoff: str = "tpep_dropoff_datetime"
    vendor: str = "VendorID"
    passengers: str = "passenger_count"
    distance: str = "trip_distance"
    amount: str = "total_amount"
    required: tuple[str, ...] = (
        "vendorid",
        "passenger_count",
        "trip_distance",
        "total_amount",
        "trip_duration",
    )
    bounds: tuple[float, float] = (10.0, 30.0)
    labels: tuple[str, str, str] = ("Short", "Medium", "Long")
    start: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2024, 3, 31)
    keep: tuple[str, ...] = DEFAULT_KEEP
    tz: str | None = None
    km_per_unit: float = 1.0
    scale: int = 2

    def with_keep(self, *extra: str) -> "TripRules":
        """Rules that also carry `extra` raw columns through to the output."""
        keep = tuple(self.keep) + tuple(c for c in extra if c.lower() not in {k.lower() for k in self.keep})
        return TripRules(**{**self.__dict__, "keep": keep})
