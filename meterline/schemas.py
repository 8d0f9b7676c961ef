"""Declared schemas of the warehouse tables, in column order.

Staging binds landed files by position, so the order of the 19 trip columns matters.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a landed yellow-trip record, in landing order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Types of the same 19 columns in typed (delimited) staging.
TYPED_TRIP_TYPES = {
    "VendorID": T.IntegerType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.DoubleType(),
    "trip_distance": T.DoubleType(),
    "RatecodeID": T.IntegerType(),
    "store_and_fwd_flag": T.StringType(),
    "PULocationID": T.IntegerType(),
    "DOLocationID": T.IntegerType(),
    "payment_type": T.IntegerType(),
    "fare_amount": T.DoubleType(),
    "extra": T.DoubleType(),
    "mta_tax": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "improvement_surcharge": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "congestion_surcharge": T.DoubleType(),
    "airport_fee": T.DoubleType(),
}

ZONE_COLUMNS = ["LocationID", "Borough", "Zone"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_TRIP_TEXT = _struct([(c, T.StringType()) for c in TRIP_COLUMNS])
BRONZE_TRIPS = _struct(
    [(c, T.StringType()) for c in TRIP_COLUMNS]
    + [("load_timestamp", T.TimestampType()), ("source_file", T.StringType())]
)
TYPED_TRIPS = _struct([(c, TYPED_TRIP_TYPES[c]) for c in TRIP_COLUMNS])
RAW_ZONE_TEXT = _struct([(c, T.StringType()) for c in ZONE_COLUMNS])
BRONZE_ZONES = _struct(
    [(c, T.StringType()) for c in ZONE_COLUMNS]
    + [("load_timestamp", T.TimestampType()), ("source_file", T.StringType())]
)
TYPED_ZONES = _struct(
    [
        ("LocationID", T.IntegerType()),
        ("Borough", T.StringType()),
        ("Zone", T.StringType()),
        ("service_zone", T.StringType()),
    ]
)
STAGED_TYPED_TRIPS = T.StructType([*TYPED_TRIPS.fields, T.StructField("source_file", T.StringType(), True)])
ZONE_HISTORY = _struct(
    [
        ("LocationID", T.IntegerType()),
        ("Borough", T.StringType()),
        ("Zone", T.StringType()),
        ("valid_from", T.TimestampType()),
        ("valid_to", T.TimestampType()),
        ("is_current", T.BooleanType()),
    ]
)
FILE_LEDGER = _struct(
    [("id", T.LongType()), ("filename", T.StringType()), ("processed_datetime", T.TimestampType())]
)
LOCATION_DIM = _struct(
    [
        ("LocationID", T.IntegerType()),
        ("Borough", T.StringType()),
        ("Zone", T.StringType()),
        ("load_timestamp", T.TimestampType()),
    ]
)
FACT_TRIPS = _struct(
    [
        ("ID", T.LongType()),
        ("PUDate", T.TimestampNTZType()),
        ("DODate", T.TimestampNTZType()),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("passenger_count", T.IntegerType()),
        ("trip_distance", T.DoubleType()),
        ("total_amount", T.DoubleType()),
        ("payment_type", T.DoubleType()),
        ("load_timestamp", T.TimestampType()),
        ("source_file", T.StringType()),
        ("month", T.StringType()),
    ]
)
SLIM_TRIPS = _struct(
    [
        ("ID", T.LongType()),
        ("Date", T.StringType()),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("passenger_count", T.IntegerType()),
    ]
)
ZONE_PASSENGERS = _struct(
    [
        ("month", T.StringType()),
        ("pick_up", T.StringType()),
        ("drop_off", T.StringType()),
        ("total_passengers", T.LongType()),
        ("ranking", T.IntegerType()),
    ]
)
BOROUGH_RIDES = _struct(
    [
        ("month", T.StringType()),
        ("pick_up", T.StringType()),
        ("drop_off", T.StringType()),
        ("total_rides", T.LongType()),
        ("ranking", T.IntegerType()),
    ]
)
RANK_CHANGES = _struct(
    [
        ("month", T.StringType()),
        ("pick_up", T.StringType()),
        ("drop_off", T.StringType()),
        ("ranking", T.IntegerType()),
    ]
)
HELD_TRIP_FILES = _struct(
    [
        ("source_file", T.StringType()),
        ("rows", T.LongType()),
        ("outside_month", T.LongType()),
        ("bad_rows", T.LongType()),
        ("verdict", T.StringType()),
    ]
)
PUBLIC_TRIP_COUNTS = _struct(
    [
        ("level", T.StringType()),
        ("period", T.StringType()),
        ("pick_up", T.StringType()),
        ("drop_off", T.StringType()),
        ("trips", T.LongType()),
    ]
)
CURRENT_TOP = _struct(
    [("pick_up", T.StringType()), ("drop_off", T.StringType()), ("ranking", T.IntegerType())]
)
