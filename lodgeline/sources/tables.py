"""Schemas of the booking extract and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 36 booking fields in file order, with the type the staging table declares for each.
BOOKING_FIELDS: list[tuple[str, T.DataType]] = [
    ("hotel", T.StringType()),
    ("is_canceled", T.IntegerType()),
    ("lead_time", T.IntegerType()),
    ("arrival_date_year", T.IntegerType()),
    ("arrival_date_month", T.StringType()),
    ("arrival_date_week_number", T.IntegerType()),
    ("arrival_date_day_of_month", T.IntegerType()),
    ("stays_in_weekend_nights", T.IntegerType()),
    ("stays_in_week_nights", T.IntegerType()),
    ("adults", T.IntegerType()),
    ("children", T.StringType()),
    ("babies", T.StringType()),
    ("meal", T.StringType()),
    ("country", T.StringType()),
    ("market_segment", T.StringType()),
    ("distribution_channel", T.StringType()),
    ("is_repeated_guest", T.BooleanType()),
    ("previous_cancellations", T.IntegerType()),
    ("previous_bookings_not_canceled", T.IntegerType()),
    ("reserved_room_type", T.StringType()),
    ("assigned_room_type", T.StringType()),
    ("booking_changes", T.IntegerType()),
    ("deposit_type", T.StringType()),
    ("agent", T.StringType()),
    ("company", T.StringType()),
    ("days_in_waiting_list", T.IntegerType()),
    ("customer_type", T.StringType()),
    ("adr", T.DecimalType(10, 2)),
    ("required_car_parking_spaces", T.IntegerType()),
    ("total_of_special_requests", T.IntegerType()),
    ("reservation_status", T.StringType()),
    ("reservation_status_date", T.StringType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("phone_number", T.StringType()),
    ("credit_card", T.StringType()),
]
BOOKING_COLUMNS = [name for name, _ in BOOKING_FIELDS]

# The delivered extract: file origin, extraction time, then the 36 fields.
EXTRACT_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.IntegerType()),
     T.StructField("extracted_at", T.TimestampNTZType())]
    + [T.StructField(n, t) for n, t in BOOKING_FIELDS])
EXTRACT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]

# Raw CSV export lines.
LINES_SCHEMA = T.StructType([T.StructField("src_file", T.StringType()),
                             T.StructField("line_no", T.IntegerType()),
                             T.StructField("line", T.StringType())])

COUNTRY_CODES_SCHEMA = T.StructType([T.StructField("country", T.StringType()),
                                     T.StructField("alpha2", T.StringType()),
                                     T.StructField("alpha3", T.StringType()),
                                     T.StructField("numeric_code", T.StringType())])

TEXT_COLUMNS = [n for n, t in BOOKING_FIELDS if isinstance(t, T.StringType)]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table below root, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The booking extract, with its declared schema (never inferred)."""
    return read_table(spark, root, "booking_extract", EXTRACT_SCHEMA)


def read_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extract_lines", LINES_SCHEMA)


def read_country_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_codes", COUNTRY_CODES_SCHEMA)
