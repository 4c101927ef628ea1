"""The state of the books: bookings held for a future arrival on a given day, and how many of them will arrive."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions import dates as dt
from lodgeline.functions import text as tx
from lodgeline.operators.bookings import attach_spelling, distinct_bookings
from lodgeline.sources.sinks import materialize
from lodgeline.sources.tables import EXTRACT_SCHEMA, read_bookings, read_table

ARRIVAL_PARTS = ["arrival_date_year", "arrival_date_month", "arrival_date_day_of_month"]
NIGHTS = ["stays_in_weekend_nights", "stays_in_week_nights"]
READING_DAYS = [180, 90, 60, 30, 14, 7, 0]


def booking_curve_by_arrival_month(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, room nights and revenue on the books for each hotel and arrival month, at seven distances from arrival.

    A booking is on the books from its booking date until it is cancelled. All seven readings come from one aggregation.
    """
    bookings = read_bookings(spark, root)
    arrival, status = dt.arrival_date(), dt.status_date("reservation_status_date")
    rows = (distinct_bookings(bookings, ["hotel", *ARRIVAL_PARTS, *NIGHTS, "lead_time", "is_canceled", "reservation_status_date", "adr"])
            .select(tx.category_key("hotel").alias("hotel_key"), arrival.alias("arrival"), dt.booking_date(arrival).alias("booked"),
                    (F.coalesce("is_canceled", F.lit(0)) != 0).alias("cancelled"), status.alias("status"), dt.stay_nights().alias("nights"), "adr")
            .where("booked IS NOT NULL AND (NOT cancelled OR status IS NOT NULL)"))
    sums = []
    for days in READING_DAYS:
        reading = F.date_sub("arrival", days)
        held = (F.col("booked") <= reading) & ~(F.col("cancelled") & (F.col("status") <= reading))
        sums += [F.count_if(held).alias(f"b{days}"), F.sum(F.when(held, F.col("nights"))).alias(f"n{days}"),
                 F.sum(F.when(held, F.col("adr") * F.col("nights").cast("decimal(10,0)"))).alias(f"r{days}")]
    wide = rows.groupBy("hotel_key", dt.month_start("arrival").alias("arrival_month")).agg(*sums)
    readings = F.array(*[F.struct(F.lit(d).alias("days_before"), F.col(f"b{d}").alias("bookings"), F.coalesce(f"n{d}", F.lit(0)).cast("long").alias("room_nights"),
                                  F.coalesce(F.col(f"r{d}"), F.lit(0)).cast("decimal(22,2)").alias("revenue")) for d in READING_DAYS])
    curve = attach_spelling(wide.select("hotel_key", "arrival_month", F.inline(readings)), bookings, "hotel", "hotel_key", "hotel")
    return curve.select("hotel", "arrival_month", "days_before", "bookings", "room_nights", "revenue")


CATEGORIES = ["hotel_key", "market_segment", "distribution_channel", "deposit_type", "customer_type", "country", "to_arrival"]
NUMBERS = ["lead", "nights", "adults", "repeated", "cancelled_before", "kept_before", "rate", "requests", "parking", "by_agent", "by_company"]
DISTANCES = [3, 7, 14, 30, 60, 90, 120, 180, 270]


def forecast_rows(bookings: DataFrame) -> DataFrame:
    """One row per booking with its dates and what was known when it was made."""
    arrival = dt.arrival_date()
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    known = lambda c: F.coalesce(F.nullif(c, F.lit("")), F.lit("(blank)"))
    categories = [known(tx.category_key(c)).alias(c) for c in ("market_segment", "distribution_channel", "deposit_type", "customer_type")]
    rows = distinct_bookings(bookings, [
        "hotel", *ARRIVAL_PARTS, *NIGHTS, "lead_time", "is_canceled", "reservation_status_date", "market_segment", "distribution_channel", "deposit_type",
        "customer_type", "country", "adults", "is_repeated_guest", "previous_cancellations", "previous_bookings_not_canceled", "adr",
        "total_of_special_requests", "required_car_parking_spaces", "agent", "company"])
    return rows.select(
        tx.category_key("hotel").alias("hotel"), known(tx.category_key("hotel")).alias("hotel_key"), *categories,
        known(F.upper(tx.repair_country("country"))).alias("country"), arrival.alias("arrival"), dt.booking_date(arrival).alias("booked"),
        (F.coalesce("is_canceled", F.lit(0)) != 0).alias("cancelled"), dt.status_date("reservation_status_date").alias("status"),
        F.log1p(F.greatest(number("lead_time"), F.lit(0.0))).alias("lead"), F.coalesce(dt.stay_nights().cast("double"), F.lit(0.0)).alias("nights"),
        number("adults").alias("adults"), number("is_repeated_guest").alias("repeated"),
        F.log1p(F.greatest(number("previous_cancellations"), F.lit(0.0))).alias("cancelled_before"),
        F.log1p(F.greatest(number("previous_bookings_not_canceled"), F.lit(0.0))).alias("kept_before"),
        F.least(F.greatest(number("adr"), F.lit(0.0)), F.lit(1000.0)).alias("rate"), number("total_of_special_requests").alias("requests"),
        number("required_car_parking_spaces").alias("parking"), tx.rounded_int_from_text("agent").isNotNull().cast("double").alias("by_agent"),
        tx.rounded_int_from_text("company").isNotNull().cast("double").alias("by_company")).where("booked IS NOT NULL")


def cancelled_by(day: Column) -> Column:
    """Whether a booking was known to be cancelled before `day`; a cancellation without a date counts as early."""
    return F.col("cancelled") & (F.col("status").isNull() | (F.col("status") < day))


def open_on(day: Column) -> Column:
    return (F.col("booked") < day) & (F.col("arrival") >= day) & ~cancelled_by(day)


def with_distance(rows: DataFrame, day: Column) -> DataFrame:
    """rows with the band that the days from `day` to arrival fall in."""
    days = F.datediff("arrival", day)
    return rows.withColumn("to_arrival", F.aggregate(F.array(*[F.lit(d) for d in DISTANCES]), F.lit(0), lambda n, d: n + (days > d).cast("int")).cast("string"))


def expected_arrivals(bookings: DataFrame, as_of: datetime.date, readings: int = 12, every: int = 30) -> DataFrame:
    """hotel_key, arrival_date, open_bookings and expected_kept for bookings open on as_of.

    The chance that an open booking is kept is learned from the past: from the bookings open on earlier days (`readings`
    of them, `every` so many days) whose arrival has come by as_of. Whether they were kept is read as it was known then,
    so later outcomes don't matter.
    """
    rows, today = materialize(forecast_rows(bookings), "forecast-rows"), F.lit(as_of).cast("date")
    days = F.array(*[F.lit(as_of - datetime.timedelta(every * k)).cast("date") for k in range(1, readings + 1)])
    past = rows.where(F.col("arrival") < today).withColumn("day", F.explode(days)).where(open_on(F.col("day")))
    past = with_distance(past, F.col("day")).withColumn("label", (~cancelled_by(today)).cast("double"))
    current = with_distance(rows.where(open_on(today)), today)
    kinds = past.agg(F.count_distinct("label")).first()[0]
    if kinds < 2:  # nothing to learn from: all are expected to come, or none where all were cancelled
        share = past.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
        scored = current.withColumn("kept", F.lit(share))
    else:
        steps = [StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_n" for c in CATEGORIES], handleInvalid="keep"),
                 OneHotEncoder(inputCols=[f"{c}_n" for c in CATEGORIES], outputCols=[f"{c}_v" for c in CATEGORIES], handleInvalid="keep"),
                 VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES] + NUMBERS, outputCol="features"),
                 LogisticRegression(maxIter=40, regParam=0.001)]
        model = Pipeline(stages=steps).fit(materialize(past.select(*CATEGORIES, *NUMBERS, "label"), "forecast-past"))
        scored = model.transform(current).withColumn("kept", vector_to_array("probability")[1])
    return (scored.groupBy(F.col("hotel").alias("hotel_key"), F.col("arrival").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("open_bookings"), F.sum("kept").alias("expected_kept")))


def forecast_kept_arrivals(spark: SparkSession, root: str, as_of: datetime.date = datetime.date(2024, 7, 1)) -> DataFrame:
    """How many of the bookings on the books on as_of will arrive, per hotel and arrival day."""
    history = read_table(spark, root, "booking_history", EXTRACT_SCHEMA)
    found = attach_spelling(expected_arrivals(history, as_of), history, "hotel", "hotel_key", "hotel")
    return found.select("hotel", "arrival_date", "open_bookings", "expected_kept")


# DuckDB statement of the booking curve, over the input tables registered as views by name.
BOOKING_CURVE_SQL = """
WITH b AS (SELECT DISTINCT ON (src_file, src_line) *,
             try_strptime(arrival_date_year::VARCHAR || '-' || lower(arrival_date_month) || '-' || arrival_date_day_of_month::VARCHAR, '%Y-%B-%d')::DATE a,
             CASE WHEN regexp_matches(reservation_status_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(reservation_status_date, '%Y-%m-%d')::DATE END s,
             stays_in_weekend_nights + stays_in_week_nights n, coalesce(is_canceled, 0) <> 0 c FROM booking_extract),
h AS (SELECT lower(hotel) k, first(hotel ORDER BY src_file, src_line) hotel FROM booking_extract WHERE hotel IS NOT NULL GROUP BY 1),
r AS (SELECT *, a - d.days_before on_day, a - lead_time booked FROM b, (SELECT unnest([180, 90, 60, 30, 14, 7, 0]) days_before) d
      WHERE a IS NOT NULL AND lead_time IS NOT NULL AND (NOT c OR s IS NOT NULL))
SELECT h.hotel, date_trunc('month', a)::DATE arrival_month, days_before, count(*) FILTER (WHERE held) bookings,
       coalesce(sum(n) FILTER (WHERE held), 0)::BIGINT room_nights, coalesce(sum(adr * n) FILTER (WHERE held), 0) revenue
FROM (SELECT *, booked <= on_day AND NOT (c AND s <= on_day) held FROM r) x LEFT JOIN h ON lower(x.hotel) = h.k GROUP BY 1, 2, 3
"""
