"""Cancellation propensity: a logistic regression on what is known when a booking is made.

Training and scoring are Spark ML stages, so both run distributed over the bookings. Columns
known only later (status, status date, assigned room, booking changes, days on the waiting list) are left out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions import dates as dt
from lodgeline.functions import text as tx
from lodgeline.operators.bookings import distinct_bookings
from lodgeline.sources.sinks import materialize
from lodgeline.sources.tables import read_bookings

CATEGORICAL = ["hotel", "meal", "market_segment", "distribution_channel", "deposit_type", "customer_type",
               "reserved_room_type", "country"]
NUMERIC = ["lead_time", "arrival_month", "arrival_week", "stays_in_weekend_nights", "stays_in_week_nights",
           "adults", "children_n", "babies_n", "repeated", "previous_cancellations",
           "previous_bookings_not_canceled", "adr_d", "required_car_parking_spaces",
           "total_of_special_requests", "has_agent", "has_company"]
SOURCE_COLUMNS = ["hotel", "meal", "market_segment", "distribution_channel", "deposit_type", "customer_type",
                  "reserved_room_type", "country", "lead_time", "arrival_date_month", "arrival_date_week_number",
                  "stays_in_weekend_nights", "stays_in_week_nights", "adults", "children", "babies",
                  "is_repeated_guest", "previous_cancellations", "previous_bookings_not_canceled",
                  "adr", "required_car_parking_spaces", "total_of_special_requests",
                  "agent", "company", "is_canceled"]


def booking_features(bookings: DataFrame) -> DataFrame:
    """One row per booking with model inputs; missing numbers become 0, categories lower-cased."""
    b = distinct_bookings(bookings, SOURCE_COLUMNS)
    cats = [F.coalesce(F.nullif(tx.category_key(c), F.lit("")), F.lit("(blank)")).alias(c)
            for c in CATEGORICAL if c != "country"]
    cats.append(F.coalesce(F.upper(tx.repair_country("country")), F.lit("(blank)")).alias("country"))
    num = {
        "lead_time": F.col("lead_time"),
        "arrival_month": dt.month_number("arrival_date_month"),
        "arrival_week": F.col("arrival_date_week_number"),
        "stays_in_weekend_nights": F.col("stays_in_weekend_nights"),
        "stays_in_week_nights": F.col("stays_in_week_nights"),
        "adults": F.col("adults"),
        "children_n": tx.blank_to_zero_int("children"),
        "babies_n": tx.rounded_int_from_text("babies"),
        "repeated": F.col("is_repeated_guest").cast("int"),
        "previous_cancellations": F.col("previous_cancellations"),
        "previous_bookings_not_canceled": F.col("previous_bookings_not_canceled"),
        "adr_d": F.col("adr").cast("double"),
        "required_car_parking_spaces": F.col("required_car_parking_spaces"),
        "total_of_special_requests": F.col("total_of_special_requests"),
        "has_agent": tx.rounded_int_from_text("agent").isNotNull().cast("int"),
        "has_company": tx.rounded_int_from_text("company").isNotNull().cast("int"),
    }
    return b.select("src_file", "src_line", *cats,
                    *[F.coalesce(e.cast("double"), F.lit(0.0)).alias(n) for n, e in num.items()],
                    F.when(F.col("is_canceled").isNotNull(), (F.col("is_canceled") != 0).cast("double")).alias("label"))


def cancellation_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                            standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_cancellation_model(features: DataFrame) -> PipelineModel:
    return cancellation_pipeline().fit(features.where(F.col("label").isNotNull()))


def score_bookings(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("src_file", "src_line", vector_to_array("probability")[1].alias("cancel_probability"),
                         F.col("label").cast("boolean").alias("is_cancelled"))


def cancellation_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Each booking's estimated chance of cancellation, from a model fitted on the other half of the bookings."""
    features = materialize(booking_features(read_bookings(spark, root)), "booking-features")
    half = F.pmod(F.xxhash64("src_file", "src_line"), F.lit(2))
    halves = [features.where(half == k) for k in (0, 1)]
    models = [fit_cancellation_model(rows) for rows in halves]
    return score_bookings(models[1], halves[0]).unionByName(score_bookings(models[0], halves[1]))
