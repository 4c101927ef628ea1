"""Dimension jobs over the booking extract (one function per model table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.plans.model import HotelModel
from lodgeline.plans.specs import TABLE_COLUMNS
from lodgeline.sources.sinks import stored_as
from lodgeline.sources.tables import read_bookings, read_country_codes


def model_for(spark: SparkSession, root: str, with_countries: bool = False, lazy: bool = False) -> HotelModel:
    countries = read_country_codes(spark, root) if with_countries else None
    return HotelModel(read_bookings(spark, root), countries, materialize_steps=not lazy)


@stored_as("market_segment", TABLE_COLUMNS["market_segment"])
def dim_market_segment(spark: SparkSession, root: str) -> DataFrame:
    """Distinct market segments (ignoring case, 'Undefined' excluded) with their fixed discount."""
    return model_for(spark, root, lazy=True).market_segment()


@stored_as("distribution_channel", TABLE_COLUMNS["distribution_channel"])
def dim_distribution_channel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct distribution channels, 'Undefined' excluded."""
    return model_for(spark, root, lazy=True).distribution_channel()


@stored_as("agent", TABLE_COLUMNS["agent"])
def dim_agent(spark: SparkSession, root: str) -> DataFrame:
    """Agents keyed by their number, with the padded display code (7 -> AG007, 1234 -> AG123)."""
    return model_for(spark, root, lazy=True).agent()


@stored_as("meal", TABLE_COLUMNS["meal"])
def dim_meal(spark: SparkSession, root: str) -> DataFrame:
    """Distinct meal codes with cost and description; wider codes are kept for the column audit."""
    return model_for(spark, root, lazy=True).meal()


@stored_as("customer_type", TABLE_COLUMNS["customer_type"])
def dim_customer_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer types; no sentinel is filtered."""
    return model_for(spark, root, lazy=True).customer_type()


@stored_as("hotel", TABLE_COLUMNS["hotel"])
def dim_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hotel names (a trailing space makes a separate hotel)."""
    return model_for(spark, root, lazy=True).hotel()


@stored_as("room_type", TABLE_COLUMNS["room_type"])
def dim_room_type(spark: SparkSession, root: str) -> DataFrame:
    """Each room code per hotel seen as reserved or assigned code."""
    return model_for(spark, root, lazy=True).room_type()


@stored_as("company", TABLE_COLUMNS["company"])
def dim_company(spark: SparkSession, root: str) -> DataFrame:
    """Distinct company numbers found in the data; 0 stays 0."""
    return model_for(spark, root, lazy=True).company()


@stored_as("customer", TABLE_COLUMNS["customer"])
def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """One customer per raw name and email, contact data from the guest's best row."""
    return model_for(spark, root, lazy=True).customer()


@stored_as("country", TABLE_COLUMNS["country"])
def load_country_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The country table: alpha-3 code as country_id and the name, both unchanged. Fails on NULL or
    repeated codes."""
    country = read_country_codes(spark, root).select(F.col("alpha3").alias("country_id"), F.col("country").alias("country_name"))
    bad = country_key_findings(country).limit(20).collect()
    if bad:
        raise ValueError(f"country lookup has NULL or repeated codes: {bad}")
    return country


def country_key_findings(country: DataFrame) -> DataFrame:
    """NULL or repeated country_id values of a country table (empty when the key holds)."""
    return (country.groupBy("country_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("country_id").isNull() | (F.col("occurrences") > 1)))
