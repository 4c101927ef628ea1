"""Row-level cleaning jobs: one output row per extract row, with the cleaned values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.functions import dates as dt
from lodgeline.functions import text as tx
from lodgeline.sources.tables import read_bookings


def parse_guest_names(spark: SparkSession, root: str) -> DataFrame:
    """First and last name after removing one leading title and one trailing suffix."""
    b = read_bookings(spark, root)
    return b.select("src_file", "src_line", "name",
                    tx.first_name("name").alias("first_name"), tx.last_name("name").alias("last_name"))


def card_last_digits(spark: SparkSession, root: str) -> DataFrame:
    """The last four digits of each masked card text."""
    b = read_bookings(spark, root)
    return b.select("src_file", "src_line", tx.card_last4("credit_card").alias("card_last4"))


def repair_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """CN -> CHN, TMP -> TLS (ignoring case), empty -> NULL; other values unchanged."""
    b = read_bookings(spark, root)
    return b.select("src_file", "src_line", "country", tx.repair_country("country").alias("country_id"))


def coerce_numeric_text(spark: SparkSession, root: str) -> DataFrame:
    """Agent, company, children and babies text as integers, with the fact load's blank rules."""
    b = read_bookings(spark, root)
    return b.select("src_file", "src_line",
                    tx.rounded_int_from_text("agent").alias("agent_id"),
                    tx.rounded_int_from_text("company").alias("company_id"),
                    tx.blank_to_zero_int("children").alias("guest_children"),
                    tx.rounded_int_from_text("babies").alias("guest_babies"))


def derive_stay_dates(spark: SparkSession, root: str) -> DataFrame:
    """Arrival, booking and departure dates from date parts, lead time and night counts."""
    b = read_bookings(spark, root)
    arrival = dt.arrival_date()
    return b.select("src_file", "src_line", arrival.alias("arrival_date"),
                    dt.booking_date(arrival).alias("booking_date"),
                    dt.departure_date(arrival).alias("departure_date"))


def parse_status_dates(spark: SparkSession, root: str) -> DataFrame:
    """Status date text written year first, as a date; anything else NULL."""
    b = read_bookings(spark, root)
    return b.select("src_file", "src_line", "reservation_status_date",
                    dt.status_date("reservation_status_date").alias("status_date"))


# DuckDB statements of the same jobs, over the input tables registered as views by name.
GUEST_NAME_PARTS_SQL = r"""
SELECT src_file, src_line, name,
  split_part(regexp_replace(name, '^(Mr\.?|Mrs\.?|Ms\.?|Miss|Dr\.?|Prof\.?|Sir|Madam)\s+', '', 'i'), ' ', 1) AS first_name,
  split_part(regexp_replace(name, '\s+(Jr\.?|Sr\.?|II|III|IV|MD|PhD|DVM|DDS|Esq\.)$', '', 'i'), ' ', -1) AS last_name
FROM booking_extract
"""

CARD_LAST_FOUR_SQL = r"""
SELECT src_file, src_line, right(regexp_replace(credit_card, '[^0-9]', '', 'g'), 4) AS card_last4
FROM booking_extract
"""

REPAIRED_COUNTRY_SQL = r"""
SELECT src_file, src_line, country,
  CASE WHEN lower(country) = 'cn' THEN 'CHN' WHEN lower(country) = 'tmp' THEN 'TLS'
       WHEN country = '' THEN NULL ELSE country END AS country_id
FROM booking_extract
"""

NUMERIC_TEXT_SQL = r"""
SELECT src_file, src_line,
  CASE WHEN regexp_matches(trim(agent), '^[+-]?[0-9]+(\.[0-9]*)?$') THEN round(CAST(trim(agent) AS DECIMAL(38,10)))::INT END AS agent_id,
  CASE WHEN regexp_matches(trim(company), '^[+-]?[0-9]+(\.[0-9]*)?$') THEN round(CAST(trim(company) AS DECIMAL(38,10)))::INT END AS company_id,
  CASE WHEN trim(children) = '' THEN 0
       WHEN regexp_matches(trim(children), '^[+-]?[0-9]+(\.[0-9]*)?$') THEN round(CAST(trim(children) AS DECIMAL(38,10)))::INT END AS guest_children,
  CASE WHEN regexp_matches(trim(babies), '^[+-]?[0-9]+(\.[0-9]*)?$') THEN round(CAST(trim(babies) AS DECIMAL(38,10)))::INT END AS guest_babies
FROM booking_extract
"""

STAY_DATES_SQL = r"""
WITH a AS (
  SELECT src_file, src_line, lead_time, stays_in_weekend_nights + stays_in_week_nights AS nights,
    try_strptime(arrival_date_year::VARCHAR || '-' || lower(arrival_date_month) || '-' || arrival_date_day_of_month::VARCHAR,
                 '%Y-%B-%d')::DATE AS arrival_date
  FROM booking_extract)
SELECT src_file, src_line, arrival_date, arrival_date - lead_time AS booking_date, arrival_date + nights AS departure_date
FROM a
"""

STATUS_DATES_SQL = r"""
SELECT src_file, src_line, reservation_status_date,
  CASE WHEN regexp_matches(reservation_status_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
       THEN try_strptime(reservation_status_date, '%Y-%m-%d')::DATE END AS status_date
FROM booking_extract
"""
