"""Profiling jobs that size the cleaning rules before the model is built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions import text as tx
from lodgeline.operators import profile
from lodgeline.operators.dimensions import guest_identity
from lodgeline.sources.tables import read_bookings, read_country_codes

PROFILED_CATEGORIES = ["market_segment", "distribution_channel", "meal", "customer_type", "hotel", "company"]


def profile_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of six category columns (ignoring case, sentinels and NULL included)."""
    return profile.distinct_values(read_bookings(spark, root), PROFILED_CATEGORIES)


def profile_room_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each room code, as reserved and as assigned code: how many and which hotels use it."""
    b = read_bookings(spark, root).select("hotel", "reserved_room_type", "assigned_room_type")
    reserved = profile.hotel_coverage(b, "reserved_room_type", "hotel")
    assigned = profile.hotel_coverage(b, "assigned_room_type", "hotel")
    return reserved.union(assigned).distinct()


def profile_orphan_countries(spark: SparkSession, root: str) -> DataFrame:
    """Guest country values (before repair) that match no alpha-3 code of the lookup."""
    return profile.orphan_values(read_bookings(spark, root), "country", read_country_codes(spark, root), "alpha3") \
        .select("country", "row_count")


def profile_long_names(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose guest name has more than two space-separated words."""
    b = read_bookings(spark, root)
    wc = tx.space_word_count("name")
    return b.select("src_file", "src_line", "name", "email", wc.alias("word_count")).where(F.col("word_count") > 2)


def profile_card_tail(spark: SparkSession, root: str) -> DataFrame:
    """Last four characters of each space-trimmed card text (exposes trailing CRs)."""
    b = read_bookings(spark, root)
    return b.select("src_file", "src_line", tx.card_tail("credit_card").alias("card_tail"))


def profile_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Parsed first and last name pairs occurring more than once, most frequent first."""
    b = read_bookings(spark, root).where(F.col("name").isNotNull())
    pairs = b.select(tx.fold_text(tx.first_name("name")).alias("first_name"),
                     tx.fold_text(tx.last_name("name")).alias("last_name"))
    return (pairs.groupBy("first_name", "last_name").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1).orderBy(F.col("occurrences").desc()))


def profile_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """Name and email identities with more than one row, with the history the source reports."""
    b = read_bookings(spark, root)
    score = F.col("previous_bookings_not_canceled") + F.col("previous_cancellations")
    return (b.groupBy(*guest_identity())
            .agg(F.count(F.lit(1)).alias("occurrences"), F.sum(score).cast("long").alias("total_bookings"))
            .where(F.col("occurrences") > 1)
            .orderBy(F.col("total_bookings").desc_nulls_last()))


def profile_identity_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Total rows against distinct guests identified by name '_' email (ignoring case and accents)."""
    b = read_bookings(spark, root)
    ident = tx.fold_text(F.concat(F.col("name"), F.lit("_"), F.col("email")))
    return b.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(ident).alias("distinct_customers"))


def profile_guest_day_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Guests holding bookings for several room types on one arrival day."""
    b = read_bookings(spark, root)
    keys = [*guest_identity(), F.col("arrival_date_year"),
            tx.fold_text("arrival_date_month").alias("arrival_date_month"), F.col("arrival_date_day_of_month")]
    return (b.groupBy(*keys)
            .agg(F.count_distinct(F.lower("reserved_room_type")).alias("distinct_reserved_types"),
                 F.count_distinct(F.lower("assigned_room_type")).alias("distinct_assigned_types"))
            .where((F.col("distinct_reserved_types") > 1) | (F.col("distinct_assigned_types") > 1)))


def profile_column_quality(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank and sentinel counts for every extract column."""
    return profile.column_quality(read_bookings(spark, root))


# DuckDB statements of the same profiles, over the input tables registered as views by name.
DISTINCT_CATEGORY_VALUES_SQL = """
SELECT column_name, lower(value) AS raw_value, count(*) AS row_count
FROM (SELECT 'market_segment' column_name, market_segment value FROM booking_extract
      UNION ALL SELECT 'distribution_channel', distribution_channel FROM booking_extract
      UNION ALL SELECT 'meal', meal FROM booking_extract
      UNION ALL SELECT 'customer_type', customer_type FROM booking_extract
      UNION ALL SELECT 'hotel', hotel FROM booking_extract
      UNION ALL SELECT 'company', company FROM booking_extract)
GROUP BY 1, 2
"""

ROOM_COVERAGE_SQL = """
SELECT upper(reserved_room_type) room_type, count(DISTINCT lower(hotel)) hotel_count,
       coalesce(string_agg(DISTINCT lower(hotel), ',' ORDER BY lower(hotel)), '') hotels
FROM booking_extract GROUP BY 1
UNION
SELECT upper(assigned_room_type), count(DISTINCT lower(hotel)),
       coalesce(string_agg(DISTINCT lower(hotel), ',' ORDER BY lower(hotel)), '')
FROM booking_extract GROUP BY 1
"""

ORPHAN_COUNTRIES_SQL = """
SELECT upper(country) country, count(*) row_count FROM booking_extract
WHERE country IS NOT NULL AND upper(country) NOT IN (SELECT upper(alpha3) FROM country_codes)
GROUP BY 1
"""

LONG_NAMES_SQL = """
SELECT src_file, src_line, name, email, (length(name) - length(replace(name, ' ', '')) + 1)::INT word_count
FROM booking_extract WHERE length(name) - length(replace(name, ' ', '')) + 1 > 2
"""

CARD_TAIL_SQL = """
SELECT src_file, src_line, right(trim(credit_card, ' '), 4) card_tail FROM booking_extract
"""

DUPLICATE_NAMES_SQL = r"""
SELECT strip_accents(lower(split_part(regexp_replace(name, '^(Mr\.?|Mrs\.?|Ms\.?|Miss|Dr\.?|Prof\.?|Sir|Madam)\s+', '', 'i'), ' ', 1))) first_name,
       strip_accents(lower(split_part(regexp_replace(name, '\s+(Jr\.?|Sr\.?|II|III|IV|MD|PhD|DVM|DDS|Esq\.)$', '', 'i'), ' ', -1))) last_name,
       count(*) occurrences
FROM booking_extract WHERE name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

REPEAT_CUSTOMERS_SQL = """
SELECT strip_accents(lower(name)) name_key, strip_accents(lower(email)) email_key, count(*) occurrences,
       sum(previous_bookings_not_canceled + previous_cancellations)::BIGINT total_bookings
FROM booking_extract GROUP BY 1, 2 HAVING count(*) > 1
"""

IDENTITY_CARDINALITY_SQL = """
SELECT count(*) total_rows, count(DISTINCT strip_accents(lower(name || '_' || email))) distinct_customers
FROM booking_extract
"""

GUEST_DAY_ROOMS_SQL = """
SELECT strip_accents(lower(name)) name_key, strip_accents(lower(email)) email_key, arrival_date_year,
       strip_accents(lower(arrival_date_month)) arrival_date_month, arrival_date_day_of_month,
       count(DISTINCT lower(reserved_room_type)) distinct_reserved_types,
       count(DISTINCT lower(assigned_room_type)) distinct_assigned_types
FROM booking_extract GROUP BY 1, 2, 3, 4, 5
HAVING count(DISTINCT lower(reserved_room_type)) > 1 OR count(DISTINCT lower(assigned_room_type)) > 1
"""
