"""Business metrics on the booking model: cancellations, lead times, stays, revenue, occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeline.functions import dates as dt
from lodgeline.functions import text as tx
from lodgeline.operators.bookings import attach_spelling, distinct_bookings
from lodgeline.operators.dimensions import guest_identity, mapped_value, room_pairs
from lodgeline.plans.model import MEAL_COSTS, SEGMENT_DISCOUNTS
from lodgeline.sources.tables import read_bookings, read_country_codes

UNDEFINED = "undefined"


def _member_key(column: str, exclude_undefined: bool) -> F.Column:
    key = tx.category_key(column)
    return F.when(key != UNDEFINED, key) if exclude_undefined else key


def _rate(num: str, den: str) -> F.Column:
    return (F.col(num).cast("double") / F.col(den).cast("double"))


def _cancelled() -> F.Column:
    return F.count_if(F.col("is_canceled") != 0).alias("cancelled")


def cancellation_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rate per market segment; 'Undefined' and NULL segments form one NULL group."""
    stg = read_bookings(spark, root)
    b = distinct_bookings(stg, ["market_segment", "is_canceled"])
    agg = (b.groupBy(_member_key("market_segment", True).alias("_k"))
           .agg(F.count(F.lit(1)).alias("bookings"), _cancelled()))
    out = attach_spelling(agg, stg, "market_segment", "_k", "segment")
    return out.select("segment", "bookings", "cancelled", _rate("cancelled", "bookings").alias("cancel_rate"))


def lead_time_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Mean and largest lead time per distribution channel."""
    stg = read_bookings(spark, root)
    b = distinct_bookings(stg, ["distribution_channel", "lead_time"])
    agg = (b.groupBy(_member_key("distribution_channel", True).alias("_k"))
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.avg(F.col("lead_time").cast("double")).alias("avg_lead_time"),
                F.max("lead_time").alias("max_lead_time")))
    out = attach_spelling(agg, stg, "distribution_channel", "_k", "channel")
    return out.select("channel", "bookings", "avg_lead_time", "max_lead_time")


def length_of_stay_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and cancellations by length of stay in nights."""
    b = distinct_bookings(read_bookings(spark, root), ["stays_in_weekend_nights", "stays_in_week_nights", "is_canceled"])
    return (b.groupBy(dt.stay_nights().cast("int").alias("nights"))
            .agg(F.count(F.lit(1)).alias("bookings"), _cancelled()))


def bookings_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and distinct guests per repaired guest country, with the country name."""
    b = distinct_bookings(read_bookings(spark, root), ["country", "name", "email"])
    guest = F.when(F.col("name").isNotNull() & F.col("email").isNotNull(),
                   F.struct(tx.fold_text("name"), tx.fold_text("email")))
    agg = (b.groupBy(F.upper(tx.repair_country("country")).alias("country_id"))
           .agg(F.count(F.lit(1)).alias("bookings"), F.count_distinct(guest).alias("guests")))
    # The lookup is a fixed list of countries, so it is broadcast.
    names = (read_country_codes(spark, root)
             .groupBy(F.upper("alpha3").alias("country_id")).agg(F.min("country").alias("country_name")))
    return agg.join(F.broadcast(names), "country_id", "left").select("country_id", "country_name", "bookings", "guests")


def _stay_rows(stg: DataFrame, extra: list[str]) -> DataFrame:
    """Bookings with hotel key, arrival, departure and nights."""
    b = distinct_bookings(stg, ["hotel", "arrival_date_year", "arrival_date_month", "arrival_date_day_of_month",
                                "lead_time", "stays_in_weekend_nights", "stays_in_week_nights", "is_canceled",
                                *extra])
    arrival = dt.arrival_date()
    return b.select("*", tx.category_key("hotel").alias("_h"), arrival.alias("arrival_date"),
                    dt.booking_date(arrival).alias("booking_date"),
                    dt.departure_date(arrival).alias("departure_date"),
                    dt.stay_nights().alias("nights"))


def monthly_room_revenue_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Room nights and room revenue of stayed bookings per hotel and arrival month."""
    stg = read_bookings(spark, root)
    s = _stay_rows(stg, ["adr"]).where((F.col("is_canceled") == 0) & F.col("arrival_date").isNotNull())
    revenue = F.col("adr") * F.col("nights").cast("decimal(10,0)")
    agg = (s.groupBy("_h", dt.month_start("arrival_date").alias("arrival_month"))
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.sum(F.col("nights").cast("long")).alias("room_nights"),
                F.sum(revenue).cast("decimal(22,2)").alias("revenue")))
    out = attach_spelling(agg, stg, "hotel", "_h", "hotel")
    return out.select("hotel", "arrival_month", "bookings", F.coalesce("room_nights", F.lit(0).cast("long")).alias("room_nights"),
                      F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"))


def nightly_occupancy_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Rooms occupied and adults in house per hotel and night; each stay expands to its nights."""
    stg = read_bookings(spark, root)
    s = _stay_rows(stg, ["adults"]).where((F.col("is_canceled") == 0) & F.col("arrival_date").isNotNull()
                                          & (F.col("nights") >= 1))
    nights = s.select("_h", F.explode(F.sequence("arrival_date", F.date_sub("departure_date", 1))).alias("night"),
                      F.coalesce("adults", F.lit(0)).alias("adults"))
    agg = nights.groupBy("_h", "night").agg(F.count(F.lit(1)).alias("occupied_rooms"),
                                             F.sum("adults").cast("long").alias("adults"))
    out = attach_spelling(agg, stg, "hotel", "_h", "hotel")
    return out.select("hotel", "night", "occupied_rooms", "adults")


def room_upgrade_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of checked-out stays given another room type than reserved, per hotel."""
    stg = read_bookings(spark, root)
    b = distinct_bookings(stg, ["hotel", "reservation_status", "reserved_room_type", "assigned_room_type"])
    s = b.where((F.lower("reservation_status") == "check-out") & F.col("reserved_room_type").isNotNull()
                & F.col("assigned_room_type").isNotNull())
    agg = (s.groupBy(tx.category_key("hotel").alias("_h"))
           .agg(F.count(F.lit(1)).alias("stays"),
                F.count_if(F.lower("assigned_room_type") != F.lower("reserved_room_type")).alias("changed")))
    out = attach_spelling(agg, stg, "hotel", "_h", "hotel")
    return out.select("hotel", "stays", "changed", _rate("changed", "stays").alias("change_rate"))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in order, numbered 1..k (a top-k report)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_agents_by_bookings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k travel agents with the most bookings."""
    b = distinct_bookings(read_bookings(spark, root), ["agent", "is_canceled"])
    agg = (b.select(tx.rounded_int_from_text("agent").alias("agent_id"), "is_canceled")
           .where(F.col("agent_id").isNotNull())
           .groupBy("agent_id").agg(F.count(F.lit(1)).alias("bookings"), _cancelled()))
    ranked = _ranked(agg, [F.col("bookings").desc(), F.col("agent_id").asc()], k)
    return ranked.select("rank_no", "agent_id", "bookings", "cancelled")


def _guest_bookings(stg: DataFrame, extra: list[str]) -> DataFrame:
    return distinct_bookings(stg, ["name", "email", *extra]).where(F.col("name").isNotNull())


def guest_booking_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many guests booked once, twice and so on."""
    b = _guest_bookings(read_bookings(spark, root), [])
    per_guest = b.groupBy(*guest_identity()).agg(F.count(F.lit(1)).alias("bookings_per_guest"))
    return per_guest.groupBy("bookings_per_guest").agg(F.count(F.lit(1)).alias("guests"))


def special_requests_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    """Special requests and parking demand per customer type."""
    stg = read_bookings(spark, root)
    b = distinct_bookings(stg, ["customer_type", "total_of_special_requests", "required_car_parking_spaces"])
    agg = (b.groupBy(tx.category_key("customer_type").alias("_k"))
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.avg(F.col("total_of_special_requests").cast("double")).alias("avg_special_requests"),
                F.count_if(F.col("required_car_parking_spaces") > 0).alias("_parking")))
    out = attach_spelling(agg, stg, "customer_type", "_k", "customer_type")
    return out.select("customer_type", "bookings", "avg_special_requests",
                      _rate("_parking", "bookings").alias("parking_share"))


def booking_pace_by_week(spark: SparkSession, root: str) -> DataFrame:
    """New bookings per hotel and booking week, with room nights and later cancellations."""
    stg = read_bookings(spark, root)
    s = _stay_rows(stg, []).where(F.col("booking_date").isNotNull())
    agg = (s.groupBy("_h", dt.week_monday("booking_date").alias("booking_week"))
           .agg(F.count(F.lit(1)).alias("bookings"), F.sum(F.col("nights").cast("long")).alias("room_nights"),
                _cancelled()))
    out = attach_spelling(agg, stg, "hotel", "_h", "hotel")
    return out.select("hotel", "booking_week", "bookings",
                      F.coalesce("room_nights", F.lit(0).cast("long")).alias("room_nights"), "cancelled")


def adr_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    """Average and extreme daily rate per hotel and reserved room type for stayed bookings."""
    stg = read_bookings(spark, root)
    b = distinct_bookings(stg, ["hotel", "reserved_room_type", "adr", "is_canceled"])
    s = b.where((F.col("is_canceled") == 0) & F.col("reserved_room_type").isNotNull() & F.col("adr").isNotNull())
    agg = (s.groupBy(tx.category_key("hotel").alias("hotel_key"), tx.category_key("reserved_room_type").alias("code_key"))
           .agg(F.count(F.lit(1)).alias("bookings"), F.avg(F.col("adr").cast("double")).alias("avg_adr"),
                F.min("adr").alias("min_adr"), F.max("adr").alias("max_adr")))
    codes = room_pairs(stg)
    out = attach_spelling(agg.join(codes, ["code_key", "hotel_key"], "left"), stg, "hotel", "hotel_key", "hotel")
    return out.select("hotel", "room_code", "bookings", "avg_adr", "min_adr", "max_adr")


def daily_arrivals_departures(spark: SparkSession, root: str) -> DataFrame:
    """Expected arrivals and departures per hotel and day."""
    stg = read_bookings(spark, root)
    s = _stay_rows(stg, ["adults"]).where((F.col("is_canceled") == 0) & F.col("arrival_date").isNotNull())
    events = F.array(
        F.struct(F.col("arrival_date").alias("on_date"), F.lit(1).alias("a"), F.lit(0).alias("d"),
                 F.coalesce("adults", F.lit(0)).alias("ad")),
        F.struct(F.col("departure_date").alias("on_date"), F.lit(0).alias("a"), F.lit(1).alias("d"),
                 F.lit(0).alias("ad")))
    e = s.select("_h", F.inline(events)).where(F.col("on_date").isNotNull())
    agg = (e.groupBy("_h", "on_date")
           .agg(F.sum("a").cast("long").alias("arrivals"), F.sum("d").cast("long").alias("departures"),
                F.sum("ad").cast("long").alias("arriving_adults")))
    out = attach_spelling(agg, stg, "hotel", "_h", "hotel")
    return out.select("hotel", "on_date", "arrivals", "departures", "arriving_adults")


def top_guests_by_revenue(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k guests with the highest room revenue from stayed bookings."""
    b = _guest_bookings(read_bookings(spark, root),
                        ["adr", "stays_in_weekend_nights", "stays_in_week_nights", "is_canceled"])
    stayed = F.col("is_canceled") == 0
    revenue = F.when(stayed, F.coalesce(F.col("adr") * dt.stay_nights().cast("decimal(10,0)"), F.lit(0)))\
        .otherwise(F.lit(0))
    agg = (b.groupBy(*guest_identity())
           .agg(F.sum(revenue).cast("decimal(22,2)").alias("revenue"), F.count_if(stayed).alias("stays")))
    ranked = _ranked(agg, [F.col("revenue").desc(), F.col("name_key").asc_nulls_first(),
                           F.col("email_key").asc_nulls_first()], k)
    return ranked.select("rank_no", "name_key", "email_key", "revenue", "stays")


# Lead time bands in days: (label, lowest day, highest day or None for no upper bound).
LEAD_TIME_BANDS = [("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-180", 91, 180),
                   ("181-365", 181, 365), ("366+", 366, None)]


def lead_time_band(c="lead_time") -> F.Column:
    lt = F.col(c)
    band = F.when(lt.isNull() | (lt < 0), F.lit("unknown"))
    for label, lo, hi in LEAD_TIME_BANDS:
        band = band.when(lt <= hi, F.lit(label)) if hi is not None else band.otherwise(F.lit(label))
    return band


def cancellation_by_lead_time_band(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rate by how far ahead the booking was made."""
    b = distinct_bookings(read_bookings(spark, root), ["lead_time", "is_canceled"])
    agg = b.groupBy(lead_time_band().alias("band")).agg(F.count(F.lit(1)).alias("bookings"), _cancelled())
    return agg.select("band", "bookings", "cancelled", _rate("cancelled", "bookings").alias("cancel_rate"))


# DuckDB statements of the same metrics, over the input tables registered as views by name.
_DISTINCT_BOOKINGS = "(SELECT DISTINCT ON (src_file, src_line) * FROM booking_extract)"

SEGMENT_CANCELLATION_SQL = f"""
WITH names AS (SELECT lower(market_segment) k, first(market_segment ORDER BY src_file, src_line) segment
               FROM booking_extract WHERE market_segment IS NOT NULL GROUP BY 1),
g AS (SELECT CASE WHEN lower(market_segment) <> 'undefined' THEN lower(market_segment) END k,
             count(*) bookings, count(*) FILTER (WHERE is_canceled <> 0) cancelled
      FROM {_DISTINCT_BOOKINGS} GROUP BY 1)
SELECT names.segment, bookings, cancelled, cancelled / bookings AS cancel_rate FROM g LEFT JOIN names USING (k)
"""

CHANNEL_LEAD_TIME_SQL = f"""
WITH names AS (SELECT lower(distribution_channel) k, first(distribution_channel ORDER BY src_file, src_line) channel
               FROM booking_extract WHERE distribution_channel IS NOT NULL GROUP BY 1),
g AS (SELECT CASE WHEN lower(distribution_channel) <> 'undefined' THEN lower(distribution_channel) END k,
             count(*) bookings, avg(lead_time) avg_lead_time, max(lead_time) max_lead_time
      FROM {_DISTINCT_BOOKINGS} GROUP BY 1)
SELECT names.channel, bookings, avg_lead_time, max_lead_time FROM g LEFT JOIN names USING (k)
"""

STAY_LENGTH_SQL = f"""
SELECT stays_in_weekend_nights + stays_in_week_nights AS nights, count(*) bookings,
       count(*) FILTER (WHERE is_canceled <> 0) cancelled
FROM {_DISTINCT_BOOKINGS} GROUP BY 1
"""

COUNTRY_BOOKINGS_SQL = f"""
WITH b AS (SELECT *, upper(CASE WHEN lower(country) = 'cn' THEN 'CHN' WHEN lower(country) = 'tmp' THEN 'TLS'
                                 WHEN country = '' THEN NULL ELSE country END) AS cid
           FROM {_DISTINCT_BOOKINGS}),
g AS (SELECT cid, count(*) bookings,
             count(DISTINCT CASE WHEN name IS NOT NULL AND email IS NOT NULL
                                 THEN strip_accents(lower(name)) || chr(1) || strip_accents(lower(email)) END) guests
      FROM b GROUP BY 1),
n AS (SELECT upper(alpha3) cid, min(country) country_name FROM country_codes GROUP BY 1)
SELECT g.cid AS country_id, n.country_name, bookings, guests FROM g LEFT JOIN n USING (cid)
"""

_STAYS = f"""
(SELECT *, lower(hotel) hk, stays_in_weekend_nights + stays_in_week_nights AS nights,
   try_strptime(arrival_date_year::VARCHAR || '-' || lower(arrival_date_month) || '-' || arrival_date_day_of_month::VARCHAR,
                '%Y-%B-%d')::DATE AS arrival_date
 FROM {_DISTINCT_BOOKINGS})
"""
_HOTEL_NAMES = """(SELECT lower(hotel) hk, first(hotel ORDER BY src_file, src_line) hotel
                  FROM booking_extract WHERE hotel IS NOT NULL GROUP BY 1)"""

MONTHLY_REVENUE_SQL = f"""
WITH g AS (SELECT hk, date_trunc('month', arrival_date)::DATE arrival_month, count(*) bookings,
                  coalesce(sum(nights), 0)::BIGINT room_nights, coalesce(sum(adr * nights), 0)::DECIMAL(22,2) revenue
           FROM {_STAYS} s WHERE is_canceled = 0 AND arrival_date IS NOT NULL GROUP BY 1, 2)
SELECT n.hotel, arrival_month, bookings, room_nights, revenue FROM g LEFT JOIN {_HOTEL_NAMES} n USING (hk)
"""

NIGHTLY_OCCUPANCY_SQL = f"""
WITH s AS (SELECT * FROM {_STAYS} WHERE is_canceled = 0 AND arrival_date IS NOT NULL AND nights >= 1),
e AS (SELECT hk, CAST(unnest(generate_series(arrival_date, arrival_date + nights - 1, INTERVAL 1 DAY)) AS DATE) night,
             coalesce(adults, 0) adults FROM s),
g AS (SELECT hk, night, count(*) occupied_rooms, sum(adults)::BIGINT adults FROM e GROUP BY 1, 2)
SELECT n.hotel, night, occupied_rooms, adults FROM g LEFT JOIN {_HOTEL_NAMES} n USING (hk)
"""

ROOM_UPGRADE_SQL = f"""
WITH g AS (SELECT lower(hotel) hk, count(*) stays,
                  count(*) FILTER (WHERE lower(assigned_room_type) <> lower(reserved_room_type)) changed
           FROM {_DISTINCT_BOOKINGS}
           WHERE lower(reservation_status) = 'check-out' AND reserved_room_type IS NOT NULL
             AND assigned_room_type IS NOT NULL GROUP BY 1)
SELECT n.hotel, stays, changed, changed / stays AS change_rate FROM g LEFT JOIN {_HOTEL_NAMES} n USING (hk)
"""

TOP_AGENTS_SQL = f"""
WITH a AS (SELECT round(CAST(trim(agent) AS DECIMAL(38,10)))::INT agent_id, is_canceled FROM {_DISTINCT_BOOKINGS}
           WHERE regexp_matches(trim(agent), '^[+-]?[0-9]+(\\.[0-9]*)?$')),
g AS (SELECT agent_id, count(*) bookings, count(*) FILTER (WHERE is_canceled <> 0) cancelled FROM a GROUP BY 1)
SELECT (row_number() OVER (ORDER BY bookings DESC, agent_id))::INT rank_no, agent_id, bookings, cancelled
FROM g ORDER BY bookings DESC, agent_id LIMIT 10
"""

GUEST_FREQUENCY_SQL = f"""
WITH g AS (SELECT strip_accents(lower(name)) nk, strip_accents(lower(email)) ek, count(*) n
           FROM {_DISTINCT_BOOKINGS} WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT n AS bookings_per_guest, count(*) guests FROM g GROUP BY 1
"""

SPECIAL_REQUESTS_SQL = f"""
WITH names AS (SELECT lower(customer_type) k, first(customer_type ORDER BY src_file, src_line) customer_type
               FROM booking_extract WHERE customer_type IS NOT NULL GROUP BY 1),
g AS (SELECT lower(customer_type) k, count(*) bookings, avg(total_of_special_requests) avg_special_requests,
             count(*) FILTER (WHERE required_car_parking_spaces > 0) / count(*) parking_share
      FROM {_DISTINCT_BOOKINGS} GROUP BY 1)
SELECT names.customer_type, bookings, avg_special_requests, parking_share FROM g LEFT JOIN names USING (k)
"""

BOOKING_PACE_SQL = f"""
WITH s AS (SELECT *, arrival_date - lead_time AS booking_date FROM {_STAYS}),
g AS (SELECT hk, date_trunc('week', booking_date)::DATE booking_week, count(*) bookings,
             coalesce(sum(nights), 0)::BIGINT room_nights, count(*) FILTER (WHERE is_canceled <> 0) cancelled
      FROM s WHERE booking_date IS NOT NULL GROUP BY 1, 2)
SELECT n.hotel, booking_week, bookings, room_nights, cancelled FROM g LEFT JOIN {_HOTEL_NAMES} n USING (hk)
"""

ROOM_TYPE_RATE_SQL = f"""
WITH pairs AS (
  SELECT lower(code) ck, lower(hotel) hk, first(code ORDER BY src_file, src_line) room_code FROM (
    SELECT reserved_room_type code, hotel, src_file, src_line FROM booking_extract
    UNION ALL SELECT assigned_room_type, hotel, src_file, src_line FROM booking_extract)
  WHERE code IS NOT NULL AND hotel IS NOT NULL GROUP BY 1, 2),
g AS (SELECT lower(hotel) hk, lower(reserved_room_type) ck, count(*) bookings, avg(adr) avg_adr,
             min(adr) min_adr, max(adr) max_adr
      FROM {_DISTINCT_BOOKINGS} WHERE is_canceled = 0 AND reserved_room_type IS NOT NULL AND adr IS NOT NULL
      GROUP BY 1, 2)
SELECT n.hotel, pairs.room_code, bookings, avg_adr, min_adr, max_adr
FROM g LEFT JOIN pairs USING (hk, ck) LEFT JOIN {_HOTEL_NAMES} n USING (hk)
"""

ARRIVALS_DEPARTURES_SQL = f"""
WITH s AS (SELECT * FROM {_STAYS} WHERE is_canceled = 0 AND arrival_date IS NOT NULL),
e AS (SELECT hk, arrival_date on_date, 1 a, 0 d, coalesce(adults, 0) ad FROM s
      UNION ALL SELECT hk, arrival_date + nights, 0, 1, 0 FROM s WHERE nights IS NOT NULL),
g AS (SELECT hk, on_date, sum(a)::BIGINT arrivals, sum(d)::BIGINT departures, sum(ad)::BIGINT arriving_adults
      FROM e GROUP BY 1, 2)
SELECT n.hotel, on_date, arrivals, departures, arriving_adults FROM g LEFT JOIN {_HOTEL_NAMES} n USING (hk)
"""

TOP_GUESTS_SQL = f"""
WITH g AS (
  SELECT strip_accents(lower(name)) name_key, strip_accents(lower(email)) email_key,
         sum(CASE WHEN is_canceled = 0 THEN coalesce(adr * (stays_in_weekend_nights + stays_in_week_nights), 0)
                  ELSE 0 END)::DECIMAL(22,2) revenue,
         count(*) FILTER (WHERE is_canceled = 0) stays
  FROM {_DISTINCT_BOOKINGS} WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY revenue DESC, name_key NULLS FIRST, email_key NULLS FIRST))::INT rank_no,
       name_key, email_key, revenue, stays
FROM g ORDER BY revenue DESC, name_key NULLS FIRST, email_key NULLS FIRST LIMIT 20
"""

LEAD_TIME_BAND_SQL = f"""
SELECT CASE WHEN lead_time IS NULL OR lead_time < 0 THEN 'unknown' WHEN lead_time <= 7 THEN '0-7'
            WHEN lead_time <= 30 THEN '8-30' WHEN lead_time <= 90 THEN '31-90' WHEN lead_time <= 180 THEN '91-180'
            WHEN lead_time <= 365 THEN '181-365' ELSE '366+' END AS band,
       count(*) bookings, count(*) FILTER (WHERE is_canceled <> 0) cancelled,
       count(*) FILTER (WHERE is_canceled <> 0) / count(*) cancel_rate
FROM {_DISTINCT_BOOKINGS} GROUP BY 1
"""


def segment_revenue_after_discount(spark: SparkSession, root: str) -> DataFrame:
    """Room revenue of stayed bookings per market segment, gross and net of the segment's fixed
    discount (the discount the segment dimension stores; segments without one keep 0.00)."""
    stg = read_bookings(spark, root)
    b = distinct_bookings(stg, ["market_segment", "adr", "stays_in_weekend_nights", "stays_in_week_nights",
                                "is_canceled"]).where(F.col("is_canceled") == 0)
    gross = F.coalesce(F.col("adr") * dt.stay_nights().cast("decimal(10,0)"), F.lit(0))
    agg = (b.groupBy(_member_key("market_segment", True).alias("_k"))
           .agg(F.count(F.lit(1)).alias("stays"), F.sum(gross).cast("decimal(22,2)").alias("gross_revenue")))
    discount = mapped_value(F.col("_k"), SEGMENT_DISCOUNTS, "0.00").cast("decimal(3,2)")
    out = agg.withColumn("discount", F.when(F.col("_k").isNotNull(), discount).otherwise(F.lit(0).cast("decimal(3,2)")))
    out = out.withColumn("net_revenue", (F.col("gross_revenue") * (F.lit(1) - F.col("discount"))).cast("decimal(22,2)"))
    out = attach_spelling(out, stg, "market_segment", "_k", "segment")
    return out.select("segment", "stays", "discount", "gross_revenue", "net_revenue")


SEGMENT_NET_REVENUE_SQL = f"""
WITH names AS (SELECT lower(market_segment) k, first(market_segment ORDER BY src_file, src_line) segment
               FROM booking_extract WHERE market_segment IS NOT NULL GROUP BY 1),
g AS (SELECT CASE WHEN lower(market_segment) <> 'undefined' THEN lower(market_segment) END k, count(*) stays,
             sum(coalesce(adr * (stays_in_weekend_nights + stays_in_week_nights), 0))::DECIMAL(22,2) gross_revenue
      FROM {_DISTINCT_BOOKINGS} WHERE is_canceled = 0 GROUP BY 1),
d AS (SELECT k, CASE k WHEN 'direct' THEN 0.10 WHEN 'corporate' THEN 0.15 WHEN 'online ta' THEN 0.30
                       WHEN 'offline ta/to' THEN 0.30 WHEN 'complementary' THEN 1.00 WHEN 'groups' THEN 0.10
                       WHEN 'aviation' THEN 0.20 ELSE 0.00 END::DECIMAL(3,2) discount FROM g)
SELECT names.segment, stays, coalesce(d.discount, 0)::DECIMAL(3,2), gross_revenue,
       (gross_revenue * (1 - coalesce(d.discount, 0)))::DECIMAL(22,2) net_revenue
FROM g LEFT JOIN d USING (k) LEFT JOIN names USING (k)
"""


def meal_revenue_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Board revenue of stayed bookings per hotel and arrival month, pricing each booked meal plan
    at the meal dimension's cost per adult and night (codes without a cost add 0.00)."""
    stg = read_bookings(spark, root)
    s = _stay_rows(stg, ["meal", "adults"]).where((F.col("is_canceled") == 0) & F.col("arrival_date").isNotNull())
    cost = mapped_value(tx.category_key("meal"), MEAL_COSTS, "0.00").cast("decimal(5,2)")
    board = F.coalesce(cost * F.col("adults").cast("decimal(10,0)") * F.col("nights").cast("decimal(10,0)"), F.lit(0))
    agg = (s.groupBy("_h", dt.month_start("arrival_date").alias("arrival_month"))
           .agg(F.count(F.lit(1)).alias("stays"), F.sum(board).cast("decimal(22,2)").alias("meal_revenue")))
    out = attach_spelling(agg, stg, "hotel", "_h", "hotel")
    return out.select("hotel", "arrival_month", "stays", "meal_revenue")


MEAL_REVENUE_SQL = f"""
WITH s AS (SELECT * FROM {_STAYS} WHERE is_canceled = 0 AND arrival_date IS NOT NULL),
g AS (SELECT hk, date_trunc('month', arrival_date)::DATE arrival_month, count(*) stays,
             sum(coalesce(CASE lower(meal) WHEN 'bb' THEN 12.99 WHEN 'fb' THEN 21.99 WHEN 'hb' THEN 17.99
                                           WHEN 'sc' THEN 35.00 ELSE 0.00 END * adults * nights, 0))::DECIMAL(22,2) meal_revenue
      FROM s GROUP BY 1, 2)
SELECT n.hotel, arrival_month, stays, meal_revenue FROM g LEFT JOIN {_HOTEL_NAMES} n USING (hk)
"""
