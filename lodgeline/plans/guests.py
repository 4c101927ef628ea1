"""Jobs that follow one guest over several bookings.

A guest may have any number of bookings. No step sorts all of them in one task: bookings are first summed up by day, by
month or by slice of time, and only these few rows per guest are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions import dates as dt
from lodgeline.functions import text as tx
from lodgeline.operators.bookings import distinct_bookings
from lodgeline.operators.dimensions import guest_identity
from lodgeline.plans.model import NULL_EMAIL
from lodgeline.sources.sinks import stored_as
from lodgeline.sources.tables import read_bookings

GUEST = ["guest_name", "guest_email"]


def guest_columns() -> list:
    """The guest identity in a form that joins: a marker stands for a NULL email."""
    name, email = guest_identity()
    return [name.alias(GUEST[0]), F.coalesce(email, F.lit(NULL_EMAIL)).alias(GUEST[1])]


def find_overlapping_stays(spark: SparkSession, root: str) -> DataFrame:
    """Bookings that share nights with others of the same guest: how many others, and how many in another hotel.

    Others that overlap a stay are those that begin before its end, less those that end by its beginning, less itself.
    Both come from running sums over a guest's days, so no pairs are formed.
    """
    arrival = dt.arrival_date()
    rows = distinct_bookings(read_bookings(spark, root), [
        "hotel", "is_canceled", "name", "email", "arrival_date_year", "arrival_date_month", "arrival_date_day_of_month",
        "stays_in_weekend_nights", "stays_in_week_nights"]).where("is_canceled = 0 AND name IS NOT NULL")
    stays = rows.select("src_file", "src_line", *guest_columns(), F.coalesce(tx.category_key("hotel"), F.lit(NULL_EMAIL)).alias("hotel"),
                        arrival.alias("first"), dt.departure_date(arrival).alias("last")).where("last > first")
    group = [*GUEST, "hotel", "day"]
    ends = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
                   F.struct(F.col("last").alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("ended")))
    days = stays.select(*GUEST, "hotel", F.inline(ends)).groupBy(*group).agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    who = ", ".join(GUEST)
    sums = days.select(*group, *[F.expr(f"sum({what}) OVER (PARTITION BY {by} ORDER BY day RANGE UNBOUNDED PRECEDING)").alias(f"{what}_{scope}")
                                 for scope, by in (("all", who), ("here", f"{who}, hotel")) for what in ("begun", "ended")]
                       + [F.expr(f"sum(begun) OVER (PARTITION BY {by} ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)").alias(f"before_{scope}")
                          for scope, by in (("all", who), ("here", f"{who}, hotel"))])
    # Distinct stays carry the sums; bookings then look up theirs.
    kinds = stays.select(*GUEST, "hotel", "first", "last").distinct()
    at_end = sums.select(*GUEST, "hotel", F.col("day").alias("last"), "before_all", "before_here")
    at_start = sums.select(*GUEST, "hotel", F.col("day").alias("first"), "ended_all", "ended_here")
    counted = (kinds.join(at_end, [*GUEST, "hotel", "last"]).join(at_start, [*GUEST, "hotel", "first"])
               .select(*GUEST, "hotel", "first", "last", (F.col("before_all") - F.col("ended_all") - 1).alias("overlaps"),
                       (F.col("before_here") - F.col("ended_here") - 1).alias("here")).where("overlaps > 0"))
    return (stays.join(counted, [*GUEST, "hotel", "first", "last"])
            .select("src_file", "src_line", "overlaps", (F.col("overlaps") - F.col("here")).alias("elsewhere")))


TRACKED = ["c_phone_no", "c_credit_last", "country_id"]


@stored_as("customer_history")
def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each guest's contact data, with the period it was valid.

    A guest's rows are compared with the one before inside months of extraction; the last row of a month stands for it
    where the next begins. So even a guest with very many rows is spread over several tasks.
    """
    rows = read_bookings(spark, root).where("name IS NOT NULL").select(
        *guest_columns(), "extracted_at", "src_file", "src_line", F.col("phone_number").alias(TRACKED[0]),
        tx.card_last4("credit_card").alias(TRACKED[1]), tx.repair_country("country").alias(TRACKED[2]))
    state = F.struct(*TRACKED)
    latest = (rows.groupBy(*GUEST, "extracted_at").agg(F.max_by(state, F.struct("src_file", "src_line")).alias("state"))
              .withColumn("month", F.trunc("extracted_at", "month")))
    guest, slice_ = ", ".join(GUEST), [*GUEST, "month"]
    months = latest.groupBy(*slice_).agg(F.max_by("state", "extracted_at").alias("closing"))
    opening = months.select(*slice_, F.expr(f"lag(closing) OVER (PARTITION BY {guest} ORDER BY month)").alias("opening"))
    before = F.expr(f"lag(state) OVER (PARTITION BY {guest}, month ORDER BY extracted_at)")
    changes = (latest.withColumn("before", before).join(opening, slice_).withColumn("before", F.coalesce("before", "opening"))
               .where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))).select(*slice_, "extracted_at", "state"))
    # Versions are numbered, and closed by the next one, in the same way.
    per_month = changes.groupBy(*slice_).agg(F.count(F.lit(1)).alias("n"), F.min("extracted_at").alias("start"))
    offsets = per_month.select(*slice_, F.expr(f"sum(n) OVER (PARTITION BY {guest} ORDER BY month) - n").alias("earlier"),
                               F.expr(f"lead(start) OVER (PARTITION BY {guest} ORDER BY month)").alias("following"))
    inside = f"OVER (PARTITION BY {guest}, month ORDER BY extracted_at)"
    versions = changes.withColumn("nth", F.expr(f"row_number() {inside}")).withColumn("next", F.expr(f"lead(extracted_at) {inside}"))
    return versions.join(offsets, slice_).select(
        F.col(GUEST[0]).alias("name_key"), F.nullif(F.col(GUEST[1]), F.lit(NULL_EMAIL)).alias("email_key"),
        (F.col("earlier") + F.col("nth")).cast("int").alias("version_no"), *[F.col(f"state.{c}").alias(c) for c in TRACKED],
        F.col("extracted_at").alias("valid_from"), F.coalesce("next", "following").alias("valid_to"))


def guest_return_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Guests by the month of their first stay, and the share of them that arrives in each later month."""
    month = dt.month_start(dt.arrival_date())
    months = (read_bookings(spark, root).where("is_canceled = 0 AND name IS NOT NULL")
              .select(*guest_columns(), month.alias("month")).where("month IS NOT NULL").distinct())
    cohort = F.expr(f"min(month) OVER (PARTITION BY {', '.join(GUEST)})")
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = months.withColumn("cohort_month", cohort).groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("guests"))
    size = counts.where("months_later = 0").select("cohort_month", F.col("guests").alias("cohort_size"))
    return counts.join(size, "cohort_month").select("cohort_month", "months_later", "guests", "cohort_size", (F.col("guests") / F.col("cohort_size")).alias("return_rate"))


# DuckDB statements of the same results, over the input tables registered as views by name.
_STAYS = """
SELECT DISTINCT src_file, src_line, strip_accents(lower(name)) nk, strip_accents(lower(email)) ek, lower(hotel) hk,
  try_strptime(arrival_date_year::VARCHAR || '-' || lower(arrival_date_month) || '-' || arrival_date_day_of_month::VARCHAR, '%Y-%B-%d')::DATE a,
  stays_in_weekend_nights + stays_in_week_nights nights
FROM booking_extract WHERE is_canceled = 0 AND name IS NOT NULL
"""

OVERLAPPING_STAYS_SQL = f"""
WITH s AS (SELECT *, a + nights d FROM ({_STAYS}) WHERE nights > 0 AND a IS NOT NULL)
SELECT x.src_file, x.src_line, count(*) AS "overlaps", count(*) FILTER (WHERE x.hk IS DISTINCT FROM y.hk) AS elsewhere
FROM s x JOIN s y ON x.nk = y.nk AND x.ek IS NOT DISTINCT FROM y.ek AND x.a < y.d AND y.a < x.d AND (x.src_file, x.src_line) <> (y.src_file, y.src_line)
GROUP BY 1, 2
"""

CUSTOMER_HISTORY_SQL = r"""
WITH b AS (SELECT strip_accents(lower(name)) nk, strip_accents(lower(email)) ek, extracted_at t, phone_number p,
             right(regexp_replace(credit_card, '[^0-9]', '', 'g'), 4) c,
             CASE WHEN lower(country) = 'cn' THEN 'CHN' WHEN lower(country) = 'tmp' THEN 'TLS' ELSE nullif(country, '') END k,
             row_number() OVER (PARTITION BY nk, ek, t ORDER BY src_file DESC, src_line DESC) last
           FROM booking_extract WHERE name IS NOT NULL),
v AS (SELECT *, row(p, c, k) s, lag(row(p, c, k)) OVER w b4, row_number() OVER w n FROM b WHERE last = 1 WINDOW w AS (PARTITION BY nk, ek ORDER BY t))
SELECT nk, ek, (row_number() OVER w)::INT, p, c, k, t, lead(t) OVER w FROM v WHERE n = 1 OR s IS DISTINCT FROM b4
WINDOW w AS (PARTITION BY nk, ek ORDER BY t)
"""

RETURN_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT nk, ek, date_trunc('month', a)::DATE m FROM ({_STAYS}) WHERE a IS NOT NULL),
c AS (SELECT *, min(m) OVER (PARTITION BY nk, ek) first FROM m),
g AS (SELECT first, date_diff('month', first, m)::INT later, count(*) guests FROM c GROUP BY 1, 2)
SELECT *, max(guests) FILTER (WHERE later = 0) OVER (PARTITION BY first) size, guests / size FROM g
"""
