"""Cheap estimates for dashboards over large extracts: distinct guests, lead time quantiles and
frequent agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions import text as tx
from lodgeline.operators.bookings import attach_spelling, distinct_bookings
from lodgeline.sources.tables import read_bookings

# Size of the HyperLogLog sketch (2^16 buckets): about 0.4% relative error, so the estimate
# stays within 2% of the exact count with a wide margin, at 64 KB of sketch per task.
GUEST_SKETCH_LG_K = 16
# Rank accuracy of the quantile sketch: error at most n / accuracy positions.
QUANTILE_ACCURACY = 10000


def approx_distinct_guests(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct guest identities (name and email, ignoring case and accents).

    A HyperLogLog sketch per task is merged once; copies of a line are the same guest, so no
    deduplication shuffle is needed.
    """
    b = read_bookings(spark, root).where(F.col("name").isNotNull() & F.col("email").isNotNull())
    name_key, email_key = tx.fold_text("name"), tx.fold_text("email")
    # Length-prefixed so that no two different (name, email) pairs give the same text.
    guest = F.concat(F.length(name_key).cast("string"), F.lit(":"), name_key, email_key)
    sketch = F.hll_sketch_agg(guest, GUEST_SKETCH_LG_K)
    return b.agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_guests"))


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lead time per hotel."""
    stg = read_bookings(spark, root)
    b = distinct_bookings(stg, ["hotel", "lead_time"]).where(F.col("lead_time").isNotNull())
    q = F.percentile_approx("lead_time", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = b.groupBy(tx.category_key("hotel").alias("_h")).agg(q.alias("q"))
    out = attach_spelling(agg, stg, "hotel", "_h", "hotel")
    return out.select("hotel", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99"))


def approx_frequent_agents(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Agents bringing at least min_share of agent bookings, with their booking counts.

    Agent counts are combined map-side and are exact, which is inside the allowed error; only
    agents at or above the share are returned.
    """
    b = distinct_bookings(read_bookings(spark, root), ["agent"])
    counts = (b.select(tx.rounded_int_from_text("agent").alias("agent_id")).where(F.col("agent_id").isNotNull())
              .groupBy("agent_id").agg(F.count(F.lit(1)).alias("n")))
    counts = counts.persist()
    # The total is one number, fetched once; the threshold then filters the per-agent counts.
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("n") >= F.lit(total * min_share))
            .select("agent_id", F.col("n").cast("double").alias("approx_bookings")))
