"""Linking guest identities that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions import text as tx
from lodgeline.operators.dimensions import guest_identity
from lodgeline.operators.graph import connected_components
from lodgeline.operators.sequence import assign_dense_ids
from lodgeline.session import checkpoint_root
from lodgeline.sources.tables import read_bookings

MIN_PHONE_DIGITS = 7


def link_guest_identities(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of guest identities sharing an email (trimmed, non-empty) or a phone number
    (digits only, at least seven), closed over chains of links."""
    checkpoint_root(spark)
    rows = (read_bookings(spark, root).where(F.col("name").isNotNull())
            .select(*guest_identity(), tx.phone_digits("phone_number").alias("digits")))
    idents = rows.select("name_key", "email_key").distinct()
    nodes = assign_dense_ids(idents, ["name_key", "email_key"], "node").checkpoint(eager=True)
    email = F.trim(F.col("email_key"))
    attrs = rows.select("name_key", "email_key", F.explode(F.array(
        F.when(email.isNotNull() & (email != ""), F.concat(F.lit("e:"), email)),
        F.when(F.length("digits") >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), F.col("digits"))))).alias("attr"))
    attrs = attrs.where(F.col("attr").isNotNull()).distinct()
    edges = (attrs.join(nodes, [attrs.name_key == nodes.name_key, attrs.email_key.eqNullSafe(nodes.email_key)])
             .select("node", "attr")).checkpoint(eager=True)
    # Everyone who shares an attribute is linked to the attribute's first identity: a star, never all pairs.
    first = edges.groupBy("attr").agg(F.min("node").alias("first"))
    stars = edges.join(first, "attr").select(F.col("node").alias("u"), F.col("first").alias("v"))
    comp = connected_components(stars)
    key_text = F.concat(F.col("name_key"), F.lit("|"), F.coalesce(F.col("email_key"), F.lit("")))
    members = nodes.join(comp, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    clusters = members.groupBy("label").agg(F.min(key_text).alias("cluster_key"),
                                            F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters, "label").select("name_key", "email_key", "cluster_key", "cluster_size")
