"""Dimension builders: distinct members of a column, with attributes and dense ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions import text as tx

# Input order of the extract: file name (byte order), then line number.
INPUT_ORDER = ["src_file", "src_line"]


def input_position() -> Column:
    return F.struct(F.col("src_file"), F.col("src_line"))


def first_seen(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per (keys, value) the earliest position (src_file, src_line) and the row count.

    A hash aggregation with fixed-width buffers: it shrinks the rows to distinct values per
    file before any order-aware step, which then runs on a small table.
    """
    return (rows.groupBy(*keys, value, "src_file")
            .agg(F.min("src_line").alias("src_line"), F.count(F.lit(1)).alias("__rows")))


def category_members(stg: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column and distinct value compared ignoring case (spaces count).

    Output: column_name, member_key (lower-cased value), spelling (the value of the earliest
    row in input order), row_count. NULL values give no row. One scan serves all columns, and
    the aggregation is combined map-side, so a hot value never reaches one task whole.
    """
    long = (stg.select(*INPUT_ORDER, *[F.col(c).cast("string").alias(c) for c in columns])
            .unpivot(INPUT_ORDER, columns, "column_name", "value")
            .where(F.col("value").isNotNull()))
    return (first_seen(long, ["column_name"], "value")
            .groupBy("column_name", tx.category_key("value").alias("member_key"))
            .agg(F.min_by("value", input_position()).alias("spelling"),
                 F.sum("__rows").alias("row_count")))


def mapped_value(key: Column, mapping: dict[str, str], default: str) -> Column:
    """Look key up in a fixed mapping (keys lower-case), falling back to default."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.create_map(*pairs)[key], F.lit(default))


def number_members(stg: DataFrame, column: str, out: str) -> DataFrame:
    """Distinct integers read from numeric text (agent, company); blanks and words give none."""
    return (stg.select(tx.rounded_int_from_text(column).alias(out))
            .where(F.col(out).isNotNull())
            .distinct())


ROOM_ROLES = ["reserved_room_type", "assigned_room_type"]


def model_members(stg: DataFrame, columns: list[str]) -> DataFrame:
    """Category members and room (code, hotel) pairs from one scan of the staging rows.

    Output: column_name ('room' for room codes), member_key, hotel_key (rooms only), spelling.
    The spelling is that of the earliest row in input order; rows with a NULL value, or room
    codes without a hotel, give none.
    """
    values = columns + ROOM_ROLES
    long = (stg.select(*INPUT_ORDER, F.col("hotel").alias("__hotel"),
                       *[F.col(c).cast("string").alias(c) for c in values])
            .unpivot(INPUT_ORDER + ["__hotel"], values, "column_name", "value"))
    is_room = F.col("column_name").isin(*ROOM_ROLES)
    long = (long.where(F.col("value").isNotNull() & (~is_room | F.col("__hotel").isNotNull()))
            .select(F.when(is_room, F.lit("room")).otherwise(F.col("column_name")).alias("column_name"),
                    F.when(is_room, tx.category_key("__hotel")).alias("hotel_key"), "value", *INPUT_ORDER))
    return (first_seen(long, ["column_name", "hotel_key"], "value")
            .groupBy("column_name", tx.category_key("value").alias("member_key"), "hotel_key")
            .agg(F.min_by("value", input_position()).alias("spelling")))


def room_pairs(stg: DataFrame) -> DataFrame:
    """Each row's (reserved code, hotel) and (assigned code, hotel), NULL codes and hotels dropped."""
    pairs = (stg.select(*INPUT_ORDER, "hotel", "reserved_room_type", "assigned_room_type")
             .unpivot(INPUT_ORDER + ["hotel"], ["reserved_room_type", "assigned_room_type"], "role", "code")
             .where(F.col("code").isNotNull() & F.col("hotel").isNotNull())
             .select(tx.category_key("hotel").alias("hotel_key"), "code", *INPUT_ORDER))
    return (first_seen(pairs, ["hotel_key"], "code")
            .groupBy(tx.category_key("code").alias("code_key"), "hotel_key")
            .agg(F.min_by("code", input_position()).alias("room_code")))


def guest_identity(name="name", email="email") -> list[Column]:
    """name_key and email_key: the identity compared ignoring case and accents."""
    return [tx.fold_text(name).alias("name_key"), tx.fold_text(email).alias("email_key")]


def best_row_score() -> Column:
    """Guest history score; NULL when either count is NULL."""
    return F.col("previous_bookings_not_canceled") + F.col("previous_cancellations")


def customer_members(stg: DataFrame) -> DataFrame:
    """One row per guest identity with the contact data of its best row.

    The best row has the largest history score (NULL lowest); ties go to the earliest row in
    input order, so reruns pick the same row. Everything is computed by partial aggregation,
    so the placeholder guest that holds a large share of rows is combined map-side.
    """
    score = best_row_score()
    rank = F.struct(F.coalesce(-score.cast("long"), F.lit(1 << 40)).alias("s"),
                    F.col("src_file"), F.col("src_line"))
    winner = F.struct(F.col("name"), F.col("email"), F.col("phone_number"), F.col("credit_card"),
                      F.col("previous_bookings_not_canceled"), F.col("previous_cancellations"),
                      F.col("country"), score.alias("score"))
    return (stg.where(F.col("name").isNotNull())
            .groupBy(*guest_identity())
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.max(score).alias("best_score"),
                 F.min_by(winner, rank).alias("w")))


def customer_rows(stg: DataFrame) -> DataFrame:
    """Customer dimension rows without ids: one per identity, parsed names from the best row."""
    m = customer_members(stg)
    rows = m.select(
        "name_key", "email_key", "row_count", F.col("best_score").cast("int").alias("best_score"),
        tx.first_name("w.name").alias("c_first_name"),
        tx.last_name("w.name").alias("c_last_name"),
        F.col("w.email").alias("c_email"),
        F.col("w.phone_number").alias("c_phone_no"),
        tx.card_last4("w.credit_card").alias("c_credit_last"),
        F.col("w.previous_bookings_not_canceled").alias("c_completed_book"),
        F.col("w.previous_cancellations").alias("c_cancelled_book"),
        tx.repair_country("w.country").alias("country_id"),
    )
    return rows
