"""General cleaning, lookup and profiling operators over any DataFrame of extract rows.

Each takes a DataFrame and column names and returns a DataFrame, so the rules of the hotel model
can be reused on other extracts. The hotel jobs in lodgeline.plans compose the same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.functions import dates as dt
from lodgeline.functions import text as tx
from lodgeline.operators.dimensions import INPUT_ORDER, first_seen, input_position
from lodgeline.operators.joins import salted_join
from lodgeline.operators.sequence import assign_dense_ids


def drop_sentinels(df: DataFrame, col: str, sentinels=("Undefined", "")) -> DataFrame:
    """Drop rows whose value equals a sentinel ignoring case; NULL rows drop too (a `!=` test)."""
    return df.where(~F.lower(F.col(col)).isin(*[s.lower() for s in sentinels]))


def map_values(df: DataFrame, col: str, mapping: dict[str, str], default: str, out: str,
               cast: str | None = None) -> DataFrame:
    """Derive `out` from a fixed mapping of the value (keys compared ignoring case)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k.lower()), F.lit(v)]
    value = F.coalesce(F.create_map(*pairs)[F.lower(F.col(col))], F.lit(default))
    return df.withColumn(out, value.cast(cast) if cast else value)


def backfill_column(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Recompute one column for every row (tables are rebuilt, never updated in place)."""
    return df.withColumn(col, expr)


def format_code(df: DataFrame, col: str, prefix: str, width: int, out: str) -> DataFrame:
    """prefix + the number left-padded with zeros to `width` characters and cut to it (9 -> AG009)."""
    return df.withColumn(out, F.concat(F.lit(prefix), F.lpad(F.col(col).cast("string"), width, "0")))


def split_person_name(df: DataFrame, col: str, first: str = "first_name", last: str = "last_name") -> DataFrame:
    """First name after one leading title, last name after one trailing suffix."""
    return df.withColumn(first, tx.first_name(col)).withColumn(last, tx.last_name(col))


def card_last4(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.withColumn(out, tx.card_last4(col))


def normalize_country(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """CN -> CHN, TMP -> TLS (ignoring case), empty -> NULL, anything else unchanged."""
    return df.withColumn(out or col, tx.repair_country(col))


def coerce_numeric_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Numeric text columns as integers, rounded half away from zero; blanks and words NULL."""
    for c in cols:
        df = df.withColumn(c, tx.rounded_int_from_text(c))
    return df


def blank_to_zero(df: DataFrame, col: str) -> DataFrame:
    """Empty or space-only text becomes 0, other numeric text an integer."""
    return df.withColumn(col, tx.blank_to_zero_int(col))


def assemble_date(df: DataFrame, year: str, month_name: str, day: str, out: str) -> DataFrame:
    return df.withColumn(out, dt.safe_date(year, dt.month_number(month_name), day))


def derive_booking_date(df: DataFrame, arrival: str = "arrival_date", lead: str = "lead_time",
                        out: str = "booking_date") -> DataFrame:
    return df.withColumn(out, dt.booking_date(F.col(arrival), lead))


def derive_departure_date(df: DataFrame, arrival: str = "arrival_date", out: str = "departure_date") -> DataFrame:
    return df.withColumn(out, dt.departure_date(F.col(arrival)))


def cast_status_date(df: DataFrame, col: str = "reservation_status_date", out: str = "status_date") -> DataFrame:
    return df.withColumn(out, dt.status_date(col))


def dedup_best_row(df: DataFrame, keys: list[Column | str], score: Column,
                   tie_break: list[str] = INPUT_ORDER) -> DataFrame:
    """One whole row per key: the largest score (NULL lowest), ties to the smallest tie_break.

    Built as an aggregation (combined map-side), so a key holding a third of the rows is
    reduced inside each task before the shuffle rather than sorted in one task.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    rank = F.struct(F.coalesce(-score.cast("long"), F.lit(1 << 62)).alias("s"), *[F.col(c) for c in tie_break])
    whole = F.struct(*[F.col(c) for c in df.columns])
    best = df.groupBy(*key_cols).agg(F.min_by(whole, rank).alias("__best"))
    return best.select("__best.*")


def assign_surrogate_keys(df: DataFrame, order_by: list[str], out: str) -> DataFrame:
    """Unique integers 1..N (see operators.sequence for the distributed numbering)."""
    return assign_dense_ids(df, order_by, out)


def union_role_columns(df: DataFrame, cols: list[str], keep: list[str], out: str) -> DataFrame:
    """Stack several role columns into one beside `keep`, without duplicates, in one scan."""
    return (df.select(*keep, *cols).unpivot(keep, cols, "__role", out).drop("__role")
            .where(F.col(out).isNotNull()).distinct())


def lookup_by_name(df: DataFrame, dim: DataFrame, on: str, dim_name: str, key: str) -> DataFrame:
    """Left join resolving `on` against a dimension's name ignoring case; misses keep the row."""
    d = dim.select(F.lower(F.col(dim_name)).alias("__k"), F.col(key))
    return df.join(d, F.lower(df[on]) == d["__k"], "left").drop("__k")


def lookup_by_number(df: DataFrame, dim: DataFrame, on: str, dim_key: str, key: str) -> DataFrame:
    """Left join resolving numeric text against an integer key; blanks and words miss."""
    d = dim.select(F.col(dim_key).alias("__k"), F.col(dim_key).alias(key) if key != dim_key else F.col(dim_key))
    return df.withColumn("__k", tx.rounded_int_from_text(on)).join(d, "__k", "left").drop("__k")


def lookup_customer(df: DataFrame, customer: DataFrame, match: str = "parsed",
                    salt_source: list[str] = INPUT_ORDER) -> DataFrame:
    """Left join bookings (name, email) to customers (c_first_name, c_last_name, c_email, or
    name_key and email_key for match='identity'), ignoring case and accents.

    'parsed' compares parsed first and last names and email and may match several customers;
    'identity' compares the raw name and email (NULL email a value) and matches at most one.
    Hot keys of the bookings are spread over several tasks.
    """
    if match == "identity":
        left = df.withColumn("__k1", tx.fold_text("name")).withColumn("__k2", F.coalesce(tx.fold_text("email"), F.lit("\u0000")))
        right = customer.select(F.col("name_key").alias("__k1"), F.coalesce(F.col("email_key"), F.lit("\u0000")).alias("__k2"),
                                "customer_id")
        keys = ["__k1", "__k2"]
    else:
        left = (df.withColumn("__k1", tx.fold_text(tx.first_name("name")))
                .withColumn("__k2", tx.fold_text(tx.last_name("name"))).withColumn("__k3", tx.fold_text("email")))
        right = customer.select(tx.fold_text("c_first_name").alias("__k1"), tx.fold_text("c_last_name").alias("__k2"),
                                tx.fold_text("c_email").alias("__k3"), "customer_id")
        keys = ["__k1", "__k2", "__k3"]
    return salted_join(left, right, keys, salt_source, how="left").drop(*keys)


def lookup_room_roles(df: DataFrame, room_type: DataFrame, hotel_key: str = "hotel_id",
                      roles=(("reserved_room_type", "reserved_room_id"), ("assigned_room_type", "assigned_room_id"))
                      ) -> DataFrame:
    """Resolve each room role on (code ignoring case, hotel id) against one room dimension."""
    rt = room_type.select(F.lower("room_code").alias("__code"), F.col("hotel_id").alias("__hotel"), "room_id")
    for code_col, out in roles:
        r = rt.withColumnRenamed("room_id", out)
        df = (df.withColumn("__code", F.lower(F.col(code_col))).withColumn("__hotel", F.col(hotel_key))
              .join(r, ["__code", "__hotel"], "left").drop("__code", "__hotel"))
    return df


def profile_functional_dependency(df: DataFrame, keys: list[Column | str], dependents: list[str]) -> DataFrame:
    """Groups where a dependent column takes more than one distinct non-NULL value."""
    counts = df.groupBy(*keys).agg(*[F.count_distinct(F.col(d)).alias(f"distinct_{d}") for d in dependents])
    cond = None
    for d in dependents:
        c = F.col(f"distinct_{d}") > 1
        cond = c if cond is None else (cond | c)
    return counts.where(cond)


def earliest_spelling(df: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct values ignoring case, each in the spelling of its earliest row in input order."""
    seen = first_seen(df.where(F.col(col).isNotNull()), [], col)
    return (seen.groupBy(F.lower(F.col(col)).alias("__k"))
            .agg(F.min_by(col, input_position()).alias(out)).drop("__k"))


def top_k(df: DataFrame, order: list[Column], k: int, out: str = "rank_no") -> DataFrame:
    """The first k rows in order, numbered 1..k (per-task top-k, then one small merge)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))
