"""Profiling operators: value lists, coverage, orphans, column quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_values(df: DataFrame, columns: list[str], key=F.lower) -> DataFrame:
    """One row per column and distinct value (compared by `key`, NULL a value): column_name,
    raw_value (the key), row_count. One scan, combined map-side."""
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
            .unpivot([], columns, "column_name", "value"))
    return (long.groupBy("column_name", key(F.col("value")).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def hotel_coverage(df: DataFrame, code_col: str, hotel_col: str) -> DataFrame:
    """Per code (upper-cased, NULL a value): number of distinct non-NULL hotels (lower-cased)
    and those hotels sorted by byte order, joined by ','."""
    pairs = df.select(F.upper(code_col).alias("room_type"), F.lower(hotel_col).alias("hotel")).distinct()
    return (pairs.groupBy("room_type")
            .agg(F.count("hotel").alias("hotel_count"),
                 F.array_join(F.array_sort(F.collect_list("hotel")), ",").alias("hotels")))


def orphan_values(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL values of col (ignoring case, shown upper-cased) that match no parent
    value ignoring case, with their row counts."""
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(F.upper(col).alias(col)).agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.upper(parent_col).alias(col)).distinct()
    return counts.join(keys, col, "left_anti")


# Text that stands for a missing value in the extract, compared trimmed and ignoring case.
SENTINELS = ["undefined", "null", "na", "\\n"]
# Whitespace for blank and sentinel checks: spaces, tabs and carriage returns.
WHITESPACE_ONLY = r"^[ \t\r]*\z"
EDGE_WHITESPACE = r"^[ \t\r]+|[ \t\r]+\z"


def column_quality(df: DataFrame) -> DataFrame:
    """One row per column: total_rows, null_count, blank_count and sentinel_count (text only).

    A single aggregation computes every count for every column in one pass.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    text_cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{field.name}"))
        if isinstance(field.dataType, T.StringType):
            text_cols.append(field.name)
            stripped = F.regexp_replace(c, EDGE_WHITESPACE, "")
            aggs.append(F.count_if(c.rlike(WHITESPACE_ONLY)).alias(f"b__{field.name}"))
            aggs.append(F.count_if(F.lower(stripped).isin(*SENTINELS)).alias(f"s__{field.name}"))
    wide = df.agg(*aggs)
    rows = []
    for field in df.schema.fields:
        n = field.name
        is_text = n in text_cols
        rows.append(F.struct(
            F.lit(n).alias("column_name"),
            F.col("__total").alias("total_rows"),
            F.col(f"n__{n}").alias("null_count"),
            (F.col(f"b__{n}") if is_text else F.lit(0).cast("long")).alias("blank_count"),
            (F.col(f"s__{n}") if is_text else F.lit(0).cast("long")).alias("sentinel_count")))
    return wide.select(F.inline(F.array(*rows)))
