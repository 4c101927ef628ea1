"""Lookup joins, including a join that splits hot keys over several tasks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def default_share(df: DataFrame) -> float:
    """A key is hot when it holds more rows than a quarter of an even shuffle partition."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return 1.0 / (4 * max(parts, 1))


def hot_keys_from_counts(counted: DataFrame, keys: list[str], count_col: str, share: float) -> DataFrame:
    """Keys whose summed count_col exceeds `share` of the total, with __salts, the number of tasks that
    their rows are spread over: one for each such share.

    Fewer than 1/share keys can hold so many rows, which bounds the result, so it may be broadcast.
    """
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_key = counted.where(known).groupBy(*keys).agg(F.sum(count_col).alias("__rows"))
    total = counted.agg(F.sum(count_col)).first()[0] or 0
    most = max(1, int(total * share))
    return per_key.where(F.col("__rows") > most).select(*keys, F.ceil(F.col("__rows") / most).cast("int").alias("__salts"))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], salt_source: list[str],
                how: str = "left", share: float | None = None, key_source: DataFrame | None = None,
                hot: DataFrame | None = None) -> DataFrame:
    """Equi-join big with small on keys, spreading each hot key of big over tasks by its row count.

    Rows of a hot key get a salt from a hash of salt_source; the matching rows of small are repeated once
    per salt. Other keys keep salt 0 and join as usual. NULL keys never match, as in a plain join.
    key_source, when given, is a cheaper DataFrame holding the same key values as big; hot keys are counted
    on it instead of re-running big's plan; `hot`, when given, is a result of hot_keys_from_counts.
    """
    if hot is None:
        rows = (key_source if key_source is not None else big).select(*keys).withColumn("__one", F.lit(1))
        hot = hot_keys_from_counts(rows, keys, "__one", share if share is not None else default_share(big))
    hot, salts = F.broadcast(hot), F.coalesce("__salts", F.lit(1))
    big_s = big.join(hot, keys, "left").withColumn("__salt", F.pmod(F.xxhash64(*salt_source), salts).cast("int")).drop("__salts")
    small_s = (small.join(hot, keys, "left")
               .withColumn("__salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("__salts"))
    return big_s.join(small_s, keys + ["__salt"], how).drop("__salt")
