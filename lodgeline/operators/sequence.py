"""Dense surrogate keys 1..N without a single-task global window.

Two strategies, both deterministic for the same input:

* assign_dense_ids: rows are spread over a fixed number of hash buckets of their ordering key.
  Bucket sizes (a table bounded by the bucket count) are prefix-summed and broadcast; each row
  adds its rank inside its bucket. Ids are dense but follow bucket order, not the key order.
* assign_ordered_ids: ids follow a given sort order exactly. Rows are grouped into blocks by
  columns monotone with that order; block sizes are prefix-summed with a range-partitioned,
  checkpointed count table, so no step holds more than a slice of the blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.session import checkpoint_root


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def bounded_prefix_offsets(sizes: DataFrame, group_cols: list[str], order_col: str, count_col: str,
                           out: str) -> DataFrame:
    """Exclusive running sums of count_col in order_col order, per group, for a table whose row
    count is bounded by configuration (bucket or slice sizes, not data rows).

    A running-sum window does it in one sorted pass; without groups the whole (small) table is
    one window partition, which is fine because its size does not grow with the data.
    """
    part = [F.col(c) for c in group_cols] or [F.lit(0)]
    w = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sizes.select(*group_cols, order_col, (F.sum(count_col).over(w) - F.col(count_col)).alias(out))


def default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, parts)


def assign_dense_ids(df: DataFrame, order_cols, out: str, group_cols=None,
                     buckets: int | None = None) -> DataFrame:
    """Add `out`: integers 1..n (per group when group_cols is given), unique and gapless.

    The input is read twice (bucket sizes, then numbering); pass a materialized or cheap input.
    """
    group_cols = list(group_cols or [])
    nb = buckets or default_buckets(df)
    order = _cols(order_cols)
    b = "__bucket"
    with_b = df.withColumn(b, F.pmod(F.xxhash64(*order), F.lit(nb)))
    keys = group_cols + [b]
    sizes = with_b.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    # At most (#groups x buckets) rows: the prefix sum runs per group over <= nb rows.
    offsets = bounded_prefix_offsets(sizes, group_cols, b, "__n", "__off")
    rank_w = Window.partitionBy(*keys).orderBy(*order)
    return (with_b.join(F.broadcast(offsets), keys, "inner")
            .withColumn(out, (F.col("__off") + F.row_number().over(rank_w)).cast("long"))
            .drop(b, "__off"))


def assign_ordered_ids(df: DataFrame, block_cols, order_cols, out: str,
                       partitions: int | None = None) -> DataFrame:
    """Add `out`: integers 1..N following order_cols exactly.

    block_cols must be monotone with order_cols (e.g. file name and line number divided by a
    block width), so every block is a contiguous run of the order. Rows equal in order_cols
    take consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    blocks = [c if isinstance(c, str) else None for c in block_cols]
    block_exprs = _cols(block_cols)
    names = [n or f"__blk{i}" for i, n in enumerate(blocks)]
    with_blk = df.select("*", *[e.alias(n) for e, n in zip(block_exprs, names) if n.startswith("__blk")])
    sizes = with_blk.groupBy(*names).agg(F.count(F.lit(1)).alias("__n"))
    parts = partitions or default_buckets(df)
    # Range partitioning splits the (much smaller) block table into ordered slices; the
    # checkpoint fixes which slice each block went to, so both uses below agree.
    ranged = (sizes.repartitionByRange(parts, *names)
              .withColumn("__part", F.spark_partition_id())
              .checkpoint(eager=True))
    inside = Window.partitionBy("__part").orderBy(*names)
    local = ranged.withColumn("__local", F.sum("__n").over(inside) - F.col("__n"))
    totals = ranged.groupBy("__part").agg(F.sum("__n").alias("__tot"))
    # One row per slice, bounded by the partition count.
    part_off = bounded_prefix_offsets(totals, [], "__part", "__tot", "__poff")
    block_off = (local.join(F.broadcast(part_off), "__part")
                 .select(*names, (F.col("__poff") + F.col("__local")).alias("__off")))
    rank_w = Window.partitionBy(*names).orderBy(*_cols(order_cols))
    return (with_blk.join(block_off, names, "inner")
            .withColumn(out, (F.col("__off") + F.row_number().over(rank_w)).cast("long"))
            .drop("__off", *[n for n in names if n.startswith("__blk")]))
