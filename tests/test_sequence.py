"""Dense ids: unique, gapless and independent of how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgeline.operators.sequence import assign_dense_ids, assign_ordered_ids


def _rows(spark, parts):
    # Repeated keys, NULLs and a heavy group on purpose.
    data = [(f"f{i % 7}", i // 3, "x" if i % 5 else None) for i in range(500)] + [("f0", 0, "x")] * 40
    return spark.createDataFrame(data, "file string, line int, tag string").repartition(parts)


def test_dense_ids_are_gapless_and_stable(spark):
    a = assign_dense_ids(_rows(spark, 3), ["file", "line", "tag"], "id").collect()
    b = assign_dense_ids(_rows(spark, 11), ["file", "line", "tag"], "id").collect()
    assert sorted(r.id for r in a) == list(range(1, len(a) + 1))
    key = lambda rows: sorted((r.file, r.line, r.tag or "", r.id) for r in rows)
    assert [k[:3] for k in key(a)] == [k[:3] for k in key(b)]
    # Rows equal in the ordering key may swap ids; the id set per key is the same.
    per_key = lambda rows: sorted((r.file, r.line, r.tag or "", tuple(sorted(x.id for x in rows if (x.file, x.line, x.tag) == (r.file, r.line, r.tag)))) for r in rows)
    assert per_key(a) == per_key(b)


def test_dense_ids_per_group(spark):
    df = spark.createDataFrame([(g, k) for g in "abc" for k in range(ord(g) - 90)], "g string, k int")
    out = assign_dense_ids(df, ["k"], "id", group_cols=["g"]).groupBy("g").agg(
        F.min("id"), F.max("id"), F.count("*"), F.count_distinct("id")).collect()
    for r in out:
        assert r[1] == 1 and r[2] == r[3] == r[4]


def test_ordered_ids_follow_the_order(spark):
    df = _rows(spark, 5)
    out = assign_ordered_ids(df, ["file", F.floor(F.col("line") / 16)], ["file", "line"], "n").collect()
    out.sort(key=lambda r: r.n)
    assert [r.n for r in out] == list(range(1, len(out) + 1))
    keys = [(r.file, r.line) for r in out]
    assert keys == sorted(keys)
