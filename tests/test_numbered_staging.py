"""Row numbers of a growing staging table: dense, in order, and the same however the input is split."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.sources.tables import EXTRACT_COLUMNS, read_bookings
from lodgeline.streaming import numbered_staging as staging
from tests.conftest import assert_same_rows, duck_rows, table_root


def land(rows, folder: str, files: int) -> None:
    """Files in order of extraction time, one after another, so the stream reads them in that order."""
    times = [r[0] for r in rows.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    step = -(-len(times) // files)
    for start in range(0, len(times), step):
        part = times[start:start + step]
        rows.where(F.col("extracted_at").between(part[0], part[-1])).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files", [1, 5])
def test_numbers_do_not_depend_on_batches(spark, tmp_path, monkeypatch, files):
    root = table_root("sf0.001")
    paths = [str(tmp_path / x) for x in ("landing", "staging", "ckpt")]
    land(read_bookings(spark, root), paths[0], files)
    written, write = [], staging.assign_ordered_ids

    def failing(rows: DataFrame, *args):
        numbered = write(rows, *args)
        written.append(1)
        if len(written) != 2:
            return numbered
        # The second batch fails while it is being written.
        return numbered.withColumn("adr", F.when(F.col("src_row") > 3, F.raise_error(F.lit("made-up fault")).cast("decimal(10,2)")).otherwise(F.col("adr")))

    monkeypatch.setattr(staging, "assign_ordered_ids", failing)
    if files > 1:
        with pytest.raises(Exception, match="made-up fault"):
            staging.stage_bookings_incremental(spark, *paths, 1)
    got = staging.stage_bookings_incremental(spark, *paths, 1)
    assert got.columns == ["src_row", *EXTRACT_COLUMNS]
    assert_same_rows(got.collect(), duck_rows(root, staging.STAGED_IN_TIME_ORDER_SQL), "staging")

    # A row that arrives late takes the next number; the others keep theirs.
    late = read_bookings(spark, root).orderBy("extracted_at").limit(1)
    late.write.mode("append").parquet(paths[0])
    after = staging.stage_bookings_incremental(spark, *paths, 1)
    assert after.agg(F.max("src_row")).first()[0] == after.count() == got.count() + 1


def test_a_complete_batch_is_not_numbered_again(spark, tmp_path):
    rows, path = read_bookings(spark, table_root("sf0.001")).limit(20), str(tmp_path)
    staging.stage_batch(rows, 0, path)
    staging.stage_batch(rows, 1, path)
    staging.stage_batch(rows.limit(3), 1, path)
    assert sorted(r.src_row for r in spark.read.parquet(path).collect()) == list(range(1, 41))
