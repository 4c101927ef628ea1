"""Staging bookings from a stream with a dense row number that never changes once given.

Each micro-batch is written to a folder of its own below the staging table and takes the numbers after the last one
that earlier batches hold, so the table itself is the durable counter. A batch that failed midway is written again with
the same numbers; one that was complete when the stream stopped is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators.sequence import assign_ordered_ids
from lodgeline.plans.staging import STAGING_BLOCK_LINES
from lodgeline.sources.sinks import numbered_folders
from lodgeline.sources.tables import EXTRACT_COLUMNS
from lodgeline.streaming.source import extract_stream, run_to_end

BATCH = "batch="


def last_number(spark: SparkSession, staging_path: str, batch_id: int) -> int:
    """The highest src_row of the batches before batch_id. Later batches have higher numbers, so one folder tells."""
    earlier = [n for n in numbered_folders(spark, staging_path, BATCH) if n < batch_id]
    return spark.read.parquet(f"{staging_path}/{BATCH}{earlier[-1]}").agg(F.max("src_row")).first()[0] if earlier else 0


def stage_batch(rows: DataFrame, batch_id: int, staging_path: str) -> None:
    """Number the rows of one batch by extraction time, file and line, and write them."""
    spark = rows.sparkSession
    if batch_id in numbered_folders(spark, staging_path, BATCH) or rows.isEmpty():
        return
    blocks = ["extracted_at", "src_file", F.floor(F.col("src_line") / STAGING_BLOCK_LINES)]
    numbered = assign_ordered_ids(rows, blocks, ["extracted_at", "src_file", "src_line"], "src_row")
    src_row = (F.col("src_row") + last_number(spark, staging_path, batch_id)).alias("src_row")
    numbered.select(src_row, *EXTRACT_COLUMNS).write.mode("overwrite").parquet(f"{staging_path}/{BATCH}{batch_id}")


def stage_bookings_incremental(spark: SparkSession, landing: str, staging_path: str, checkpoint: str,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Stage everything that has landed so far and return the staging table, src_row first.

    Numbers run from 1 to the row count without gaps. Where rows arrive in order of extracted_at, and equal times
    together, they don't depend on how the input was split into batches.
    """
    stream = extract_stream(spark, landing, files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(lambda rows, batch_id: stage_batch(rows, batch_id, staging_path))
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.parquet(staging_path).drop("batch")


# DuckDB statement of the staged rows after all batches, over the extract registered as a view.
STAGED_IN_TIME_ORDER_SQL = "SELECT row_number() OVER (ORDER BY extracted_at, src_file, src_line) src_row, * FROM booking_extract"
