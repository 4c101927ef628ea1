"""Continuous staging load: append arriving extract files to the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.streaming.source import extract_stream, run_to_end


def start_staging_load(spark: SparkSession, landing: str, staging_path: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True):
    """Start the load. The Parquet file sink logs every committed batch next to the data and
    the checkpoint records source progress, so a restart resumes after the last committed
    batch: no row is lost and none is written twice."""
    stream = extract_stream(spark, landing, files_per_trigger)
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(staging_path)


def incremental_booking_load(spark: SparkSession, landing: str, staging_path: str, checkpoint: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Load everything that has landed so far and return the staging table."""
    run_to_end(start_staging_load(spark, landing, staging_path, checkpoint, files_per_trigger))
    return spark.read.parquet(staging_path)
