"""File sources: booking CSV files, the country lookup file, written model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.sources.csv_lines import accepted_rows, parse_export_lines, rejected_lines
from lodgeline.sources.sinks import materialize, read_written

def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (src_file, line_no, line), the shape of the export-lines table.

    Files are read in splits across tasks. A line belongs to the split it starts in, so its
    number is the count of lines in the file's earlier splits plus its position in its own
    split: per-split line counts (a table of one row per split) are prefix-summed per file and
    joined back. Lines are separated by LF only; a trailing CR stays on the line.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_name").alias("src_file"),
                   F.col("_metadata.file_block_start").alias("__block"),
                   F.monotonically_increasing_id().alias("__pos"), F.col("value").alias("line")))
    # Positions come from the scan's own partitioning; writing the scan once fixes them.
    scratch = materialize(raw, "csv-lines")
    splits = scratch.groupBy("src_file", "__block").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    per_file = Window.partitionBy("src_file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("src_file", "__block", "__first",
                            F.coalesce(F.sum("__n").over(per_file), F.lit(0)).alias("__before"))
    numbered = scratch.join(offsets, ["src_file", "__block"])
    line_no = (F.col("__before") + F.col("__pos") - F.col("__first") + 1).cast("int")
    return numbered.select("src_file", line_no.alias("line_no"), "line")


def load_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed staging rows from booking CSV files, with file name and line number; the header
    line of each file, empty lines and malformed lines are left out (see rejected_csv_lines)."""
    return accepted_rows(parse_export_lines(read_csv_lines(spark, path)))


def rejected_csv_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of booking CSV files that load_staging_csv rejects, with the reason."""
    return rejected_lines(parse_export_lines(read_csv_lines(spark, path)))


def load_country_file(spark: SparkSession, path: str) -> DataFrame:
    """The country lookup CSV (country, alpha2, alpha3, numeric): alpha-3 code and name kept.

    'NA' is an ordinary code, never NULL; a trailing carriage return only touches the discarded
    last field.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("country", "alpha2", "alpha3", "numeric")])
    df = (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
          .option("nullValue", "\u0000").csv(path))
    return df.select(F.col("alpha3").alias("country_id"), F.col("country").alias("country_name"))


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a written model table back in full."""
    return read_written(spark, root, name)
