"""Writing model tables and intermediate results."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeline.session import checkpoint_root, scratch_path

OUTPUT_ROOT_CONF = "lodgeline.output.root"
VERSION = "run-"


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as the cluster's own storage client sees them."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def numbered_folders(spark: SparkSession, root: str, prefix: str, complete: bool = True) -> list[int]:
    """The numbers n of the folders `prefix`n below root, rising; only those whose write finished, unless told otherwise."""
    jpath, fs = hadoop_path(spark, root)
    if not fs.exists(jpath):
        return []
    below = [s.getPath() for s in fs.listStatus(jpath) if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    done = spark._jvm.org.apache.hadoop.fs.Path
    return sorted(int(p.getName()[len(prefix):]) for p in below if not complete or fs.exists(done(p, "_SUCCESS")))


def output_root(spark: SparkSession, root: str) -> str:
    """Where the model of the input tables below root is stored: a folder of its own for each input, below the one that
    OUTPUT_ROOT_CONF names, or else below the session's checkpoint folder. So no table refers to ids of another input."""
    base = spark.conf.get(OUTPUT_ROOT_CONF, None) or f"{checkpoint_root(spark).rstrip('/')}/hotel-model"
    source = root.rstrip("/")
    return f"{base.rstrip('/')}/{source.rsplit('/', 1)[-1]}-{zlib.crc32(source.encode()):08x}"


def declared(df: DataFrame, columns: str, defaults: dict | None = None) -> DataFrame:
    """df with exactly the given columns ('name type, ...'); those it lacks take their default or NULL."""
    given = set(df.columns)
    return df.select(*[(F.col(c.name) if c.name in given else F.lit((defaults or {}).get(c.name))).cast(c.dataType).alias(c.name)
                       for c in StructType.fromDDL(columns)])


def stored_as(table: str, columns: str | None = None) -> Callable:
    """Decorates a job of (spark, root): its result replaces `table` in the model folder and is read from there."""
    def decorate(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @wraps(job)
        def run(spark: SparkSession, root: str) -> DataFrame:
            result = job(spark, root)
            write_table(declared(result, columns) if columns else result, output_root(spark, root), table)
            return read_written(spark, output_root(spark, root), table)
        return run
    return decorate


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace the table `name` below root with df; returns the folder that holds the new rows.

    Every run writes a folder of its own, which becomes the table once Spark has marked it complete. A run that
    fails leaves the table as it was, and results read from an earlier run stay readable. Earlier runs are kept
    (see superseded_runs); remove them by the storage's own rules once nothing reads them.
    """
    spark, table = df.sparkSession, f"{root.rstrip('/')}/{name}"
    path = f"{table}/{VERSION}{1 + max(numbered_folders(spark, table, VERSION, complete=False), default=0)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def table_folder(spark: SparkSession, root: str, name: str) -> str:
    """The folder that holds the rows of a written table: that of its last complete run."""
    table = f"{root.rstrip('/')}/{name}"
    runs = numbered_folders(spark, table, VERSION)
    if not runs:
        raise FileNotFoundError(f"no table at {table}")
    return f"{table}/{VERSION}{runs[-1]}"


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_folder(spark, root, name))


def append_rows(df: DataFrame, root: str, name: str) -> None:
    """Add rows to a written table. Its files stay as they are; the new ones appear when the write is complete."""
    df.write.mode("append").parquet(table_folder(df.sparkSession, root, name))


def superseded_runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of a table that its current rows don't need: earlier runs, and failed ones before the current."""
    table = f"{root.rstrip('/')}/{name}"
    current = numbered_folders(spark, table, VERSION)[-1:]
    return [f"{table}/{VERSION}{n}" for n in numbered_folders(spark, table, VERSION, complete=False) if [n] < current]


class ScratchSpace:
    """Records the intermediate folders one run writes, so the run can remove them (and only
    them) once its outputs are written."""

    def __init__(self):
        self.paths: list[str] = []

    def add(self, path: str) -> str:
        self.paths.append(path)
        return path

    def clear(self, spark: SparkSession) -> None:
        for path in self.paths:
            jpath, fs = hadoop_path(spark, path)
            fs.delete(jpath, True)
        self.paths = []


def materialize(df: DataFrame, label: str, scratch: ScratchSpace | None = None) -> DataFrame:
    """Write df as Parquet below the shared checkpoint folder and read it back.

    Cuts lineage (a lost executor recomputes nothing upstream), fixes nondeterministic
    intermediate results, and gives later joins exact size statistics for broadcast choices.
    When a ScratchSpace is given, the folder is recorded for removal at the end of the run.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    if scratch is not None:
        scratch.add(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
