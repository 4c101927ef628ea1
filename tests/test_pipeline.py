"""The batch job writes eleven model tables, and a rerun replaces them with identical content."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lodgeline.plans import dimensions
from lodgeline.plans.specs import COLUMN_DEFAULTS, TABLE_COLUMNS
from lodgeline.sources.sinks import append_rows, declared, output_root, read_written, superseded_runs, write_table
from tests.conftest import as_multiset, table_root


def test_omitted_columns_take_their_defaults(spark):
    rows = declared(spark.createDataFrame([(1, "BB")], "meal_id int, meal_code string"), TABLE_COLUMNS["meal"], COLUMN_DEFAULTS["meal"])
    assert rows.dtypes == [("meal_id", "bigint"), ("meal_code", "string"), ("meal_cost", "decimal(5,2)"), ("meal_descr", "string")]
    assert [(r.meal_cost, r.meal_descr) for r in rows.collect()] == [(0, "")]


def test_a_second_run_leaves_the_first_result_readable(spark):
    root = table_root("odd")
    first, second = dimensions.dim_hotel(spark, root), dimensions.dim_hotel(spark, root)
    out = output_root(spark, root)
    stored = as_multiset(read_written(spark, out, "hotel").collect())
    assert as_multiset(first.collect()) == as_multiset(second.collect()) == stored
    assert len(superseded_runs(spark, out, "hotel")) >= 1
    assert output_root(spark, table_root("sf0.001")) != out


def test_a_failed_run_leaves_the_old_table(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "numbers")
    broken = spark.range(5, 3000).withColumn("id", F.when(F.col("id") < 2999, F.col("id")).otherwise(F.raise_error(F.lit("made-up fault")).cast("long")))
    with pytest.raises(Exception, match="made-up fault"):
        write_table(broken, str(tmp_path), "numbers")
    assert read_written(spark, str(tmp_path), "numbers").count() == 5
    write_table(spark.range(7), str(tmp_path), "numbers")
    append_rows(spark.range(7, 9), str(tmp_path), "numbers")
    assert read_written(spark, str(tmp_path), "numbers").count() == 9
