"""Long and broken CSV fields, joins with very many hot keys, and files that land in any order."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lodgeline.operators.joins import salted_join
from lodgeline.plans import dimensions
from lodgeline.sources.csv_lines import split_record, unquote
from lodgeline.sources.tables import COUNTRY_CODES_SCHEMA


def test_long_and_cut_quoted_fields(spark):
    # Made-up records: a very long quoted field, doubled quotes, and a line cut inside a quoted name.
    long = "x," * 25_000
    cases = {f'a,"{long}",b': ["a", long, "b"], 'x,"a"",b': ["x", 'a",b'], '"a""b",,c': ['a"b', "", "c"], "": [""]}
    rows = spark.createDataFrame([(k,) for k in cases], "line string")
    found = {r.line: r.f for r in rows.select("line", F.transform(split_record(F.col("line")), unquote).alias("f")).collect()}
    assert found == cases


def test_more_than_a_thousand_hot_keys_join_fully(spark):
    big = spark.range(24_000).select((F.col("id") % 1200).alias("k"), F.col("id").alias("n"))
    small = spark.range(600, 1300).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    plain = big.join(small, "k", "left")
    salted = salted_join(big, small, ["k"], ["n"], share=1 / 2000)
    assert sorted(map(str, salted.select("k", "n", "v").collect())) == sorted(map(str, plain.select("k", "n", "v").collect()))


def test_country_load_reports_repeated_codes(spark, tmp_path):
    rows = [("One", "AA", "AAA", "1"), ("Two", "AB", "AAA", "2")]  # made-up countries
    spark.createDataFrame(rows, COUNTRY_CODES_SCHEMA).write.parquet(str(tmp_path / "country_codes.parquet"))
    with pytest.raises(ValueError, match="repeated"):
        dimensions.load_country_lookup(spark, str(tmp_path))
