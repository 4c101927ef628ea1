"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as d
import unicodedata

import pytest
from pyspark.sql import functions as F

from lodgeline.functions import dates as dt
from lodgeline.functions import text as tx

# Made-up guest names for the test.
NAMES = [
    ("Ann Lee", "Ann", "Lee", 2),
    ("Dr. Ann Lee MD", "Ann", "Lee", 4),
    ("mrs ann lee", "ann", "lee", 3),
    ("Ann Marie Lee", "Ann", "Lee", 3),
    ("Dr. Lee", "Lee", "Lee", 2),
    ("Cher", "Cher", "Cher", 1),
    ("Prof. Dr. Ann Lee", "Dr.", "Lee", 4),
    ("Ann Lee Jr. MD", "Ann", "Jr.", 4),
    ("Ann Lee Esq", "Ann", "Esq", 3),
    ("Ann Lee Esq.", "Ann", "Lee", 3),
    ("Ann Lee, MD", "Ann", "Lee,", 3),
    ("Mx. Ann Lee", "Mx.", "Lee", 3),
    ("Missy Lee", "Missy", "Lee", 2),
    ("Ann  Lee", "Ann", "Lee", 3),
    ("Ann Lee ", "Ann", "", 3),
    ("DR ann lee iii", "ann", "lee", 4),
    (None, None, None, None),
]


def test_name_parts(spark):
    df = spark.createDataFrame([(n,) for n, *_ in NAMES], "name string")
    got = df.select(tx.first_name("name"), tx.last_name("name"), tx.space_word_count("name")).collect()
    assert [tuple(r) for r in got] == [(f, lname, w) for _, f, lname, w in NAMES]


def test_fold_text_equates_composed_and_decomposed(spark):
    # A made-up name for the test.
    composed = "José Ñúñez"
    decomposed = unicodedata.normalize("NFD", composed)
    df = spark.createDataFrame([(composed,), (decomposed,), ("JOSE NUNEZ",), ("Øst ß",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(tx.fold_text("s")).collect()]
    assert got[:3] == ["jose nunez"] * 3
    assert got[3] == "øst ß"
    assert got[4] is None
    assert got[5] == ""


def test_card_and_country_rules(spark):
    # Made-up masked card texts for the test.
    rows = [("************4322\r", "CN"), ("**0012", "tmp"), ("**", ""), (None, None), ("12 34 5", " CN"),
            ("1", "PRT")]
    df = spark.createDataFrame(rows, "card string, country string")
    got = df.select(tx.card_last4("card"), tx.card_tail("card"), tx.repair_country("country")).collect()
    assert [tuple(r) for r in got] == [
        ("4322", "322\r", "CHN"), ("0012", "0012", "TLS"), ("", "**", None), (None, None, None),
        ("2345", "34 5", " CN"), ("1", "1", "PRT")]


@pytest.mark.parametrize("text,as_int,child", [
    ("9", 9, 9), ("9.0", 9, 9), ("2.5", 3, 3), (" 9", 9, 9), ("-2.5", -3, -3), ("", None, 0), (" ", None, 0),
    ("NA", None, None), ("NULL", None, None), ("1e3", None, None), (None, None, None), ("007", 7, 7)])
def test_numeric_text(spark, text, as_int, child):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(tx.rounded_int_from_text("t"), tx.blank_to_zero_int("t")).first()
    assert (r[0], r[1]) == (as_int, child)


def test_stay_dates(spark):
    rows = [(2016, "February", 28, 59, 1, 2), (2015, "february", 30, 0, 1, 1), (2015, "Feb", 3, 0, 0, 0),
            (2024, "DECEMBER", 31, 1, 0, 0), (None, "May", 1, 0, 0, 0), (2023, "May", 1, None, None, 2)]
    df = spark.createDataFrame(rows, "y int, m string, d int, lead int, we int, wk int")
    a = dt.arrival_date("y", "m", "d")
    got = df.select(a, dt.booking_date(a, "lead"), dt.departure_date(a, "we", "wk")).collect()
    assert [tuple(r) for r in got] == [
        (d.date(2016, 2, 28), d.date(2015, 12, 31), d.date(2016, 3, 2)), (None, None, None), (None, None, None),
        (d.date(2024, 12, 31), d.date(2024, 12, 30), d.date(2024, 12, 31)), (None, None, None),
        (d.date(2023, 5, 1), None, None)]


def test_status_dates(spark):
    rows = ["2023-04-01", "2023-4-1", "7/1/2015", "", None, "2023-02-30", "23-04-01", "2023-04-01 "]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(dt.status_date("s")).collect()]
    assert got == [d.date(2023, 4, 1), d.date(2023, 4, 1), None, None, None, None, None, None]


def test_week_and_month_start(spark):
    df = spark.createDataFrame([(d.date(2024, 1, 3),), (d.date(2024, 1, 1),), (d.date(2023, 12, 31),)], "x date")
    got = df.select(dt.week_monday("x"), dt.month_start("x")).collect()
    assert [tuple(r) for r in got] == [(d.date(2024, 1, 1), d.date(2024, 1, 1)), (d.date(2024, 1, 1), d.date(2024, 1, 1)),
                                       (d.date(2023, 12, 25), d.date(2023, 12, 1))]


def test_month_number_rejects_abbreviations(spark):
    df = spark.createDataFrame([("March",), ("mar",), ("MARCH",), (" March",)], "m string")
    assert [r[0] for r in df.select(dt.month_number("m")).collect()] == [3, None, 3, None]


def test_no_python_functions_in_row_expressions(spark):
    df = spark.createDataFrame([("Dr. Ann Lee", "x@y", "**12")], "name string, email string, card string")
    plan = df.select(tx.fold_text(tx.first_name("name")), tx.card_last4("card"), F.lower("email"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_dates_follow_the_calendar(spark):
    parts = [(2023, 2, 29), (2024, 2, 29), (1900, 2, 29), (2000, 2, 29), (2023, 4, 31), (2023, 12, 31), (2023, 13, 1), (0, 1, 1), (2023, 1, 0), (None, 1, 1), (2023, None, 1), (2023, 1, None)]
    rows = spark.createDataFrame([(*p, k) for k, p in enumerate(parts)], "y int, m int, d int, k int")
    found = rows.select("k", dt.safe_date("y", "m", "d").alias("v")).where("v IS NOT NULL").collect()
    assert {r.k: str(r.v) for r in found} == {1: "2024-02-29", 3: "2000-02-29", 5: "2023-12-31"}
    texts = ["2023-2-3", "2023-02-30", "0000-01-01", " 2023-01-01", "2023-01-01\n", "2023-01", "23-01-01", "2023-13-01", "0001-01-01", None]
    rows = spark.createDataFrame([(x, k) for k, x in enumerate(texts)], "x string, k int")
    assert {r.k: str(r.v) for r in rows.select("k", dt.status_date("x").alias("v")).where("v IS NOT NULL").collect()} == {0: "2023-02-03", 8: "0001-01-01"}
