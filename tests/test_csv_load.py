"""The CSV export loader against Python's csv module, on the export tables and on odd lines."""

from __future__ import annotations

import csv
from decimal import Decimal

import pytest

from lodgeline.sources import csv_lines
from lodgeline.sources.tables import BOOKING_FIELDS, LINES_SCHEMA
from tests.conftest import duck_rows, table_root

HEADER = ",".join(n for n, _ in BOOKING_FIELDS)


def brute_force(lines):
    """(accepted rows by key, rejected (reason, field_count) by key), by reading each line with csv."""
    accepted, rejected = {}, {}
    for f, n, line in lines:
        if n == 1:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) != 36:
            rejected[(f, n)] = ("field_count", len(fields))
            continue
        values, bad = [], False
        for v, (_, t) in zip(fields, BOOKING_FIELDS):
            kind = type(t).__name__
            if v == "\\N":
                values.append(None)
            elif kind == "StringType":
                values.append(v)
            elif v == "":
                values.append(None)
            else:
                try:
                    if kind == "IntegerType":
                        x = int(v)
                        assert -2**31 <= x < 2**31
                    elif kind == "BooleanType":
                        assert v in ("0", "1")
                        x = v == "1"
                    else:
                        x = Decimal(v).quantize(Decimal("0.01"))
                        assert abs(x) < 10**8
                    values.append(x)
                except Exception:
                    bad = True
                    break
        if bad:
            rejected[(f, n)] = ("type", 36)
        else:
            accepted[(f, n)] = tuple(values)
    return accepted, rejected


def check(spark, lines):
    df = spark.createDataFrame(lines, LINES_SCHEMA)
    parsed = csv_lines.parse_export_lines(df)
    got_ok = {(r.src_file, r.src_line): tuple(r[2:]) for r in csv_lines.accepted_rows(parsed).collect()}
    got_bad = {(r.src_file, r.line_no): (r.reason, r.field_count) for r in csv_lines.rejected_lines(parsed).collect()}
    ok, bad = brute_force(lines)
    assert got_bad == bad
    assert got_ok == ok


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_tables(spark, folder):
    lines = duck_rows(table_root(folder), "SELECT src_file, line_no, line FROM extract_lines")
    check(spark, lines)


def test_odd_lines(spark):
    good = ("Harbour View Hotel,0,5,2023,May,20,14,1,2,2,0,0,BB,PRT,Direct,Direct,0,0,0,A,A,0,No Deposit,,,0,"
            "Transient,101.50,0,1,Check-Out,2023-05-17,Ann Lee,ann@example.test,555 0100,************1234")
    # Made-up export lines for the test: quotes, CRLF, missing markers and broken records.
    lines = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, good),
        ("a.csv", 3, good + "\r"),
        ("a.csv", 4, good.replace("Ann Lee", '"Lee, Ann ""Kit"""')),
        ("a.csv", 5, good.replace("101.50", '"101,50"')),
        ("a.csv", 6, good + ",extra"),
        ("a.csv", 7, good[:40]),
        ("a.csv", 8, ""),
        ("a.csv", 9, "\r"),
        ("a.csv", 10, good.replace(",5,2023", ",\\N,2023").replace("Check-Out", "\\N")),
        ("a.csv", 11, good.replace("0,0,BB", "0,2,BB").replace(",Direct,Direct,0,", ",Direct,Direct,2,")),
        ("a.csv", 12, good.replace(",5,2023", ",5.0,2023")),
        ("a.csv", 13, good.replace("Harbour View Hotel", '""')),
        ("b.csv", 1, HEADER),
        ("b.csv", 2, good),
        ("b.csv", 3, good.replace("Ann Lee", ' Ann Lee ')),
    ]
    check(spark, lines)
