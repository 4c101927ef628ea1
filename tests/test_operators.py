"""General operators on small rows built here, and the file sources by round trip."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from lodgeline.operators import cleaning as op
from lodgeline.plans import dimensions
from lodgeline.sources import files
from tests.conftest import as_multiset, duck_rows, table_root


def test_sentinels_mapping_and_codes(spark):
    df = spark.createDataFrame([("Direct",), ("undefined",), ("",), (None,), ("Wholesale",)], "seg string")
    kept = op.drop_sentinels(df, "seg")
    assert [r.seg for r in kept.collect()] == ["Direct", "Wholesale"]
    mapped = op.map_values(kept, "seg", {"Direct": "0.10"}, "0.00", "disc", "decimal(3,2)")
    assert [(r.seg, float(r.disc)) for r in mapped.collect()] == [("Direct", 0.1), ("Wholesale", 0.0)]
    codes = op.format_code(spark.createDataFrame([(7,), (123,), (1234,)], "a int"), "a", "AG", 3, "code")
    assert [r.code for r in codes.collect()] == ["AG007", "AG123", "AG123"]


def test_dedup_best_row_keeps_whole_rows(spark):
    rows = [("k", 1, "f", 2), ("k", 5, "f", 3), ("k", 5, "f", 4), ("j", None, "f", 5), ("j", None, "e", 9)]
    df = spark.createDataFrame(rows, "key string, score int, src_file string, src_line int")
    best = {r.key: (r.score, r.src_file, r.src_line) for r in op.dedup_best_row(df, ["key"], F.col("score")).collect()}
    assert best == {"k": (5, "f", 3), "j": (None, "e", 9)}


def test_union_roles_and_room_lookup(spark):
    df = spark.createDataFrame([("A", "B", "H1"), ("A", "A", "H2"), (None, "C", "H1")], "r string, a string, hotel string")
    stacked = op.union_role_columns(df, ["r", "a"], ["hotel"], "code")
    assert sorted((x.hotel, x.code) for x in stacked.collect()) == [("H1", "A"), ("H1", "B"), ("H1", "C"), ("H2", "A")]
    rooms = spark.createDataFrame([(1, "a", 10), (2, "B", 10), (3, "A", 20)], "room_id long, room_code string, hotel_id long")
    bookings = spark.createDataFrame([("A", "b", 10), ("A", "Z", 20)], "reserved_room_type string, assigned_room_type string, hotel_id long")
    out = op.lookup_room_roles(bookings, rooms).collect()
    assert sorted((r.reserved_room_id, r.assigned_room_id) for r in out) == [(1, 2), (3, None)]


def test_lookups_and_dependency(spark):
    dim = spark.createDataFrame([(1, "Direct"), (2, "Groups")], "ms_id long, ms_name string")
    df = spark.createDataFrame([("direct",), ("Direct ",), (None,)], "seg string")
    out = op.lookup_by_name(df, dim, "seg", "ms_name", "ms_id").collect()
    assert sorted((r.seg or "", r.ms_id or 0) for r in out) == [("", 0), ("Direct ", 0), ("direct", 1)]
    agents = spark.createDataFrame([(9,), (0,)], "agent_id int")
    df = spark.createDataFrame([("9.0",), ("",), ("NULL",), ("0",)], "agent string")
    out = op.lookup_by_number(df, agents, "agent", "agent_id", "agent_id").collect()
    assert sorted((r.agent, r.agent_id if r.agent_id is not None else -1) for r in out) == \
        [("", -1), ("0", 0), ("9.0", 9), ("NULL", -1)]
    g = spark.createDataFrame([("x", 1, "A"), ("x", 1, "B"), ("y", 1, "A"), ("y", 1, None)], "g string, d int, room string")
    assert [r.g for r in op.profile_functional_dependency(g, ["g", "d"], ["room"]).collect()] == ["x"]


def test_country_file_round_trip(spark, tmp_path):
    rows = duck_rows(table_root("sf0.01"), "SELECT country, alpha2, alpha3, numeric_code FROM country_codes")
    path = os.path.join(tmp_path, "countries.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        w = csv.writer(out, lineterminator="\r\n")
        w.writerow(["country", "alpha2", "alpha3", "numeric"])
        for r in rows:
            w.writerow([r[0], r[1], r[2], r[3].rstrip("\r")])
    got = files.load_country_file(spark, path).collect()
    expected = dimensions.load_country_lookup(spark, table_root("sf0.01")).collect()
    assert as_multiset(got) == as_multiset(expected)
    assert any(r.country_id == "NAM" for r in got)


def test_date_and_text_operators(spark):
    import datetime as d

    # Made-up booking rows for the test.
    df = spark.createDataFrame([(2016, "February", 28, 59, 1, 2, "Dr. Ann Lee MD", "cn", " 2.0", "2023-4-1")],
                               "y int, m string, dd int, lead_time int, stays_in_weekend_nights int, "
                               "stays_in_week_nights int, name string, country string, children string, s string")
    out = op.assemble_date(df, "y", "m", "dd", "arrival_date")
    out = op.derive_booking_date(out)
    out = op.derive_departure_date(out)
    out = op.cast_status_date(out, "s")
    out = op.split_person_name(out, "name")
    out = op.normalize_country(out, "country", "country_id")
    out = op.blank_to_zero(out, "children")
    out = op.backfill_column(out, "y", F.col("y") + 1)
    r = out.first()
    assert (r.arrival_date, r.booking_date, r.departure_date, r.status_date) == (
        d.date(2016, 2, 28), d.date(2015, 12, 31), d.date(2016, 3, 2), d.date(2023, 4, 1))
    assert (r.first_name, r.last_name, r.country_id, r.children, r.y) == ("Ann", "Lee", "CHN", 2, 2017)
    names = spark.createDataFrame([("f", 3, "DIRECT"), ("f", 2, "Direct"), ("e", 9, "Groups")],
                                  "src_file string, src_line int, seg string")
    assert sorted(r.name for r in op.earliest_spelling(names, "seg", "name").collect()) == ["Direct", "Groups"]
    ranked = op.top_k(names, [F.col("src_line").desc()], 2).collect()
    assert [(r.rank_no, r.src_line) for r in ranked] == [(1, 9), (2, 3)]
    ids = op.assign_surrogate_keys(names, ["src_file", "src_line"], "id").collect()
    assert sorted(r.id for r in ids) == [1, 2, 3]
