"""The forecast of kept arrivals: accurate, better than one share for all, and blind to later outcomes."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from lodgeline.functions import dates as dt
from lodgeline.plans import books
from lodgeline.sources.tables import EXTRACT_SCHEMA, read_table
from tests.conftest import as_multiset, table_root

AS_OF = datetime.date(2024, 7, 1)


@pytest.fixture(scope="module")
def history(spark):
    return read_table(spark, table_root("sf0.1"), "booking_history", EXTRACT_SCHEMA)


def test_totals_and_days_are_close_to_the_truth(spark, history):
    found = {(r.hotel_key, r.arrival_date): r for r in books.expected_arrivals(history, AS_OF).collect()}
    rows = books.forecast_rows(history).where(books.open_on(F.lit(AS_OF)))
    truth = {(r.hotel, r.arrival): (r.n, r.kept) for r in rows.groupBy("hotel", "arrival").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("cancelled")).alias("kept")).collect()}
    assert {k: r.open_bookings for k, r in found.items()} == {k: n for k, (n, _) in truth.items()}
    total, kept = sum(n for n, _ in truth.values()), sum(k for _, k in truth.values())
    assert abs(sum(r.expected_kept for r in found.values()) - kept) <= 0.05 * total + 2 * math.sqrt(total)
    error = sum((found[k].expected_kept - kept_here) ** 2 for k, (_, kept_here) in truth.items())
    assert error < 0.9 * sum((n * kept / total - kept_here) ** 2 for n, kept_here in truth.values())


def test_later_outcomes_change_nothing(spark):
    history = read_table(spark, table_root("sf0.01"), "booking_history", EXTRACT_SCHEMA)
    later = dt.status_date("reservation_status_date") >= F.lit(AS_OF)
    changed = history.withColumn("is_canceled", F.when(later, 1 - F.col("is_canceled")).otherwise(F.col("is_canceled")))
    one, two = (books.expected_arrivals(h, AS_OF).select("hotel_key", "arrival_date", "open_bookings", F.round("expected_kept", 6)) for h in (history, changed))
    assert as_multiset(one.collect()) == as_multiset(two.collect()) and one.count() > 50


def test_no_past_and_no_bookings(spark):
    history = read_table(spark, table_root("sf0.001"), "booking_history", EXTRACT_SCHEMA)
    assert books.expected_arrivals(history.limit(0), AS_OF).count() == 0
    first = books.expected_arrivals(history, datetime.date(2022, 1, 1)).collect()
    assert first and all(r.expected_kept == r.open_bookings for r in first)
