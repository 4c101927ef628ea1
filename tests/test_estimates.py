"""Estimates stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import math

import pytest

from lodgeline.plans import approx
from tests.conftest import duck_rows, table_root


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_guests_within_two_percent(spark, folder):
    root = table_root(folder)
    exact = duck_rows(root, """SELECT count(*) FROM (SELECT DISTINCT strip_accents(lower(name)), strip_accents(lower(email))
                               FROM booking_extract WHERE name IS NOT NULL AND email IS NOT NULL)""")[0][0]
    est = approx.approx_distinct_guests(spark, root).first().approx_guests
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lead_time_quantiles_within_rank_error(spark, folder):
    root = table_root(folder)
    rows = duck_rows(root, "SELECT DISTINCT ON (src_file, src_line) lower(hotel), lead_time FROM booking_extract "
                           "WHERE lead_time IS NOT NULL")
    by_hotel = {}
    for h, lt in rows:
        by_hotel.setdefault(h, []).append(lt)
    got = approx.approx_lead_time_quantiles(spark, root).collect()
    assert len(got) == len(by_hotel)
    for r in got:
        values = sorted(by_hotel[r.hotel.lower() if r.hotel else None])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_frequent_agents(spark):
    root = table_root("sf0.01")
    rows = duck_rows(root, """SELECT round(CAST(trim(agent) AS DECIMAL(38,10)))::INT a, count(*) FROM
        (SELECT DISTINCT ON (src_file, src_line) agent FROM booking_extract)
        WHERE regexp_matches(trim(agent), '^[+-]?[0-9]+(\\.[0-9]*)?$') GROUP BY 1""")
    total = sum(n for _, n in rows)
    got = {r.agent_id: r.approx_bookings for r in approx.approx_frequent_agents(spark, root).collect()}
    for a, n in rows:
        if n >= 0.01 * total:
            assert a in got and abs(got[a] - n) <= 0.01 * n
        if n < 0.009 * total:
            assert a not in got
