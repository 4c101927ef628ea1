"""Dimensions and the fact compared with DuckDB on everything but the generated ids, plus the
invariants of the ids themselves."""

from __future__ import annotations

import unicodedata

import pytest

from lodgeline.plans import dimensions
from tests.conftest import assert_same_rows, duck_rows, table_root

FIRST = "split_part(regexp_replace(name, '^(Mr\\.?|Mrs\\.?|Ms\\.?|Miss|Dr\\.?|Prof\\.?|Sir|Madam)\\s+', '', 'i'), ' ', 1)"
LAST = "split_part(regexp_replace(name, '\\s+(Jr\\.?|Sr\\.?|II|III|IV|MD|PhD|DVM|DDS|Esq\\.)$', '', 'i'), ' ', -1)"


def spelled(column, exclude_undefined=True):
    where = f"{column} IS NOT NULL" + (f" AND lower({column}) <> 'undefined'" if exclude_undefined else "")
    return f"SELECT first({column} ORDER BY src_file, src_line) FROM booking_extract WHERE {where} GROUP BY lower({column})"


CATEGORY_CASES = [
    (dimensions.dim_market_segment, "ms_id", spelled("market_segment"), ["ms_name"]),
    (dimensions.dim_distribution_channel, "dc_id", spelled("distribution_channel"), ["dc_name"]),
    (dimensions.dim_customer_type, "ct_id", spelled("customer_type", False), ["ct_code"]),
    (dimensions.dim_hotel, "hotel_id", spelled("hotel", False), ["hotel_name"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,id_col,sql,cols", CATEGORY_CASES, ids=[c[0].__name__ for c in CATEGORY_CASES])
def test_category_dimensions(spark, folder, job, id_col, sql, cols):
    root = table_root(folder)
    got = job(spark, root).collect()
    ids = sorted(r[id_col] for r in got)
    assert ids == list(range(1, len(got) + 1))
    assert_same_rows([tuple(r[c] for c in cols) for r in got], duck_rows(root, sql), job.__name__)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_discounts_and_meals(spark, folder):
    root = table_root(folder)
    seg = {r.ms_name: float(r.ms_discount) for r in dimensions.dim_market_segment(spark, root).collect()}
    for name, disc in seg.items():
        expected = {"direct": 0.10, "groups": 0.10, "corporate": 0.15, "aviation": 0.20, "online ta": 0.30,
                    "offline ta/to": 0.30, "complementary": 1.00}.get(name.lower(), 0.0)
        assert disc == expected, name
    meals = dimensions.dim_meal(spark, root).collect()
    assert_same_rows([(r.meal_code,) for r in meals], duck_rows(root, spelled("meal")), "meal")
    for r in meals:
        cost, descr = {"bb": (12.99, "Bed and Breakfast"), "hb": (17.99, "Half Board"), "fb": (21.99, "Full Board"),
                       "sc": (35.0, "Self Catering")}.get(r.meal_code.lower(), (0.0, ""))
        assert (float(r.meal_cost), r.meal_descr) == (cost, descr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_agent_company_and_rooms(spark, folder):
    root = table_root(folder)
    num = "round(CAST(trim({c}) AS DECIMAL(38,10)))::INT"
    ok = "regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.[0-9]*)?$')"
    agents = duck_rows(root, f"SELECT DISTINCT {num.format(c='agent')} a FROM booking_extract WHERE {ok.format(c='agent')}")
    got = dimensions.dim_agent(spark, root).collect()
    assert_same_rows([(r.agent_id,) for r in got], agents, "agent")
    for r in got:
        assert r.agent_code == "AG" + str(r.agent_id).rjust(3, "0")[:3]
    companies = duck_rows(root, f"SELECT DISTINCT {num.format(c='company')} FROM booking_extract WHERE {ok.format(c='company')}")
    assert_same_rows(dimensions.dim_company(spark, root).collect(), companies, "company")
    rooms_sql = """
      SELECT first(code ORDER BY src_file, src_line), first(hotel ORDER BY src_file, src_line) FROM (
        SELECT reserved_room_type code, hotel, src_file, src_line FROM booking_extract
        UNION ALL SELECT assigned_room_type, hotel, src_file, src_line FROM booking_extract)
      WHERE code IS NOT NULL AND hotel IS NOT NULL GROUP BY lower(code), lower(hotel)"""
    rooms = dimensions.dim_room_type(spark, root).collect()
    hotels = {r.hotel_id: r.hotel_name for r in dimensions.dim_hotel(spark, root).collect()}
    expected = duck_rows(root, rooms_sql)
    assert_same_rows([(r.room_code, r.hotel_name.lower()) for r in rooms],
                     [(c, h.lower()) for c, h in expected], "room_type")
    assert all(hotels[r.hotel_id] == r.hotel_name for r in rooms)
    assert sorted(r.room_id for r in rooms) == list(range(1, len(rooms) + 1))


CUSTOMER_SQL = f"""
WITH b AS (SELECT *, strip_accents(lower(name)) nk, strip_accents(lower(email)) ek,
                  previous_bookings_not_canceled + previous_cancellations score
           FROM booking_extract WHERE name IS NOT NULL),
g AS (SELECT nk, ek, count(*) row_count, max(score) best_score FROM b GROUP BY 1, 2)
SELECT nk, ek, row_count, best_score FROM g
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_dimension(spark, folder):
    root = table_root(folder)
    got = dimensions.dim_customer(spark, root).collect()
    assert sorted(r.customer_id for r in got) == list(range(1, len(got) + 1))
    assert_same_rows([(r.name_key, r.email_key, r.row_count, r.best_score) for r in got],
                     duck_rows(root, CUSTOMER_SQL), "customer")
    # The attributes come from a row holding the best score of the identity.
    winners = duck_rows(root, f"""
      SELECT strip_accents(lower(name)), strip_accents(lower(email)), {FIRST}, {LAST}, email, phone_number,
             previous_bookings_not_canceled, previous_cancellations,
             previous_bookings_not_canceled + previous_cancellations
      FROM booking_extract WHERE name IS NOT NULL""")
    allowed = {}
    best = {(r.name_key, r.email_key): r.best_score for r in got}
    for nk, ek, f, la, em, ph, done, canc, score in winners:
        if score == best[(nk, ek)] or (score is None and best[(nk, ek)] is None):
            allowed.setdefault((nk, ek), set()).add((f, la, em, ph, done, canc))
    for r in got:
        assert (r.c_first_name, r.c_last_name, r.c_email, r.c_phone_no, r.c_completed_book,
                r.c_cancelled_book) in allowed[(r.name_key, r.email_key)]


FACT_SQL = f"""
WITH b AS (SELECT *, strip_accents(lower(name)) nk, strip_accents(lower(email)) ek FROM booking_extract),
c AS (SELECT DISTINCT strip_accents(lower({FIRST})) cf, strip_accents(lower({LAST})) cl, ek ce, nk FROM b
      WHERE name IS NOT NULL),
s AS (SELECT *, strip_accents(lower({FIRST})) cf, strip_accents(lower({LAST})) cl, ek ce,
        try_strptime(arrival_date_year::VARCHAR || '-' || lower(arrival_date_month) || '-' || arrival_date_day_of_month::VARCHAR,
                     '%Y-%B-%d')::DATE arrival FROM b)
SELECT s.src_file, s.src_line, c.nk, arrival, arrival - lead_time,
       arrival + (stays_in_weekend_nights + stays_in_week_nights), is_canceled <> 0, adr,
       CASE WHEN trim(children) = '' THEN 0
            WHEN regexp_matches(trim(children), '^[+-]?[0-9]+(\\.[0-9]*)?$') THEN round(CAST(trim(children) AS DECIMAL(38,10)))::INT END
FROM s LEFT JOIN c ON s.cf = c.cf AND s.cl = c.cl AND s.ce = c.ce
"""


def members(spark, root) -> dict:
    """For each lookup column of the fact: id -> lower-case member."""
    name = lambda job, key, *parts: {r[key]: tuple(r[p].lower() for p in parts) for r in job(spark, root).collect()}
    rooms = name(dimensions.dim_room_type, "room_id", "room_code", "hotel_name")
    return {"ms_id": name(dimensions.dim_market_segment, "ms_id", "ms_name"), "dc_id": name(dimensions.dim_distribution_channel, "dc_id", "dc_name"),
            "meal_id": name(dimensions.dim_meal, "meal_id", "meal_code"), "ct_id": name(dimensions.dim_customer_type, "ct_id", "ct_code"),
            "reserved_room_id": rooms, "assigned_room_id": rooms}


RAW_MEMBERS_SQL = """
SELECT DISTINCT src_file, src_line, lower(market_segment) ms_id, lower(distribution_channel) dc_id, lower(meal) meal_id, lower(customer_type) ct_id,
  lower(hotel) hotel, lower(reserved_room_type) reserved, lower(assigned_room_type) assigned,
  CASE WHEN regexp_matches(trim(agent), '^[+-]?[0-9]+(\\.[0-9]*)?$') THEN round(CAST(trim(agent) AS DECIMAL(38,10)))::INT END agent,
  CASE WHEN regexp_matches(trim(company), '^[+-]?[0-9]+(\\.[0-9]*)?$') THEN round(CAST(trim(company) AS DECIMAL(38,10)))::INT END company
FROM booking_extract
"""


def plain(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def test_identity_match_never_multiplies(spark):
    from lodgeline.plans.dimensions import model_for
    from lodgeline.plans.model import HotelModel

    root = table_root("sf0.01")
    base = model_for(spark, root)
    model = HotelModel(base.stg, match="identity")
    fact = model.fact.collect()
    staged = duck_rows(root, "SELECT count(*) FROM booking_extract")[0][0]
    assert len(fact) == staged
    named = duck_rows(root, "SELECT count(*) FROM booking_extract WHERE name IS NOT NULL")[0][0]
    assert sum(r.customer_id is not None for r in fact) == named


def test_lookup_customer_operator(spark):
    from lodgeline.operators import cleaning as op

    # Made-up guests for the test: one written with and without a title, one with no email.
    customers = spark.createDataFrame(
        [(1, "ann lee", "a@x.test", "Ann", "Lee", "a@x.test"), (2, "dr. ann lee", "a@x.test", "Ann", "Lee", "A@x.test"),
         (3, "bo ng", None, "Bo", "Ng", None)],
        "customer_id long, name_key string, email_key string, c_first_name string, c_last_name string, c_email string")
    bookings = spark.createDataFrame([("f", 2, "Dr. Ann Lee", "a@x.test"), ("f", 3, "Bo Ng", None)],
                                     "src_file string, src_line int, name string, email string")
    parsed = sorted((r.src_line, r.customer_id) for r in op.lookup_customer(bookings, customers).collect())
    assert parsed == [(2, 1), (2, 2), (3, None)]
    ident = sorted((r.src_line, r.customer_id) for r in op.lookup_customer(bookings, customers, "identity").collect())
    assert ident == [(2, 2), (3, 3)]
