"""Each job compared with an independent DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from lodgeline.plans import  profiling
from tests.conftest import assert_same_rows, duck_rows, table_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_quality_matches_per_column_sql(spark, folder):
    root = table_root(folder)
    cols = duck_rows(root, "SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM booking_extract)")
    parts = []
    for name, dtype in cols:
        text = dtype == "VARCHAR"
        blank = f"count(*) FILTER (WHERE regexp_matches({name}, '^[ \\t\\r]*$'))" if text else "0"
        sentinel = (f"count(*) FILTER (WHERE lower(regexp_replace({name}, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')) "
                    f"IN ('undefined', 'null', 'na', '\\N'))") if text else "0"
        parts.append(f"SELECT '{name}', count(*), count(*) FILTER (WHERE {name} IS NULL), {blank}, {sentinel} "
                     f"FROM booking_extract")
    expected = duck_rows(root, " UNION ALL ".join(parts))
    got = profiling.profile_column_quality(spark, root).collect()
    assert_same_rows(got, expected, "column quality")
