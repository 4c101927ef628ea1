"""Booking-level helpers: one row per booking, and dimension spellings for grouped results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.functions import text as tx
from lodgeline.operators.dimensions import first_seen, input_position

BOOKING_KEY = ["src_file", "src_line"]


def distinct_bookings(stg: DataFrame, columns: list[str]) -> DataFrame:
    """One row per booking: a line delivered more than once counts once.

    Copies of a line are identical in every column, so distinct rows of the key plus the named
    columns are the bookings. A distinct is a hash aggregation on its keys (no buffers), so
    copies inside one task are merged before the shuffle and no sort is needed.
    """
    cols = [c for c in columns if c not in BOOKING_KEY]
    return stg.select(*BOOKING_KEY, *cols).distinct()


def spelling_table(stg: DataFrame, column: str, key_name: str, out: str) -> DataFrame:
    """key (lower-cased value) -> spelling of the earliest row in input order, over all rows."""
    seen = first_seen(stg.where(F.col(column).isNotNull()), [], column)
    return (seen.groupBy(tx.category_key(column).alias(key_name))
            .agg(F.min_by(column, input_position()).alias(out)))


def attach_spelling(result: DataFrame, stg: DataFrame, column: str, key_name: str, out: str) -> DataFrame:
    """Replace the key column of a grouped result by the dimension spelling of the member."""
    names = spelling_table(stg, column, key_name, out)
    return result.join(names, key_name, "left").drop(key_name)
