"""Date expressions for the booking extract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, in calendar order.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(month_name) -> Column:
    """1-12 for a full English month name in any case, NULL otherwise (abbreviations too)."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(_col(month_name)))
    return F.when(pos > 0, pos.cast("int"))


def safe_date(year, month, day) -> Column:
    """The calendar date, or NULL for NULL parts and impossible dates (30 February)."""
    y, m, d = _col(year), _col(month), _col(day)
    leap = (y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0))
    days = F.when(m == 2, F.when(leap, 29).otherwise(28)).when(m.isin(4, 6, 9, 11), 30).otherwise(31)
    return F.when(y.between(1, 9999) & m.between(1, 12) & (d >= 1) & (d <= days), F.make_date(y, m, d))


def arrival_date(year="arrival_date_year", month="arrival_date_month", day="arrival_date_day_of_month") -> Column:
    return safe_date(year, month_number(month), day)


def booking_date(arrival: Column, lead_time="lead_time") -> Column:
    """Arrival minus lead time in days."""
    return F.date_sub(arrival, _col(lead_time))


def stay_nights(weekend="stays_in_weekend_nights", week="stays_in_week_nights") -> Column:
    return _col(weekend) + _col(week)


def departure_date(arrival: Column, weekend="stays_in_weekend_nights", week="stays_in_week_nights") -> Column:
    """Arrival plus both night counts; zero nights gives the arrival date."""
    return F.date_add(arrival, stay_nights(weekend, week))


STATUS_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def status_date(c="reservation_status_date") -> Column:
    """Year-first status date text (one- or two-digit month and day) as a date, else NULL."""
    x = _col(c)
    return F.when(x.rlike(STATUS_DATE_PATTERN) & ~x.startswith("0000"), x.try_cast("date"))


def week_monday(c) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(c)).cast("date")


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")
