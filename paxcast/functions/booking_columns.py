"""Column expressions for booking tables.

Every function returns a ``Column`` built from built-in Spark functions,
so they run inside whole-stage code generation and never leave the JVM.
Dates in the booking extracts are day-first text and are treated as text:
the key echoes the date's tokens instead of parsing a calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Passenger-count bands, right-closed: (lower, upper] -> "lower-upper".
PAX_BAND_EDGES = [0, 20, 30, 40, 50, 60, 70, 80, 90, 100, 200]

# The only status that counts as flown; comparison is exact.
FLOWN = "FLOWN"
CANCELLED = "CANCELLED"

_EDGE_SPACE = r"^\s+|\s+$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def date_token(date_text: str | Column, index: int) -> Column:
    """The ``index``-th (0-based) '/'-separated token of a date text, or NULL."""
    return F.get(F.split(_col(date_text), "/"), index)


def pad2(token: Column) -> Column:
    """Left-pad to two characters with '0'; longer tokens are kept whole."""
    return F.lpad(token, F.greatest(F.lit(2), F.length(token)), "0")


def booking_key(locator: str | Column, date_text: str | Column) -> Column:
    """``LOCATOR#DDMM20YY``, upper-cased and stripped at both ends.

    The year is '20' plus the last two characters of the third token, so
    '1/2/1999' gives 2099 and '1/2/2018 10:45' gives 2045: every table is
    keyed by the same text rule, which is what makes them join. NULL when
    the locator is NULL or the date has fewer than three tokens.
    """
    parts = F.split(_col(date_text), "/")
    t1, t2, t3 = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    raw = F.concat(_col(locator), F.lit("#"), pad2(t1), pad2(t2), F.lit("20"),
                   F.right(t3, F.lit(2)))
    return F.upper(strip_space(raw))


def calendar_date(date_text: str | Column) -> Column:
    """A date text as a date; other text and impossible dates give NULL.

    Read are d/m/yyyy, d/m/yy (20yy) and yyyy-mm-dd, zero-padded or not.
    Outer white space and anything after an inner space are ignored.
    """
    text = F.regexp_replace(strip_space(date_text), r"(?s)\s.*$", "")
    year = date_token(text, 2)
    day_first = F.concat_ws("-", F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year),
                            date_token(text, 1), date_token(text, 0))
    iso = (F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})$"), day_first)
           .when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), text))
    return iso.try_cast("date")


def integer_token(token: Column) -> Column:
    """A token as int when it is an optionally signed integer, else NULL."""
    trimmed = strip_space(token)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("int"))


def departure_day(date_text: str | Column = "FIRST_DEPARTURE_DATE") -> Column:
    return integer_token(date_token(date_text, 0))


def departure_month(date_text: str | Column = "FIRST_DEPARTURE_DATE") -> Column:
    return integer_token(date_token(date_text, 1))


def quarter_of_month(month: str | Column = "MONTH") -> Column:
    """(month - 1) floor-divided by 3, plus 1; no range check (0 -> 0, 13 -> 5)."""
    m = _col(month)
    return (F.floor((m - F.lit(1)) / F.lit(3)) + F.lit(1)).cast("int")


def route_od(segments: str | Column = "FIRST_SEGMENTS_DTL") -> Column:
    """Text before the first '-', the whole text without one, NULL stays NULL."""
    return F.substring_index(_col(segments), "-", 1)


def pax_band(pax: str | Column = "PAX") -> Column:
    """Right-closed passenger band label; 0, negatives, >200 and NULL give NULL."""
    p = _col(pax)
    expr = None
    for lo, hi in zip(PAX_BAND_EDGES[:-1], PAX_BAND_EDGES[1:]):
        cond = (p > lo) & (p <= hi)
        label = F.lit(f"{lo}-{hi}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def flown_label(status: str | Column = "PNR_TYPE") -> Column:
    """1 exactly when the status is 'FLOWN' (case and spaces count), else 0."""
    return F.when(_col(status) == F.lit(FLOWN), F.lit(1)).otherwise(F.lit(0)).cast("int")


def decode_status(flag: str | Column = "FLOWN_STATUS") -> Column:
    """1 -> 'FLOWN', anything else -> 'CANCELLED'."""
    return F.when(_col(flag) == 1, F.lit(FLOWN)).otherwise(F.lit(CANCELLED))
