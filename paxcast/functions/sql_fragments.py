"""DuckDB SQL fragments for the independently written reference queries.

Each query that has a reference statement keeps it as a constant beside
its code; these helpers spell the shared booking rules in DuckDB's
dialect so that those statements stay readable. DuckDB's ``concat``
skips NULLs, so the key uses ``||``, which propagates them.
"""

from __future__ import annotations

from paxcast.functions.booking_columns import PAX_BAND_EDGES

_EDGE_SPACE = r"'^\s+|\s+$'"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {_EDGE_SPACE}, '', 'g')"


def token_sql(date_text: str, index: int) -> str:
    """1-based '/'-token of a text; NULL past the end."""
    return f"string_split({date_text}, '/')[{index}]"


def pad2_sql(expr: str) -> str:
    return f"(CASE WHEN length({expr}) >= 2 THEN {expr} ELSE lpad({expr}, 2, '0') END)"


def key_sql(locator: str, date_text: str) -> str:
    t1, t2, t3 = (token_sql(date_text, i) for i in (1, 2, 3))
    raw = (f"(CASE WHEN len(string_split({date_text}, '/')) >= 3 THEN "
           f"{locator} || '#' || {pad2_sql(t1)} || {pad2_sql(t2)} || '20' || right({t3}, 2) END)")
    return f"upper({strip_sql(raw)})"


def calendar_date_sql(date_text: str) -> str:
    """d/m/yyyy, d/m/yy and yyyy-mm-dd as a date; NULL for other text and impossible dates."""
    text = f"regexp_replace({strip_sql(date_text)}, '\\s.*$', '', 's')"
    day, month, year = (token_sql(text, i) for i in (1, 2, 3))
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})') "
            f"THEN TRY_CAST(CASE WHEN length({year}) = 2 THEN '20' ELSE '' END || {year} || '-' || {month} || '-' || {day} "
            f"AS DATE) WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN TRY_CAST({text} AS DATE) END)")


def int_token_sql(token: str) -> str:
    s = strip_sql(token)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def day_sql(date_text: str = "FIRST_DEPARTURE_DATE") -> str:
    return int_token_sql(token_sql(date_text, 1))


def month_sql(date_text: str = "FIRST_DEPARTURE_DATE") -> str:
    return int_token_sql(token_sql(date_text, 2))


def quarter_sql(month: str) -> str:
    return f"(CAST(floor(({month} - 1) / 3.0) AS INTEGER) + 1)"


def od_sql(segments: str = "FIRST_SEGMENTS_DTL") -> str:
    return f"split_part({segments}, '-', 1)"


def pax_bin_sql(pax: str = "PAX") -> str:
    arms = " ".join(f"WHEN {pax} > {lo} AND {pax} <= {hi} THEN '{lo}-{hi}'"
                    for lo, hi in zip(PAX_BAND_EDGES[:-1], PAX_BAND_EDGES[1:]))
    return f"(CASE {arms} END)"


def flown_sql(status: str = "PNR_TYPE") -> str:
    return f"(CASE WHEN {status} = 'FLOWN' THEN 1 ELSE 0 END)"


def train_features_cte(source: str = "group_pnr", labelled: bool = True) -> str:
    """A SELECT adding the raw booking features to every row of ``source``."""
    label = f", {flown_sql()} AS FLOWN_STATUS" if labelled else ""
    return (f"SELECT *, {key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS PNR_KEY, "
            f"{day_sql()} AS DAY, {month_sql()} AS MONTH, {od_sql()} AS OD, "
            f"{pax_bin_sql()} AS PAX_BIN{label} FROM {source}")
