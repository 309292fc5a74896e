"""DuckDB expressions for the reference SQL that states what each report returns.

The reference SQL is an independent second implementation of the reports: tests run it in
DuckDB over the same Parquet tables (registered as views under their table names) and
compare its rows with the Spark jobs. These helpers spell the shared rules once.
"""

from __future__ import annotations

ISO = r"'\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?'"
OFFSET = r"'(Z|[+-]\d{2}:\d{2})$'"
REPORT_DATE = "DATE '2025-06-01'"


def iso(text: str) -> str:
    """The text when it is ISO 8601, else NULL."""
    return f"(CASE WHEN regexp_full_match({text}, {ISO}) THEN {text} END)"


def instant(text: str) -> str:
    """The instant of a time text as a UTC TIMESTAMP (offset applied, none meaning UTC)."""
    t = iso(text)
    zoned = (
        f"(CASE WHEN NOT contains({t}, 'T') THEN {t} || 'T00:00:00Z' "
        f"WHEN regexp_matches({t}, {OFFSET}) THEN {t} ELSE {t} || 'Z' END)"
    )
    return f"timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ))"


def wall(text: str) -> str:
    """The wall clock of a time text, offset dropped, as TIMESTAMP."""
    return f"TRY_CAST(regexp_replace({iso(text)}, {OFFSET}, '') AS TIMESTAMP)"


def birth(text: str) -> str:
    """A birth date of 'yyyy', 'yyyy-MM' or 'yyyy-MM-dd' text."""
    return (
        f"TRY_CAST(CASE WHEN regexp_full_match({text}, '\\d{{4}}') THEN {text} || '-01-01' "
        f"WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}') THEN {text} || '-01' "
        f"WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN {text} END AS DATE)"
    )


def age_bracket(age: str, dash: str) -> str:
    return (
        f"(CASE WHEN {age} < 18 THEN '0{dash}17' WHEN {age} <= 35 THEN '18{dash}35' "
        f"WHEN {age} <= 55 THEN '36{dash}55' WHEN {age} <= 75 THEN '56{dash}75' ELSE '76+' END)"
    )


def condition_bracket(n: str, dash: str) -> str:
    return (
        f"(CASE WHEN {n} <= 2 THEN '0{dash}2' WHEN {n} <= 5 THEN '3{dash}5' "
        f"WHEN {n} <= 8 THEN '6{dash}8' ELSE '9+' END)"
    )


def rounded_mean(total: str, count: str) -> str:
    """Exact mean of integers rounded half away from zero to 2 places, in integer arithmetic."""
    return (
        f"CAST(sign({total}) * ((200 * abs(CAST({total} AS HUGEINT)) + {count}) // (2 * {count})) / 100 AS DOUBLE)"
    )
