"""Birth dates, ages and the brackets reports group them into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth dates may be a full date or, in FHIR's reduced precision, a year or a year and month.
PARTIAL_DATE = r"^\d{4}(-\d{2}(-\d{2})?)?$"

# Lower age bounds of the age brackets; the last bracket is open-ended.
AGE_BRACKET_STARTS = [0, 18, 36, 56, 76]
# Lower bounds of the bracket of distinct-diagnosis counts; the last bracket is open-ended.
CONDITION_BRACKET_STARTS = [0, 3, 6, 9]

EN_DASH = "–"
HYPHEN = "-"


def birth_date(text: Column) -> Column:
    """A birth date: 'yyyy' is 1 January, 'yyyy-MM' the month's first day; other text is NULL."""
    return F.when(text.rlike(PARTIAL_DATE), text).try_cast("date")


def completed_years(born: Column, as_of: Column) -> Column:
    """Whole years from ``born`` to ``as_of``; a 29 February birthday is reached on 28 February."""
    birthday_day = F.least(F.dayofmonth(born), F.dayofmonth(F.last_day(as_of)))
    before_birthday = (F.month(as_of) < F.month(born)) | (
        (F.month(as_of) == F.month(born)) & (F.dayofmonth(as_of) < birthday_day)
    )
    return F.year(as_of) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def calendar_year_age(born: Column, as_of: Column) -> Column:
    """Difference of the calendar years, whatever the day within them."""
    return F.year(as_of) - F.year(born)


def bracket_labels(starts: list[int], dash: str) -> list[str]:
    """Labels such as '0-17', ..., '76+' for brackets beginning at ``starts``."""
    labels = [f"{lo}{dash}{hi - 1}" for lo, hi in zip(starts, starts[1:])]
    return labels + [f"{starts[-1]}+"]


def bracket(value: Column, starts: list[int], dash: str) -> Column:
    """Label of the bracket holding ``value``; NULL or values beyond the last start fall in the last."""
    labels = bracket_labels(starts, dash)
    expr = None
    for hi, label in zip(starts[1:], labels):
        expr = F.when(value < hi, label) if expr is None else expr.when(value < hi, label)
    return expr.otherwise(labels[-1])
