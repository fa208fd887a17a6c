"""Release dates: catalog dates come as ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = "^[0-9]{4}\\z"
_MONTH = "^[0-9]{4}-[0-9]{2}\\z"
_DAY = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def _valid_month(text: Column) -> Column:
    return F.substring(text, 6, 2).between("01", "12")


def _valid_day(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def date_class(text: Column) -> Column:
    """Shape of a release date: null, empty, zero_year, day, month, year or invalid."""
    shaped = text.rlike(_YEAR) | text.rlike(_MONTH) | text.rlike(_DAY)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(shaped & F.startswith(text, F.lit("0000")), F.lit("zero_year"))
        .when(text.rlike(_DAY) & _valid_month(text) & _valid_day(text), F.lit("day"))
        .when(text.rlike(_MONTH) & _valid_month(text), F.lit("month"))
        .when(text.rlike(_YEAR), F.lit("year"))
        .otherwise(F.lit("invalid"))
    )


def release_year(text: Column) -> Column:
    """Year of a valid ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` date, else NULL.

    Year 0000, impossible days such as 2021-02-30, white space and any other
    form give NULL.
    """
    cls = date_class(text)
    return F.when(cls.isin("day", "month", "year"), F.substring(text, 1, 4).cast("int"))


def strict_release_year(text: Column) -> Column:
    """Like :func:`release_year` but fails the query on a date that is not ``yyyy-MM-dd``."""
    parsed = F.to_date(text, "yyyy-MM-dd")
    return F.year(parsed)
