"""Column expressions shared by the jobs.

All are built from native Spark SQL functions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by ``strip_whitespace``: space, tab, carriage return, newline.
WHITESPACE = " \t\r\n"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Trim spaces, tabs, carriage returns and newlines at both ends (``trim`` keeps newlines)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def parse_currency(c: str | Column, scale: int = 2) -> Column:
    """'$43,296.36 ' -> 43296.36 as a decimal; text that is not a number becomes null."""
    cleaned = F.regexp_replace(col(c), r"[$,\s]", "")
    return cleaned.try_cast(f"decimal(18,{scale})")


def parse_percent(c: str | Column) -> Column:
    """'3.75%' -> 3.75 (a percent on 0-100); text that isn't a plain number, with or without the
    sign, becomes null."""
    number = F.regexp_extract(strip_whitespace(c), r"^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*%?$", 1)
    return number.try_cast("double")


def split_suffixed_counts(c: str | Column) -> tuple[Column, Column]:
    """'12M_34F' -> (12, 34); a part without digits is null."""
    pattern = r"^\s*(\d*)M_(\d*)F\s*$"
    men = F.regexp_extract(col(c), pattern, 1).try_cast("long")
    women = F.regexp_extract(col(c), pattern, 2).try_cast("long")
    return men, women


def date_key(c: str | Column) -> Column:
    """Date or timestamp -> integer yyyyMMdd."""
    d = F.to_date(col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even, on the scaled double.

    ``rint(x * 10^p) / 10^p`` rounds exactly as NumPy's ``round`` does; Spark's
    ``bround`` goes through the decimal text of the double and differs on a few
    values.
    """
    factor = 10.0 ** places
    return F.rint(col(c) * F.lit(factor)) / F.lit(factor)


def round_half_up(c: str | Column) -> Column:
    """Round to a whole number with halves away from zero, as a double."""
    return F.round(col(c), 0).cast("double")


def threshold_flag(c: str | Column, limit: float, when_null: bool = False) -> Column:
    """True when the value exceeds ``limit``; ``when_null`` when it is missing."""
    return F.coalesce(col(c) > F.lit(limit), F.lit(when_null))


def percent_of(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """100 * part / whole rounded to ``places``; null when whole is 0 or null."""
    return F.round(F.try_divide(col(part) * F.lit(100.0), col(whole)), places)


def age_from_birth_year(c: str | Column, year: int) -> Column:
    """Age in the given year from a birth year; null stays null."""
    return (F.lit(year) - col(c)).cast("int")


def age_from_dob(c: str | Column, as_of: str) -> Column:
    """Whole days from birth to ``as_of`` divided by 365, rounded down."""
    return F.floor(F.datediff(F.to_date(F.lit(as_of)), col(c)) / F.lit(365)).cast("int")


def floor_bucket(c: str | Column, width: int = 10) -> Column:
    """Lower edge of the ``width`` bucket holding the value (ages to decades)."""
    return (F.floor(col(c) / F.lit(width)) * F.lit(width)).cast("int")


def text_to_int(c: str | Column) -> Column:
    """Numbers written as '7' or '7.0' -> 7; other text becomes null."""
    return col(c).try_cast("double").try_cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds as a double; null when either side is null."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1_000_000.0)


# English weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_name(c: str | Column) -> Column:
    """Full English month name."""
    return F.date_format(col(c), "MMMM")


def day_name(c: str | Column) -> Column:
    """Full English weekday name."""
    return F.date_format(col(c), "EEEE")


def is_weekend(c: str | Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(col(c)).isin(1, 7)
