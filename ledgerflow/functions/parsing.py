"""Typed readings of delivered text: dates, amounts, ages.

Each parser validates the shape with a regular expression first and then uses Spark's
``try_`` conversions, so dirty input yields NULL under ANSI mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import UNICODE_SPACE_CLASS
from ledgerflow.functions.text import _col, strip_space

# Date shapes the feed may use, tried in this order; the first real calendar date wins.
DATE_RULES: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),  # year-month-day
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),  # day/month/year
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),  # month/day/year
)

# An optionally signed plain decimal numeral, digits with at most one decimal point, between white space.
AMOUNT_PATTERN = rf"^{UNICODE_SPACE_CLASS}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)){UNICODE_SPACE_CLASS}*$"

# An optionally signed whole number.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(c: str | Column) -> Column:
    """Calendar date of the exact text by the ordered format rules, else NULL.

    ``03/04/2024`` is 3 April (day first wins); ``03/25/2024`` is 25 March; surrounding white
    space, two-digit years, times and impossible days give NULL.
    """
    c = _col(c)
    readings = [
        F.when(c.rlike(pattern), F.try_to_date(c, fmt)) for pattern, fmt in DATE_RULES
    ]
    return F.coalesce(*readings)


def parse_amount(c: str | Column, scale: int = 2) -> Column:
    """Signed decimal(18, scale) of a plain numeral, rounded half away from zero, else NULL.

    Surrounding white space is allowed; thousands separators, currency signs, exponents and
    any other text give NULL.  The cast rounds from the exact text (4999.995 -> 5000.00).
    """
    # Text of another shape gives an empty numeral, which is no number.
    return F.regexp_extract(_col(c), AMOUNT_PATTERN, 1).try_cast(f"decimal(18,{scale})")


def parse_whole_number(c: str | Column) -> Column:
    """Integer written by the trimmed text when it is an optionally signed whole number."""
    t = strip_space(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int"))


def parse_iso_date(c: str | Column) -> Column:
    """Date of a ``YYYY-MM-DD`` text when it is a real calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
