"""Typing rules for the clean transaction text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,2)"
ACCOUNT_KEY = "decimal(38,0)"

_DATE_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"
_AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_COUNT_SHAPE = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"


def sales_date(c: Column) -> Column:
    """'d.M.yyyy' text (one or two digit day and month) as a date.

    Anything else, or a day that does not exist ('31.02.2019'), gives null.
    """
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "d.M.yyyy"))


def exact_amount(c: Column) -> Column:
    """Dot-decimal amount text as decimal(18,2), surrounding blanks ignored.

    Accepts an optional '-', digits and up to two decimals; anything else,
    or a value too large for decimal(18,2), gives null.
    """
    t = F.trim(c)
    return F.when(t.rlike(_AMOUNT_SHAPE), t.try_cast(AMOUNT))


def whole_count(c: Column) -> Column:
    """Optional sign and digits as int; '1.0', blanks and overflow give null."""
    return F.when(c.rlike(_COUNT_SHAPE), c.try_cast("int"))


def flag(c: Column) -> Column:
    """True for exactly 'True', false for exactly 'False', else null."""
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def account_key(c: Column) -> Column:
    """Numeric value of an all-ASCII-digit account id, so '007' and '7' match.

    Ids with any other character (blanks, '7.0', 'n/a', '') give null.
    """
    return F.when(c.rlike(_DIGITS), c.try_cast(ACCOUNT_KEY))
