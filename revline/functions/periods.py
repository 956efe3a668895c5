"""Reporting periods: months and calendar quarters as dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    """First day of the date's calendar quarter."""
    return F.trunc(d, "quarter")


def period_text(d: Column) -> Column:
    """The month of a date as 'yyyyMM'."""
    return F.date_format(d, "yyyyMM")


def period_from_text(c: Column) -> Column:
    """'yyyyMM' text as the first day of that month; other text gives null."""
    return F.when(c.rlike(r"^[0-9]{6}$"), F.try_to_date(c, "yyyyMM"))


def quarter_index(d: Column, start) -> Column:
    """Whole quarters between the quarter of ``start`` and the quarter of ``d``."""
    months = F.months_between(quarter_start(d), F.lit(start).cast("date"))
    return F.floor(months / 3).cast("int")
