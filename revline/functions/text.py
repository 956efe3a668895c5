"""Whole-cell text rules of the cleaning job, as Column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def german_amount_to_dot(c: Column) -> Column:
    """Delete every '.', then turn every ',' into '.': '1.234,56' -> '1234.56'.

    Not idempotent: '12.5' becomes '125'. Nulls stay null.
    """
    return F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def blank_placeholder(c: Column, token: str) -> Column:
    """A cell exactly equal to ``token`` becomes ''; anything else is kept."""
    return F.when(c == F.lit(token), F.lit("")).otherwise(c)


def rename_whole_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace a cell whose whole value is a key of ``mapping`` by its value.

    Both the membership test and the lookup are literals, so the expression
    stays inside whole-stage code generation.
    """
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    # The membership test becomes a hashed set lookup, so the common case
    # (no rename) skips the map probe.
    return F.when(c.isin(*mapping.keys()), F.try_element_at(lookup, c)).otherwise(c)


def empty_if_null(c: Column) -> Column:
    """Null becomes ''."""
    return F.coalesce(c, F.lit(""))
