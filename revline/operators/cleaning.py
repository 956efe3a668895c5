"""The cleaning job: projection and whole-cell text rules, no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import text
from revline.schema import BUSINESS_FIELDS, CLEANING_ORDER, DELIVERY_FIELDS
from revline.settings import COUNTRY_RENAMES, PLACEHOLDER


def project_transactions(df: DataFrame) -> DataFrame:
    """Delivery columns, then the 33 business fields in cleaning order, by name.

    Extra columns are dropped; the input's column order does not matter.
    """
    return df.select(*DELIVERY_FIELDS, *CLEANING_ORDER)


def _map_fields(df: DataFrame, fields: Sequence[str], fn) -> DataFrame:
    wanted = set(fields)
    return df.select(*[fn(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def normalize_amounts(df: DataFrame, column: str = "net_value_calculated") -> DataFrame:
    """German amount text to dot-decimal text in ``column``."""
    return _map_fields(df, [column], text.german_amount_to_dot)


def blank_placeholders(df: DataFrame, fields: Sequence[str] = BUSINESS_FIELDS,
                       token: str = PLACEHOLDER) -> DataFrame:
    """A field exactly equal to the placeholder becomes ''."""
    return _map_fields(df, fields, lambda c: text.blank_placeholder(c, token))


def harmonize_countries(df: DataFrame, fields: Sequence[str] = BUSINESS_FIELDS,
                        mapping: Mapping[str, str] = COUNTRY_RENAMES) -> DataFrame:
    """Rename old country spellings wherever a whole field equals one."""
    return _map_fields(df, fields, lambda c: text.rename_whole_values(c, mapping))


def fill_missing_text(df: DataFrame, fields: Sequence[str] = BUSINESS_FIELDS) -> DataFrame:
    """Null fields become ''."""
    return _map_fields(df, fields, text.empty_if_null)


def clean_fields(df: DataFrame, fields: Sequence[str] = BUSINESS_FIELDS,
                 mapping: Mapping[str, str] = COUNTRY_RENAMES,
                 token: str = PLACEHOLDER) -> DataFrame:
    """Amounts, placeholders, country names, nulls, in that order, in one projection.

    When no rename touches the placeholder (neither as old nor as new value),
    blanking it and renaming are one lookup in a single literal map, so each
    cell costs one map probe: ``coalesce(map[x], x, '')``.
    """
    wanted = set(fields)
    independent = token not in mapping and token not in mapping.values() and "" not in mapping
    lookup = {token: "", **mapping} if independent else None

    def clean(name: str):
        c = F.col(name)
        if name == "net_value_calculated":
            c = text.german_amount_to_dot(c)
        if lookup is not None:
            return text.empty_if_null(text.rename_whole_values(c, lookup)).alias(name)
        c = text.blank_placeholder(c, token)
        c = text.rename_whole_values(c, mapping)
        return text.empty_if_null(c).alias(name)

    return df.select(*[clean(c) if c in wanted else F.col(c) for c in df.columns])
