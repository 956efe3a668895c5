"""Weights, scores and ratings of the customer segmentation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revline.settings import SegmentationRules

WEIGHT = "decimal(2,1)"
SCORE = "decimal(38,4)"


def relation_weight(c: Column, rules: SegmentationRules) -> Column:
    """Weight of the exact relation text; unknown or blank text weighs 0."""
    lookup = F.create_map(*[F.lit(x) for kv in rules.relation_weights.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), F.lit("0")).cast(WEIGHT)


def employee_weight(c: Column, rules: SegmentationRules) -> Column:
    """Company size weight: exact large and small bands, 3 for anything else."""
    return (F.when(c == rules.large_company, F.lit(rules.large_weight))
            .when(c == rules.small_company, F.lit(rules.small_weight))
            .otherwise(F.lit(rules.other_size_weight)))


def industry_weight(c: Column, rules: SegmentationRules) -> Column:
    """Weight of the exact industry text; unknown or blank text weighs 0."""
    lookup = F.create_map(*[F.lit(x) for kv in rules.industry_weights.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), F.lit(0))


def frequency_weight(total: Column, rules: SegmentationRules) -> Column:
    """Weight of an account's summed transaction count, by band."""
    expr = None
    for bound, weight in rules.frequency_bands:
        w = F.lit(weight).cast(WEIGHT)
        expr = F.when(total < bound, w) if expr is None else expr.when(total < bound, w)
    top = F.lit(rules.top_frequency_weight).cast(WEIGHT)
    return top if expr is None else expr.otherwise(top)


def score(industry_w: Column, employee_w: Column, relation_w: Column,
          frequency_w: Column, net_value: Column) -> Column:
    """Exact decimal score: the product of the four weights and the net value."""
    weights = (industry_w * employee_w).cast("decimal(4,0)") * relation_w * frequency_w
    return (weights.cast("decimal(8,2)") * net_value).cast(SCORE)


def rating(s: Column, rules: SegmentationRules) -> Column:
    """'C' below the lower cut, 'B' below the upper cut, else 'A'."""
    return (F.when(s < F.lit(rules.cut_b).cast(SCORE), F.lit("C"))
            .when(s < F.lit(rules.cut_a).cast(SCORE), F.lit("B"))
            .otherwise(F.lit("A")))


def is_kept_account(c: Column, rules: SegmentationRules) -> Column:
    """False for internal account ids (prefix A or D) and the excluded ids."""
    internal = F.lit(False)
    for p in rules.internal_prefixes:
        internal = internal | c.startswith(p)
    return ~(internal | c.isin(*rules.excluded_ids))
