"""Customer segmentation: weighted scores and A/B/C ratings per account.

The whole job is one aggregation keyed by the numeric account: sums, the
first row's profile (``min_by``) and the last row's record (``max_by``) are
computed in the same pass, with a partial aggregation before the shuffle so
that one very large account does not land whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.functions import parsing, weights
from revline.schema import ARRIVAL_ORDER
from revline.settings import SegmentationRules

RULES = SegmentationRules()

SEGMENTATION_INPUT = (
    "pk", "sales_date", "account_id", "selling_motion", "net_value_calculated",
    "number_of_transactions", "sap_relation", "number_of_employees", "industry",
)

SEGMENTATION_COLUMNS = (
    "account_key", "account_id", "rating", "score", "n_customers", "net_value",
    "txn_total", "last_txn_count", "sap_relation", "number_of_employees", "industry",
)


def _arrival():
    return F.struct(*ARRIVAL_ORDER)


def scan_segmentation_input(clean: DataFrame, rules: SegmentationRules = RULES) -> DataFrame:
    """The eight columns segmentation reads, without internal and excluded accounts."""
    return clean.where(weights.is_kept_account(F.col("account_id"), rules)).select(*SEGMENTATION_INPUT)


def filter_accounts(clean: DataFrame, rules: SegmentationRules = RULES) -> DataFrame:
    """Per distinct account id: its row count and whether segmentation keeps it."""
    return (clean.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("account_id", "n_rows",
                    weights.is_kept_account(F.col("account_id"), rules).alias("kept")))


def canonical_accounts(clean: DataFrame, rules: SegmentationRules = RULES) -> DataFrame:
    """Kept rows with the numeric account key of their id (null if not all digits)."""
    kept = clean.where(weights.is_kept_account(F.col("account_id"), rules))
    return kept.select("pk", "account_id", parsing.account_key(F.col("account_id")).alias("account_key"))


def segmentation_rows(clean: DataFrame, rules: SegmentationRules = RULES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Kept rows typed for segmentation, each with a reject reason or null, and the ``extra`` columns as they are.

    A row is rejected when its account id is not a number ('account_id'), its
    amount cannot be read ('net_value') or its count is not a whole number
    ('txn_count').
    """
    rows = clean.where(weights.is_kept_account(F.col("account_id"), rules)).select(
        *ARRIVAL_ORDER, *extra, "pk", "account_id",
        parsing.account_key(F.col("account_id")).alias("account_key"),
        parsing.exact_amount(F.col("net_value_calculated")).alias("net_value"),
        parsing.whole_count(F.col("number_of_transactions")).alias("txn_count"),
        "sap_relation", "number_of_employees", "industry",
        parsing.sales_date(F.col("sales_date")).alias("sales_date"),
    )
    return rows.withColumn("reject_reason", reject_reason(F.col("account_key"), F.col("net_value"), F.col("txn_count")))


def reject_reason(account_key: Column, net_value: Column, txn_count: Column) -> Column:
    """Why segmentation cannot use a row, or null."""
    return (F.when(account_key.isNull(), F.lit("account_id"))
            .when(net_value.isNull(), F.lit("net_value"))
            .when(txn_count.isNull(), F.lit("txn_count")))


def valid_segmentation_rows(clean: DataFrame, rules: SegmentationRules = RULES,
                            extra: tuple[str, ...] = ()) -> DataFrame:
    return segmentation_rows(clean, rules, extra).where(F.col("reject_reason").isNull())


def account_totals(rows: DataFrame) -> DataFrame:
    """Exact net value, summed count and row count per account key."""
    return rows.groupBy("account_key").agg(
        F.sum("net_value").cast(parsing.AMOUNT).alias("net_value"),
        F.sum("txn_count").cast("bigint").alias("txn_total"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def account_first_profile(rows: DataFrame) -> DataFrame:
    """The first row in arrival order of each account: its profile fields."""
    first = F.min_by(F.struct("pk", "sap_relation", "number_of_employees", "industry", "sales_date"),
                     _arrival()).alias("f")
    return rows.groupBy("account_key").agg(first).select(
        "account_key", F.col("f.pk").alias("first_pk"), "f.sap_relation",
        "f.number_of_employees", "f.industry", "f.sales_date")


def account_last_record(rows: DataFrame) -> DataFrame:
    """The last row in arrival order of each account, shown as one customer."""
    last = F.max_by(F.struct("pk", "account_id", "sap_relation", "number_of_employees",
                             "industry", "txn_count"), _arrival()).alias("l")
    return rows.groupBy("account_key").agg(last).select(
        "account_key", F.col("l.pk").alias("last_pk"), "l.account_id", "l.sap_relation",
        "l.number_of_employees", "l.industry", F.col("l.txn_count").alias("last_txn_count"),
        F.lit(1).alias("n_customers"))


def relation_weights(clean: DataFrame, rules: SegmentationRules = RULES) -> DataFrame:
    return clean.select("pk", "sap_relation",
                        weights.relation_weight(F.col("sap_relation"), rules).alias("relation_weight"))


def size_weights(clean: DataFrame, rules: SegmentationRules = RULES) -> DataFrame:
    return clean.select("pk", "number_of_employees",
                        weights.employee_weight(F.col("number_of_employees"), rules).alias("employee_weight"))


def industry_weights(clean: DataFrame, rules: SegmentationRules = RULES) -> DataFrame:
    return clean.select("pk", "industry",
                        weights.industry_weight(F.col("industry"), rules).alias("industry_weight"))


def frequency_weights(totals: DataFrame, rules: SegmentationRules = RULES) -> DataFrame:
    return totals.select("account_key", "txn_total",
                         weights.frequency_weight(F.col("txn_total"), rules).alias("frequency_weight"))


def _account_aggregate(rows: DataFrame) -> DataFrame:
    """Sums, first profile and last record of every account, in one aggregation."""
    return rows.groupBy("account_key").agg(
        F.sum("net_value").cast(parsing.AMOUNT).alias("net_value"),
        F.sum("txn_count").cast("bigint").alias("txn_total"),
        F.min_by(F.struct("sap_relation", "number_of_employees", "industry"), _arrival()).alias("f"),
        F.max_by(F.struct("account_id", "sap_relation", "number_of_employees", "industry", "txn_count"),
                 _arrival()).alias("l"),
    )


def _score(rules: SegmentationRules):
    return weights.score(
        weights.industry_weight(F.col("f.industry"), rules),
        weights.employee_weight(F.col("f.number_of_employees"), rules),
        weights.relation_weight(F.col("f.sap_relation"), rules),
        weights.frequency_weight(F.col("txn_total"), rules),
        F.col("net_value"),
    )


def customer_scores(rows: DataFrame, rules: SegmentationRules = RULES) -> DataFrame:
    """Score per account: first-row weights x frequency weight x total net value."""
    return _account_aggregate(rows).select("account_key", _score(rules).alias("score"))


def abc_ratings(scores: DataFrame, rules: SegmentationRules = RULES) -> DataFrame:
    return scores.select("account_key", "score", weights.rating(F.col("score"), rules).alias("rating"))


def partial_accounts(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (keys, account): sums and the first and last row, each carrying its
    arrival position, so that partials of one account can be combined later."""
    arrival = [F.col(c) for c in ARRIVAL_ORDER]
    return rows.groupBy(*keys, "account_key").agg(
        F.sum("net_value").alias("net_value"),
        F.sum("txn_count").cast("bigint").alias("txn_total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(F.struct(F.struct(*arrival).alias("at"), "sap_relation", "number_of_employees", "industry"),
                 _arrival()).alias("f"),
        F.max_by(F.struct(F.struct(*arrival).alias("at"), "account_id", "sap_relation", "number_of_employees",
                          "industry", "txn_count"), _arrival()).alias("l"),
    )


def combine_partials(partials: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Account totals, first and last rows from partials of the same (keys, account)."""
    return partials.groupBy(*keys, "account_key").agg(
        F.sum("net_value").cast(parsing.AMOUNT).alias("net_value"),
        F.sum("txn_total").cast("bigint").alias("txn_total"),
        F.min_by("f", F.col("f.at")).alias("f"),
        F.max_by("l", F.col("l.at")).alias("l"),
    )


def rate_accounts(agg: DataFrame, rules: SegmentationRules = RULES, keys: tuple[str, ...] = ()) -> DataFrame:
    """Scores and ratings from account aggregates (net_value, txn_total, first
    row ``f`` and last row ``l``)."""
    agg = agg.withColumn("score", _score(rules))
    return agg.select(
        *keys, "account_key", F.col("l.account_id").alias("account_id"),
        weights.rating(F.col("score"), rules).alias("rating"), "score",
        F.lit(1).alias("n_customers"), "net_value", "txn_total",
        F.col("l.txn_count").alias("last_txn_count"), F.col("l.sap_relation").alias("sap_relation"),
        F.col("l.number_of_employees").alias("number_of_employees"),
        F.col("l.industry").alias("industry"),
    )


def customer_segmentation(rows: DataFrame, rules: SegmentationRules = RULES) -> DataFrame:
    """One rated row per account: score, totals and the last row's attributes."""
    return rate_accounts(_account_aggregate(rows), rules)
