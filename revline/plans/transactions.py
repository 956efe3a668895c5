"""Settling, cleaning and typing of the transaction feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.functions import parsing, weights
from revline.operators import cleaning, segmentation, settle, typed
from revline.schema import BUSINESS_FIELDS, DELIVERY_FIELDS
from revline.sources.tables import transaction_feed


def settled(feed: DataFrame) -> DataFrame:
    return settle.settle_transactions(feed)


def cleaned(feed: DataFrame, settled_by: Callable[[DataFrame], DataFrame] = settle.settle_transactions) -> DataFrame:
    """Settle by pk, then clean every business field; delivery columns unchanged."""
    return cleaning.clean_fields(settled_by(feed)).select(*DELIVERY_FIELDS, *BUSINESS_FIELDS)


def typed_rows(feed: DataFrame) -> DataFrame:
    return typed.type_transactions(cleaned(feed))


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each pk's newest delivery, all 37 columns unchanged."""
    return settled(transaction_feed(spark, folder))


def project_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.project_transactions(transaction_feed(spark, folder))


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    feed = transaction_feed(spark, folder)
    return feed.select("kafka_partition", "kafka_offset",
                       F.col("net_value_calculated").alias("net_value_raw"),
                       cleaning.text.german_amount_to_dot(F.col("net_value_calculated")).alias("net_value_text"))


def _per_field(spark: SparkSession, folder: str, op) -> DataFrame:
    feed = transaction_feed(spark, folder).select("pk", "kafka_partition", "kafka_offset", *BUSINESS_FIELDS)
    return op(feed)


def blank_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    return _per_field(spark, folder, cleaning.blank_placeholders)


def harmonize_countries(spark: SparkSession, folder: str) -> DataFrame:
    return _per_field(spark, folder, cleaning.harmonize_countries)


def fill_missing_text(spark: SparkSession, folder: str) -> DataFrame:
    return _per_field(spark, folder, cleaning.fill_missing_text)


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job's output: settled, amounts normalised, placeholders blanked,
    countries renamed, nulls filled.

    It returns whole rows, so only those of keys that came more than once are shuffled.
    """
    return cleaned(transaction_feed(spark, folder), settle.settle_mostly_new)


def type_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return typed_rows(transaction_feed(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each job sets aside, by job and reason: the month summary rejects
    unreadable dates and amounts; segmentation rejects non-numeric account ids,
    amounts and counts (internal accounts are excluded, not rejected)."""
    rows = typed.type_transactions(cleaned(transaction_feed(spark, folder)))
    account = F.col("account_id")
    segmentation_reason = F.when(weights.is_kept_account(account, segmentation.RULES), segmentation.reject_reason(
        parsing.account_key(account), F.col("net_value"), F.col("txn_count")))
    reasons = F.array(F.struct(F.lit("month_summary").alias("job"), F.col("reject_reason").alias("reason")),
                      F.struct(F.lit("segmentation").alias("job"), segmentation_reason.alias("reason")))
    return (rows.select(F.explode(reasons).alias("r")).select("r.*").where("reason IS NOT NULL")
            .groupBy("job", "reason").agg(F.count(F.lit(1)).alias("n_rows")))
