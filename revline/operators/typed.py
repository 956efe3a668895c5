"""Typing of clean transaction text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import parsing

TYPED_COLUMNS = (
    "pk", "kafka_partition", "kafka_offset", "arrived_at", "sales_date",
    "account_id", "net_value", "txn_count", "is_tsc", "is_peak", "portfolio",
    "market_unit", "region", "reject_reason",
)


def type_transactions(clean: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Date, exact amount, count and flags from clean text, with a reject reason and the ``extra`` columns as they are.

    Every row is kept; ``reject_reason`` is 'sales_date' or 'net_value' when
    that field cannot be read, so a job can set such rows aside.
    """
    d = parsing.sales_date(F.col("sales_date"))
    v = parsing.exact_amount(F.col("net_value_calculated"))
    typed = clean.select(
        "pk", "kafka_partition", "kafka_offset", "arrived_at",
        d.alias("sales_date"),
        "account_id",
        v.alias("net_value"),
        parsing.whole_count(F.col("number_of_transactions")).alias("txn_count"),
        parsing.flag(F.col("tsc")).alias("is_tsc"),
        parsing.flag(F.col("net_value_ge_9000")).alias("is_peak"),
        F.col("portfolio_category").alias("portfolio"),
        "market_unit", "region", *extra,
    )
    reason = (F.when(F.col("sales_date").isNull(), F.lit("sales_date"))
              .when(F.col("net_value").isNull(), F.lit("net_value")))
    return typed.withColumn("reject_reason", reason)


def rejected(typed: DataFrame) -> DataFrame:
    """Typed rows set aside, with their reason."""
    return typed.where(F.col("reject_reason").isNotNull())
