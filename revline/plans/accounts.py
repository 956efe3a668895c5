"""Rated accounts joined with what other systems know about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.functions.parsing import account_key
from revline.operators import topics
from revline.operators.settle import latest_by_key
from revline.plans.segmentation import customer_segmentation
from revline.sources.tables import feed_records


def account_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated account with its name and key-account manager from the account topic and its web visits.

    Account numbers match whatever their leading zeros. Where several account records share a number, the newest one
    counts. An account that no record names has null names, and one without visits has 0.
    """
    records = feed_records(spark, folder)
    accounts = topics.valid_records(records.where("topic = 'crm_account_persist'"))
    newest = latest_by_key(accounts.select(topics.RECORD_KEY, *topics.RECORD_ORDER, "fields"), [topics.RECORD_KEY],
                           topics.RECORD_ORDER)
    names = newest.select(account_key(F.col("fields.account_id")).alias("account_key"), *topics.RECORD_ORDER, "fields").where(
        "account_key IS NOT NULL").groupBy("account_key").agg(
        F.max_by("fields", F.struct(*topics.RECORD_ORDER)).alias("fields"))
    web = records.where("topic = 'adobe_analytics'").dropDuplicates(["kafka_offset"]).select(
        topics.parsed_fields(F.col("record_value")).alias("fields"))
    count = F.col("fields.Visits")
    visits = web.select(account_key(F.col("fields.AccountId")).alias("account_key"),
                        F.when(count.rlike(r"^[0-9]+\z"), count.try_cast("int")).alias("visits")).where(
        "account_key IS NOT NULL").groupBy("account_key").agg(F.sum("visits").alias("visits"))
    return (customer_segmentation(spark, folder).join(names, "account_key", "left").join(visits, "account_key", "left")
            .select("account_key", F.col("fields.account_name").alias("account_name"),
                    F.col("fields.key_account_manager").alias("key_account_manager"), "rating", "net_value",
                    F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")))
