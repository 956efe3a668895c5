"""From dropped transaction files to the sales reports."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.plans.jobs import SalesTables, run_sales_reporting
from revline.schema import BUSINESS_FIELDS, DELIVERY_FIELDS
from revline.streaming import ingest
from revline.streaming.batches import read_batches


def keyed_deliveries(landed: DataFrame, files: DataFrame, key: Sequence[str]) -> DataFrame:
    """Landed rows in the shape of the transaction feed; ``pk`` is null where a key column is null or empty.

    Rows arrive in the order of their file's modification time, then its name, then their line. Several key columns are
    joined by hyphens.
    """
    order = files.groupBy("source_file").agg(F.max("modified_at").alias("arrived_at")).withColumn(
        "kafka_partition", F.row_number().over(Window.orderBy("arrived_at", "source_file")))
    filled = [F.when(F.col(c) != "", F.col(c)) for c in key]
    pk = F.when(~F.exists(F.array(*filled), lambda x: x.isNull()), F.concat_ws("-", *filled))
    return landed.join(order, "source_file").select(
        pk.alias("pk"), "kafka_partition", F.col("line_no").cast("bigint").alias("kafka_offset"),
        F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"), *BUSINESS_FIELDS).select(
        *DELIVERY_FIELDS, *BUSINESS_FIELDS)


def report_from_dropped_files(spark: SparkSession, root: str, work: str, key: Sequence[str] = ("sales_order_no",)) -> DataFrame:
    """Land the transaction files in ``root/inbox``, run the five jobs on their rows and return the forecast report.

    All tables lie under ``work``. Malformed lines go to its quarantine and rows without a key to ``without_key``. A later
    run adds the files that have arrived since; without new files it changes no table.
    """
    landed, _ = ingest.ingest_available(spark, root, work)
    files = read_batches(spark, os.path.join(work, "consumed"), ingest.CONSUMED_SCHEMA)
    rows = keyed_deliveries(landed, files, key)
    rows.where("pk IS NULL").write.mode("overwrite").parquet(os.path.join(work, "without_key"))
    return run_sales_reporting(spark, rows.where("pk IS NOT NULL"), SalesTables(root=os.path.join(work, "sales")))
