"""The five sales jobs as one run: settle, clean, segment, summarise by month
and quarter, forecast.

Jobs are linked only by table locations, which are settings: each job reads
the table the job before it stored, so any job can be rerun alone. Derived
tables are overwritten, so running again on the same input leaves every
table as it was. Rows that a job cannot use are kept aside with a reason.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.operators import cleaning, monthly, quarterly, segmentation, settle, typed
from revline.plans.reports import forecast_report
from revline.schema import BUSINESS_FIELDS, DELIVERY_FIELDS
from revline.settings import ForecastSettings, ReportSettings


@dataclass(frozen=True)
class SalesTables:
    """Locations of the tables the jobs exchange."""

    root: str
    settled: str = "transaction_data_persist"
    clean: str = "transaction_data_sac"
    segmentation: str = "transaction_data_segmentation"
    segmentation_rejects: str = "transaction_data_segmentation_rejects"
    month_rejects: str = "transaction_data_month_rejects"
    month_summary: str = "transaction_data_month_summary"
    quarter_summary: str = "transaction_data_quarter_summary"
    forecast: str = "transaction_data_quarter_forecast"

    def path(self, name: str) -> str:
        return os.path.join(self.root, getattr(self, name))


def _store(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def settle_job(spark: SparkSession, feed: DataFrame, t: SalesTables) -> None:
    _store(settle.settle_mostly_new(feed), t.path("settled"))


def clean_job(spark: SparkSession, t: SalesTables) -> None:
    s = spark.read.parquet(t.path("settled"))
    _store(cleaning.clean_fields(s).select(*DELIVERY_FIELDS, *BUSINESS_FIELDS), t.path("clean"))


def segmentation_job(spark: SparkSession, t: SalesTables) -> None:
    rows = segmentation.segmentation_rows(spark.read.parquet(t.path("clean"))).persist()
    try:
        _store(rows.where(F.col("reject_reason").isNotNull()), t.path("segmentation_rejects"))
        _store(segmentation.customer_segmentation(rows.where(F.col("reject_reason").isNull())),
               t.path("segmentation"))
    finally:
        rows.unpersist()


def month_summary_job(spark: SparkSession, t: SalesTables, settings: ReportSettings = ReportSettings()) -> None:
    rows = typed.type_transactions(spark.read.parquet(t.path("clean"))).persist()
    try:
        _store(typed.rejected(rows), t.path("month_rejects"))
        _store(monthly.month_summary(monthly.monthly_rows(rows), (), settings), t.path("month_summary"))
    finally:
        rows.unpersist()


def quarter_summary_job(spark: SparkSession, t: SalesTables) -> None:
    _store(quarterly.quarter_summary(spark.read.parquet(t.path("month_summary"))), t.path("quarter_summary"))


def forecast_job(spark: SparkSession, t: SalesTables, settings: ForecastSettings = ForecastSettings()) -> None:
    _store(forecast_report(spark.read.parquet(t.path("quarter_summary")), (), settings), t.path("forecast"))


def run_sales_reporting(spark: SparkSession, feed: DataFrame, tables: SalesTables) -> DataFrame:
    """Run the five jobs in order and return the stored forecast report."""
    settle_job(spark, feed, tables)
    clean_job(spark, tables)
    segmentation_job(spark, tables)
    month_summary_job(spark, tables)
    quarter_summary_job(spark, tables)
    forecast_job(spark, tables)
    return spark.read.parquet(tables.path("forecast"))
