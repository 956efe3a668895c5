"""Quarter summaries and forecasts for every store, from stored monthly reports.

Every operator is keyed by ``store_id``: stores are independent series, so the
work partitions by store and grows linearly with the number of stores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.operators import forecast, quarterly
from revline.plans.reports import forecast_report
from revline.settings import BASELINE, PEAK, TSC, ForecastSettings
from revline.sources.tables import month_report, month_report_2020
from revline.sources.work_folder import fresh_path

KEYS = ["store_id"]
SUMMARY_TABLE = "store_quarter_summary"
FORECAST_TABLE = "store_quarter_forecast"


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly.report_rows(month_report(spark, folder), "store_id")


def quarter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter summary of every store. It holds every store of the report, so every store gets a series."""
    return quarterly.quarter_summary(report_rows(spark, folder), KEYS)


def write_store_reports(report: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store the quarter summary and the forecast report of every store under ``root`` and return both tables.

    The forecast starts from the stored summary. Writing again from the same monthly report leaves both tables as they were.
    """
    spark = report.sparkSession
    summary, forecasts = os.path.join(root, SUMMARY_TABLE), os.path.join(root, FORECAST_TABLE)
    quarterly.quarter_summary(quarterly.report_rows(report, "store_id"), KEYS).write.mode("overwrite").parquet(summary)
    forecast_report(spark.read.parquet(summary), KEYS).write.mode("overwrite").parquet(forecasts)
    return spark.read.parquet(summary), spark.read.parquet(forecasts)


def store_quarter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter summary of every store, stored in a new table."""
    table = os.path.join(fresh_path(spark, "stores"), SUMMARY_TABLE)
    quarter_rows(spark, folder).write.parquet(table)
    return spark.read.parquet(table)


def quarter_periods(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly.quarter_periods(month_report(spark, folder), "store_id")


def quarterly_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly.quarterly_class(report_rows(spark, folder), BASELINE, KEYS)


def quarterly_tsc(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly.quarterly_class(report_rows(spark, folder), TSC, KEYS)


def quarterly_peak(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly.quarterly_class(report_rows(spark, folder), PEAK, KEYS)


def portfolio_quarter_end(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly.portfolio_quarter_end(report_rows(spark, folder), KEYS)


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly.select_series(quarter_rows(spark, folder))


def baseline_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly.baseline_cumulative(quarterly.quarterly_class(report_rows(spark, folder), BASELINE, KEYS), KEYS)


def dense_series(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.dense_series(quarter_rows(spark, folder), KEYS)


def attach_tsc_offset(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.tsc_offset(quarter_rows(spark, folder), KEYS)


def _inputs(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_inputs(quarter_rows(spark, folder), KEYS)


def series_level_trend(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.series_level_trend(forecast.dense_series(quarter_rows(spark, folder), KEYS), KEYS)


def seasonal_indices(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.seasonal_indices(forecast.dense_series(quarter_rows(spark, folder), KEYS), KEYS)


def holt_winters_states(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.holt_winters_states(forecast.dense_series(quarter_rows(spark, folder), KEYS), KEYS)


def holt_winters_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.holt_winters_forecast(forecast.dense_series(quarter_rows(spark, folder), KEYS), KEYS)


def scenario_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.scenario_forecast(_inputs(spark, folder), KEYS)


def store_quarter_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter report, running baseline totals and three scenarios for every store, stored in new tables."""
    return write_store_reports(month_report(spark, folder), fresh_path(spark, "stores"))[1]


def fit_smoothing_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: Holt-Winters smoothing parameters fitted to its own history."""
    return forecast.fit_smoothing_parameters(forecast.dense_series(quarter_rows(spark, folder), KEYS), KEYS)


def store_forecast_accuracy(spark: SparkSession, folder: str, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Per store: the scenario forecasts for 2020Q1 from the reports before it, the forecast with parameters fitted to
    the store, and the quarter's actual baseline revenue.

    The fitted forecast takes uplift and TSC offset from the median scenario. It and the parameters are null for a store
    without a usable fit; the actual value is null for a store without baseline revenue in that quarter.
    """
    inputs = _inputs(spark, folder)
    low, median, high = settings.scenarios
    fixed = forecast.scenario_forecast(inputs, KEYS, settings).groupBy("store_id").agg(
        *[F.max(F.when(F.col("basis") == s.name, F.col("net_value"))).alias(f"forecast_{name}")
          for s, name in ((low, "min"), (median, "median"), (high, "max"))])
    fitted = forecast.fit_smoothing_parameters(inputs, KEYS, settings)
    value = F.lit(float(median.uplift)) + F.col("tsc_offset").cast("double") + F.col("next_forecast")
    later = quarterly.report_rows(month_report_2020(spark, folder), "store_id")
    actual = quarterly.quarterly_class(later, BASELINE, KEYS).select("store_id", F.col("net_value").alias("actual"))
    return (inputs.select("store_id", "tsc_offset").join(fixed, "store_id").join(fitted, "store_id")
            .join(actual, "store_id", "left")
            .select("store_id", "actual", "forecast_min", "forecast_median", "forecast_max", value.alias("forecast_fitted"),
                    F.col("alpha_level").alias("alpha"), F.col("beta_season").alias("beta"),
                    F.col("gamma_trend").alias("gamma")))
