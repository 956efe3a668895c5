"""Month summary, quarter summary and forecast report of the whole business,
and the same reports kept per region or market unit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revline.operators import forecast, monthly, quarterly, report_text
from revline.plans.transactions import typed_rows
from revline.settings import BASELINE, PEAK, TSC, ForecastSettings, ReportSettings
from revline.sources.tables import transaction_feed


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed_rows(transaction_feed(spark, folder))


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_rows(_typed(spark, folder))


def filter_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.filter_nonzero(_typed(spark, folder))


def classify_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.classify_revenue(_monthly(spark, folder))


def filter_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.filter_portfolio(_monthly(spark, folder))


def month_periods(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.month_periods(_typed(spark, folder))


def monthly_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_class(_monthly(spark, folder), BASELINE)


def monthly_peak(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_class(_monthly(spark, folder), PEAK)


def monthly_tsc(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_class(_monthly(spark, folder), TSC)


def baseline_floor(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.baseline_floor(monthly.monthly_class(_monthly(spark, folder), BASELINE))


def portfolio_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.portfolio_cumulative(_monthly(spark, folder))


def month_summary_of(typed: DataFrame, keys: Sequence[str] = (),
                     settings: ReportSettings = ReportSettings()) -> DataFrame:
    return monthly.month_summary(monthly.monthly_rows(typed), keys, settings)


def month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly baseline (above the floor), peak, TSC and running Database rows."""
    return month_summary_of(_typed(spark, folder))


def month_summary_by_market_unit(spark: SparkSession, folder: str) -> DataFrame:
    """The month summary per (region, market unit), without the baseline floor."""
    return month_summary_of(_typed(spark, folder), ["region", "market_unit"], ReportSettings(baseline_floor=None))


def quarter_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly.quarter_summary(month_summary(spark, folder))


def forecast_report(quarter_rows: DataFrame, keys: Sequence[str] = (),
                    settings: ForecastSettings = ForecastSettings(), exact: bool = False) -> DataFrame:
    """Quarter report rows, running baseline totals and the scenario rows in cents."""
    return forecast.forecast_report(quarter_rows, keys, settings, exact)


def quarter_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast job for the whole business."""
    return forecast_report(quarter_summary(spark, folder))


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast report in its six-text layout, scenarios at full precision."""
    return report_text.format_report(forecast_report(quarter_summary(spark, folder), exact=True))


def quarter_forecast_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast report per region, without the baseline floor."""
    keys = ["region"]
    months = month_summary_of(_typed(spark, folder), keys, ReportSettings(baseline_floor=None))
    return forecast_report(quarterly.quarter_summary(months, keys), keys)
