"""Month summary: baseline, peak and TSC revenue by month, and running
category totals.

All four series come out of one aggregation over the transactions: each row
is tagged with every series it belongs to, and one ``groupBy`` over
(keys, series, month) sums them. Only the running total needs a window, and
that window sees one row per month and series, never transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.functions import parsing, periods
from revline.schema import ARRIVAL_ORDER
from revline.settings import BASELINE, PEAK, TSC, ReportSettings

REPORT_COLUMNS = ("period", "net_value", "is_tsc", "is_peak", "basis", "portfolio")
DEFAULTS = ReportSettings()


def month_periods(typed: DataFrame) -> DataFrame:
    """Reporting month of each dated row, as a date and as 'yyyyMM'."""
    d = typed.where(F.col("sales_date").isNotNull())
    return d.select("pk", "sales_date",
                    periods.month_start(F.col("sales_date")).alias("period"),
                    periods.period_text(F.col("sales_date")).alias("period_text"))


def monthly_rows(typed: DataFrame) -> DataFrame:
    """Accepted, non-zero rows with their reporting month."""
    return (typed.where(F.col("reject_reason").isNull() & (F.col("net_value") != 0))
            .withColumn("period", periods.month_start(F.col("sales_date"))))


def filter_nonzero(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_reason").isNull() & (F.col("net_value") != 0)).select("pk", "net_value")


def revenue_classes() -> F.Column:
    """The revenue classes of a row: baseline when both flags are false, peak
    and TSC when their flag is true (a row can be in both)."""
    tsc, peak = F.col("is_tsc"), F.col("is_peak")
    return F.array_compact(F.array(
        F.when(~tsc & ~peak, F.lit(BASELINE)),
        F.when(peak, F.lit(PEAK)),
        F.when(tsc, F.lit(TSC)),
    ))


def classify_revenue(monthly: DataFrame) -> DataFrame:
    """One row per (row, revenue class) the row belongs to."""
    return monthly.select("pk", "period", "net_value", F.explode(revenue_classes()).alias("basis"))


def filter_portfolio(monthly: DataFrame, portfolios: Sequence[str] = DEFAULTS.portfolios) -> DataFrame:
    return monthly.where(F.col("portfolio").isin(*portfolios)).select("pk", "period", "net_value", "portfolio")


def _series_tags(portfolios: Sequence[str]) -> F.Column:
    """(basis, portfolio) labels of every series a row feeds."""
    classes = F.transform(revenue_classes(), lambda b: F.struct(b.alias("basis"), F.lit("").alias("portfolio")))
    cat = F.when(F.col("portfolio").isin(*portfolios),
                 F.array(F.struct(F.lit("").alias("basis"), F.col("portfolio").alias("portfolio")))
                 ).otherwise(F.array())
    return F.concat(classes, cat)


def series_totals(monthly: DataFrame, keys: Sequence[str] = (),
                  portfolios: Sequence[str] = DEFAULTS.portfolios) -> DataFrame:
    """Exact sum and last row's flags per (keys, label, month), all series at once."""
    tagged = monthly.select(*keys, "period", "net_value", "is_tsc", "is_peak", *ARRIVAL_ORDER,
                            F.explode(_series_tags(portfolios)).alias("tag"))
    return (tagged.groupBy(*keys, "tag.basis", "tag.portfolio", "period")
            .agg(F.sum("net_value").alias("net_value"),
                 F.max_by(F.struct("is_tsc", "is_peak"), F.struct(*ARRIVAL_ORDER)).alias("flags"))
            .select(*keys, "period", "net_value", "flags.is_tsc", "flags.is_peak", "basis", "portfolio"))


def _report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, "period", F.col("net_value").cast(parsing.AMOUNT).alias("net_value"),
                     "is_tsc", "is_peak", "basis", "portfolio")


def monthly_class(monthly: DataFrame, basis: str, keys: Sequence[str] = ()) -> DataFrame:
    """Monthly totals of one revenue class ('Basic Forecast', 'PEAK' or 'TSC')."""
    rows = monthly.where(F.array_contains(revenue_classes(), basis))
    out = (rows.groupBy(*keys, "period")
           .agg(F.sum("net_value").alias("net_value"),
                F.max_by(F.struct("is_tsc", "is_peak"), F.struct(*ARRIVAL_ORDER)).alias("flags"))
           .select(*keys, "period", "net_value", "flags.is_tsc", "flags.is_peak",
                   F.lit(basis).alias("basis"), F.lit("").alias("portfolio")))
    return _report(out, keys)


def baseline_floor(report: DataFrame, floor: str | None = DEFAULTS.baseline_floor) -> DataFrame:
    """Drop baseline months at or below the floor; other labels are exempt."""
    if floor is None:
        return report
    keep = (F.col("basis") != BASELINE) | (F.col("net_value") > F.lit(floor).cast(parsing.AMOUNT))
    return report.where(keep)


def running_totals(report: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replace each value by its label's running total over time, never reset."""
    w = (Window.partitionBy(*keys, "basis", "portfolio").orderBy("period")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return report.withColumn("net_value", F.sum("net_value").over(w))


def portfolio_cumulative(monthly: DataFrame, keys: Sequence[str] = (),
                         portfolios: Sequence[str] = DEFAULTS.portfolios) -> DataFrame:
    """Running category revenue by month, carried across year ends."""
    rows = monthly.where(F.col("portfolio").isin(*portfolios))
    per_month = (rows.groupBy(*keys, "portfolio", "period")
                 .agg(F.sum("net_value").alias("net_value"),
                      F.max_by(F.struct("is_tsc", "is_peak"), F.struct(*ARRIVAL_ORDER)).alias("flags"))
                 .select(*keys, "period", "net_value", "flags.is_tsc", "flags.is_peak",
                         F.lit("").alias("basis"), "portfolio"))
    return _report(running_totals(per_month, keys), keys)


def month_summary(monthly: DataFrame, keys: Sequence[str] = (),
                  settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Baseline (above the floor), peak, TSC and running category rows, once each."""
    return summary_from_totals(series_totals(monthly, keys, settings.portfolios), keys, settings)


def summary_from_totals(totals: DataFrame, keys: Sequence[str] = (),
                        settings: ReportSettings = DEFAULTS) -> DataFrame:
    """The month summary from per-month series totals (see ``series_totals``):
    category series become running totals, baseline months get the floor."""
    w = (Window.partitionBy(*keys, "basis", "portfolio").orderBy("period")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    value = F.when(F.col("portfolio") != "", F.sum("net_value").over(w)).otherwise(F.col("net_value"))
    report = _report(totals.withColumn("net_value", value), keys)
    return baseline_floor(report, settings.baseline_floor)
