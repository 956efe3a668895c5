"""Quarter summary: quarterly sums of the monthly series, category totals at
quarter ends, and running baseline totals by quarter.

Inputs are typed report rows (``period, net_value, is_tsc, is_peak, basis,
portfolio``) with optional series keys in front, e.g. a store or a region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.functions import parsing, periods
from revline.settings import BASELINE, CUMULATIVE_SUFFIX, PEAK, PORTFOLIO, QUARTER_SUFFIX, TSC

MONTHLY_CLASSES = (BASELINE, PEAK, TSC)


def report_rows(report: DataFrame, key: str = "store_id") -> DataFrame:
    """Typed report rows from a stored monthly report in its text layout.

    Null labels read as ''. Rows repeated for the same key, month and labels
    (a report appended twice) count once: the greatest amount wins, and a flag
    is true if any row with that amount has it. Amounts round half up to cents.
    """
    r = report.select(
        key,
        periods.period_from_text(F.col("sales_date")).alias("period"),
        F.col("net_value_calculated").cast(parsing.AMOUNT).alias("net_value"),
        (F.col("tsc") == "True").alias("is_tsc"),
        (F.col("net_value_ge_9000") == "True").alias("is_peak"),
        F.coalesce(F.col("forecast_basis"), F.lit("")).alias("basis"),
        F.coalesce(F.col("portfolio_category"), F.lit("")).alias("portfolio"),
    )
    return (r.groupBy(key, "period", "basis", "portfolio")
            .agg(F.max(F.struct("net_value", "is_tsc")).alias("t"),
                 F.max(F.struct("net_value", "is_peak")).alias("p"))
            .select(key, "period", F.col("t.net_value").alias("net_value"),
                    F.col("t.is_tsc").alias("is_tsc"), F.col("p.is_peak").alias("is_peak"),
                    "basis", "portfolio"))


def quarter_periods(report: DataFrame, key: str = "store_id") -> DataFrame:
    """Year, calendar quarter and quarter start of each distinct (key, yyyyMM)."""
    d = report.select(key, "sales_date").distinct()
    p = periods.period_from_text(F.col("sales_date"))
    return d.select(key, "sales_date", F.year(p).alias("year"), F.quarter(p).alias("quarter"),
                    periods.quarter_start(p).alias("quarter_start"))


def quarterly_class(rows: DataFrame, basis: str, keys: Sequence[str] = ()) -> DataFrame:
    """Quarterly sum of one monthly series, labelled with its latest month."""
    src = rows.where((F.col("basis") == basis) & (F.col("portfolio") == ""))
    return (src.groupBy(*keys, periods.quarter_start(F.col("period")).alias("q"))
            .agg(F.sum("net_value").cast(parsing.AMOUNT).alias("net_value"),
                 F.max_by(F.struct("period", "is_tsc", "is_peak"), F.col("period")).alias("last"))
            .select(*keys, F.col("last.period").alias("period"), "net_value",
                    F.col("last.is_tsc").alias("is_tsc"), F.col("last.is_peak").alias("is_peak"),
                    F.lit(basis + QUARTER_SUFFIX).alias("basis"), F.lit("").alias("portfolio")))


def portfolio_quarter_end(rows: DataFrame, keys: Sequence[str] = (),
                          portfolio: str = PORTFOLIO) -> DataFrame:
    """Running category totals sampled at months 3, 6, 9 and 12 (never summed)."""
    src = rows.where((F.col("basis") == "") & (F.col("portfolio") == portfolio)
                     & (F.month("period") % 3 == 0))
    return src.select(*keys, "period", "net_value", "is_tsc", "is_peak", "basis",
                      F.lit(portfolio + QUARTER_SUFFIX).alias("portfolio"))


def quarter_summary(rows: DataFrame, keys: Sequence[str] = (), portfolio: str = PORTFOLIO,
                    classes: Sequence[str] = MONTHLY_CLASSES) -> DataFrame:
    """Every monthly row once, plus quarterly sums and quarter-end category totals.

    ``rows`` hold one row per (keys, label, month), as a month summary does.
    Planned as one pass over them: a window per (keys, label, quarter) gives
    each month its quarter's sum and latest month, and every row then emits
    itself, the quarterly row (from the quarter's latest month) and the
    quarter-end category copy. The monthly input is therefore computed once,
    not once per branch of a union.
    """
    q = periods.quarter_start(F.col("period"))
    w = Window.partitionBy(*keys, "basis", "portfolio", q)
    is_class = F.col("basis").isin(*classes) & (F.col("portfolio") == "")
    rows = rows.withColumn("_qsum", F.sum(F.when(is_class, F.col("net_value"))).over(w).cast(parsing.AMOUNT)) \
        .withColumn("_qlast", F.max("period").over(w))
    total, latest = F.col("_qsum"), F.col("_qlast")

    def row(value, basis, port):
        return F.struct(F.col("period").alias("period"), value.alias("net_value"), F.col("is_tsc").alias("is_tsc"),
                        F.col("is_peak").alias("is_peak"), basis.alias("basis"), port.alias("portfolio"))

    out = F.array_compact(F.array(
        row(F.col("net_value").cast(parsing.AMOUNT), F.col("basis"), F.col("portfolio")),
        F.when(is_class & (F.col("period") == latest),
               row(total, F.concat(F.col("basis"), F.lit(QUARTER_SUFFIX)), F.lit(""))),
        F.when((F.col("basis") == "") & (F.col("portfolio") == portfolio) & (F.month("period") % 3 == 0),
               row(F.col("net_value").cast(parsing.AMOUNT), F.col("basis"), F.lit(portfolio + QUARTER_SUFFIX))),
    ))
    return rows.select(*keys, F.explode(out).alias("r")).select(*keys, "r.*")


def baseline_cumulative(quarterly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Running total of the quarterly baseline, in time order, never reset."""
    src = quarterly.where((F.col("basis") == BASELINE + QUARTER_SUFFIX) & (F.col("portfolio") == ""))
    w = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return src.select(*keys, "period", F.sum("net_value").over(w).cast(parsing.AMOUNT).alias("net_value"),
                      "is_tsc", "is_peak", F.lit(BASELINE + CUMULATIVE_SUFFIX).alias("basis"),
                      F.lit("").alias("portfolio"))


def select_series(rows: DataFrame, labels: Sequence[str] = (BASELINE + QUARTER_SUFFIX, TSC + QUARTER_SUFFIX)
                  ) -> DataFrame:
    """Report rows of the given series labels."""
    return rows.where(F.col("basis").isin(*labels))
