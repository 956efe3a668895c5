"""The six-text exchange layout of a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.functions import periods

TEXT_COLUMNS = ("sales_date", "net_value_calculated", "tsc", "net_value_ge_9000",
                "forecast_basis", "portfolio_category")


def plain_double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, written without exponent.

    Spark renders a double with its shortest round-trip digits, in scientific
    form from 1e7 upwards and below 1e-3; the digits are shifted back here.
    """
    s = c.cast("string")
    m = F.regexp_extract(s, r"^(-?)([0-9])\.?([0-9]*)E(-?[0-9]+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)([0-9])\.?([0-9]*)E(-?[0-9]+)$", 1)
    digits = F.concat(F.regexp_extract(s, r"^(-?)([0-9])\.?([0-9]*)E(-?[0-9]+)$", 2),
                      F.regexp_extract(s, r"^(-?)([0-9])\.?([0-9]*)E(-?[0-9]+)$", 3))
    digits = F.regexp_replace(digits, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(s, r"^(-?)([0-9])\.?([0-9]*)E(-?[0-9]+)$", 4).try_cast("int")
    n = F.length(digits)
    point = exp + 1
    positive = F.when(n <= point, F.concat(F.rpad(digits, point, "0"), F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    body = F.when(exp >= 0, positive).otherwise(negative)
    expanded = F.concat(sign, body)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(m == "", s)
            .otherwise(expanded))


def flag_text(c: Column) -> Column:
    return F.when(c, F.lit("True")).when(~c, F.lit("False")).otherwise(F.lit(""))


def format_report(report: DataFrame, exact: str | None = "exact_value") -> DataFrame:
    """Six strings per row: yyyyMM, amount text, 'True'/'False' flags, labels.

    Decimal amounts print with two decimals and no grouping. Where ``exact``
    holds a double (scenario rows), it prints at full precision instead.
    """
    has_exact = exact is not None and exact in report.columns
    df = report
    amount = F.col("net_value").cast("decimal(18,2)").cast("string")
    if has_exact:
        amount = F.coalesce(plain_double_text(F.col(exact)), amount)
    return df.select(
        periods.period_text(F.col("period")).alias("sales_date"),
        F.coalesce(amount, F.lit("")).alias("net_value_calculated"),
        flag_text(F.col("is_tsc")).alias("tsc"),
        flag_text(F.col("is_peak")).alias("net_value_ge_9000"),
        F.coalesce(F.col("basis"), F.lit("")).alias("forecast_basis"),
        F.coalesce(F.col("portfolio"), F.lit("")).alias("portfolio_category"),
    )
