"""Report exchange files and the report table sink.

Reports travel as comma CSV in a wrapped style: a plain header line, then
each data row's six fields (an empty label written as a quoted empty field)
wrapped as one quoted field with inner quotes doubled, lines ending CR LF.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.operators.report_text import TEXT_COLUMNS
from revline.schema import REPORT_TEXT_FIELDS

HEADER = ",".join(h for h, _ in REPORT_TEXT_FIELDS)
LINE_END = "\r\n"


def _csv_field(c: Column) -> Column:
    """One CSV field: empty as '""', quoted when it holds a comma or quote."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(c.isNull() | (c == ""), F.lit('""'))
            .when(c.contains(",") | c.contains('"'), quoted).otherwise(c))


def wrapped_lines(rendered: DataFrame) -> DataFrame:
    """One text line per report row, in the wrapped style."""
    inner = F.concat_ws(",", *[_csv_field(F.col(c)) for c in TEXT_COLUMNS])
    wrapped = F.concat(F.lit('"'), F.replace(inner, F.lit('"'), F.lit('""')), F.lit('"'))
    return rendered.select(wrapped.alias("value"))


def _header_prepender(header: str):
    """A per-partition function (pickled by value) that starts its output with ``header``."""
    def prepend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for pdf in batches:
            if first:
                yield pd.DataFrame({"value": [header]})
                first = False
            yield pdf
    return prepend


def write_wrapped_report(rendered: DataFrame, path: str) -> None:
    """Write a rendered report as wrapped CSV; every part file starts with the header."""
    lines = wrapped_lines(rendered).mapInPandas(_header_prepender(HEADER), "value string")
    lines.write.mode("overwrite").option("lineSep", LINE_END).text(path)


def read_wrapped_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a wrapped (or plain) CSV report back into its six strings.

    The outer quoting is undone first, then the six comma fields are parsed.
    Empty labels come back as '', never null.
    """
    lines = spark.read.option("lineSep", LINE_END).text(path).where(F.col("value") != HEADER)
    v = F.col("value")
    wrapped = v.startswith('"') & v.endswith('"') & ~v.startswith('""')
    inner = F.when(wrapped, F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))
                   ).otherwise(v)
    schema = ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    parsed = lines.select(F.from_csv(inner, schema, {"sep": ",", "quote": '"', "escape": '"'}).alias("r"))
    return parsed.select(*[F.coalesce(F.col(f"r.{c}"), F.lit("")).alias(c) for c in TEXT_COLUMNS])


def append_rows(report: DataFrame, table: str) -> None:
    """Append report rows to the report table: plain inserts, never clearing it."""
    report.write.mode("append").parquet(table)


def jdbc_append(report: DataFrame, url: str, table: str, batch_size: int = 200,
                properties: dict[str, str] | None = None) -> None:
    """Append report rows to a database table with batched plain inserts."""
    (report.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))
