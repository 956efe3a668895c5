"""Stored tables of the sales feed, read from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def transaction_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of the transaction topic: pk, partition, offset, arrival time, 33 fields."""
    return read_table(spark, folder, "txn_feed")


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the broker's other topics."""
    return read_table(spark, folder, "feed_records")


def drop_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the files in the ingest drop folder, one row per line."""
    return read_table(spark, folder, "drop_files")


def month_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored monthly store reports in their six-text layout plus store_id."""
    return read_table(spark, folder, "month_report")


def month_report_2020(spark: SparkSession, folder: str) -> DataFrame:
    """The stores' monthly reports of the quarter after ``month_report``, in the same layout."""
    return read_table(spark, folder, "month_report_2020")


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
              predicate: str | None = None, partition_column: str | None = None,
              bounds: tuple[int, int] | None = None, partitions: int = 1,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table, split into ``partitions`` ranges of a numeric column.

    Column choice and the predicate are ordinary DataFrame operations, so
    Spark pushes them into the database query.
    """
    props = dict(properties or {})
    if partition_column and bounds and partitions > 1:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if columns:
        df = df.select(*columns)
    if predicate:
        df = df.where(predicate)
    return df
