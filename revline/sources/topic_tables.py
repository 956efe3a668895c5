"""One stored table per persist topic, upserted by appending.

Every batch of records is appended as it comes, in a folder per topic. A table is read as the newest record of each key,
so a batch costs no more than its own records, and records that come again change nothing. Every field that any valid
record of a topic ever brought is a column of its table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.operators import topics
from revline.operators.settle import latest_by_key
from revline.streaming.batches import folder_entries, read_batches, write_batch

RECORDS, DEAD_LETTERS = "records", "dead_letters"
_RECORDS = f"topic string, {topics.RECORD_KEY} string, published_at timestamp_ntz, kafka_offset long, fields map<string,string>"
_DEAD_LETTERS = "topic string, kafka_offset long, reason string, record_value string"


def write_persist_tables(records: DataFrame, root: str, pattern: str = topics.PERSIST_PATTERN) -> None:
    """Write the records of every topic whose whole name matches ``pattern``
    into ``root/topic=<name>``: one folder per topic, written in one job, so a
    new matching topic gets its table without a change here."""
    topics.persist_records(records, pattern).write.mode("overwrite").partitionBy("topic").parquet(root)


def read_topic_table(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"topic={topic}"))


def upsert_persist_tables(records: DataFrame, root: str, batch_id: int | None = None,
                          pattern: str = topics.PERSIST_PATTERN) -> None:
    """Upsert the records of every topic whose whole name matches ``pattern`` into the tables under ``root``.

    Records that a table cannot take go to the dead letters with their reason. A stream passes its ``batch_id``, so a
    repeated batch overwrites its own files; other calls take the next free number.
    """
    spark = records.sparkSession
    if batch_id is None:
        numbers = [int(n.removeprefix("batch=")) for n in folder_entries(spark, os.path.join(root, DEAD_LETTERS))
                   if n.startswith("batch=")]
        batch_id = 1 + max(numbers, default=-1)
    checked = topics.with_validation(topics.persist_records(records, pattern)).persist()
    try:
        valid = checked.where("reason IS NULL").withColumn(topics.RECORD_KEY, F.col("fields")[topics.RECORD_KEY])
        write_batch(valid.select("topic", topics.RECORD_KEY, *topics.RECORD_ORDER, "fields"), os.path.join(root, RECORDS),
                    batch_id, ["topic"])
        write_batch(checked.where("reason IS NOT NULL").select("topic", "kafka_offset", "reason", "record_value"),
                    os.path.join(root, DEAD_LETTERS), batch_id)
    finally:
        checked.unpersist()


def _records(spark: SparkSession, root: str) -> DataFrame:
    """All valid records with the number of their batch."""
    path = os.path.join(root, RECORDS)
    if not folder_entries(spark, path):
        return spark.createDataFrame([], f"{_RECORDS}, batch long")
    return spark.read.schema(f"{_RECORDS}, batch long").parquet(path)


def newest_records(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all topic tables: topic, key and ``fields``, a text map of the key's newest record."""
    newest = latest_by_key(_records(spark, root), ["topic", topics.RECORD_KEY], topics.RECORD_ORDER)
    return newest.select("topic", topics.RECORD_KEY, "fields")


def _topic_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field of a topic with the first batch that brought it."""
    named = _records(spark, root).select("topic", "batch", F.explode(F.map_keys("fields")).alias("field"))
    return named.where(F.col("field") != topics.RECORD_KEY).groupBy("topic", "field").agg(F.min("batch").alias("batch"))


def _columns(fields: Iterable[str]) -> dict[str, str]:
    """Field -> column, named like the field unless that name is taken in any letter case."""
    columns, taken = {}, {topics.RECORD_KEY}
    for field in fields:
        columns[field] = field if field and field.lower() not in taken else f"{field}_{zlib.crc32(field.encode()):08x}"
        taken.add(columns[field].lower())
    return columns


def persist_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Topic -> its table as it is now, with a text column per field. Columns keep their names as others come."""
    fields: dict[str, list[str]] = {r.topic: [] for r in _records(spark, root).select("topic").distinct().collect()}
    for row in _topic_fields(spark, root).orderBy("topic", "batch", "field").collect():
        fields[row.topic].append(row.field)
    newest = newest_records(spark, root)
    return {topic: newest.where(F.col("topic") == topic).select(
        topics.RECORD_KEY, *[F.col("fields")[f].alias(c) for f, c in _columns(names).items()]) for topic, names in fields.items()}


def persist_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """All topic tables as one: a row per topic, key and further column, with the record's value as text."""
    names = _topic_fields(spark, root).groupBy("topic").agg(F.sort_array(F.collect_list("field")).alias("names"))
    return newest_records(spark, root).join(names, "topic").select(
        "topic", topics.RECORD_KEY, "fields", F.explode("names").alias("field")).select(
        "topic", topics.RECORD_KEY, "field", F.col("fields")[F.col("field")].alias("value"))


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Records that no table could take, each once, with the reason."""
    return read_batches(spark, os.path.join(root, DEAD_LETTERS), _DEAD_LETTERS).dropDuplicates(["topic", "kafka_offset"])
