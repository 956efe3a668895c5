"""Streaming sink for persist topics: every topic whose name ends in
'persist' is upserted into its own table keyed by ``postgres_pk`` (newest
record by publish time and offset wins), and records the upsert cannot
accept go to the dead letters with their reason."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revline.operators import topics
from revline.sources import topic_tables


class TopicUpsertJob:
    """Keeps the topic tables under ``root`` current. They lie there together with the saved progress."""

    def __init__(self, spark: SparkSession, root: str, pattern: str = topics.PERSIST_PATTERN):
        self.spark, self.root, self.pattern = spark, root, pattern

    def start(self, stream: DataFrame, available_now: bool = False, interval: str = "3 seconds") -> StreamingQuery:
        """Start or resume the job on a stream of records."""
        writer = (stream.writeStream.option("checkpointLocation", os.path.join(self.root, "_checkpoint"))
                  .foreachBatch(lambda batch, number: topic_tables.upsert_persist_tables(batch, self.root, number, self.pattern)))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def cells(self) -> DataFrame:
        """All tables as one, a row per topic, key and further column."""
        return topic_tables.persist_table_cells(self.spark, self.root)

    def records(self, topic: str, fields: Sequence[str]) -> DataFrame:
        """The topic's table with the given fields as text columns."""
        rows = topic_tables.newest_records(self.spark, self.root).where(F.col("topic") == topic)
        return rows.select(topics.RECORD_KEY, *[F.col("fields")[f].alias(f) for f in fields])

    def accounts(self) -> DataFrame:
        return self.records("crm_account_persist", topics.ACCOUNT_FIELDS)

    def leads(self) -> DataFrame:
        return self.records("lead_persist", topics.LEAD_FIELDS).withColumn("score", topics.whole_number(F.col("score")))

    def dead_letters(self) -> DataFrame:
        return topic_tables.dead_letters(self.spark, self.root).select("topic", "kafka_offset", "reason")
