"""Queries over the broker's topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revline.operators import topics
from revline.sources import topic_tables
from revline.sources.tables import feed_records
from revline.sources.work_folder import fresh_path


def topic_fanout_persist(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every topic ending in 'persist', each (topic, offset) once."""
    return topics.persist_records(feed_records(spark, folder))


def sink_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return topics.dead_letters(topics.persist_records(feed_records(spark, folder)))


def upsert_crm_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return topics.crm_accounts(feed_records(spark, folder))


def upsert_leads(spark: SparkSession, folder: str) -> DataFrame:
    return topics.leads(feed_records(spark, folder))


def persist_topic_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every persist topic into its own new table and return all their cells."""
    root = fresh_path(spark, "topics")
    topic_tables.upsert_persist_tables(feed_records(spark, folder), root)
    return topic_tables.persist_table_cells(spark, root)
