"""Upsert semantics: keep the newest delivery of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.schema import ARRIVAL_ORDER

#: Marks that tell which keys may have come more than once: 64 in a number, so a million numbers at most are broadcast.
KEY_MARKS = 1 << 26


def latest_by_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the row that is last in ``order``, all columns unchanged.

    Rows are dealt by key before they are sorted. A task that reads a large
    file split would otherwise sort all of its wide rows first and spill most
    of them, to drop the few that the same split supersedes. Rows that tie on
    the whole order are copies of each other, so the choice among them does
    not matter.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.repartition(*keys).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def settle_transactions(feed: DataFrame) -> DataFrame:
    """The settled transaction table: each pk's newest delivery."""
    return latest_by_key(feed, ["pk"]).select(*feed.columns)


def settle_mostly_new(feed: DataFrame) -> DataFrame:
    """The rows of ``settle_transactions``, for large feeds with few corrections.

    Whole rows are shuffled only if their key may have come more than once.
    A first pass over the keys alone marks these by hash. Keys that share a
    mark by chance are settled too, which changes nothing. The feed is read
    several times, so it should be a stored table.
    """
    mark = F.pmod(F.xxhash64("pk"), F.lit(KEY_MARKS))
    repeated = feed.groupBy(F.xxhash64("pk").alias("hash")).count().where("count > 1").select(
        F.pmod("hash", F.lit(KEY_MARKS)).alias("_mark"))
    marks = repeated.groupBy(F.expr("_mark div 64").alias("_group")).agg(
        F.expr("bit_or(shiftleft(1L, int(_mark % 64)))").alias("_bits"))
    rows = feed.withColumn("_mark", mark).withColumn("_group", F.expr("_mark div 64")).join(F.broadcast(marks), "_group", "left")
    again = F.expr("coalesce(shiftright(_bits, int(_mark % 64)) & 1, 0) = 1")
    once = rows.where(~again).select(*feed.columns)
    return once.unionByName(settle_transactions(rows.where(again).select(*feed.columns)))
