"""Removal of lines that an earlier document of the corpus holds too.

Every line becomes a 128-bit hash with its document and line number. The hashes are dealt to tasks by range and sorted
by document and line within, so a task streams past each line's first occurrence and marks the later ones. Lines that
stand in a large share of all documents would fill one such range: the most frequent hashes, a fixed number of them, are
settled by a partial minimum in every task instead. What comes back is one bit per line, packed into longs, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.llm.storage import stored

FREQUENT_LINES = 1000
_SPACE = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["hash", "second_hash"]


def ascii_lower(text: Column) -> Column:
    """Text with A to Z in lower case and all else as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _CAPITALS.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def mark_repeated_lines(docs: DataFrame, shortest: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` with a column `lines`: total, dropped and `keep`, the bitmap that `kept_text` takes.

    Lines are equal if they differ only in ASCII white space at their ends and in the case of A to Z. A line of at least
    `shortest` characters is dropped from every document but the one with the smallest id; within that one it may recur.
    Null ids come after all others, and different texts under one id are ordered by a hash. Rows that share id and text
    are one document and keep the same lines. Null text is one empty line. `keep` has a bit for each line, 64 to a long, up
    to the last long that drops any; it is null where all lines stay. No rows give no rows. Other columns are kept; one
    named `lines` is replaced.
    """
    id_, text = F.col(id_column), F.col(text_column)
    rows = docs.withColumn("lines", F.struct(F.isnull(id_).alias("no_id"), id_.alias("id"), F.xxhash64(text).alias("text")))
    line = F.trim(F.col("value"), F.lit(_SPACE))
    lines = stored(
        rows.select(F.col("lines").alias("doc"), F.posexplode(_lines(text)).alias("line", "value"))
        .where(F.length(line) >= shortest).withColumn("value", ascii_lower(line))
        .select("doc", "line", F.xxhash64("value").alias("hash"), F.xxhash64(F.lit(1), "value").alias("second_hash")), "lines")

    later = _after_first(lines).groupBy("doc", F.shiftright("line", 6).alias("long")).agg(
        F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("dropped"))
    marks = later.groupBy("doc").agg(F.sum(F.bit_count("dropped")).alias("dropped"), F.sort_array(
        F.collect_list(F.struct("long", F.bitwise_not("dropped").alias("bits")))).alias("longs"))
    marks = marks.select("doc", "dropped", F.flatten(F.transform("longs", _with_gap)).alias("keep"))
    marks = marks.select(F.struct("doc", "dropped", "keep").alias("line_marks"))
    return rows.join(marks, F.col("lines") == F.col("line_marks.doc"), "left").withColumn("lines", F.struct(
        F.size(_lines(text)).cast("long").alias("total"),
        F.coalesce("line_marks.dropped", F.lit(0)).cast("long").alias("dropped"),
        F.col("line_marks.keep").alias("keep"))).drop("line_marks")


def _after_first(lines: DataFrame) -> DataFrame:
    """The lines that stand in an earlier document too."""
    # Read once: another run of the sketch could pick other hashes, and a line must not fall between the two ways.
    top = lines.agg(F.expr(f"approx_top_k(hash, {FREQUENT_LINES}, {10 * FREQUENT_LINES})").alias("top")).first().top
    frequent = F.broadcast(lines.sparkSession.createDataFrame([(t.item,) for t in top or []], "hash long"))
    first = lines.join(frequent, "hash", "left_semi").groupBy(*_KEY).agg(F.min("doc").alias("first"))
    after_frequent = lines.join(F.broadcast(first), _KEY)

    others = lines.join(frequent, "hash", "left_anti").repartitionByRange(*_KEY)
    in_order = Window.partitionBy(*_KEY).orderBy("doc", "line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after_others = others.withColumn("first", F.first("doc").over(in_order))
    return after_frequent.unionByName(after_others).where("doc > first").select("doc", "line")


def _with_gap(now: Column, k: Column) -> Column:
    """A long of the bitmap behind the longs without a dropped line since the one before."""
    before = F.coalesce(F.get("longs", k - 1)["long"], F.lit(-1))
    return F.concat(F.array_repeat(F.lit(-1).cast("long"), now["long"] - before - 1), F.array(now["bits"]))


def kept_text(text: Column, keep: Column) -> Column:
    """Text without the lines that the bitmap drops; '' for null text."""
    def stays(_: Column, line: Column) -> Column:
        return F.coalesce(F.getbit(F.get(keep, F.shiftright(line, 6)), line % 64), F.lit(1)) == 1
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.filter(_lines(text), stays), "\n"))
