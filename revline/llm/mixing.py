"""Mixing of sources to target weights, by exact block quotas.

Each source's documents fall into a fixed number of blocks by a hash of their id, so the order of blocks is a random
permutation of the source. A source's target decides how many whole passes over its blocks the mix takes and where the
last pass stops. The blocks drawn are then split among output shards: a tree halves the shards again and again, and at
each node a multivariate hypergeometric draw decides how many blocks of every source go left. Each shard therefore gets
the mixture that shuffling all blocks together would give it, while only counts are drawn. Shards are shuffled within.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.llm.storage import stored

BLOCKS = 4096
BROADCAST_SOURCES = 10_000
#: About how many words of the mix one partition holds.
PARTITION_WORDS = 4_000_000
_LOWEST = -(1 << 63)


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float], most: float) -> dict[str | None, float]:
    """Share of the total size for each source: by weight, but at most `most` times the source's own size.

    Sources take the weights in turn, in order of code points with null last. What a capped source leaves is shared
    among the others by weight until none is above its cap.
    """
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle(weights)))
    left, rest, out = dict(weight), float(sum(sizes.values())), {}
    while left:
        unit = rest / sum(left.values())
        full = [s for s in left if left[s] * unit > most * sizes[s]]
        if not full:
            return out | {s: w * unit for s, w in left.items()}
        for s in full:
            out[s] = most * sizes[s]
            rest -= out[s]
            del left[s]
    return out


def shard_quotas(drawn: np.ndarray, shards: int, seed: int = 0) -> np.ndarray:
    """How many of each source's drawn blocks every shard gets: rows are shards, columns are sources."""
    random = np.random.default_rng(seed)
    out = np.zeros((shards, len(drawn)), np.int64)
    nodes = [(0, shards, np.asarray(drawn, np.int64))]
    while nodes:
        first, last, blocks = nodes.pop()
        if last - first == 1:
            out[first] = blocks
            continue
        middle = (first + last) // 2
        left = random.multivariate_hypergeometric(blocks, blocks.sum() * (middle - first) // (last - first),
                                                  method="marginals")
        nodes += [(first, middle, left), (middle, last, blocks - left)]
    return out


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, shards: int = 16, seed: int = 0,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """`docs` with a column `mix`: size, source_size, target and `shards`, the output shard of each copy taken.

    Sizes are words. The mix is as large as `docs`; a source that is raised above its size repeats documents, none more
    than `most` times. Null is a source of its own, null text has size 0, and rows that share an id are taken together.
    The last pass over a source stops at the document that brings it nearest to its target. The plan depends only on
    the rows and the seed, so reruns agree. No rows give no rows. Other columns are kept; one named `mix` is replaced.
    """
    return _planned(docs, weights, most, shards, seed, id_column, text_column, source_column)[0]


def _planned(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, shards: int = 16, seed: int = 0,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, int]:
    """The plan and the number of words in all documents."""
    session = docs.sparkSession
    order = F.xxhash64(F.col(id_column), F.lit(seed))
    rows = docs.withColumn("mix", F.struct(
        word_count(F.col(text_column)).alias("size"), F.shiftrightunsigned(order, 52).alias("block"),
        order.bitwiseXOR(F.lit(_LOWEST)).alias("order"), F.col(source_column).alias("source")))
    sized = stored(rows.select("mix.*"), "sizes")
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("size"))
    sizes = {r.source: r.n for r in blocks.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    target = targets(sizes, weights, most)
    passes = {s: int(target[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    ends = _ends(sized, blocks, {s: target[s] - passes[s] * sizes[s] for s in sizes})

    drawn = np.array([passes[s] * BLOCKS + (((ends[s] - _LOWEST) >> 52) + 1 if s in ends else 0) for s in sizes], np.int64)
    limits = np.cumsum(shard_quotas(drawn, shards, seed), axis=0)
    plan = session.createDataFrame(
        [(s, sizes[s], float(target[s]), passes[s], ends.get(s), limits[:-1, k].tolist()) for k, s in enumerate(sizes)],
        "source string, source_size long, target double, passes int, end long, limits array<long>")
    plan = plan.select(F.struct("*").alias("mix_plan"))
    plan = F.broadcast(plan) if len(sizes) <= BROADCAST_SOURCES else plan
    copies = F.filter(F.sequence(F.lit(0), F.col("mix_plan.passes")),
                      lambda k: (k < F.col("mix_plan.passes")) | (F.col("mix.order") <= F.col("mix_plan.end")))
    shard = F.transform(copies, lambda k: F.size(F.filter(
        "mix_plan.limits", lambda limit: limit <= k * BLOCKS + F.col("mix.block"))))
    return rows.join(plan, F.col("mix.source").eqNullSafe(F.col("mix_plan.source"))).withColumn("mix", F.struct(
        "mix.size", "mix_plan.source_size", "mix_plan.target", shard.alias("shards"))).drop("mix_plan"), sum(sizes.values())


def _ends(sized: DataFrame, blocks: DataFrame, rest: dict[str | None, float]) -> dict[str | None, int]:
    """For each source with a last, partial pass over `rest` words, the order of the last document taken in it."""
    wanted = sized.sparkSession.createDataFrame([(s, float(n)) for s, n in rest.items()], "name string, rest double")
    same = F.col("source").eqNullSafe(F.col("name"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("block")) - F.col("size")
    last = (blocks.withColumn("before", before).join(wanted, same)
            .where("before < rest AND rest <= before + size")
            .select("name", F.col("block").alias("end_block"), (F.col("rest") - F.col("before")).alias("rest")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("order"))
    nearest = F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("order")))
    block_start = F.shiftleft("end_block", 52).bitwiseXOR(F.lit(_LOWEST))
    found = (sized.join(last, same & (F.col("block") == F.col("end_block"))).withColumn("upto", upto)
             .groupBy("source", "end_block").agg(nearest.alias("end"))
             .select("source", F.coalesce("end", F.when(F.col("end_block") > 0, block_start - 1)).alias("end")))
    return {r.source: r.end for r in found.collect() if r.end is not None}


def mixed(docs: DataFrame, shards: int = 16, seed: int = 0, id_column: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: the columns of `docs`, each row as often as it is taken, shard by shard and shuffled within.

    Each shard fills as many partitions, one after another, as its words need; a hash deals its rows out among them.
    """
    plan, words = _planned(docs, shards=shards, seed=seed, id_column=id_column, **settings)
    drawn = plan.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.posexplode("mix.shards").alias("copy", "shard"))
    parts = 1 + words // (shards * PARTITION_WORDS)
    order = F.xxhash64(f"row.{id_column}", "copy", F.lit(seed))
    part = F.col("shard") * parts + F.pmod(order, F.lit(parts))
    return drawn.repartitionById(shards * parts, part.cast("int")).sortWithinPartitions(order).select("row.*")
