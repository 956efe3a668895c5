"""Nearest vectors by cosine, through multi-index hashing of learned binary codes.

A rotation fitted to a sample turns each vector into the signs of its rotated components, so that close vectors get codes
that differ in few bits. Every code is cut into substrings, and each substring has an index of its own. Codes within
radius r of a query agree with it in at least one of m substrings up to r / m bits; probing all substring values that
close finds every such code. Those within the radius are then ranked by the cosine of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000
SUBSTRING_BITS = 16
_VALUES = np.arange(1 << SUBSTRING_BITS, dtype=np.uint16)


@dataclass(frozen=True)
class Fit:
    """Settings of the codes. At most about `sample_rows` vectors are used to learn them, whatever the table's size.

    `recall` is the share of the sample's true neighbours that the search radius has to reach.
    """
    bits: int = 128
    sample_rows: int = 20_000
    rotations: int = 30
    recall: float = 0.98


@dataclass(frozen=True)
class Codes:
    """Learned projection to bits, and the Hamming radius in which neighbours are looked for."""
    mean: np.ndarray
    projection: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.mean) @ self.projection > 0, axis=1).view(np.uint16)


def learn_codes(sample: np.ndarray, k: int, settings: Fit = Fit()) -> Codes:
    """Rotations for which signs lose least, one for each set of as many bits as the vectors have components."""
    random = np.random.default_rng(0)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    centred, size = unit - mean, sample.shape[1]
    parts = []
    while sum(p.shape[1] for p in parts) < settings.bits:
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(settings.rotations):
            left, _, right = np.linalg.svd(centred.T @ np.where(centred @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        parts.append(rotation)
    codes = Codes(mean, np.concatenate(parts, axis=1)[:, :settings.bits], 0)
    queries = np.arange(0, len(unit), max(1, len(unit) // 300))
    near = unit[queries] @ unit.T
    near[np.arange(len(queries)), queries] = -2
    nearest = np.argsort(-near, axis=1)[:, :min(k, len(unit) - 1)]
    bits = codes.of(sample)
    apart = np.bitwise_count(bits[queries][:, None] ^ bits[nearest]).sum(axis=2)
    radius = int(np.quantile(apart, settings.recall)) if apart.size else settings.bits
    return Codes(mean, codes.projection, radius)


class MultiIndex:
    """The codes of one block of vectors, filed by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(codes[self.order[:, s], s], np.arange((1 << SUBSTRING_BITS) + 1))
                                for s in range(codes.shape[1])])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from `code` in at most `radius` bits."""
        reach, found = radius // self.codes.shape[1], np.zeros(len(self.codes), bool)
        for s, part in enumerate(code):
            probes = np.flatnonzero(np.bitwise_count(_VALUES ^ part) <= reach)
            first, last = self.starts[s][probes], self.starts[s][probes + 1]
            used = first < last
            first, sizes = first[used], (last - first)[used]
            found[self.order[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), s]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, settings: Fit = Fit(), id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `k` nearest rows found for each row that `queries` picks.

    The score is the cosine in double precision; ties go to the smaller id, and a query never finds its own id. Where
    fewer than `k` codes lie within the radius it is widened, so a query gets fewer rows only if there are no more.
    Vectors that are null, zero, of an uncommon length, or hold a null or non-finite component take no part, and neither
    do rows with a null id. Other columns are ignored. No rows give no rows.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(id_column).alias("vec_id"), vector.alias("vector"), queries.alias("is_query"))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == common["n"])
    share = min(1.0, settings.sample_rows / common["count"])
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("vector").toArrow()
    codes = learn_codes(_matrix(sample["vector"]), k, settings) if sample.num_rows else Codes(
        np.zeros(common["n"]), np.eye(common["n"], settings.bits), settings.bits)

    blocks = 1 + common["count"] // BLOCK_ROWS
    query_blocks = 1 + rows.where("is_query").count() // BLOCK_ROWS
    filed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks))
    index = filed.select("vec_id", "vector", "block", _each(query_blocks).alias("part"))
    asked = filed.where("is_query").select("vec_id", "vector", _each(blocks).alias("block"), part.alias("part"))

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        return _search(held, wanted, codes, k)

    found = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _each(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _search(held: pa.Table, wanted: pa.Table, codes: Codes, k: int) -> pa.Table:
    """The k nearest rows of one block for each query."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if held.num_rows and wanted.num_rows:
        ids, vectors = held["vec_id"].to_numpy(), _matrix(held["vector"])
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        index, bits = MultiIndex(codes.of(vectors)), codes.projection.shape[1]
        asked = _matrix(wanted["vector"])
        for query, vector, code in zip(wanted["vec_id"].to_numpy(), asked, codes.of(asked)):
            radius = codes.radius
            rows = index.within(code, radius)
            while np.count_nonzero(ids[rows] != query) < k and radius < bits:
                radius = min(bits, radius + codes.projection.shape[1] // SUBSTRING_BITS)
                rows = index.within(code, radius)
            rows = rows[ids[rows] != query]
            scores = (vectors[rows] * vector).sum(axis=1) / (norms[rows] * np.sqrt((vector * vector).sum()))
            best = np.lexsort((ids[rows], -scores))[:k]
            out.append((np.full(len(best), query), ids[rows][best], scores[best]))
    query_id, vec_id, score = (np.concatenate(x) for x in zip(*out))
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
