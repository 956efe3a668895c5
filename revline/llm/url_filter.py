"""Filter of URLs by a list of hosts and paths, through a blocked Bloom filter and an exact join.

A listed entry `host/path` fits a URL whose host is that host or a subdomain of it and whose path starts with that path.
Every entry that could fit a URL is one of a few keys made from its host and path. The Bloom filter, whose size is
bounded, drops nearly all keys that are not listed; an exact join of the rest with the list removes its false hits.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
#: A block is four 64-bit numbers. At 16 bits an entry, one key in some thousands passes by chance.
LANES = 4
MOST_BLOCKS = 1 << 21


def host_of(url: Column) -> Column:
    """Host with A to Z lower-cased: from after the first `://` up to `/`, `?`, `#` or the end. Else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path with its leading slash, up to `?`, `#` or the end. Empty without one, without `://` and for null."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))


class BlockedBloomFilter:
    """Membership filter in which all bits of a key lie in one small block."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @classmethod
    def of(cls, keys: DataFrame, column: str) -> BlockedBloomFilter:
        """Filter of the column's values; executors merge the bits, and at most MOST_BLOCKS blocks are gathered."""
        n = 1 << int(min(MOST_BLOCKS, max(1, keys.count() * 16 // (64 * LANES)))).bit_length()
        code = F.xxhash64(column)
        bits = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {6 * k}) & 63 AS int))")).alias(f"lane{k}")
                for k in range(LANES)]
        found = (keys.where(F.col(column).isNotNull()).select(code.alias("code"))
                 .groupBy((F.shiftrightunsigned("code", 32) % n).alias("block")).agg(*bits))
        blocks = np.zeros((n, LANES), np.uint64)
        for row in found.toLocalIterator():
            blocks[row[0]] = np.array(row[1:], np.int64).view(np.uint64)
        return cls(blocks)

    def may_hold(self, keys: list[str]) -> np.ndarray:
        codes = np.array([xxhash.xxh64_intdigest(k, SEED) for k in keys], np.uint64)
        lanes = self.blocks[(codes >> np.uint64(32)) % np.uint64(len(self.blocks))]
        wanted = (codes[:, None] >> np.arange(0, 6 * LANES, 6, dtype=np.uint64)) & np.uint64(63)
        return ((lanes >> wanted) & np.uint64(1)).all(axis=1)


def _keys(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """Every entry that would fit: the host and each domain above it, with each start of the path that is listed."""
    while host:
        for n in lengths:
            if n <= len(path):
                yield host + path[:n]
        _, _, host = host.partition(".")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """`pages` with a column `judged`: host, path, rule and verdict. A column of that name is replaced.

    `rules` has `rule` (like `example.org/shop/`: a lower-case host, then a path from its first slash) and `verdict`.
    The longest fitting rule decides; a rule listed twice counts with its smallest verdict. URLs without one, null and
    malformed URLs among them, get the default and a null rule.
    """
    listed = rules.groupBy("rule").agg(F.min("verdict").alias("verdict"))
    bloom = BlockedBloomFilter.of(listed, "rule")
    path_length = F.length("rule") - F.instr("rule", "/") + 1
    lengths = sorted(r[0] for r in listed.where("instr(rule, '/') > 0").select(path_length).distinct().collect())

    @F.arrow_udf("array<string>")
    def possible(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        keys = [list(_keys(h, p, lengths)) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        hits = iter(bloom.may_hold([k for own in keys for k in own]).tolist())
        return pa.array([[k for k in own if next(hits)] for own in keys], pa.list_(pa.string()))

    url = F.col(url_column)
    places = pages.select(host_of(url).alias("host"), path_of(url).alias("path")).distinct()
    hits = places.select("host", "path", F.explode(possible("host", "path")).alias("rule"))
    best = hits.join(listed, "rule").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")).select(
        F.struct("host", "path", "best.rule", "best.verdict").alias("best_rule"))
    return pages.join(best, (host_of(url) == F.col("best_rule.host")) & (path_of(url) == F.col("best_rule.path")),
                      "left").withColumn("judged", F.struct(
        host_of(url).alias("host"), path_of(url).alias("path"), F.col("best_rule.rule").alias("rule"),
        F.coalesce("best_rule.verdict", F.lit(default)).alias("verdict"))).drop("best_rule")
