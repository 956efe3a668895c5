"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

Fingerprints that differ in at most d of 64 bits agree on at least one of d + 1 bit ranges. Each fingerprint is
therefore filed once per range, rotated so that this range comes first. The top nodes of the index are the patterns of
the leading range. Below a top node, fingerprints are sorted by Gray rank, so neighbours share most bits, and every
range of the order is a node that stores the bits all its members share. Two nodes whose shared bits already differ in
more than d places are skipped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.llm.components import connected_components
from revline.llm.storage import stored

SEED = 42
CODES_PER_TASK = 1_000_000
PAIRS_AT_ONCE = 1 << 19


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number.

    A to Z are lower-cased and words are runs without ASCII white space. A text with fewer words than a shingle is one
    shingle. A text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle_words else map(
        b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16), None]
        votes += np.unpackbits(part.view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text, shingle_words: int = 3):
    """Column with the SimHash of a text column, as a signed 64-bit number with the same bits."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        codes = np.array([fingerprint_of(t, shingle_words) for t in texts.to_pylist()], np.uint64)
        return pa.array(codes.view(np.int64))
    return of(text)


def near_duplicate_groups(docs: DataFrame, max_distance: int = 3, shingle_words: int = 3, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Every row's id, `fingerprint` (long) and `component_id`, the smallest id reachable over links.

    Two rows are linked if their fingerprints differ in at most `max_distance` bits. Rows with null or empty text have
    fingerprint 0 and are linked like any other. Repeated rows are returned as often as they occur. Null ids never are
    a component's id unless it has no other. Other columns of `docs` are ignored. No rows give no rows.
    """
    coded = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words)
                               .alias("fingerprint")), "fingerprints")
    codes = stored(coded.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    groups = connected_components(near_codes(codes.select("fingerprint"), max_distance))
    labelled = codes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_code = labelled.join(smallest, "root").select(F.col("fingerprint").alias("code"), "component_id")
    return coded.join(by_code, F.col("fingerprint") == F.col("code")).select("doc_id", "fingerprint", "component_id")


def near_codes(codes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links `a`, `b` that connect all distinct codes within `max_distance` bits, directly or over other links.

    `codes` has one column of distinct 64-bit numbers. A group of n close codes gives up to n links per bit range, not
    all its pairs.
    """
    ranges = max_distance + 1
    width = 64 // ranges
    code = F.col(codes.columns[0])
    turned = [F.struct(F.lit(k * width).alias("turn"), (code if not k else F.shiftleft(code, k * width).bitwiseOR(
        F.shiftrightunsigned(code, 64 - k * width))).alias("code")) for k in range(ranges)]
    filed = codes.select(F.explode(F.array(*turned)).alias("e")).select("e.*")
    tasks = max(int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                codes.count() * ranges // CODES_PER_TASK)
    return filed.repartition(tasks, "turn", F.shiftrightunsigned("code", 64 - width)).mapInArrow(
        lambda batches: _links(batches, width, max_distance), "a long, b long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _links(batches: Iterator[pa.RecordBatch], width: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Search the top nodes that one task holds, one bit range after another."""
    parts = [(b["turn"].to_numpy(), b["code"].to_numpy().view(np.uint64)) for b in batches if b.num_rows]
    if not parts:
        return
    turns, codes = (np.concatenate(x) for x in zip(*parts))
    for turn in np.unique(turns):
        own = codes[turns == turn]
        own = own[np.argsort(gray_rank(own))]
        group = linked_groups(own, own >> np.uint64(64 - width), limit)
        back = own if not turn else (own >> np.uint64(turn)) | (own << np.uint64(64 - turn))
        joined = np.flatnonzero(group != np.arange(len(own)))
        if len(joined):
            yield pa.RecordBatch.from_pydict({"a": pa.array(back[joined].view(np.int64)),
                                              "b": pa.array(back[group[joined]].view(np.int64))})


def linked_groups(codes: np.ndarray, top: np.ndarray, limit: int) -> np.ndarray:
    """For codes in Gray order, the index of the first code in each one's group.

    Codes under the same top node that differ in at most `limit` bits are in one group.
    """
    levels = _levels(codes, top)
    group = np.arange(len(codes))
    roots = np.arange(len(levels[0][0]))
    pending = [(0, roots, roots)]
    while pending:
        depth, left, right = pending.pop()
        if len(left) > PAIRS_AT_ONCE:
            pending += [(depth, left[k:k + PAIRS_AT_ONCE], right[k:k + PAIRS_AT_ONCE])
                        for k in range(0, len(left), PAIRS_AT_ONCE)]
            continue
        starts, ends, shared, bits, _ = levels[depth]
        both = shared[left] & shared[right]
        differ = np.bitwise_count((bits[left] ^ bits[right]) & both)
        lowest, highest = np.minimum.reduceat(group, starts), np.maximum.reduceat(group, starts)
        known = (lowest[left] == highest[left]) & (lowest[right] == highest[right]) & (lowest[left] == lowest[right])
        keep = (differ <= limit) & ~known
        # Where even the bits that are not shared cannot exceed the limit, all members are linked at once.
        whole = keep & (differ + np.bitwise_count(~both) <= limit)
        if whole.any():
            _join(group, *_members(starts, ends, left[whole], right[whole]))
        left, right = left[keep & ~whole], right[keep & ~whole]
        if len(left) and depth + 1 < len(levels):
            a = np.concatenate([2 * left, 2 * left, 2 * left + 1, 2 * left + 1])
            b = np.concatenate([2 * right, 2 * right + 1, 2 * right, 2 * right + 1])
            place = levels[depth + 1][4]
            a, b = place[a], place[b]
            real = (a >= 0) & (b >= 0) & (a <= b)
            pending.append((depth + 1, a[real], b[real]))
    return group


def _levels(codes: np.ndarray, top: np.ndarray) -> list[tuple]:
    """Nodes from the top nodes down to single codes: start, end, mask of shared bits, their values, and for each half
    of a node above its place in this level, or -1 if it is empty."""
    starts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
    ends = np.append(starts[1:], len(codes))
    place, levels = None, []
    while True:
        ones, either = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
        levels.append((starts, ends, ~(ones ^ either), ones, place))
        if (ends - starts).max() == 1:
            return levels
        middle = (starts + ends + 1) // 2
        halves = np.stack([starts, middle], 1).ravel(), np.stack([middle, ends], 1).ravel()
        real = halves[0] < halves[1]
        place = np.where(real, np.cumsum(real) - 1, -1)
        starts, ends = halves[0][real], halves[1][real]


def _members(starts, ends, left, right) -> tuple[np.ndarray, np.ndarray]:
    """Links from the first code of each left node to all codes of both nodes."""
    nodes, firsts = np.concatenate([left, right]), np.concatenate([starts[left], starts[left]])
    sizes = ends[nodes] - starts[nodes]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(firsts, sizes), np.repeat(starts[nodes], sizes) + within


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked codes in place; each group is named by its smallest index."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up := group[group]).tobytes() != group.tobytes():
            group[:] = up
