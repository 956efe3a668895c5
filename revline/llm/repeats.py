"""Removal of long byte strings that occur more than once in a corpus.

A suffix array would put equal strings next to each other, but sorting every suffix of a corpus needs many times its
size. This operator sorts only suffixes that can tie, one bucket at a time:

1. A difference cover picks a few positions in every `modulus` bytes such that for any two suffixes some common offset
   below `modulus` leads both to a picked position. The windows at picked positions are ranked first: a window either
   is the only one of its kind or shares its rank with others.
2. Two suffixes can tie for `length` bytes only if the windows at their common offset tie. A suffix whose next picked
   windows are all unique is settled by those ranks and never sorted.
3. The remaining suffixes are dealt into buckets by a fingerprint of their first `length` bytes. Each bucket is sorted
   on its own, and suffixes that meet in it occur more than once.

Memory is bounded by a block of texts or by one bucket, whatever the size of the corpus. Fingerprints have 64 bits, so
two different strings are taken for equal with a probability of about (suffixes sorted) / 2^64 each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.storage import stored

#: Perfect difference sets by modulus: every non-zero difference modulo the key occurs exactly once.
COVERS = {
    7: (1, 2, 4),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    273: (39, 59, 78, 83, 89, 91, 118, 125, 156, 166, 178, 181, 182, 199, 227, 236, 250),
}
BLOCK_BYTES = 1 << 20
BUCKET_KEYS = 1_000_000
SLICE = 1 << 17

_BLOCK = "block long, ends array<long>, copies array<boolean>, data binary"
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def text_key(text: Column) -> Column:
    """Key by which results for distinct texts are joined to rows. Null and empty text have the same."""
    return F.md5(F.coalesce(text, F.lit("")))


def remove_repeats(docs: DataFrame, length: int = 400, text_column: str = "text") -> DataFrame:
    """For each distinct text: `text_key`, `n_bytes`, `spans` (start and end of each removed run) and `kept` (binary).

    Removes each byte that lies in a string of `length` bytes which also starts at another place of the corpus, in the
    same row or another. Strings are judged on the input, never across rows. Exact copies of a text share one result
    row; join it by `text_key`. Null text counts as empty; texts shorter than `length` stay whole. Other columns are
    ignored. No rows give no rows.
    """
    modulus = cover_modulus(length)
    texts = docs.groupBy(F.coalesce(F.col(text_column), F.lit("")).alias("text")).agg(
        (F.count(F.lit(1)) > 1).alias("copied"))
    blocks = stored(texts.mapInArrow(_blocks, _BLOCK), "text-blocks")
    n_bytes = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0

    buckets = 1 + int(n_bytes * len(COVERS[modulus]) / modulus) // BUCKET_KEYS
    windows = blocks.mapInArrow(_each_block(lambda b: _dealt(
        b, {"keys": np.unique(_cover_windows(b, length, modulus)[1])}, buckets)), "block long, bucket int, keys binary")
    ranked = stored(windows.groupBy("bucket").applyInArrow(_shared_windows, "block long, keys binary"), "shared-windows")

    def join(*answers: DataFrame) -> DataFrame:
        out = blocks
        for answer in answers:
            out = out.join(answer, "block", "left")
        return out

    shared = ranked.groupBy("block").agg(F.collect_list("keys").alias("shared"))
    buckets = 1 + int(n_bytes) // (4 * BUCKET_KEYS)
    suffixes = join(shared).mapInArrow(_each_block(lambda b: _dealt(
        b, _suffixes(b, length, modulus)[0], buckets)), "block long, bucket int, sure binary, open binary")
    tied = stored(suffixes.groupBy("bucket").applyInArrow(_ties, "block long, bucket int, n long, tied binary"), "ties")
    answers = tied.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "tied"))).alias("ties"))
    return join(shared, answers).mapInArrow(
        _each_block(lambda b: _results(b, length, modulus)),
        "text_key string, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def without_spans(text: Column, spans: Column, more_than: int = 0) -> Column:
    """Text without the given byte ranges that hold more than `more_than` words; shorter ones stay.

    Characters that a range cuts apart go too; null spans change nothing.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array([_cut(t, r, more_than) if t and r else t for t, r in zip(texts.to_pylist(), ranges.to_pylist())],
                        pa.string())
    return cut(text, spans)


def _cut(text: str, spans: list[dict[str, int]], more_than: int) -> str:
    data = text.encode()
    long = [s for s in spans if len(data[s["start"]:s["end"]].split()) > more_than]
    edges = [0, *(x for s in long for x in (s["start"], s["end"])), None]
    return "".join(data[a:b].decode("utf-8", "ignore") for a, b in zip(edges[::2], edges[1::2]))


def cover_modulus(length: int) -> int:
    """The largest known cover that leaves windows of at least 8 bytes and three tenths of the length."""
    fitting = [m for m in COVERS if length - m + 1 >= max(8, 0.3 * length)]
    if not fitting:
        raise ValueError(f"length must be at least {min(COVERS) + 7}, not {length}")
    return max(fitting)


class _Block:
    """Some distinct texts in one buffer, with what earlier steps found out about them."""

    def __init__(self, row: dict):
        self.id = row["block"]
        self.ends = np.array(row["ends"], np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.copies = np.array(row["copies"], bool)
        self.data = np.frombuffer(pa.decompress(row["data"], int(self.ends[-1]), "zstd"), np.uint8)
        self.shared = np.concatenate([np.frombuffer(x, np.uint64) for x in row.get("shared") or [b""]])
        self.ties = row.get("ties") or []


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts into compressed blocks; a text longer than a block has one of its own."""
    number, texts, copies, size = TaskContext.get().partitionId() << 33, [], [], 0

    def row() -> pa.RecordBatch:
        packed = pa.compress(b"".join(texts), "zstd", asbytes=True)
        ends = np.cumsum([len(t) for t in texts])
        return pa.RecordBatch.from_pydict({"block": [number], "ends": [ends], "copies": [copies], "data": [packed]})

    for batch in batches:
        for text, copied in zip(batch["text"], batch["copied"].to_pylist()):
            texts.append(text.as_buffer().to_pybytes())
            copies.append(copied)
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield row()
                number, texts, copies, size = number + 1, [], [], 0
    if texts:
        yield row()


def _each_block(work: Callable[[_Block], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield work(_Block(batch.slice(k, 1).to_pylist()[0]))
    return run


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position as one number, without copying."""
    return np.ndarray(max(0, len(data) - 7), np.uint64, data, 0, (1,))


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * _M2
    out ^= out >> np.uint64(32)
    out += b
    out *= _M1
    out ^= out >> np.uint64(29)
    return out


def _cover_windows(block: _Block, length: int, modulus: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions picked by the cover, and fingerprints of the windows there. Texts below `length` have none."""
    window = length - modulus + 1
    picked = np.array(COVERS[modulus])
    places = (np.arange(0, len(block.data), modulus)[:, None] + picked).ravel()
    text = np.searchsorted(block.ends, places, "right")
    inside = text < len(block.ends)
    places, text = places[inside], text[inside]
    fits = (places + window <= block.ends[text]) & (block.ends[text] - block.starts[text] >= length)
    places = places[fits]
    words, hashes = _words(block.data), np.zeros(len(places), np.uint64)
    for at in (*range(0, window - 7, 8), *([window - 8] if window % 8 else [])):
        hashes = _mix(hashes, words[places + at])
    return places, hashes


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the `length` bytes from every position, built from fingerprints of half the size."""
    hashes, size = _mix(_words(data), np.uint64(length)), 8
    while 2 * size <= length:
        hashes, size = _mix(hashes[:-size], hashes[size:]), 2 * size
    rest = length - size
    return _mix(hashes[:-rest], hashes[rest:]) if rest else hashes


def _suffixes(block: _Block, length: int, modulus: int) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Fingerprints of the suffixes left to sort, without repeats within the block.

    `sure` ones are known to occur twice, `open` ones are not. Also returns the position of every suffix left and its
    place in `open`, or -1 if it is sure.
    """
    places, windows = _cover_windows(block, length, modulus)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    tied = (counts[inverse] > 1) | np.isin(windows, block.shared)
    tied |= block.copies[np.searchsorted(block.ends, places, "right")]
    change = np.zeros(len(block.data) + 1, np.int32)
    hits = places[tied]
    text = np.searchsorted(block.ends, hits, "right")
    np.add.at(change, np.maximum(hits - modulus + 1, block.starts[text]), 1)
    np.add.at(change, np.minimum(hits, block.ends[text] - length) + 1, -1)
    edge = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]]).astype(np.int8)))
    positions, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start, end in edge.reshape(-1, 2):
        for at in range(start, end, SLICE):
            to = min(end, at + SLICE)
            positions.append(np.arange(at, to))
            hashes.append(_string_hashes(block.data[at:to + length - 1], length))
    positions, hashes = np.concatenate(positions), np.concatenate(hashes)
    keys, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    sure = counts > 1
    sure[inverse[block.copies[np.searchsorted(block.ends, positions, "right")]]] = True
    place = np.where(sure, -1, np.cumsum(~sure) - 1)
    return {"sure": keys[sure], "open": keys[~sure]}, positions, place[inverse]


def _dealt(block: _Block, columns: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket that holds any of the sorted keys. Buckets are equal ranges of the key."""
    bucket = {name: (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32) for name, keys in columns.items()}
    used = np.unique(np.concatenate(list(bucket.values())))
    cut = {name: (keys, np.append(np.searchsorted(bucket[name], used), len(keys))) for name, keys in columns.items()}
    return pa.RecordBatch.from_pydict(
        {"block": pa.array([block.id] * len(used), pa.int64()), "bucket": pa.array(used.astype(np.int32))}
        | {name: pa.array([keys[x:y].tobytes() for x, y in zip(at, at[1:])], pa.binary()) for name, (keys, at) in cut.items()})


def _gathered(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a column of packed keys, and where each row's begin in them plus the end."""
    rows = [np.frombuffer(x, np.uint64) for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, np.uint64), *rows]), np.cumsum([0, *map(len, rows)])


def _shared_windows(bucket: pa.Table) -> pa.Table:
    """The windows of one bucket that several blocks hold, for each of these blocks."""
    keys, at = _gathered(bucket["keys"])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = counts[inverse] > 1
    rows = [(block, keys[a:b][shared[a:b]].tobytes())
            for block, a, b in zip(bucket["block"].to_pylist(), at, at[1:]) if shared[a:b].any()]
    return pa.table({"block": pa.array([r[0] for r in rows], pa.int64()), "keys": pa.array([r[1] for r in rows], pa.binary())})


def _ties(bucket: pa.Table) -> pa.Table:
    """Sort one bucket of suffixes; for each block, a bit for each of its open suffixes that another one ties with."""
    keys, at = _gathered(bucket["open"])
    sure, _ = _gathered(bucket["sure"])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    tied = (counts[inverse] > 1) | np.isin(keys, sure)
    bits = [np.packbits(tied[a:b]).tobytes() for a, b in zip(at, at[1:])]
    return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "n": pa.array(np.diff(at), pa.int64()),
                     "tied": pa.array(bits, pa.binary())})


def _results(block: _Block, length: int, modulus: int) -> pa.RecordBatch:
    """Removed runs and remaining bytes of each text of a block."""
    _, positions, place = _suffixes(block, length, modulus)
    tied = np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(t["tied"], np.uint8), count=t["n"]).astype(bool)
                                                for t in block.ties), [True]])
    repeated = positions[tied[place]]
    change = np.zeros(len(block.data) + 1, np.int32)
    change[repeated] += 1
    change[repeated + length] -= 1
    removed = np.cumsum(change[:-1]) > 0
    keys, sizes, spans, kept = [], [], [], []
    for start, end in zip(block.starts, block.ends):
        text, gone = block.data[start:end], removed[start:end]
        keys.append(hashlib.md5(text).hexdigest())
        sizes.append(end - start)
        edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))) if gone.any() else []
        spans.append([{"start": a, "end": b} for a, b in zip(edge[::2], edge[1::2])])
        kept.append(text[~gone].tobytes())
    return pa.RecordBatch.from_pydict({
        "text_key": keys, "n_bytes": pa.array(sizes, pa.int64()),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        "kept": pa.array(kept, pa.binary())})
