"""Text quality score: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader updates.

A text's features are its words, its word shapes (runs of lower case, upper case, digits and each punctuation mark), and
the pairs of both with the next word. A word that repeats its predecessor counts as a ditto mark, so that stuttering
looks alike whatever the word. Each feature is hashed into a fixed table of weights, and a text's score is the mean of
its features' weights plus a bias, through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.text_buffers import slices, utf8_buffer

TABLE_BITS = 18
SLICE_BYTES = 1 << 20
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xC2B2AE3D27D4EB4F)
_DITTO = np.uint64(0x27D4EB2F165667C5)

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_CLASS = np.arange(256, dtype=np.uint8)
for _first, _last, _as in ((ord("a"), ord("z"), "a"), (ord("A"), ord("Z"), "A"), (ord("0"), ord("9"), "0"), (128, 255, "a")):
    _CLASS[_first:_last + 1] = ord(_as)


@dataclass(frozen=True)
class Training:
    """Settings of the fit. `sample_rows` bounds the labelled rows used, about; they are picked by a hash of the id."""
    sample_rows: int = 20_000
    passes: int = 4
    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 1e-4
    l2: float = 1e-3


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run values[start:end], from one running sum over all values."""
    powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
    back = np.cumprod(np.full(len(values), pow(_BASE, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers)])
    hashes = (total[ends] - total[starts]) * back[starts]
    hashes ^= hashes >> np.uint64(32)
    return hashes * _MIX


def _word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts in a UTF-8 buffer start and end. No word reaches over two texts."""
    word = np.concatenate([[False], ~_WHITE[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    return np.flatnonzero(word[1:] & (~word[:-1] | cut)), np.flatnonzero(word[:-1] & (~word[1:] | cut))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, with A to Z in lower case, and where each text's begin plus the end."""
    starts, ends = _word_edges(data, offsets)
    lower = data + 32 * ((data >= ord("A")) & (data <= ord("Z"))).astype(np.uint8)
    hashes = _run_hashes(lower, starts, ends) if len(starts) else np.zeros(0, np.uint64)
    return hashes.view(np.int64), np.searchsorted(starts, offsets)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight-table places of all features of the texts in a UTF-8 buffer, and where each text's begin plus the end."""
    starts, ends = _word_edges(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    first = np.searchsorted(starts, offsets)
    words = _run_hashes(data, starts, ends)
    kinds = _CLASS[data]
    change = np.concatenate([[True], kinds[1:] != kinds[:-1]])
    change[starts] = True
    run = np.cumsum(change) - 1
    shapes = _run_hashes(kinds[change], run[starts], run[ends - 1] + 1)

    opens = np.zeros(len(words) + 1, bool)
    opens[first] = True
    words = np.where(np.concatenate([[False], words[1:] == words[:-1]]) & ~opens[:-1], _DITTO, words)
    out = np.empty((len(words), 4), np.int64)
    for k, one in enumerate((words, shapes)):
        following = np.where(opens[1:], np.uint64(k), np.concatenate([one[1:], one[:1]]))
        pair = (one ^ (following >> np.uint64(7))) * np.uint64(_BASE) + following * _MIX
        out[:, 2 * k] = (one * np.uint64(2 * k + 3)) >> np.uint64(64 - TABLE_BITS)
        out[:, 2 * k + 1] = pair >> np.uint64(64 - TABLE_BITS)
    return out.ravel(), 4 * first


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES):
        yield utf8_buffer(part["text"])


def score(text: Column, model: np.ndarray) -> Column:
    """Column with the probability (0 to 1) that a text is good. Null and empty texts get the model's bias alone."""
    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for data, offsets in _slices(texts):
            places, first = features(data, offsets)
            total = np.concatenate([[0.0], np.cumsum(model[places], dtype=np.float64)])
            margin = model[-1] + (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)
            scores.append(1 / (1 + np.exp(-np.clip(margin, -40, 40))))
        return pa.array(np.concatenate(scores))
    return of(text)


def fit(docs: DataFrame, labels: DataFrame, settings: Training = Training(), id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "quality") -> np.ndarray:
    """Weights of a model fitted to `labels` (id and 0/1 label; rows with a null in either are left out).

    Only a sample of bounded size is used, in one task; its size does not grow with the tables. Without labelled rows
    every weight is 0, so every text scores one half.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    share = min(1.0, settings.sample_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(picked), "id")
    packed = rows.select("label", "text").mapInArrow(_packed_features, "label int, places binary, counts binary")
    model = packed.repartition(1).mapInArrow(lambda batches: _trained(batches, settings), "model binary").first()
    return np.frombuffer(model[0], np.float32) if model else np.zeros((1 << TABLE_BITS) + 1, np.float32)


def _packed_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, counts = [], []
        for data, offsets in _slices(batch["text"]):
            found, first = features(data, offsets)
            for a, b in zip(first, first[1:]):
                own, n = np.unique(found[a:b], return_counts=True)
                places.append(own.astype(np.int32).tobytes())
                counts.append((n / max(1, b - a)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_pydict({"label": batch["label"], "places": pa.array(places, pa.binary()),
                                          "counts": pa.array(counts, pa.binary())})


def _trained(batches: Iterator[pa.RecordBatch], settings: Training) -> Iterator[pa.RecordBatch]:
    """One online pass after another over the sample; per feature, z is the adjusted and n the squared gradient sum."""
    rows = []
    for batch in batches:
        for label, places, share in zip(*(batch[c].to_pylist() for c in ("label", "places", "counts"))):
            rows.append((label, np.append(np.frombuffer(places, np.int32), 1 << TABLE_BITS),
                         np.append(np.frombuffer(share, np.float32), np.float32(1))))
    if not rows:
        return
    rows.sort(key=lambda r: (len(r[1]), r[1].tobytes()))
    z, n = np.zeros((1 << TABLE_BITS) + 1), np.zeros((1 << TABLE_BITS) + 1)

    def weights(z, n):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)

    order = np.random.default_rng(0)
    for _ in range(settings.passes):
        for k in order.permutation(len(rows)):
            label, places, value = rows[k]
            own_z, own_n = z[places], n[places]
            w = weights(own_z, own_n)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -40, 40))) - label) * value
            step = (np.sqrt(own_n + gradient**2) - np.sqrt(own_n)) / settings.alpha
            z[places] = own_z + gradient - step * w
            n[places] = own_n + gradient**2
    yield pa.RecordBatch.from_pydict({"model": [weights(z, n).astype(np.float32).tobytes()]})
