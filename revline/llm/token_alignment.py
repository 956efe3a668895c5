"""Alignment of two tokenizers' tokens over the same texts, by sparse matrix products.

A token covers bytes, so the tokens of a text are the rows of a 0/1 matrix with a column for every byte. With A and B for
the two tokenizers, the product A x B^T has an entry wherever a token of each shares bytes: the overlap links. Bytes at
which tokens of both end cut the text into groups, and the product of the two token-by-group matrices links all tokens of
a group. The matrices are compressed rows; a product takes each row of the left one and adds up the rows of the right one
that its entries name.

No link leaves its group, and most groups come again and again. So texts go through in chunks that keep each distinct
group once, and a text is a list of groups. The links' matrices have one block per distinct group on their diagonal. Only a
chunk's distinct pairs of linked ids, with their number of texts, leave it for the count over all texts; the answers come
back to the chunk.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.llm.storage import stored
from revline.llm.text_buffers import slices

CHUNK_BYTES = 1 << 20
#: How the byte-level tokenizer cuts text before it merges bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Rows(NamedTuple):
    """A sparse 0/1 matrix as compressed rows: row i has entries in `columns[starts[i]:starts[i + 1]]`."""
    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Rows:
        row = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=self.width)
        return Rows(np.concatenate([[0], np.cumsum(counts)]), row[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)

    def product_sizes(self, right: Rows) -> np.ndarray:
        """How many entries of `right` each row's product adds up."""
        ends = np.concatenate([[0], np.cumsum(np.diff(right.starts)[self.columns])])
        return ends[self.starts[1:]] - ends[self.starts[:-1]]

    def product(self, right: Rows) -> Rows:
        """Where the product with `right` is not zero, row by row."""
        sizes = np.diff(right.starts)[self.columns]
        ends = np.cumsum(sizes)
        entry = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[self.columns] - ends + sizes, sizes)
        row = np.repeat(np.arange(len(self.starts) - 1), self.product_sizes(right))
        keys = row * right.width + right.columns[entry]
        if (keys[1:] < keys[:-1]).any():
            keys.sort()
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        return Rows(np.searchsorted(keys, np.arange(len(self.starts)) * right.width), keys % max(1, right.width), right.width)


def _covering(ends: np.ndarray) -> Rows:
    """Tokens by bytes: tokens follow one another and end at `ends`."""
    total = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate([[0], ends]), np.arange(total), total)


class Tokens(NamedTuple):
    """Token ids of some texts or groups, the bytes of each token's end in all of them joined, and where the tokens of each
    begin."""
    ids: np.ndarray
    ends: np.ndarray
    starts: np.ndarray


class Tokenizers:
    """A byte-level BPE (A) and a SentencePiece BPE (B) that splits unknown characters into bytes."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as file:
            settings = json.load(file)
        cut = settings["pre_tokenizer"]
        if settings["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True):
            raise ValueError(f"{byte_file} is not a plain byte-level tokenizer")
        special = {t["id"] for t in settings["added_tokens"]}
        # The file writes bytes without a visible character as characters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = sorted(set(range(256)) - set(plain))
        byte_of = dict(zip(map(chr, plain + list(range(256, 256 + len(others)))), plain + others))
        ranks = {bytes(map(byte_of.get, token)): k for token, k in settings["model"]["vocab"].items() if k not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        token = {k: data for data, k in ranks.items()}
        self.a_bytes = [token.get(k, b"") for k in range(max(token) + 1)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("\u2581", " ").encode()
                        for k, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        # Each id as text with every mark that can follow it in a group.
        self.marked = pa.array([f"{k}{mark}" for ids, marks in ((self.a_bytes, (",", "|")), (self.b_bytes, (",", "")))
                                for k in range(len(ids)) for mark in marks], pa.large_string())

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of each text with a space before it; none where one does not give the text back."""
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.b.encode([t or "" for t in texts], num_threads=1)
        for k, text in enumerate(texts):
            if text and not (" " + text).encode() == b"".join(map(self.a_bytes.__getitem__, a[k])) == b"".join(
                    map(self.b_bytes.__getitem__, b[k])):
                a[k], b[k] = [], []
        return a, b

    def groups(self, a: Tokens, b: Tokens, cuts: np.ndarray) -> pa.Array:
        """Each group, written as `a1,a2|b1`."""
        a_group, b_group = np.searchsorted(cuts, a.ends), np.searchsorted(cuts, b.ends)
        marks = np.zeros(len(a.ids) + len(b.ids), np.int64)
        marks[np.arange(len(a.ids)) + np.searchsorted(b_group, a_group)] = 2 * a.ids + (cuts[a_group] == a.ends)
        marks[np.arange(len(b.ids)) + np.searchsorted(a_group, b_group, "right")] = 2 * (
            len(self.a_bytes) + b.ids) + (cuts[b_group] == b.ends)
        starts = np.concatenate([[0], np.cumsum(np.bincount(a_group, minlength=len(cuts)) + np.bincount(b_group, minlength=len(cuts)))])
        return _joined(starts, self.marked.take(pa.array(marks)), "")


def _joined(starts: np.ndarray, texts: pa.Array, mark: str) -> pa.Array:
    """Each run of texts as one text."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), texts), pa.scalar(mark, pa.large_string()))


@lru_cache(1)
def tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    """One pair of tokenizers for all tasks of a process."""
    return Tokenizers(byte_file, piece_file)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a SentencePiece BPE (B) line up in each text, with a space before it.

    Returns `doc_id`, the numbers `n_a`, `n_b`, `n_groups`, `n_links` and `n_group_links`, and `groups`: the ids of each
    group as `a1,a2|b1`, joined by `;`. The count of an id pair is the number of rows that link it. `n_best` is how many
    of a row's links no other partner of their A id beats in count, `count_sum` the sum over all its links. Texts that are
    null, empty or not given back byte by byte have zeros and null groups. Repeated rows and ids count one by one. No rows
    give no rows. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    chunks = stored(rows.mapInArrow(
        lambda batches: _chunks(batches, tokenizers(byte_file, piece_file)),
        f"chunk long, doc_ids array<{id_type}>, text_groups array<int>, group_places binary, a_tokens array<int>, "
        "b_tokens array<int>, a_ids binary, b_ids binary, pairs array<long>, rows array<int>"), "token-chunks")

    pairs = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "rows")).alias("p")).select(
        "chunk", F.col("p.pairs").alias("pair"), F.col("p.rows").alias("rows"))
    counts = pairs.groupBy("pair").agg(F.sum("rows").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", F.col("count") == highest)
    found = pairs.select("chunk", "pair").join(counts, "pair").groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("found"))
    found = found.select("chunk", *(F.col(f"found.{name}").alias(name) for name in ("pair", "count", "best")))
    return chunks.drop("pairs", "rows").join(found, "chunk", "left").mapInArrow(
        lambda batches: _aligned(batches, tokenizers(byte_file, piece_file)),
        f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_group_links long, n_best long, "
        "count_sum long, groups string")


def _packed(ids: np.ndarray) -> bytes:
    """Compressed at once, so that ids stay small in shuffles as well as in files."""
    return pa.compress(ids.astype(np.int32).tobytes(), "zstd", asbytes=True)


def _unpacked(data: pa.Buffer, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * int(n), "zstd"), np.int32).astype(np.int64)


def _tokens(ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> Tokens:
    return Tokens(ids, np.cumsum(sizes[ids]), np.concatenate([[0], np.cumsum(counts)]))


def _links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The id pair of each overlap link, A id in the upper half, and where each A token's links begin."""
    links = _covering(a.ends).product(_covering(b.ends).transposed())
    return np.repeat(a.ids, np.diff(links.starts)) << 32 | b.ids[links.columns], links.starts


def _distinct_groups(a: Tokens, b: Tokens, known: Tokenizers) -> tuple[np.ndarray, np.ndarray, Tokens, Tokens]:
    """Where each text's groups begin, the place of each group among the distinct ones, and the tokens of those."""
    cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
    places = known.groups(a, b, cuts).dictionary_encode().indices.to_numpy()
    first = np.unique(places, return_index=True)[1]
    chosen = Rows(np.arange(len(first) + 1), first, len(cuts))

    def tokens(x: Tokens, sizes: np.ndarray) -> Tokens:
        of_group = Rows(np.searchsorted(x.ends, np.concatenate([[0], cuts]), "right"), np.arange(len(x.ids)), len(x.ids))
        rows = chosen.product(of_group)
        return _tokens(x.ids[rows.columns], np.diff(rows.starts), sizes)

    begins = np.concatenate([[0], a.ends])[a.starts]
    return np.searchsorted(cuts, begins, "right"), places, tokens(a, known.a_sizes), tokens(b, known.b_sizes)


def _chunks(batches: Iterator[pa.RecordBatch], known: Tokenizers) -> Iterator[pa.RecordBatch]:
    """The groups of some texts, and how many of the texts link each id pair."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in slices(batch, "text", CHUNK_BYTES):
            found = known.encode(part["text"].to_pylist())
            counts = [np.array([len(ids) for ids in lists], np.int64) for lists in found]
            ids = [np.fromiter(chain.from_iterable(lists), np.int64, n.sum()) for lists, n in zip(found, counts)]
            begins, places, a, b = _distinct_groups(
                *(_tokens(*x) for x in zip(ids, counts, (known.a_sizes, known.b_sizes))), known)
            links, starts = _links(a, b)
            pairs, place = np.unique(links, return_inverse=True)
            in_text = Rows(begins, places, len(a.starts) - 1).product(Rows(starts[a.starts], place, len(pairs)))
            yield pa.RecordBatch.from_pydict({
                "chunk": [number], "doc_ids": pa.array([part["doc_id"].to_pylist()], pa.list_(part["doc_id"].type)),
                "text_groups": pa.array([np.diff(begins)], pa.list_(pa.int32())), "group_places": [_packed(places)],
                "a_tokens": pa.array([np.diff(a.starts)], pa.list_(pa.int32())),
                "b_tokens": pa.array([np.diff(b.starts)], pa.list_(pa.int32())),
                "a_ids": [_packed(a.ids)], "b_ids": [_packed(b.ids)],
                "pairs": pa.array([pairs], pa.list_(pa.int64())),
                "rows": pa.array([np.bincount(in_text.columns, minlength=len(pairs))], pa.list_(pa.int32()))})
            number += 1


def _numbers(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False).astype(np.int64) if values.is_valid else np.zeros(0, np.int64)


def _aligned(batches: Iterator[pa.RecordBatch], known: Tokenizers) -> Iterator[pa.RecordBatch]:
    """Each text's groups and sums over its links, given what all texts say about the id pairs."""
    for batch in batches:
        for k in range(batch.num_rows):
            chunk = {name: batch[name][k] for name in batch.schema.names}
            counts = {x: _numbers(chunk[f"{x}_tokens"]) for x in "ab"}
            a, b = (_tokens(_unpacked(chunk[f"{x}_ids"].as_buffer(), counts[x].sum()), counts[x], sizes)
                    for x, sizes in (("a", known.a_sizes), ("b", known.b_sizes)))
            links, starts = _links(a, b)
            pair = np.searchsorted(_numbers(chunk["pair"]), links)
            cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
            a_groups, b_groups = (Rows(np.arange(len(x.ids) + 1), np.searchsorted(cuts, x.ends), len(cuts)) for x in (a, b))
            shared = a_groups.product_sizes(b_groups.transposed())
            of_group = {
                "n_a": np.diff(a.starts), "n_b": np.diff(b.starts), "n_groups": np.ones(len(cuts)), "n_links": np.diff(starts[a.starts]),
                "n_group_links": _sums(shared, a.starts), "n_best": _sums(_numbers(chunk["best"])[pair], starts[a.starts]),
                "count_sum": _sums(_numbers(chunk["count"])[pair], starts[a.starts])}
            n_groups = _numbers(chunk["text_groups"])
            begins = np.concatenate([[0], np.cumsum(n_groups)])
            places = _unpacked(chunk["group_places"].as_buffer(), begins[-1])
            groups = _joined(begins, known.groups(a, b, cuts).take(pa.array(places)), ";")
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk["doc_ids"].values, **{name: _sums(values[places], begins) for name, values in of_group.items()},
                "groups": pc.if_else(pa.array(n_groups > 0), groups, None).cast(pa.string())})


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts])
