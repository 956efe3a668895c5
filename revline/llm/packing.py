"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only the number of documents of each length matters for a packing, and there are at most as many lengths as a sequence
has tokens. The packing is therefore planned on this short table of counts: documents above a third of a sequence are
matched in pairs, longest first with the longest partner that fits, and the others go, longest first, into the tightest
gap that holds them. Tasks then look up the place of each document by its length and its rank among equals.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from revline.llm.text_buffers import slices

#: Most parts of words whose ids a task's process keeps.
CACHED_PARTS = 700_000
MERGED_AT_ONCE = 1000
SLICE_BYTES = 3 << 20
ROWS_PER_RANKING = 50_000
#: How the tokenizer cuts text into parts before it merges bytes.
PART_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, OTHER, SINGLE = range(4)
WORD_END = "</w>"
#: Code points that no valid text holds. Special tokens stand as one of them each while text is cut.
SURROGATES = range(0xD800, 0xE000)


class WordIds:
    """Token ids of texts as unsigned 32-bit numbers, found part by part.

    For tokenizers that bring text to NFC and lower case, split it by `PART_PATTERN`, merge the bytes of each part and mark
    the last token of a part. All texts are cut at once by the kinds of their characters. Parts are encoded when they are
    first seen and looked up from then on.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(tokenizer.to_str())
        normal = [s["type"] for s in settings["normalizer"]["normalizers"]]
        split = [s["pattern"]["Regex"] for s in settings["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        if (normal != ["NFC", "Replace", "Lowercase"] or split != [PART_PATTERN]
                or settings["model"]["end_of_word_suffix"] != WORD_END):
            raise ValueError(f"{tokenizer_file} does not split text into words in the expected way")
        self.kinds = _character_kinds()
        self.merger = Tokenizer(tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.merger.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_part[[k for token, k in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.special = {t["content"]: chr(c) for t, c in zip(settings["added_tokens"], SURROGATES)}
        self.special_ids = {_code_points(self.special[t["content"]]): np.uint32(t["id"]).tobytes()
                            for t in settings["added_tokens"]}
        self.parts = dict(self.special_ids)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, and where each text's begin plus the end."""
        normal = [self._normal(t) if t else "" for t in texts.to_pylist()]
        chars = np.frombuffer(_code_points("".join([t + " " for t in normal])), "<u4")
        kinds = self.kinds[chars]
        first = _part_starts(chars, kinds)
        inside = kinds != SPACE
        first &= inside
        held = chars[inside]
        stops = 4 * np.append(np.flatnonzero(first[inside]), len(held))
        parts = pa.Array.from_buffers(pa.large_binary(), len(stops) - 1, [
            None, pa.py_buffer(stops), pa.py_buffer(held)]).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()

        if len(self.parts) > CACHED_PARTS:
            self.parts = dict(self.special_ids)
        self._learn([p for p in distinct if p not in self.parts])
        found = [self.parts[p] for p in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        table, begin = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
        place = parts.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[place])])
        ids = table[np.repeat(begin[place] - ends[:-1], sizes[place]) + np.arange(ends[-1])]
        rows = np.cumsum([0, *(len(t) + 1 for t in normal)])
        return ids, ends[np.searchsorted(np.flatnonzero(first), rows)]

    def _normal(self, text: str) -> str:
        for token, mark in self.special.items():
            text = text.replace(token, mark)
        # A capital sigma has two lower-case forms in Python, but one for the tokenizer.
        return (text if text.isascii() else unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")).lower()

    def _learn(self, new: list[bytes]) -> None:
        for at in range(0, len(new), MERGED_AT_ONCE):
            some = new[at:at + MERGED_AT_ONCE]
            text = _code_points(" ").join(some).decode("utf-32-le")
            ids = np.array(self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            stops, data = (4 * np.flatnonzero(self.ends_part[ids]) + 4).tolist(), ids.tobytes()
            for part, start, stop in zip(some, [0, *stops[:-1]], stops, strict=True):
                self.parts[part] = data[start:stop]


def _code_points(text: str) -> bytes:
    return text.encode("utf-32-le", "surrogatepass")


def _character_kinds() -> np.ndarray:
    """Whether each code point is white space, a letter, a part by itself, or another character."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    text = "".join(map(chr, range(sys.maxunicode + 1)))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (SINGLE, r"\p{N}+")):
        for run in regex.finditer(pattern, text):
            kinds[run.start():run.end()] = kind
    kinds[SURROGATES] = SINGLE
    return kinds


def _part_starts(chars: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where `PART_PATTERN` starts a part, or white space starts, in texts that end with a space."""
    first = kinds == SINGLE
    first[:1] = True
    first[1:] |= kinds[1:] != kinds[:-1]
    # An apostrophe at the start of a part takes the letters of a short form with it.
    at = np.flatnonzero(first & (chars == ord("'")))
    after, then = chars[at + 1], chars[np.minimum(at + 2, len(chars) - 1)]
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        short = at[(after == ord(ending[0])) & ((len(ending) == 1) | (then == ord(ending[-1])))]
        first[short + 1] = False
        first[short + 1 + len(ending)] = True
    return first


@lru_cache(1)
def word_ids(tokenizer_file: str) -> WordIds:
    """What this process has learnt of a tokenizer; later tasks of the same worker go on with it."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Each document's token ids and one end id, cut into pieces of `capacity` tokens; the last may be shorter.

    Returns doc_id, piece (from 0), start, length and `ids`, little-endian unsigned 32-bit numbers. Null and empty
    texts give one piece with the end id alone. The tokenizer must treat white space only as a separator. Other columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_file)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, ends = known.of(part["text"])
                # Pieces of each text: the ids of all texts with an end id after each, cut at every full sequence.
                ids = np.insert(ids, ends[1:], end_id)
                sizes = np.diff(ends) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[row] - piece * capacity, capacity)
                stops = 4 * np.concatenate([[0], np.cumsum(length)])
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity),
                    pa.array(length), pa.Array.from_buffers(pa.large_binary(), len(row), [
                        None, pa.py_buffer(stops), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Places for `counts` items of each length in bins of `capacity`.

    Each entry holds the items of one length from rank `rank` on: `per_bin` of them side by side from `offset`, in
    consecutive bins from `bin` on.
    """
    entries, used = [], defaultdict(int)
    gaps, bins = [], defaultdict(list)
    total = 0

    def place(length: int, items: int, first: int, per_bin: int, offset: int) -> None:
        entries.append((length, used[length], first, per_bin, offset))
        used[length] += items

    def free(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not bins[gap]:
                insort(gaps, gap)
            bins[gap].append((first, n))

    left = dict(counts)
    large = sorted(x for x in left if 3 * x > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner == longest:
            n = left[longest] // 2
            partner = partner if n else (large[at - 1] if at else None)
        if partner != longest:
            n = min(left[longest], left[partner]) if partner else left[longest]
        place(longest, n, total, 1, 0)
        if partner:
            place(partner, n, total, 1, longest)
            left[partner] -= n
        left[longest] -= n
        free(capacity - longest - (partner or 0), total, n)
        total += n
        large = [x for x in large if left[x]]
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                free(capacity, total, -(-left[length] // (capacity // length)))
                total += bins[capacity][-1][1]
                continue
            gap = gaps[at]
            first, n = bins[gap].pop()
            if not bins[gap]:
                gaps.pop(at)
            per_bin = min(gap // length, left[length])
            filled = min(n, left[length] // per_bin)
            place(length, filled * per_bin, first, per_bin, capacity - gap)
            left[length] -= filled * per_bin
            free(gap, first + filled, n - filled)
            free(gap - per_bin * length, first, filled)
    names = ("length", "rank", "bin", "per_bin", "offset")
    return dict(zip(names, np.array(sorted(entries), np.int64).reshape(-1, 5).T))


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: where each lies, gapless from 0, in sequences of `capacity` tokens.

    `pieces` needs a column `length` from 1 to `capacity` and is read several times, so it should be a stored table. Its other columns
    are kept, but ones named like the new columns are replaced. Equal rows are packed as often as they occur.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = best_fit(counts, capacity)
    keys = places.get("length", np.zeros(0, np.int64)) << 44 | places.get("rank", np.zeros(0, np.int64))

    @F.arrow_udf("sequence_id long, offset long")
    def look_up(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(keys, length << 44 | rank, "right") - 1
        within, per_bin = rank - places["rank"][at], places["per_bin"][at]
        return pa.StructArray.from_arrays([pa.array(places["bin"][at] + within // per_bin),
                                           pa.array(places["offset"][at] + within % per_bin * length)],
                                          ["sequence_id", "offset"])

    # Ranks among equal lengths: within parts of bounded size first, then on from where the parts before end.
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    parts = 1 + sum(counts.values()) // ROWS_PER_RANKING
    row = pieces.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")).select(
        "row", "row.length", F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"))
    sizes = row.groupBy("length", "part").count()
    before = sizes.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part"))
                                             - F.col("count")).alias("before"))
    ranked = row.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1)
    return (ranked.join(before, ["length", "part"])
            .select("row.*", look_up("length", F.col("rank") + F.col("before")).alias("place"))
            .select(*(F.col(f"`{c}`") for c in columns), "place.*"))
