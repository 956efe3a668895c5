"""Exact top-k search by BM25 over inverted indexes of document shards, with block-max pruning.

Scores use the whole table's document frequencies and mean length, so the best rows of all shards merge into exactly the
result of one large index. In a shard, every word's postings carry the largest score they can add in each block of
documents. A query adds up these bounds, scores the blocks with the highest sums first, and skips every block whose sum
cannot reach the k-th best score found so far. The most frequent words stand in a table of documents by words instead, so
that matrix products score them for many queries at once.

Queries are answered in blocks of bounded size. Every task gets the whole block, indexes its own documents shard by shard
and passes on only its k best rows for each query, so neither documents nor queries are copied for each other on disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.llm.quality import word_hashes
from revline.llm.storage import stored
from revline.llm.text_buffers import slices, utf8_buffer

K1, B = 1.2, 0.75
#: Most entries, distinct words of texts, in a shard's index and in the queries that are answered together.
SHARD_ENTRIES, QUERY_ENTRIES = 1_500_000, 2_000_000
#: Most documents of a shard, and words that most documents share, for which a shard has a table in place of postings.
SHARD_ROWS, COMMON_WORDS = 4096, 1024
BLOCK_ROWS = 256
FIRST_BLOCKS = 2
#: Most pairs of a query and a document that are scored together.
CELLS = 1 << 19
#: Documents are first scored with 32-bit numbers, which are off by less than this share of a score.
ROUNDING = 5e-4
_BAG = "doc_id long, is_query boolean, size long, words binary, counts binary"


def search(docs: DataFrame, queries: Column, k: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """query_id, rank (from 1), doc_id and score of the `k` best other rows for each row that `queries` picks.

    A query is all distinct words of the row's text. Words are runs without ASCII white space with A to Z lower-cased,
    told apart by a 64-bit hash. Ties go to the smaller id. Rows that share no word with a query are never found, so
    null and empty texts neither find nor are found. Rows with a null id take no part. Other columns are ignored. No rows
    give no rows.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.coalesce(queries, F.lit(False)).alias("is_query"), F.col(text_column).alias("text"))
    bags = stored(rows.mapInArrow(_bags, _BAG).repartition("doc_id"), "bags")
    entries = F.octet_length("words") / 8
    total = bags.agg(F.count("*").alias("n"), F.avg("size").alias("mean"),
                     F.sum(F.when(F.col("is_query"), entries)).alias("asked")).first()
    if not total.n or not total.mean:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    frequency = bags.mapInArrow(_frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    asked = bags.where("is_query").mapInArrow(_query_words, "query_id long, word long").join(frequency, "word")
    weight = F.log(1 + (total.n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = asked.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("word", weight.alias("weight")))).alias("q")).select(
        "query_id", F.col("q.word").alias("words"), F.col("q.weight").alias("weights"))

    blocks = 1 + int(total.asked or 0) // QUERY_ENTRIES
    wanted = stored(asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))), "queries")
    return reduce(DataFrame.unionAll, [_answers(bags, wanted.where(F.col("block") == b).drop("block"), total.mean, k)
                                       for b in range(blocks)])


def _answers(bags: DataFrame, queries: DataFrame, mean_size: float, k: int) -> DataFrame:
    """The k best rows of all bags for one block of queries, which every task gets whole."""
    table = queries.toArrow()
    asked = bags.sparkSession.sparkContext.broadcast((table, _common_words(table)))
    try:
        found = bags.select("doc_id", "size", "words", "counts").mapInArrow(
            lambda batches: _search(batches, *asked.value, mean_size, k), "query_id long, doc_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
        return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", "doc_id", "score"), "matches")
    finally:
        asked.destroy()


def _common_words(queries: pa.Table) -> np.ndarray:
    """The words of these queries that most documents hold, which are those of least weight."""
    words, weights = (pc.list_flatten(queries[c]).to_numpy() for c in ("words", "weights"))
    words, first = np.unique(words, return_index=True)
    return np.sort(words[np.lexsort((words, weights[first]))[:COMMON_WORDS]])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text and how often it holds them."""
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            hashes, first = word_hashes(*utf8_buffer(part["text"]))
            bags = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "is_query": part["is_query"], "size": pa.array(np.diff(first), pa.int64()),
                "words": pa.array([w.tobytes() for w, _ in bags], pa.binary()),
                "counts": pa.array([c.astype(np.int32).tobytes() for _, c in bags], pa.binary())})


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, n = np.unique(np.frombuffer(b"".join(batch["words"].to_pylist()), np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words, "n": n})


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [np.frombuffer(w, np.int64) for w in batch["words"].to_pylist()]
        ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), [len(w) for w in words])
        yield pa.RecordBatch.from_pydict({"query_id": pa.array(ids, pa.int64()), "word": np.concatenate([np.zeros(0, np.int64), *words])})


class Shard:
    """Inverted index of some documents: a table for the `common` words, postings by word and document for the others."""

    def __init__(self, bags: pa.Table, mean_size: float, common: np.ndarray):
        bags = bags.sort_by("doc_id")
        self.ids = bags["doc_id"].to_numpy()
        words = [np.frombuffer(w, np.int64) for w in bags["words"].to_pylist()]
        doc = np.repeat(np.arange(len(words)), [len(w) for w in words])
        words, counts = np.concatenate(words), np.frombuffer(b"".join(bags["counts"].to_pylist()), np.int32)
        size = bags["size"].to_numpy()[doc]
        parts = counts * (K1 + 1) / (counts + K1 * (1 - B + B * size / mean_size))
        self.blocks = -(-len(self.ids) // BLOCK_ROWS)
        column = _places(common, words)
        known = column >= 0
        self.table = np.zeros((self.blocks * BLOCK_ROWS, len(common)))
        self.table[doc[known], column[known]] = parts[known]
        self.rough = self.table.astype(np.float32)
        self.rough_most = self.rough.reshape(self.blocks, BLOCK_ROWS, -1).max(1)

        words, doc, parts = words[~known], doc[~known], parts[~known]
        order = np.argsort(words, kind="stable")
        words, self.docs, self.parts = words[order], doc[order], parts[order]
        block = self.docs // BLOCK_ROWS
        new_word = np.append(True, words[1:] != words[:-1])[:len(words)]
        self.words = words[new_word]
        first = np.flatnonzero(new_word | np.append(True, block[1:] != block[:-1])[:len(words)])
        self.runs = np.append(first, len(words))
        self.run_block = block[first]
        self.run_most = np.maximum.reduceat(self.parts, first) if len(first) else self.parts
        self.word_runs = np.append(np.flatnonzero(new_word[first]), len(first))

    def best(self, ids: np.ndarray, table: np.ndarray, row: np.ndarray, words: np.ndarray, weights: np.ndarray,
             least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query's row, document and score of the k best documents for each query, if they reach the `least` score.

        Queries have a row of weights for the common words in `table`, and `row`, `words` and `weights` of the others.
        """
        at = _places(self.words, words)
        known = at >= 0
        at = at[known]
        runs, sizes = _ranges(self.word_runs[at], self.word_runs[at + 1])
        row, weight, block = np.repeat(row[known], sizes), np.repeat(weights[known], sizes), self.run_block[runs]
        rough = table.astype(np.float32)
        bound = rough @ self.rough_most.T + np.bincount(
            row * self.blocks + block, weight * self.run_most[runs], len(ids) * self.blocks).reshape(len(ids), -1)
        width = len(self.table)
        scores, rare = np.zeros((len(ids), width)), np.zeros(len(ids) * width)
        own = np.searchsorted(self.ids, ids), np.searchsorted(self.ids, ids, "right")
        own = [(q, own[0][q], own[1][q]) for q in np.flatnonzero(own[0] < own[1])]
        left = bound > 0
        now = left & (bound >= _kth(bound, FIRST_BLOCKS)[:, None])
        while now.any():
            for b in np.flatnonzero(now.any(0)):
                asking, rows = np.flatnonzero(now[:, b]), slice(b * BLOCK_ROWS, (b + 1) * BLOCK_ROWS)
                scores[asking, rows] = rough[asking] @ self.rough[rows].T
            use = now[row, block]
            places, n = _ranges(self.runs[runs[use]], self.runs[runs[use] + 1])
            found = np.bincount(np.repeat(row[use] * width, n) + self.docs[places], np.repeat(weight[use], n) * self.parts[places],
                                len(rare))
            rare += found
            scores += found.reshape(scores.shape)
            for q, first, last in own:
                scores[q, first:last] = 0
            # The k-th best of the largest scores of some groups is at most the k-th best of all.
            least = np.maximum(least, _kth(scores.reshape(len(ids), BLOCK_ROWS, -1).max(1), k))
            left &= ~now
            now = left & (bound >= least[:, None] * (1 - ROUNDING))
        query, doc = np.nonzero((scores > 0) & (scores >= least[:, None] * (1 - ROUNDING)))
        # Exact scores of those that may be among the best, added up in the same order for equal documents.
        score = rare[query * width + doc]
        for at in range(0, len(query), 1000):
            part = slice(at, at + 1000)
            score[part] += (table[query[part]] * self.table[doc[part]]).sum(1)
        return _top(query, self.ids[doc], score, k)


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """Each row's k-th largest value, or 0 if it has fewer."""
    return np.partition(values, -k, axis=1)[:, -k] if values.shape[1] >= k else np.zeros(len(values))


def _top(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query, best first."""
    order = np.lexsort((doc, -score, query))
    query = query[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], doc[order][keep], score[order][keep]


def _places(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value is in sorted distinct ones, or -1."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each first up to each last, and how many there are of each."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Non-empty bags in tables of at most as many entries as a shard may have, or one longer bag."""
    held, entries = [], 0
    for batch in batches:
        batch = batch.filter(pc.greater(batch["size"], 0))
        sizes, at = pc.binary_length(batch["words"]).to_numpy(zero_copy_only=False) // 8, 0
        while at < batch.num_rows:
            fit = int(np.searchsorted(np.cumsum(sizes[at:]), SHARD_ENTRIES - entries, "right")) or int(not held)
            fit = min(fit, SHARD_ROWS - sum(b.num_rows for b in held))
            if not fit:
                yield pa.Table.from_batches(held)
                held, entries = [], 0
                continue
            held.append(batch.slice(at, fit))
            entries += int(sizes[at:at + fit].sum())
            at += fit
    if held:
        yield pa.Table.from_batches(held)


def _search(batches: Iterator[pa.RecordBatch], asked: pa.Table, common: np.ndarray, mean_size: float,
            k: int) -> Iterator[pa.RecordBatch]:
    """The k best rows of one task's bags for each query."""
    asked = asked.combine_chunks()
    ids = asked["query_id"].to_numpy()
    first = np.append(0, np.cumsum(pc.list_value_length(asked["words"]).to_numpy()))
    words, weights = (pc.list_flatten(asked[c]).to_numpy() for c in ("words", "weights"))
    column = _places(common, words)
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for bags in _shards(batches):
        shard = Shard(bags, mean_size, common)
        least = np.zeros(len(ids))
        full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
        least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        found, step = [best], max(1, CELLS // len(shard.table))
        for at in range(0, len(ids), step):
            to = min(at + step, len(ids))
            part = slice(first[at], first[to])
            row = np.repeat(np.arange(to - at), np.diff(first[at:to + 1]))
            often = column[part] >= 0
            # Rows that share an id ask together, so a word may come more than once.
            table = np.bincount(row[often] * len(common) + column[part][often], weights[part][often],
                                (to - at) * len(common)).reshape(to - at, -1)
            query, doc, score = shard.best(ids[at:to], table, row[~often], words[part][~often], weights[part][~often], least[at:to], k)
            found.append((query + at, doc, score))
        best = _top(*map(np.concatenate, zip(*found)), k)
    query, doc, score = best
    for at in range(0, len(query), 100_000):
        part = slice(at, at + 100_000)
        yield pa.RecordBatch.from_pydict({"query_id": ids[query[part]], "doc_id": doc[part], "score": score[part]})
