"""BM25 results against a plain computation over all documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from revline.llm import search


def plain_bm25(texts, k):
    bags = {i: Counter((t or "").lower().split()) for i, t in texts.items()}
    frequency = Counter(w for b in bags.values() for w in b)
    mean, out = sum(sum(b.values()) for b in bags.values()) / len(bags), {}
    for q in (i for i in bags if i % 20 == 0):
        scores = {}
        for d, bag in bags.items():
            size = sum(bag.values())
            score = sum(math.log(1 + (len(bags) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * bag[w] * 2.2
                        / (bag[w] + 1.2 * (0.25 + 0.75 * size / mean)) for w in bags[q] if w in bag)
            if d != q and score:
                scores[d] = round(score, 6)
        out[q] = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
    return out


def test_same_as_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ENTRIES", 700)
    monkeypatch.setattr(search, "QUERY_ENTRIES", 60)
    monkeypatch.setattr(search, "BLOCK_ROWS", 4)
    monkeypatch.setattr(search, "SHARD_ROWS", 30)
    monkeypatch.setattr(search, "COMMON_WORDS", 20)
    rng = random.Random(3)
    words = [f"w{k}" for k in range(120)]
    texts = {i: " ".join(rng.choices(words, [1 / (k + 1) for k in range(120)], k=rng.randint(1, 40))) for i in range(300)}
    texts |= {300: "", 301: None, 302: "W1 w2\tw3", 303: texts[20], 304: texts[20]}
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()] + [(None, texts[20], 0.5)], "doc_id long, text string, score double")
    found = {}
    for r in search.search(docs, docs.doc_id % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.doc_id, round(r.score, 6)))
    expected = plain_bm25(texts, 7)
    assert {q: [s for _, s in rows] for q, rows in found.items()} == {q: [s for _, s in r] for q, r in expected.items() if r}
    assert found[20] == expected[20]


def test_queries_are_scored_together(monkeypatch):
    """Scoring one query after another took most of the time."""
    calls, best = [], search.Shard.best
    monkeypatch.setattr(search.Shard, "best", lambda *given: calls.append(1) or best(*given))
    texts = [f"all w{k % 7} x{k % 11} y{k}" for k in range(200)]
    bags = next(search._bags(iter([pa.RecordBatch.from_pydict({"doc_id": range(200), "is_query": [True] * 200, "text": texts})])))
    words = [np.frombuffer(w, np.int64) for w in bags["words"].to_pylist()]
    asked = pa.table({"query_id": bags["doc_id"], "words": words, "weights": [np.ones(len(w)) for w in words]})
    found = pa.Table.from_batches(search._search(iter([bags]), asked, search._common_words(asked), 4.0, 3))
    assert found.num_rows == 600 and len(calls) == 1


def test_tables_are_not_copied_for_each_other(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ENTRIES", 50)
    monkeypatch.setattr(search, "QUERY_ENTRIES", 20)
    docs = spark.range(200).selectExpr("id AS doc_id", "concat_ws(' ', 'all', id % 7, id % 11, id % 13) AS text")
    found = search.search(docs, docs.doc_id % 20 == 0, k=3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "CoGroup" not in plan
    assert found.count() == 30


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert search.search(docs, docs.doc_id % 20 == 0).count() == 0
    docs = spark.createDataFrame([(0, None), (20, " ")], "doc_id long, text string")
    assert search.search(docs, docs.doc_id % 20 == 0).count() == 0
