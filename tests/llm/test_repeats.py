"""Repeated byte strings are removed exactly as a comparison of all strings removes them."""

import random
from collections import Counter

import pytest

from revline.llm import repeats

SCHEMA = "doc_id long, text string, kept string"


def brute_force(texts, length):
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return out


def removed(spark, texts, length):
    docs = spark.createDataFrame([(k, t, "extra column of the same name") for k, t in enumerate(texts)], SCHEMA)
    keyed = docs.select("doc_id", repeats.text_key(docs.text).alias("text_key"))
    rows = keyed.join(repeats.remove_repeats(docs.repartition(3), length), "text_key").collect()
    assert len(rows) == len(texts)
    return {r.doc_id: r for r in rows}


@pytest.mark.parametrize("modulus", repeats.COVERS)
def test_covers_reach_every_difference(modulus):
    cover = repeats.COVERS[modulus]
    assert {(a - b) % modulus for a in cover for b in cover} == set(range(modulus))


@pytest.mark.parametrize("length", [20, 45])
def test_same_bytes_as_comparing_all_strings(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "BUCKET_KEYS", 300)
    rng = random.Random(length)
    shared = ["".join(rng.choices("abé ", k=rng.randint(15, 90))) for _ in range(12)]
    texts = ["".join(rng.choices([*shared, *("".join(rng.choices("xyz", k=9)) for _ in range(20))], k=6)) for _ in range(60)]
    texts += [texts[0], texts[0], "", None, "a" * 300, "short", shared[0] + shared[0]]
    rows = removed(spark, texts, length)
    data = [(t or "").encode() for t in texts]
    for k, kept in enumerate(brute_force(data, length)):
        assert rows[k].kept == kept
        assert rows[k].n_bytes == len(data[k])
        assert sum(s.end - s.start for s in rows[k].spans) == len(data[k]) - len(kept)


def test_matches_never_cross_rows_and_empty_tables_work(spark):
    rows = removed(spark, ["0123456789", "abcdefghij", "0123456789abcdefghij"], 20)
    assert all(not r.spans for r in rows.values())
    assert removed(spark, [], 20) == {}


def test_short_runs_stay(spark):
    long, short = " ".join(f"w{k}" for k in range(55)), " ".join(f"verylongword{k}" for k in range(20))
    docs = spark.createDataFrame([(1, f"one {long} x"), (2, f"two {long} y"), (3, f"three {short}"), (4, f"four {short}")],
                                 "doc_id long, text string")
    found = repeats.remove_repeats(docs, 150).select("text_key", "spans")
    joined = docs.join(found, repeats.text_key(docs.text) == found.text_key)
    kept = {r.doc_id: r.t for r in joined.select("doc_id", repeats.without_spans(docs.text, found.spans, 50).alias("t")).collect()}
    assert kept == {1: "onex", 2: "twoy", 3: f"three {short}", 4: f"four {short}"}
