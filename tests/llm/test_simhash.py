"""Fingerprints against a plain count of bits, links against all pairs."""

import random

import numpy as np
import xxhash

import corpus_pipeline
from revline.llm import simhash


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(codes, limit):
    groups = {c: {c} for c in codes}
    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= limit and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for c in groups[b]:
                    groups[c] = groups[a]
    return groups


def near(rng, code, bits):
    for bit in rng.sample(range(64), bits):
        code ^= 1 << bit
    return code


def test_groups_and_fingerprints(spark):
    rng = random.Random(5)
    words = ["Haus", "ÉTÉ", "the", "of", "and\tthen", "x y", "It", "rain", "stone", "river"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(80)]
    texts += [t + " end" for t in texts[:40]] + texts[:5] + ["", None, " \n", "one", "one two"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    codes = [plain_fingerprint(t or "") for t in texts]
    groups = plain_groups(set(codes), 3)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.fingerprint & (2**64 - 1) == codes[r.doc_id]
        assert r.component_id == min(k for k, c in enumerate(codes) if c in groups[codes[r.doc_id]])


def test_index_finds_every_link(spark):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(40)]
    codes = {near(rng, c, rng.randint(0, 4)) for c in centres for _ in range(25)} | {near(rng, centres[0], 2) for _ in range(400)}
    groups = plain_groups(codes, 3)
    table = spark.createDataFrame([(int(np.uint64(c).astype(np.int64)),) for c in codes], "code long")
    parent = {c: c for c in codes}
    for a, b in ((r.a & (2**64 - 1), r.b & (2**64 - 1)) for r in simhash.near_codes(table).collect()):
        assert groups[a] is groups[b]
        low, high = sorted((parent[a], parent[b]))
        parent = {c: low if p == high else p for c, p in parent.items()}
    assert len(set(parent.values())) == len({id(g) for g in groups.values()})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0


def test_one_document_of_each_group_is_kept_whatever_its_id(spark):
    rng = random.Random(3)
    a, b, c, d, e = (" ".join(str(rng.random()) for _ in range(30)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, d), (None, c), (3, e), (2, e)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, a), (None, b), (1, c), (1, d), (2, e)}
    assert kept.count() == 5
