"""Token ids against the tokenizer itself; packings are gapless and close to the smallest possible number."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from revline.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers():
    texts = ["It's 12 o'clock, ÉTÉ x", "<|endoftext|> a<|startoftext|>b", "ΟΔΟΣ İx ²½ é ́", "", None, "日本語 \t\n ok..."]
    ids, ends = packing.WordIds(FILE).of(pa.array(texts))
    plain = Tokenizer.from_file(FILE)
    for k, text in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_short_forms_and_rare_characters():
    rng = random.Random(5)
    marks = ["'", "s", "re", "ll", "d", "T", "x", "é", "e\u0301", "\u0301", "7", "½", "٣", " ", "\n", "\u00a0", "\u2003", "\x1c", "\x85",
             "!", "\"", "’", "Σ", "ς", "İ", "ß", "日", "😀", "\0", "\u200d", "\uffff", "<|endoftext|>", "</w>", "\ufeff"]
    texts = ["".join(rng.choices(marks, k=rng.randrange(30))) for _ in range(3000)]
    ids, ends = packing.WordIds(FILE).of(pa.array(texts))
    plain = Tokenizer.from_file(FILE)
    for k, text in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_new_words_are_encoded_together():
    """One call to the tokenizer for each word took most of the time on texts with many rare words."""
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    known = packing.WordIds(FILE)
    known.merger = Counting(known.merger)
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(5000)]
    for _ in range(2):
        known.of(pa.array([" ".join(words)]))
    assert 0 < known.merger.texts <= 5


@pytest.mark.parametrize("capacity", [8, 50])
def test_pieces_and_places(spark, monkeypatch, capacity):
    monkeypatch.setattr(packing, "ROWS_PER_RANKING", 40)
    rng = random.Random(capacity)
    texts = [" ".join(rng.choices(["the", "of", "rain"], k=int(rng.expovariate(0.05)))) for _ in range(300)] + [None, "", "the " * 500]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, offset string")
    rows = packing.pack(packing.token_pieces(docs, FILE, capacity), capacity).collect()
    tokenizer, documents, sequences = Tokenizer.from_file(FILE), defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.start == r.piece * capacity and r.length == len(r.ids) // 4 <= capacity
        documents[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        joined = [i for p in range(len(documents[k])) for i in documents[k][p]]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / capacity + 1


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, FILE)).count() == 0
