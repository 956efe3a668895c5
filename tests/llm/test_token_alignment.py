"""Token alignments equal those found byte by byte with the tokenizers themselves."""

import os
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from revline.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def token_ends(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def brute_force(texts):
    known = token_alignment.Tokenizers(*FILES)
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_bytes, b_bytes = [known.a_bytes[k] for k in a_ids], [known.b_bytes[k] for k in b_ids]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append(None)
            continue
        a_spans, b_spans = token_ends(a_bytes), token_ends(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a_ids, a_spans) for y, (t, f) in zip(b_ids, b_spans) if s < f and t < e]
        counts.update(set(links))
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = [";".join(",".join(str(i) for i, (_, e) in zip(ids, spans) if low < e <= high) + side
                           for ids, spans, side in ((a_ids, a_spans, "|"), (b_ids, b_spans, "")))
                  for low, high in zip([0, *cuts], cuts)]
        rows.append((len(a_ids), len(b_ids), links, ";".join(g.replace("|;", "|") for g in groups)))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(0, 0, 0, 0, 0, 0, None) if r is None else
            (r[0], r[1], r[3].count("|"), len(r[2]), sum(counts[p] == most[p[0]] for p in r[2]), sum(counts[p] for p in r[2]), r[3])
            for r in rows]


def aligned(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, groups string, chunk string")
    rows = {r.doc_id: r for r in token_alignment.align_tokens(docs.repartition(3), *FILES).collect()}
    return [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in (rows[k] for k in range(len(texts)))]


@pytest.mark.parametrize("chunk", [300, 1 << 20])
def test_equals_looking_at_every_byte(spark, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk)
    rng = random.Random(chunk)
    words = ["the", "unbelievable", "Straßenbahn", "日本語テキスト", "x\ty", "a  b", "　 c", "...", "''", "\n ", "  ", " 12345",
             "<|endoftext|>", "<s>", "it's", "“quoted” ", "é", "\x1f z", "\x7f q", "\x00 n", "😀👍", "\u0085 w", "\r\n  t"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(60)]
    texts += [None, "", " ", "   ", "already ▁ marked", "ab" * 3000, "the " * 2000, texts[0], texts[0], "ﬁ ligature Ω"]
    assert aligned(spark, texts) == brute_force(texts)


def test_a_group_that_comes_again_is_kept_once(monkeypatch):
    monkeypatch.setattr(token_alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = ["the cat saw the unbelievable cat", None, "the cat " * 50, ""]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(4), "text": texts})
    chunk, = token_alignment._chunks([batch], token_alignment.Tokenizers(*FILES))
    words = {word for text in texts if text for word in text.split()}
    assert len(chunk["a_tokens"][0]) <= len(words) + 2  # a long word can have two groups, and one text ends in a blank
    assert chunk["text_groups"][0][1].as_py() == chunk["text_groups"][0][3].as_py() == 0
    assert chunk["text_groups"][0][2].as_py() >= 100


def test_no_rows(spark):
    assert aligned(spark, []) == []


def test_product_of_matrices():
    rng = np.random.default_rng(0)
    left, right = rng.random((7, 9)) < 0.4, rng.random((9, 5)) < 0.4

    def rows(m):
        return token_alignment.Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1])

    found = rows(left).product(rows(right))
    expected = rows(left.astype(int) @ right.astype(int) > 0)
    assert found.columns.tolist() == expected.columns.tolist() and found.starts.tolist() == expected.starts.tolist()
    assert rows(left).transposed().columns.tolist() == rows(left.T).columns.tolist()
    assert rows(left).product_sizes(rows(right)).tolist() == (left.astype(int) @ right.astype(int)).sum(1).tolist()
