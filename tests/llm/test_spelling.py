"""Variants, forms and roots equal those found by comparing all words."""

import random

import numpy as np
import pytest

from revline.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def brute_force(counts, factor):
    forms, out = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= factor * n else None
        out[word] = [n, len(others), forms[word], counts.get(forms[word])]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word].append(root)
    return {w: tuple(x) for w, x in out.items()}


def grouped(spark, counts, factor):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(words, factor).collect()}


@pytest.mark.parametrize("cell_letters", [200, 1_000_000])
def test_equals_comparing_all_words(spark, monkeypatch, cell_letters):
    monkeypatch.setattr(spelling, "CELL_LETTERS", cell_letters)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    rng = random.Random(cell_letters)
    words = {"".join(rng.choices("abcéßÿ", k=rng.randint(1, 7))) for _ in range(400)} | {"a" * 3000, "a" * 3001, "a" * 2999 + "b"}
    counts = {w: 2 * 3 ** rng.randint(0, 9) for w in sorted(words)}
    assert grouped(spark, counts, 3) == brute_force(counts, 3)


def test_no_words(spark):
    assert grouped(spark, {}, 10) == {}


def test_runs_of_letters(spark):
    texts = [("It's ÉCOLE-école naïve×3 日本 a1b", ["it", "s", "École", "école", "naïve×", "a", "b"]),
             (None, []), ("", []), ("x" * 100_000, ["x" * 100_000])]
    docs = spark.createDataFrame([(t,) for t, _ in texts], "text string")
    assert [r.w for r in docs.select(spelling.word_runs(docs.text).alias("w")).collect()] == [w for _, w in texts]


def test_letter_counts_bound_one_edit():
    words = np.array(["kitten", "mitten", "kittens", "ÿkitten"], object)
    at = spelling.points(words)
    assert np.bitwise_count(at ^ at[0]).tolist() == [0, 2, 1, 1]
