"""Grouping of spelling variants: each word is led to the much more frequent word that is one edit away.

A word's letter counts are a point. One edit changes at most two counts by one, so the words one edit away lie within an
L1 distance of two, and their lengths differ by one at most. Counts are kept as bits, one for each letter that a word has
and one for each that it has twice, so the distance of two points is the number of bits in which they differ. The words of each length are held in k-d trees: the upper
part of a length's tree, cut at medians of a sample, deals its words to cells; a task builds the tree of one cell and
searches it for all words that may have a neighbour there. Boxes too far away are left out whole, and the order of
letters is compared only for words in the boxes that remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.line_dedup import ascii_lower
from revline.llm.storage import stored

#: Dimensions of a point: one for each of a to z, and six that share all other letters. Counts above two count as two.
LETTERS = 32
_ONCE = np.uint64(0x5555555555555555)
#: Letters in the words of a cell, and words from which a length's cells are planned.
CELL_LETTERS, SAMPLED_WORDS = 500_000, 20_000
LEAF_WORDS = 64
COMPARED_AT_ONCE = 1 << 20
WORD = r"[A-Za-zÀ-ÿ]+"


def word_runs(text: Column) -> Column:
    """All maximal runs of letters up to U+00FF, with A to Z in lower case; none for null."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(f"({WORD})"), 1)


def lengths_of(words: np.ndarray) -> np.ndarray:
    return np.fromiter(map(len, words), np.int64, len(words))


def points(words: np.ndarray) -> np.ndarray:
    """Letter counts of each word, two bits for each dimension."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    letter = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (LETTERS - 26))
    place = np.repeat(np.arange(len(words)), lengths_of(words)) * LETTERS + letter
    counts = np.bincount(place, minlength=len(words) * LETTERS).reshape(-1, LETTERS)
    bits = (counts > 0).astype(np.uint64) | (counts > 1).astype(np.uint64) << np.uint64(1)
    return np.bitwise_or.reduce(bits << np.arange(0, 2 * LETTERS, 2, np.uint64), 1)


class Tree:
    """K-d tree over some points. Its leaves hold the numbers of the points in them.

    The boxes are those of the points, or with `whole` the parts into which the cuts divide all of space.
    """

    def __init__(self, held: np.ndarray, most: int, depth: int = 64, whole: bool = False):
        self.leaves: list[np.ndarray] = []
        self.whole = whole
        self.root = self._node(held, np.arange(len(held)), most, depth, np.uint64(0), ~np.uint64(0))

    def _node(self, held: np.ndarray, own: np.ndarray, most: int, depth: int, low: np.uint64, high: np.uint64):
        here = held[own]
        if not self.whole:
            low, high = np.bitwise_and.reduce(here), np.bitwise_or.reduce(here)
        if len(own) > most and depth and (here != here[0]).any():
            # Cut at the count that comes closest to halving the points.
            share = [np.count_nonzero(here & np.uint64(1 << k)) / len(own) for k in range(2 * LETTERS)]
            bit = np.uint64(1 << int(np.abs(np.array(share) - 0.5).argmin()))
            above = (here & bit) != 0
            # Fewer than one is fewer than two, and two is more than one.
            fewer = high & ~(bit | (bit & _ONCE) << np.uint64(1))
            more = low | bit | (bit & ~_ONCE) >> np.uint64(1)
            return (low, high, None, self._node(held, own[~above], most, depth - 1, low, fewer),
                    self._node(held, own[above], most, depth - 1, more, high))
        self.leaves.append(own)
        return low, high, len(self.leaves) - 1, None, None

    def near(self, asked: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the numbers of the asked points that lie within `distance` of its box."""
        def visit(node, rows, here):
            low, high, leaf, left, right = node
            close = np.bitwise_count(low & ~here) + np.bitwise_count(here & ~high) <= distance
            rows, here = rows[close], here[close]
            if len(rows) and leaf is not None:
                yield leaf, rows
            elif len(rows):
                yield from visit(left, rows, here)
                yield from visit(right, rows, here)
        yield from visit(self.root, np.arange(len(asked)), asked)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows of letter codes differ by one replaced letter, or by one more at some place of the longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    same = np.cumprod(short == long[:, :-1], 1).sum(1)
    return same + np.cumprod((short == long[:, 1:])[:, ::-1], 1).sum(1) >= short.shape[1]


def _codes(words: np.ndarray, length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-16-le"), np.uint16).reshape(-1, length)


def nearest_forms(words: DataFrame, factor: int = 10) -> DataFrame:
    """`words` (columns word and n, each word once) with n_near, form and form_n.

    `n_near` counts the words that differ by exactly one inserted, deleted or replaced letter. `form` is the most
    frequent of them, the first in code point order among equals, if it is at least `factor` times as frequent as the
    word; else it and `form_n` are null. Letters go up to U+FFFF. No rows give no rows.
    """
    sized = words.select("word", "n", F.length("word").alias("length"))
    lengths = {r.length: r.n for r in sized.groupBy("length").agg(F.count("*").alias("n")).collect()}
    depths = {k: math.ceil(math.log2(max(1, k * n / CELL_LETTERS))) for k, n in lengths.items()}
    deep = [k for k, depth in depths.items() if depth]
    share = {k: min(1.0, SAMPLED_WORDS / lengths[k]) for k in deep}
    sample = [r.word for r in sized.where(F.col("length").isin(deep)).sampleBy("length", share, 7).collect()] if deep else []
    trees = {k: Tree(points(np.array([w for w in sample if len(w) == k], object)), 1, depths[k], whole=True) for k in lengths}

    dealt = sized.mapInArrow(lambda parts: _deal(parts, trees), "length int, cell int, part int, own boolean, word string, n long")
    found = dealt.groupBy("length", "cell", "part").applyInArrow(_search, "word string, n_near long, n long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("n"), "form")).alias("best"))
    taken = F.when(-F.col("best.col1") >= factor * F.col("n"), F.struct("best.form", (-F.col("best.col1")).alias("n")))
    return words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), taken["form"].alias("form"),
        taken["n"].alias("form_n"))


def _deal(parts: Iterator[pa.RecordBatch], trees: dict[int, Tree]) -> Iterator[pa.RecordBatch]:
    """Every word to its own cell, and to all cells that may hold a neighbour."""
    for words in parts:
        word, n, lengths = (words[c].to_numpy(zero_copy_only=False) for c in ("word", "n", "length"))

        def rows(of: np.ndarray, length: int, cell: int, part: np.ndarray, own: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "length": pa.array(np.full(len(of), length), pa.int32()), "cell": pa.array(np.full(len(of), cell), pa.int32()),
                "part": pa.array(part, pa.int32()), "own": np.full(len(of), own), "word": pa.array(word[of], pa.string()), "n": n[of]})

        for length in np.unique(lengths).tolist():
            group = np.flatnonzero(lengths == length)
            at = points(word[group])
            for target in {length - 1, length, length + 1} & set(trees):
                # A cell deep in the tree is asked for many more words than it holds, so these are split.
                splits = 1 + len(trees[target].leaves).bit_length() ** 2 // 2
                for cell, near in trees[target].near(at, 2 if target == length else 1):
                    yield rows(group[near], target, cell, (at[near] % np.uint64(splits)).astype(np.int32), False)
            for cell, inside in trees[length].near(at, 0):
                splits = 1 + len(trees[length].leaves).bit_length() ** 2 // 2
                yield rows(np.tile(group[inside], splits), length, cell, np.repeat(np.arange(splits), len(inside)), True)


def _search(cell: pa.Table) -> pa.Table:
    """For each word asked for, how many words of the cell are near and the most frequent of them."""
    word, n, own = (cell[c].to_numpy() for c in ("word", "n", "own"))
    length = cell["length"][0].as_py()
    # In order of rank, so that of several held words the first is the best form.
    held = np.array(sorted(np.flatnonzero(own), key=lambda k: (-n[k], word[k])), np.int64)
    held_points, held_codes = points(word[held]), _codes(word[held], length)
    tree, asked, sizes = Tree(held_points, LEAF_WORDS), np.flatnonzero(~own), lengths_of(word)
    pairs = [np.zeros((2, 0), np.int64)]
    for size in np.unique(sizes[asked]).tolist():
        group = asked[sizes[asked] == size]
        at, codes, distance = points(word[group]), _codes(word[group], size), 2 if size == length else 1
        for leaf, rows in tree.near(at, distance):
            inside = tree.leaves[leaf]
            for some in np.array_split(rows, 1 + len(rows) * len(inside) // COMPARED_AT_ONCE):
                a, b = np.nonzero(np.bitwise_count(at[some][:, None] ^ held_points[inside]) <= distance)
                good = one_edit_apart(codes[some[a]], held_codes[inside[b]])
                pairs.append(np.stack([group[some[a[good]]], inside[b[good]]]))
    found, form = np.concatenate(pairs, 1)
    order = np.lexsort((form, found))
    found, first, near = np.unique(found[order], return_index=True, return_counts=True)
    form = held[form[order[first]]]
    return pa.table({"word": pa.array(word[found], pa.string()), "n_near": near, "n": n[form], "form": pa.array(word[form], pa.string())})


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """What `nearest_forms` finds, with `root`: the word that a word's form, the form's form and so on lead to.

    A word without a form is its own root. Each step leads to a word `factor` times as frequent, so a chain has at most as
    many steps as the largest count has digits to that base, and following it takes the logarithm of that in joins.
    """
    if factor < 2:
        raise ValueError(f"factor must be at least 2, not {factor}")
    found = stored(nearest_forms(words, factor), "forms")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, factor)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
