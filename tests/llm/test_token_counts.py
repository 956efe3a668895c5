"""Counts of documents in flat token files, with borders anywhere."""

import random

import numpy as np
import pytest

from revline.llm.token_counts import document_lengths


@pytest.mark.parametrize("kind", ["<u2", "<u4"])
def test_documents_over_block_borders(spark, tmp_path, kind):
    rng, expected = random.Random(6), []
    for name, tail in (("a.bin", 0), ("b.bin", 5), ("c.bin", 0)):
        sizes = [rng.choice([0, 1, 3, 7, 40]) for _ in range(50)] if name != "c.bin" else []
        ids = [i for n in sizes for i in [*[3] * n, 9]] + [3] * tail
        np.array(ids, kind).tofile(tmp_path / name)
        expected += [(f"file://{tmp_path}/{name}", k, n, True) for k, n in enumerate(sizes)]
        expected += [(f"file://{tmp_path}/{name}", len(sizes), tail, False)] if tail else []
    files = spark.createDataFrame([(f"file://{tmp_path}/{n}.bin",) for n in "abca"], "path string")
    assert sorted(map(tuple, document_lengths(files, 9, kind, block_bytes=48).collect())) == sorted(expected)
