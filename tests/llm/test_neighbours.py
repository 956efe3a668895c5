"""Found neighbours against the cosines of all pairs."""

import numpy as np

from revline.llm import neighbours


def test_recall_and_exact_scores(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 32))
    vectors = centres[random.integers(0, 12, 1500)] + 0.6 * random.normal(size=(1500, 32))
    vectors[7] = vectors[100] = vectors[101]
    odd = [(9000, None), (9001, [0.0] * 32), (9002, [float("nan")] * 32), (9003, [None] * 32), (9004, [1.0, 2.0]),
           (None, vectors[100].tolist())]
    rows = [(k, [float(x) for x in v], 1) for k, v in enumerate(vectors)] + [(k, v, 1) for k, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest_vectors(table, table.vec_id % 50 == 0).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        own = [r for r in found if r.query_id == q]
        cosines = unit @ unit[q]
        cosines[q] = -2
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], cosines[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(np.argsort(-cosines)[:5]))
    assert hits >= 0.9 * 5 * 30
    assert [r.vec_id for r in found if r.query_id == 100][:2] == [7, 101]


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.vec_id == 0).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in found] == [(1, 0.707107), (2, -1.0)]
    assert neighbours.nearest_vectors(table.limit(0), table.vec_id == 0).count() == 0
