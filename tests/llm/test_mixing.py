"""Targets, nearness of the mix to them, and the split among shards."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revline.llm import mixing


def test_targets_reshare_what_capped_sources_leave():
    got = mixing.targets({"a": 100, "b": 1000, None: 10, "c": 890}, (5, 2, 1), 3)
    assert got["a"] == 300 and got[None] == 30
    assert sum(got.values()) == pytest.approx(2000) and got["b"] == pytest.approx(2 * got["c"])


def test_quotas_keep_all_blocks_and_even_shards():
    quotas = mixing.shard_quotas(np.array([1000, 37, 0, 8000]), 7)
    assert quotas.sum(axis=0).tolist() == [1000, 37, 0, 8000]
    assert np.ptp(quotas.sum(axis=1)) <= 3


def test_mix_is_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "ç", None]), 7) for k in range(3000)]
    rows += [(5000, None, "b", 7), (5001, "", "only empty", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int").repartition(5)
    plan = mixing.plan_mix(docs).select("*", "mix.*").collect()
    taken = Counter()
    for r in plan:
        assert r.size == len((r.text or "").split()) and len(r.shards) <= 3 and all(0 <= s < 16 for s in r.shards)
        taken[r.source] += r.size * len(r.shards)
    assert len(plan) == len(rows)
    for source, target in {r.source: r.target for r in plan}.items():
        assert abs(taken[source] - target) <= 40
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +Counter({r.doc_id: len(r.shards) for r in plan})


def test_shards_fill_partitions_of_their_own(spark, monkeypatch):
    """One source holds nearly all rows; every shard has four partitions, each with an even share of the mix."""
    monkeypatch.setattr(mixing, "PARTITION_WORDS", 2000)
    rows = [(k, "w " * 10, "a" if k % 50 else "b") for k in range(2900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    shards = {r.doc_id: r.mix.shards for r in mixing.plan_mix(docs, shards=4).collect()}
    placed = mixing.mixed(docs, shards=4).withColumn("part", F.spark_partition_id()).collect()
    sizes = Counter(r.part for r in placed)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 2 * min(sizes.values())
    assert all(r.part // 4 in shards[r.doc_id] for r in placed)


def test_repeated_rows_are_taken_together(spark):
    docs = spark.createDataFrame([(k // 2, "a b c", "x") for k in range(600)], "doc_id long, text string, source string")
    taken = Counter((r.doc_id, len(r.mix.shards)) for r in mixing.plan_mix(docs).collect())
    assert set(taken.values()) == {2} and len(taken) == 300


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixed(docs).count() == 0
