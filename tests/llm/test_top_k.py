"""Top-k search over several blocks: equal to brute force, and distant blocks never meet."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import top_k


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 100)
    monkeypatch.setattr(top_k, "GROUP_ROWS", 20)
    monkeypatch.setattr(top_k, "RUN_BLOCKS", 2)


def _clusters(rng):
    """Ten tight clusters around far-apart centres, a third of all points equal, and a few shorter vectors."""
    centres = np.eye(10) * 1000
    points = [(centres[i % 10] + rng.integers(-5, 6, 10)).astype(float).tolist() for i in range(1000)]
    points += [points[3]] * 500
    return points + [[float(i), 2.0] for i in range(30)]


def test_many_blocks_equal_brute_force(spark, small_blocks):
    points = _clusters(np.random.default_rng(8))
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, vector array<double>")
    got = {}
    for r in top_k.top_inner_products(table.where("vec_id % 15 = 0"), table, 4).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for q in range(0, len(points), 15):
        scores = [(-np.dot(points[q], p), i) for i, p in enumerate(points) if len(p) == len(points[q]) and i != q]
        assert sorted(got[q]) == [(k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:4])]


def test_distant_blocks_never_meet(spark, small_blocks):
    points = _clusters(np.random.default_rng(8))
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, vector array<double>")
    sample = top_k._sample(table)
    groups = top_k._tree(table.where("vec_id % 15 = 0"), 20, sample, "query_groups")
    blocks = top_k._tree(table, 100, sample, "vector_blocks")
    pairs = top_k.block_pairs(groups, blocks, sample, 4)
    assert 0 < pairs.count() < groups.count() * blocks.count() / 4
    assert blocks.agg(F.max(F.length("ids"))).first()[0] <= 100 * 8
