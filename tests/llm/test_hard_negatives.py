"""Mined negatives against scoring every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block string, positives long"


def by_scoring_all(rows, is_anchor, positives=5, negatives=3):
    usable = []
    for i, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            usable.append((i, label, [int(np.floor(float(np.float32(x)) * 256)) for x in vector]))
    found = set()
    for a, label, vector in usable:
        if not is_anchor(a):
            continue
        score = {i: sum(x * y for x, y in zip(vector, other)) for i, _, other in usable}
        ranked = sorted((i for i, _, _ in usable if i != a), key=lambda i: (-score[i], i))
        labels = {i: at for i, at, _ in usable}
        for p in [i for i in ranked if labels[i] == label][:positives]:
            window = [i for i in ranked if labels[i] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(a, p, rank + 1, n, score[p], score[n]) for rank, n in enumerate(window[:negatives])}
    return found


@pytest.mark.parametrize("spread", [0.0, 0.02, 0.4, 5.0])
def test_negatives_equal_scoring_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "SHARD_NUMBERS", 900)
    monkeypatch.setattr(hard_negatives, "BLOCK", 13)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + spread * rng.normal(size=8)).tolist(), int(rng.integers(4)), "x", 1) for i in range(400)]
    inf, nan = float("inf"), float("nan")
    rows += [(400, None, 1, "x", 1), (405, [], 1, "x", 1), (410, [1.0, None], 1, "x", 1), (415, [nan] * 8, 1, "x", 1)]
    rows += [(420, [inf] * 8, 1, "x", 1), (425, [1.0] * 8, None, "x", 1), (430, [0.0] * 8, 2, "x", 1), (435, [1.0, 2.0], 2, "x", 1)]
    mined = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    found = [tuple(r) for r in mined.collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_scoring_all(rows, lambda i: i % 5 == 0)


def test_bounds_spare_most_rows_of_near_anchors():
    rng = np.random.default_rng(4)
    anchors, rows = np.rint(1000 + rng.normal(size=(200, 6))), np.rint(100 * rng.normal(size=(3000, 6)))
    share = []

    def highest(_, low, high):
        share.append(np.mean(low < high) * np.mean(high >= np.partition(low, -5)[-5]))
        return np.flatnonzero(high >= np.partition(low, -5)[-5])

    for anchor, places, scores in hard_negatives.scored(anchors, rows, highest):
        exact = rows @ anchors[anchor]
        assert (scores == exact[places]).all() and set(np.argsort(-exact)[:5]) <= set(places.tolist())
    assert np.mean(share) < 0.1


def test_trees_name_parents_first():
    vectors = np.rint(np.random.default_rng(5).normal(size=(300, 3)) * 50)
    seen = set()
    for anchor, parent, edge in hard_negatives.spanning_tree(vectors):
        assert parent < 0 or (parent in seen and edge == pytest.approx(np.linalg.norm(vectors[anchor] - vectors[parent])))
        seen.add(anchor)
    assert len(seen) == 300


def test_tables_without_rows_or_anchors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    some = spark.createDataFrame([(1, [1.0], 0, "x", 1), (1, [1.0], 0, "x", 1)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(some, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(some, F.lit(True)).count() == 0
