import random

import numpy as np
import pytest

from controlscope.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, score string"


def brute_force(rows):
    usable = [(i, label, v) for i, label, v, _ in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    size = max((len(v) for *_, v in usable), default=0)
    vectors = np.array([[*np.floor(256 * np.array(v, dtype=np.float32).astype(float)), *[0] * (size - len(v))] for *_, v in usable]).astype(int)
    found = set()
    for (anchor, label, _), own in zip(usable, vectors):
        if anchor % 100:
            continue
        ranked = sorted((-int(score), i, other) for score, (i, other, _) in zip(vectors @ own, usable) if i != anchor)
        for less, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(-s, i) for s, i, other in ranked if other != label and -30 * less <= -100 * s <= -90 * less]
            found |= {(anchor, positive, rank, i, -less, score) for rank, (score, i) in enumerate(fits[:10], 1)}
    return found


@pytest.fixture(scope="module")
def made_up_rows():
    """Clusters with wrong labels, equal and zero vectors, nulls and odd values."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(i % 4 if rng.random() < 0.8 else rng.integers(4)), (centres[i % 4] + 0.3 * rng.normal(size=6)).tolist(), "x") for i in range(900)]
    rows += [(1000 + i, i % 3, centres[0].tolist(), None) for i in range(300)]
    rows += [(2000, 1, [0.0] * 6, None), (2001, 1, [0.0] * 6, None), (2100, 9, [1.0] * 6, None), (2200, None, [1.0] * 6, None), (2300, 1, None, None)]
    rows += [(2400, 1, [1.0, None, 1.0], None), (2500, 1, [float("nan")] * 6, None), (2600, 2, [float("inf")] * 6, None), (2700, 2, [1.0, -1.0], None), (2800, 2, [], None), (None, 2, [1.0] * 6, None)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("config", [hard_negatives.MiningConfig(), hard_negatives.MiningConfig(block_rows=100, sample=20, references=3), hard_negatives.MiningConfig(sample=1, references=1)])
def test_negatives_equal_brute_force(spark, made_up_rows, config):
    found = hard_negatives.mine(spark.createDataFrame(made_up_rows, SCHEMA).repartition(3), config).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(made_up_rows)


def test_bounds_hold_every_score(made_up_rows):
    rng = np.random.default_rng(6)
    vectors = np.floor(256 * rng.normal(size=(400, 5))).astype(int)
    rows = hard_negatives.describe(np.arange(400), np.zeros(400), vectors, hard_negatives.directions(vectors[:50], 4))
    order = rows.angles[:, 0].argsort()
    cuts = np.arange(0, 400, 20)
    ends = lambda ufunc, values: ufunc.reduceat(values[order], cuts, axis=0)
    bounds = hard_negatives.Bounds(ends(np.minimum, rows.angles), ends(np.maximum, rows.angles), ends(np.minimum, rows.norms), ends(np.maximum, rows.norms))
    low, high = bounds.scores(rows.norms, rows.angles)
    scores = (vectors @ vectors[order].T).reshape(400, 20, 20)
    assert (low <= scores.min(axis=2)).all() and (scores.max(axis=2) <= high).all()
    assert (high < np.outer(rows.norms, bounds.long) * 0.99).mean() > 0.2


def test_nothing_gives_nothing(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([(100, 1, None, "x"), (200, None, [1.0], "x")], SCHEMA)).count() == 0
