"""Hard negatives against a plain search, and the product against NumPy's."""

import math
import random

import numpy as np
import pytest

from churnwise.llm import hard_negatives

random.seed(3)
# Few distinct values, so that scores tie; one vector in three is the same.
VECTORS = [[0.5] * 6 if i % 3 == 0 else [random.choice([-0.1, 0.2, 0.4, 0.5]) for _ in range(6)] for i in range(260)]
ODD = [(900, None, 1), (901, [0.1, None, 0.2], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1), (904, [0.5] * 6, None), (1000, [0.5, 0.5], 2)]


@pytest.fixture(scope="module")
def rows(spark):
    rows = [(i, v, i % 4 if i % 5 else 1) for i, v in enumerate(VECTORS)] + ODD
    return spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<float>, label int, id string, score int").repartition(5)


def searched(rows):
    """Anchor, positive, rank, negative and both scores, by scoring every anchor with every row."""
    usable = {}
    for i, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 20:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, other)) for i, (_, other) in usable.items()}
        ranked = sorted((i for i in usable if i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if usable[i][0] == label][:5]:
            inside = [i for i in ranked if usable[i][0] != label and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            found |= {(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(inside[:10], 1)}
    return found


@pytest.mark.parametrize("at_once", [hard_negatives.ANCHORS_AT_ONCE, 4])
def test_negatives_equal_a_plain_search(rows, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    found = hard_negatives.mine_hard_negatives(hard_negatives.integer_vectors(rows), "id % 20 = 0").collect()
    assert len(found) == len(set(found)) > 100
    assert set(map(tuple, found)) == searched(rows.collect())


def test_no_rows(rows):
    assert hard_negatives.mine_hard_negatives(hard_negatives.integer_vectors(rows.limit(0))).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 131), (33, 200, 47), (129, 64, 1025)])
@pytest.mark.parametrize("most", [3, 2**20, 2**28])
def test_product_is_exact(shape, most):
    random_numbers = np.random.default_rng(5)
    a, b = random_numbers.integers(-most, most, shape[:2]), random_numbers.integers(-most, most, shape[1:])
    assert np.array_equal(hard_negatives.strassen(a, b), a @ b)
