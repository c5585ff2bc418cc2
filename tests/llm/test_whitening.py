"""Whitened vectors against numpy on the distinct rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_whitened_vectors_equal_numpy(spark):
    random = np.random.default_rng(4)
    values = (random.normal(0, 0.3, (300, 6)) @ random.normal(0, 1, (6, 6)) + 0.7).astype(np.float32)
    rows = [(i, v.tolist(), "c") for i, v in enumerate(values)] + [(1000 + i, values[0].tolist(), "c") for i in range(90)]
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] * 6, [0.5] * 3]
    table = spark.createDataFrame(rows + [(5000 + i, v, "c") for i, v in enumerate(odd)], SCHEMA).repartition(5)
    got = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    assert len(got) == 390 * 4
    x = np.floor(256 * values.astype(float)).astype(int)
    n, sums = len(x), x.sum(axis=0)
    assert len(np.unique(x, axis=0)) == n
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for component in range(1, 5):
        want = (x - sums / n) @ directions[:, -component] / math.sqrt(variances[-component])
        white = np.array([got[i, component].whitened for i in range(n)])
        assert np.allclose(white, want * np.sign(white[0] * want[0]), atol=1e-9)
        first = got[0, component]
        assert first.n == n and first.identity_error < 1e-9
        assert first.deviation == int(((n * x[0] - sums) ** 2).sum())
        assert first.explained == pytest.approx(variances[-component] / variances.sum())
        assert got[1003, component][3:] == first[3:]


def test_degenerate_vectors(spark):
    def whiten(vectors):
        return whitening.whiten(spark.createDataFrame([(i, v, "c") for i, v in enumerate(vectors)], SCHEMA)).collect()

    assert whiten([]) == [] and whiten([None, []]) == []
    assert [(r.component, r.whitened, r.deviation) for r in whiten([[1.0, 2.0]])] == [(1, None, 0), (2, None, 0)]
    huge = whiten([[1e10, 0.0], [0.0, 1.0], [3e38, 1.0]])
    assert len(huge) == 6 and {r.deviation for r in huge} == {None}
    assert all(r.identity_error < 1e-4 for r in huge)


def test_large_components_add_up_exactly():
    rows = np.array([[1 << 40, -5], [3, 1 << 30], [7, 8]])
    assert whitening._square_sums(rows) == {
        0: (1 << 80) + 58, 1: ((1 << 40) - 5) ** 2 + ((1 << 30) + 3) ** 2 + 225, 3: 89 + (1 << 60)
    }
