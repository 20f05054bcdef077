"""Whitened components against exact fractions and an ordinary eigendecomposition."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from marketlake.llm.whitening import cross_products, whitened

SCHEMA = "vec_id long, embedding array<float>, n string, x string, component string"


def some_vectors(count, width):
    rng = random.Random(4)
    return [[float(np.float32(rng.gauss(0.1, 0.2) * (1 + j % 5))) for j in range(width)] for _ in range(count)]


def check(found, vectors, components):
    """Compare all rows with what plain Python makes of the usable ``vectors``."""
    usable = {i: v for i, v in enumerate(vectors) if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    whole = {i: tuple(math.floor(256 * c) for c in v) for i, v in usable.items()}
    fit = sorted(set(whole.values()))
    n, width = len(fit), len(fit[0])
    sums = [sum(x[j] for x in fit) for j in range(width)]
    centred = [[Fraction(n * x[j] - sums[j], n) for j in range(width)] for x in fit]
    covariance = [[float(sum(c[j] * c[k] for c in centred) / n) for k in range(width)] for j in range(width)]
    variance, axes = np.linalg.eigh(np.array(covariance))
    assert len(found) == len(whole) * components
    signs = {}
    for r in found:
        value, axis = variance[-r.component], axes[:, -r.component]
        x = whole[r.vec_id]
        assert r.n == n and int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        wanted = float(np.array([float(Fraction(n * a - s, n)) for a, s in zip(x, sums)]) @ axis / math.sqrt(value))
        if abs(wanted) > 1e-6:
            sign = signs.setdefault(r.component, math.copysign(1, wanted * r.whitened))
            assert r.whitened * sign == pytest.approx(wanted, rel=1e-6, abs=1e-9)
        assert r.explained == pytest.approx(value / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "", "", "") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_equal_exact_fractions(spark):
    vectors = some_vectors(300, 12)
    vectors += [vectors[0]] * 80 + [None, [None] * 12, [0.1] * 11 + [None], [float("nan")] * 12, [0.1] * 11 + [float("-inf")]]
    check(whitened(table(spark, vectors)).collect(), vectors, 4)


def test_very_large_entries_stay_exact(spark):
    vectors = [[c * 1e12 for c in v] for v in some_vectors(40, 3)]
    vectors = [[float(np.float32(c)) for c in v] for v in vectors]
    check(whitened(table(spark, vectors), components=3).collect(), vectors, 3)


def test_tables_without_variance(spark):
    assert whitened(table(spark, [])).count() == 0
    assert whitened(table(spark, [None, [float("nan")]])).count() == 0
    assert whitened(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitened(table(spark, [[1.0, 2.0], [1.0], [], [0.0, 0.0]])).count() == 8


def test_bit_planes_give_all_products():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, [1, 2, 900, 1 << 40], (1000, 4)).astype(np.uint64)
    sums = cross_products(rows, np.array([0, 1, 10, 40]))
    exact = rows.astype(object).T @ rows.astype(object)
    assert (sum(m.astype(object) << 32 * k for k, m in sums.items()) == exact).all()
