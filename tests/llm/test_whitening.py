"""Whitened embeddings against a covariance matrix decomposed whole. All vectors are made up for the test."""

import math

import numpy as np
import pytest

from zonecast.llm.whitening import Spectrum, whitened_components, whitened_table


@pytest.mark.parametrize("points", [
    np.random.default_rng(1).integers(0, 50, (120, 8)),
    np.repeat([[1, 2, 3], [9, 9, 9]], 4, axis=0),      # one direction, many repeats
    np.outer(np.arange(40), np.arange(6)),             # collinear
    np.eye(5, dtype=int) * 7,                          # equal eigenvalues
    np.full((3, 4), 5),                                # no variance
])
def test_spectrum_of_two_halves_is_that_of_the_scatter(points):
    halves = []
    for half in (points[::2], points[1::2]):
        halves.append(Spectrum.empty(points.shape[1]))
        for x in half:
            halves[-1].add(1, x)
    whole, other = halves
    whole.add(other.count, other.sums, [math.sqrt(v) * x for v, x in zip(other.values, other.vectors.T) if v > 0])
    centred = points - points.mean(axis=0)
    scatter = centred.T @ centred
    assert np.allclose(whole.vectors @ np.diag(whole.values) @ whole.vectors.T, scatter, atol=1e-7 * max(scatter.max(), 1))
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(points.shape[1]), atol=1e-12)


def expected(vectors, components=16):
    """Rows by (vec_id, component), signs aside."""
    x = {i: np.floor(64 * np.array(v)).astype(np.int64) + 1_000_000 for i, v in vectors}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    rows = {}
    for i, v in x.items():
        scores = ((n * v - sums) / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
        for c, score in enumerate(scores[:components]):
            rows[i, c + 1] = n, int(((n * v - sums) ** 2).sum()), abs(score), values[::-1][c] / values.sum()
    return rows


def check(found, wanted):
    assert len(found) == len(wanted)
    for r in found:
        n, deviation, score, share = wanted[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(score, abs=1e-6) and r.explained == pytest.approx(share, rel=1e-9)
        assert r.identity_error < 1e-9


def test_repeated_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.normal(size=5) * [5, 4, 3, 2, 1]).tolist()) for i in range(60)]
    vectors += [(100 + i, vectors[0][1]) for i in range(40)]  # one vector in many rows
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [math.nan] * 5), (903, [math.inf] * 5), (904, [])]
    docs = spark.createDataFrame([(*r, "x", 0) for r in vectors + odd], "vec_id long, embedding array<double>, x string, component int")
    check(whitened_components(docs).collect(), expected(vectors))


def test_directions_without_variance_and_other_lengths(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 0.0]), (None, [3.0, 0.0]), (7, [4.0])]
    found = whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, r.whitened is None, r.explained) for r in found) == [
        (0, 1, 3, False, 1.0), (0, 2, 3, True, 0.0), (1, 1, 3, False, 1.0), (1, 2, 3, True, 0.0),
        (2, 1, 3, False, 1.0), (2, 2, 3, True, 0.0), (3, 1, 3, False, 1.0), (3, 2, 3, True, 0.0), (7, 1, 1, True, 0.0)]
    assert whitened_components(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_given_embeddings(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    check(whitened_table(spark, sf0001).collect(), expected([(r.vec_id, r.embedding) for r in rows]))
