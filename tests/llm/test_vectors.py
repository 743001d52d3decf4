"""Whitening and hard negatives against plain numpy, on small rows made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from lotledger.llm import hard_negatives
from lotledger.llm.hard_negatives import mine_hard_negatives
from lotledger.llm.whitening import leading_components, whiten
from pyspark.sql import functions as F

ROWS = "id long, label long, weights array<long>"


def labelled(n: int, width: int, seed: int) -> list[tuple]:
    """Clustered vectors; every fifth repeats an earlier one, so that scores tie."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    rows = []
    for i in range(n):
        label = int(rng.integers(4))
        vector = rows[int(rng.integers(i))][2] if i and i % 5 == 0 else np.floor(100 * (centres[label] + rng.normal(size=width))).astype(int).tolist()
        rows.append((i, label, vector))
    return rows


def mined(rows: list[tuple], every: int, positives: int, negatives: int, percent: int) -> set[tuple]:
    width = max(len(v) for _, _, v in rows)
    x = np.array([v + [0] * (width - len(v)) for _, _, v in rows])
    out = set()
    for a, (anchor, label, _) in enumerate(rows):
        if anchor % every:
            continue
        scores = x @ x[a]
        order = sorted(range(len(rows)), key=lambda i: (-scores[i], rows[i][0]))
        for p in [i for i in order if rows[i][1] == label and i != a][:positives]:
            fits = [i for i in order if rows[i][1] != label and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(anchor, rows[p][0], r + 1, rows[i][0], int(scores[p]), int(scores[i])) for r, i in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize(("width", "percent", "group"), [(64, 80, 16_384), (5, 50, 3), (100, 20, 7)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, width, percent, group):
    monkeypatch.setattr(hard_negatives, "ANCHORS", group)
    rows = labelled(300, width, width)
    rows[7] = (7, rows[7][1], rows[7][2][: width // 2])  # a shorter vector
    rows[10] = (10, rows[10][1], [0] * width)
    odd = [(1, 3, [10**6] * width), (None, 1, rows[0][2]), (900, None, rows[0][2]), (901, 1, None)]
    table = spark.createDataFrame(rows + odd, ROWS).withColumn("row", F.lit("own")).repartition(5)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("id") % 10 == 0, 3, 4, percent).collect()]
    want = mined(rows, 10, 3, 4, percent)
    assert len(got) == len(want) > 10 and set(got) == want


def test_intervals_hold_the_score():
    """Every true score lies in its interval."""
    rng = np.random.default_rng(3)
    x = np.floor(200 * rng.normal(size=(500, 70))).astype(np.int64)
    turned = hard_negatives._rotated(x)
    rows = hard_negatives._Rows.__new__(hard_negatives._Rows)
    rows.codes = hard_negatives._words(turned > 0)
    rows.along = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    rows.length = np.linalg.norm(turned, axis=1)
    rows.across = np.sqrt(rows.length**2 - rows.along**2)
    for i in range(20):
        least, most = hard_negatives.Anchor(i, 0, x[i], turned[i]).interval(rows, slice(None))
        scores = x @ x[i]
        assert (least <= scores).all() and (scores <= most).all()
        assert (most - least < 1.4 * rows.length * rows.length[i]).all()


def test_without_partners_there_are_no_negatives(spark):
    for rows in ([], [(0, 1, [1, 2])], [(0, 1, [1, 2]), (1, 2, [1, 2])], [(0, 1, [1, 2]), (1, 1, [1, 2])]):
        assert mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("id") == 0).collect() == []


@pytest.mark.parametrize(("n", "width", "k"), [(200, 40, 8), (50, 3, 8), (2, 5, 2)])
def test_whitening_equals_a_full_decomposition(spark, n, width, k):
    rng = np.random.default_rng(n)
    x = np.floor(rng.normal(size=(n, width)) * np.geomspace(3000, 100, width)).astype(np.int64) + 100_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(77, None)]
    got = whiten(spark.createDataFrame(rows, "id long, weights array<long>").withColumn("n", F.lit("own")).repartition(3), k).toPandas()
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    count = int((values > 1e-6 * values[0]).sum())
    got = got.sort_values(["id", "component"])
    assert got.component.tolist() == list(range(1, count + 1)) * n
    whitened = got.whitened.to_numpy().reshape(n, count)
    want = centred @ directions[:, :count] / np.sqrt(values[:count])
    assert np.allclose(whitened * np.sign((whitened * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got.explained[:count], values[:count] / (centred**2).sum() * n, rtol=1e-9)
    assert got.deviation.to_numpy().reshape(n, count)[:, 0].tolist() == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-9 and set(got.n) == {n}


def test_whitening_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [5, 6])], [(1, [5, 6]), (1, [5, 6]), (None, [5, 6])]):
        assert whiten(spark.createDataFrame(rows, "id long, weights array<long>")).collect() == []


def test_components_of_close_eigenvalues():
    """A made-up spectrum whose wanted part hardly stands out."""
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(120, 120)))[0]
    values = 1 + np.linspace(0.2, 0, 120)
    full = (turn * values) @ turn.T
    found, directions = leading_components(lambda q: full @ q, 120, 3)
    assert np.allclose(found, values[:3], rtol=1e-12)
    assert np.allclose(np.abs((directions * turn[:, :3]).sum(axis=0)), 1, atol=1e-9)
