"""Whitening and hard negatives against dense linear algebra and a full search. All vectors are made up."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from odflows.llm import hard_negatives
from odflows.llm.hard_negatives import mine_hard_negatives, usable_points
from odflows.llm.whitening import fixed_point, whiten_points

ODD = [(-1, None, 1), (-2, [], 1), (-3, [1.0, None, 2.0, 3.0, 4.0, 5.0], 1), (-4, [float("nan")] * 6, 1),
       (-5, [float("inf")] * 6, 1), (-6, [1.0, 2.0], 1), (-7, [1e30] * 6, 1)]
SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * [9, 3, 1, 1, 1, .3]
    x[200:290] = x[5]  # one vector on a third of the rows
    rows = [(i, [float(c) for c in v], int(i % 3)) for i, v in enumerate(x)]
    return spark.createDataFrame(rows + ODD, SCHEMA).withColumn("point", F.lit("x")).withColumn("n", F.lit(0)).repartition(4)


def matrix(df):
    rows = sorted(df.collect())
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=object)


def test_whitening_equals_a_dense_decomposition(vectors):
    points = vectors.select("vec_id", fixed_point(F.col("embedding"), 64, 1_000_000).alias("point"))
    ids, x = matrix(points.where("point is not null and size(point) = 6"))
    distinct = np.unique(x.astype(np.int64), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (distinct * n - sums) / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1][:4], axes[:, ::-1][:, :4]
    want = ((x.astype(np.int64) * n - sums) / n) @ axes / np.sqrt(variance)
    rows = sorted(whiten_points(points, 4).collect(), key=lambda r: (r.vec_id, r.component))
    got = np.array([r.whitened for r in rows]).reshape(-1, 4)
    assert [r.vec_id for r in rows[::4]] == ids.tolist() and {r.n for r in rows} == {n}
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert [r.explained for r in rows[:4]] == pytest.approx(variance / np.trace(centred.T @ centred / n))
    assert [r.deviation for r in rows[::4]] == ((x * n - sums) ** 2).sum(axis=1).tolist()
    assert rows[0].identity_error < 1e-9


def test_whitening_of_degenerate_points(spark):
    def run(points):
        return whiten_points(spark.createDataFrame(points, "vec_id bigint, point array<bigint>"), 3).collect()
    assert run([]) == [] and run([(1, None)]) == []
    assert run([(1, [5, 5]), (2, [5, 5])]) == []  # no direction varies
    # The second dimension repeats the first, the third is constant.
    flat = run([(i, [10**9 + i, 10**9 + i, 7]) for i in range(5)])
    assert {r.component for r in flat} == {1} and flat[0].explained == pytest.approx(1)
    assert sorted(abs(r.whitened) for r in flat) == pytest.approx([0, 2**-.5, 2**-.5, 2**.5, 2**.5], abs=1e-9)
    far = run([(1, [2**40, 0]), (2, [-2**40, 0]), (3, [0, 1])])
    assert {r.vec_id: r.deviation for r in far} == {1: None, 2: None, 3: 4}  # beyond 64 bits


@pytest.mark.parametrize("blocks", [(4096, 512), (7, 3)])
def test_hard_negatives_equal_a_full_search(vectors, blocks, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    monkeypatch.setattr(hard_negatives, "STEP", 2)
    points = usable_points(vectors.unionByName(vectors.where("vec_id = 8 or vec_id is null")))
    rows = sorted(points.collect())
    ids, labels = np.array([r.vec_id for r in rows]), np.array([r.label for r in rows])
    assert ids.tolist() == list(range(300))
    x = np.array([r.point for r in rows])
    want = set()
    for a in range(0, 300, 20):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            want |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near)}
    got = mine_hard_negatives(points, F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want


def test_anchors_without_partners(spark):
    def run(*rows):
        return mine_hard_negatives(usable_points(spark.createDataFrame(rows, SCHEMA)), F.lit(True)).collect()
    assert run() == [] and run(*ODD[:5]) == []
    assert run((1, [1.0], 1), (2, [0.5], 2), (3, [0.5], None)) == []  # no positive
    # A score of zero has zeros alone in its window, a negative score has nothing.
    assert [tuple(r) for r in run((1, [0.0], 1), (2, [1.0], 1), (3, [-1.0], 2))] == [
        (1, 2, 1, 3, 0, 0)]
