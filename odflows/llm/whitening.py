"""Whiten embeddings: rotate and scale them so that their dimensions are uncorrelated and vary alike.

Embeddings are taken as whole numbers (fixed point), so that counts, sums and the mean
are exact whatever the order of the rows. The centred rows X are factored as Q R by
shifted CholeskyQR: each pass over the data adds up the small matrix Q'Q in every task,
its Cholesky factor makes the rows more orthogonal, and the factors multiply to R.
Squaring the data itself would lose half of the digits; passes repeated on ever more
orthogonal rows don't. The singular vectors of R are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflows.sources.tables import materialize

LARGEST = 2.0 ** 40    # larger entries have no fixed-point form here
PASSES = 8             # passes made at most; two or three do unless the data are degenerate
ROUNDING = 2.0 ** -53


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """The vector as whole numbers floor(scale * entry) + offset, or null.

    Null for null and empty vectors, and for those with an entry that is null, not finite
    or beyond LARGEST.
    """
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("bigint")))


def of_common_length(points: DataFrame) -> DataFrame:
    """The rows whose `point` has as many dimensions as most have; of equally frequent lengths the longest."""
    lengths = points.groupBy(F.size("point").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return points.where(F.size("point") == common.length) if common else points


@dataclass(frozen=True)
class Whitening:
    n: int                   # distinct vectors that it was fitted to
    sums: list[int]          # their exact sums by dimension
    components: np.ndarray   # kept components x dimensions, unit rows by falling variance
    variances: np.ndarray    # of the kept components
    total_variance: float

    def centred(self, points: pd.Series) -> np.ndarray:
        """Points less the mean. The mean's whole part goes first, so that no digit is lost."""
        x = np.stack(points.to_list()).astype(np.int64)
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums), strict=True)
        return (x - np.array(whole, dtype=np.int64)) - np.array([r / self.n for r in rest])

    def project(self, points: pd.Series) -> np.ndarray:
        return self.centred(points) @ self.components.T / np.sqrt(self.variances)


def _solve(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """rows times the inverse of an upper triangular matrix, column by column."""
    out = rows.copy()
    for j in range(len(upper)):
        out[:, j] = (out[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _gram(points: DataFrame, rows_of, width: int) -> np.ndarray:
    """The sum of rows'rows over all points: each task adds up its own, then Spark adds these up by entry."""
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            if len(frame):
                rows = rows_of(frame.point)
                total += rows.T @ rows
        yield pd.DataFrame({"entries": [total.ravel()]})

    summed = (points.select("point").mapInPandas(partial, "entries array<double>")
              .select(F.posexplode("entries").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))).toPandas()
    out = np.zeros(width * width)
    out[summed["at"]] = summed["value"]
    return out.reshape(width, width)


def fit_whitening(points: DataFrame, components: int) -> tuple[Whitening | None, float]:
    """Fit to the distinct vectors of `point` (array of bigint, all of one length).

    Also returns the largest difference between the covariance of the whitened vectors and
    the identity, measured in a last pass. Components without variance are left out, so
    there may be fewer than asked for. Without any row the result is None.
    """
    fit = materialize(points.select("point").distinct(), "distinct-vectors")
    sums = (fit.select(F.posexplode("point").alias("dimension", "x")).groupBy("dimension")
            .agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).orderBy("dimension").collect())
    if not sums:
        return None, 0.0
    n, width = sums[0].n, len(sums)
    mean = Whitening(n, [int(r.total) for r in sums], np.zeros((0, width)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def orthogonalised(column: pd.Series) -> np.ndarray:
        rows = mean.centred(column)
        for upper in factors:
            rows = _solve(rows, upper)
        return rows

    for _ in range(PASSES):
        gram = _gram(fit, orthogonalised, width)
        if factors and np.abs(gram - np.eye(width)).max() < 1e-12:
            break
        # The shift keeps the factor regular where dimensions depend on each other.
        shift = 11 * width * (width + 1 + min(n, 10_000)) * ROUNDING * np.trace(gram) if not factors else 4 * width * ROUNDING
        factors.append(np.linalg.cholesky(gram + max(shift, 1e-300) * np.eye(width)).T)
    r = np.eye(width)
    for upper in factors:
        r = upper @ r
    _, spread, axes = np.linalg.svd(r)
    kept = int((spread[:components] > 1e-11 * spread[0]).sum()) if np.trace(gram) > 0 else 0
    variances = spread ** 2 / n
    model = Whitening(n, mean.sums, axes[:kept], variances[:kept], float(variances.sum()))
    if not kept:
        return model, 0.0
    return model, float(np.abs(_gram(fit, model.project, kept) / n - np.eye(kept)).max())


def _deviations(points: pd.Series, n: int, sums: list[int]) -> list[int | None]:
    """The exact squared distance from the mean times n squared; null beyond 64 bits."""
    exact = ((np.stack(points.to_list()).astype(object) * n - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return [x if x < 1 << 63 else None for x in exact]


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """Each row of `points` (vec_id, point) with its `deviation` and `whitened`, an array by component."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"vec_id": frame.vec_id, "whitened": list(model.project(frame.point)),
                                    "deviation": pd.array(_deviations(frame.point, model.n, model.sums), dtype="Int64")})
    return points.select("vec_id", "point").mapInPandas(rows, "vec_id bigint, whitened array<double>, deviation bigint")


def whiten_points(points: DataFrame, components: int = 16) -> DataFrame:
    """Whiten points (vec_id, point); one row per point and component, numbered from 1 by falling variance.

    Left out are null points and those of another length than most. Repeated rows are each
    returned, but equal vectors count once in the fit. There are fewer components than asked for
    if the points vary in fewer directions. An empty table gives no rows.
    """
    usable = of_common_length(points.where("point is not null"))
    model, error = fit_whitening(usable, components)
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return (whiten(usable, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
