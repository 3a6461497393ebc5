"""Mine hard negatives: rows of another label that come close to an anchor, but not as close as its positives.

Vectors are stored by dimension, in blocks of a few thousand. An anchor reads the
dimensions of a block in the order of its own largest entries. After some of them, the
least and largest entry of every other dimension bound what a row can still gain; rows
that can't reach the result any more leave the candidates, and only the rest are read on.
All anchors meet all rows, a block of anchors with a block of rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflows.llm.whitening import fixed_point, of_common_length
from odflows.sources.tables import materialize

SCALE = 256
LARGEST = 1 << 27     # entries beyond it could overflow a sum of products
ROWS, ANCHORS = 4096, 512
STEP = 8              # dimensions read between two looks at the bounds
NEGATIVE = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]


def _blocks(points: DataFrame, size: int, **more: str) -> DataFrame:
    """Rows (vec_id, label, point) in blocks of at most `size`, stored by dimension.

    `more` names further columns to keep, with the type of one row's value.
    """
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None

        def block(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"ids": [rows.vec_id.to_numpy()], "labels": [rows.label.to_numpy()],
                                 "columns": [list(np.stack(rows.point.to_list()).T)]} | {c: [list(rows[c])] for c in more})

        for frame in frames:
            held = frame if held is None else pd.concat([held, frame])
            while len(held) >= size:
                yield block(held[:size])
                held = held[size:]
        if held is not None and len(held):
            yield block(held)

    schema = ", ".join(["ids array<bigint>", "labels array<bigint>", "columns array<array<int>>",
                        *(f"{c} array<{t}>" for c, t in more.items())])
    return points.select("vec_id", F.col("label").cast("bigint").alias("label"), F.col("point").cast("array<int>").alias("point"),
                         *more).mapInPandas(pack, schema)


def _pairs(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each block of rows with each block of anchors; a block of rows is a task's smallest share of work."""
    named = anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns))
    return rows.crossJoin(named)


class _Scan:
    """One block of rows, read dimension by dimension for one anchor after the other."""

    def __init__(self, columns: np.ndarray):
        self.columns, self.low, self.high = columns, columns.min(axis=1), columns.max(axis=1)

    def run(self, anchor: np.ndarray, candidates: np.ndarray, shrink) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that `shrink` leaves, with their exact scores.

        `shrink` gets the least and largest score that each candidate can still have, and says which to keep.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        weight = anchor[order]
        ends = np.stack([weight * self.low[order], weight * self.high[order]])
        least, most = (np.append(x[::-1].cumsum()[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
        score = np.zeros(len(candidates), dtype=np.int64)
        for at in range(0, len(order), STEP):
            score = score + weight[at:at + STEP] @ self.columns[order[at:at + STEP, None], candidates]
            rest = min(at + STEP, len(order))
            keep = shrink(score + least[rest], score + most[rest])
            if not keep.all():
                candidates, score = candidates[keep], score[keep]
            if not len(candidates):
                break
        return candidates, score


def _matrix(columns: np.ndarray) -> np.ndarray:
    return np.stack(columns).astype(np.int64)


def _kth_largest(values: np.ndarray, k: int) -> int | None:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else None


def _first(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties by smaller id."""
    return np.lexsort((ids, -score))[:k]


def _nearest_alike(k: int):
    """For each pair of blocks: an anchor's k best rows of its own label."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                ids, labels, scan = np.asarray(pair.ids), np.asarray(pair.labels), _Scan(_matrix(pair.columns))
                anchors, found = _matrix(pair.anchor_columns).T, []
                for own, label, anchor in zip(pair.anchor_ids, pair.anchor_labels, anchors, strict=True):
                    def shrink(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                        bound = _kth_largest(least, k)
                        return np.ones(len(most), dtype=bool) if bound is None else most >= bound
                    rows, score = scan.run(anchor, np.flatnonzero((labels == label) & (ids != own)), shrink)
                    best = _first(ids[rows], score, k)
                    found.append(pd.DataFrame({"anchor_id": own, "positive_id": ids[rows][best], "positive_score": score[best]}))
                yield pd.concat(found)
    return search


def _within_windows(k: int, low: int, high: int):
    """For each pair of blocks: the k best rows of other labels in the window of each of an anchor's positives.

    The window of a positive score p holds the scores s with low * p <= 100 * s <= high * p.
    """
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                ids, labels, scan = np.asarray(pair.ids), np.asarray(pair.labels), _Scan(_matrix(pair.columns))
                anchors, found = _matrix(pair.anchor_columns).T, []
                for own, label, anchor, positives, scores in zip(pair.anchor_ids, pair.anchor_labels, anchors, pair.anchor_positives,
                                                                 pair.anchor_scores, strict=True):
                    # Whole numbers between both ends; a negative positive score leaves none.
                    windows = {p: (-(-low * p // 100), high * p // 100) for p in np.unique(scores).tolist()}

                    def shrink(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                        keep = np.zeros(len(most), dtype=bool)
                        for a, b in windows.values():
                            open_rows = (most >= a) & (least <= b)
                            bound = _kth_largest(least[(least >= a) & (most <= b)], k)
                            keep |= open_rows if bound is None else open_rows & (most >= bound)
                        return keep
                    rows, score = scan.run(anchor, np.flatnonzero(labels != label), shrink)
                    for positive, p in zip(positives, scores.tolist(), strict=True):
                        a, b = windows[p]
                        inside = np.flatnonzero((score >= a) & (score <= b))
                        best = inside[_first(ids[rows][inside], score[inside], k)]
                        found.append(pd.DataFrame({"anchor_id": own, "positive_id": positive, "positive_score": p,
                                                   "negative_id": ids[rows][best], "negative_score": score[best]}))
                yield pd.concat(found)
    return search


def mine_hard_negatives(points: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """The hard negatives of each anchor and positive, ranked from 1.

    `points` has vec_id, label and point (array of bigint, all of one length); anchors are the rows
    where `is_anchor` holds. Scores are inner products; ties go to the smaller vec_id. An anchor's
    positives are its best `positives` other rows of the same label, and a negative's score lies
    between `low` and `high` percent of the positive's. An anchor without positives has no rows.
    """
    rows = materialize(_blocks(points, ROWS), "vectors-by-dimension")
    rows = rows.repartition(max(1, rows.count()))
    queries = points.where(is_anchor)
    blocks = max(1, -(-queries.count() // ANCHORS))

    def best(found: DataFrame, group: list[str], name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def packed(anchors: DataFrame, **more: str) -> DataFrame:
        return materialize(_blocks(anchors.repartition(blocks, "vec_id"), ANCHORS, **more), "anchors-by-dimension")

    alike = _pairs(rows, packed(queries)).mapInPandas(
        _nearest_alike(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    chosen = (best(alike, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
              .select("vec_id", F.col("found.positive_id").alias("positives"), F.col("found.positive_score").alias("scores")))
    known = packed(queries.join(chosen, "vec_id"), positives="array<bigint>", scores="array<bigint>")
    near = _pairs(rows, known).mapInPandas(_within_windows(negatives, low, high), ", ".join(f"{c} bigint" for c in NEGATIVE))
    return best(near, ["anchor_id", "positive_id", "positive_score"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def usable_points(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a usable vector, as vec_id, label and point, in whole numbers.

    Left out are rows without an id or label, null and empty vectors, vectors with an entry that
    is null, not finite or too large to add up exactly, and vectors of another length than most.
    Of several rows with one id the one with the greatest label, then vector, stays.
    """
    points = (vectors.select("vec_id", "label", fixed_point(F.col("embedding"), SCALE).alias("point"))
              .where("vec_id is not null and label is not null and point is not null")
              .where(F.forall("point", lambda x: F.abs(x) <= LARGEST)))
    single = points.groupBy("vec_id").agg(F.max(F.struct("label", "point")).alias("row")).select("vec_id", "row.label", "row.point")
    return of_common_length(single)
