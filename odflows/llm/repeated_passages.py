"""Remove passages that also stand in an earlier document.

Texts are compared as suffixes of their bytes: a byte goes if it lies in a string of
fixed length that also starts in a document with a smaller doc_id. Sorting every
suffix would move many times the size of the corpus, so suffixes are grouped by an
anchor, the least hash of the short strings in their first bytes. Equal strings have
equal anchors, so only suffixes whose anchor occurs in several documents are moved.
Of a stretch that several documents of a batch share, only the first is moved; the others repeat it for certain.
They are range-partitioned by anchor with sampled splitters, each partition is sorted, and
the suffixes of an anchor are sorted by their leading bytes, eight at a time. Only anchors with
too many different suffixes for one partition or batch are compared across these boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflows.llm.key_filter import key_filter, may_hold
from odflows.sources.tables import materialize, read_table

LENGTH = 50          # bytes of a repeated string
SHORT = 24           # bytes hashed for the anchors
SPAN = LENGTH - SHORT + 1
SLICE = 1 << 20      # bytes of a text looked at together
TOGETHER = 1 << 23   # characters of texts whose copies of a stretch are settled before they are moved
PART = 500_000       # anchors of texts meant for one partition
SAMPLE = 100         # sampled anchors a partition, from which its boundaries are taken
HELD = 10_000        # stretches of an anchor that are kept from one batch to the next
SUFFIXES = "anchor bigint, doc_id bigint, at bigint, count int, bytes binary"
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _words_at(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each position on, as a number."""
    out = np.empty(len(data) - 7, dtype=np.uint64)
    for i in range(min(8, len(out))):
        out[i::8] = data[i:i + (len(data) - i) // 8 * 8].view(f"{order}u8")
    return out


def anchors(data: np.ndarray) -> np.ndarray:
    """For each string of LENGTH bytes, the least hash of its strings of SHORT bytes."""
    word = _words_at(data, "<")
    count = len(data) - SHORT + 1
    least = word[:count] * ODD[0] + (word[8:count + 8] ^ ODD[3]) * ODD[1] + word[16:count + 16] * ODD[2]
    least ^= least >> np.uint64(32)
    least *= ODD[3]
    least ^= least >> np.uint64(29)
    width = 1
    while width < SPAN:
        more = min(width, SPAN - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    return least.view(np.int64)


def _slices(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data) - LENGTH + 1, SLICE):
        yield at, data[at:at + SLICE + LENGTH - 1]


@F.pandas_udf(T.ArrayType(T.LongType()))
def _text_anchors(texts: pd.Series) -> pd.Series:
    return texts.map(lambda x: np.unique(np.concatenate(
        [np.zeros(0, np.int64), *(np.unique(anchors(part)) for _, part in _slices(x))])))


def _sort_groups(groups: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """Number equal rows alike: multikey quicksort, one column at a time and only where rows are still tied."""
    groups, open_rows = groups.copy(), np.arange(len(groups))
    for column in columns:
        order = np.lexsort((column[open_rows], groups[open_rows]))
        rows = open_rows[order]
        group, value = groups[rows], column[rows]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        first = np.flatnonzero(new)
        groups[rows] = rows[first][new.cumsum() - 1]  # a group is named after one of its rows
        open_rows = rows[np.repeat(np.diff(np.append(first, len(rows))) > 1, np.diff(np.append(first, len(rows))))]
        if not len(open_rows):
            break
    return groups


def _copies(frame: pd.DataFrame, last: tuple[bytes, int] | None) -> tuple[np.ndarray, tuple[bytes, int]]:
    """Which stretches an earlier document has as a whole. Rows are sorted; `last` is the stretch before, with its first document."""
    data, doc = frame.bytes.to_numpy(), frame.doc_id.to_numpy(dtype=np.int64)
    new = np.ones(len(data), dtype=bool)
    new[1:] = data[1:] != data[:-1]
    new[0] = last is None or data[0] != last[0]
    first = np.append(last[1] if last else 0, doc[new])[new.cumsum()]
    return doc > first, (data[-1], int(first[-1]))


def _repeats(own: pd.DataFrame) -> pd.DataFrame:
    """The suffixes that an earlier document has too, for all stretches of some anchors."""
    if not len(own):
        return own
    data = np.frombuffer(b"".join(own.bytes), np.uint8)
    count = own["count"].to_numpy(dtype=np.int64)
    row = np.repeat(np.arange(len(own)), count)
    within = np.arange(len(row)) - np.repeat(count.cumsum() - count, count)
    begin = (np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1))[row] + within
    word = _words_at(data, ">")
    group = _sort_groups(own.anchor.to_numpy(dtype=np.int64)[row],
                         [word[begin + i] for i in (*range(0, LENGTH - 8, 8), LENGTH - 8)])
    docs = own.doc_id.to_numpy(dtype=np.int64)[row]
    order = np.lexsort((docs, group))
    first = np.ones(len(order), dtype=bool)
    first[1:] = group[order][1:] != group[order][:-1]
    least = np.empty(len(order), dtype=np.int64)
    least[order] = docs[order][np.flatnonzero(first)[first.cumsum() - 1]]
    later = np.flatnonzero(docs > least)
    # Neighbours in a stretch go on together.
    run = np.flatnonzero((np.diff(later, prepend=-2) != 1) | (within[later] == 0))
    start = later[run]
    return pd.DataFrame({"anchor": 0, "doc_id": docs[start], "at": own["at"].to_numpy()[row[start]] + within[start],
                         "count": np.diff(run, append=len(later)), "bytes": None})


def _compare(split: set[int]):
    """Mark suffixes that an earlier document has too (their bytes are then left out).

    The suffixes of an anchor are compared once all have been read. Anchors that lie in several
    partitions (`split`) or have too many suffixes to be held are handed on as they are, and so are
    rows without bytes, which are known to be repeats.
    """
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apart, last, held = set(split), None, None
        for frame in frames:
            known = frame.bytes.isna()
            yield frame[known]
            frame = frame[~known]
            if not len(frame):
                continue
            copy, last = _copies(frame, last)
            yield frame[copy].assign(bytes=None)
            own = frame[~copy] if held is None else pd.concat([held, frame[~copy]])
            final = own.anchor == frame.anchor.iat[-1]
            if final.sum() > HELD:
                apart.add(int(frame.anchor.iat[-1]))
            edge = own.anchor.isin(apart)
            yield own[edge]
            yield _repeats(own[~final & ~edge])
            held = own[final & ~edge]
        if held is not None:
            yield _repeats(held)
    return compare


def _batches(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Cut rows of texts into batches of about TOGETHER characters, so that a task's memory does not grow with the texts."""
    size = np.array([len(x or "") for x in frame.text], dtype=np.int64)
    for _, batch in frame.groupby((size.cumsum() - size) // TOGETHER):
        yield batch


def _splitters(shared: DataFrame) -> np.ndarray:
    """Boundaries between partitions of about PART anchors of texts, from a sample weighted by their number.

    An anchor that fills several partitions is several boundaries.
    """
    total = shared.agg(F.sum("docs")).first()[0] or 0
    parts = total // PART + 1
    weight = F.col("docs") * F.lit(parts * SAMPLE / max(1, total))
    drawn = F.pmod(F.xxhash64("anchor"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = shared.where(drawn < weight).select("anchor", F.greatest(weight, F.lit(1.0)).alias("weight")).toPandas().sort_values("anchor")
    if not len(sample):
        return np.zeros(0, np.int64)
    reached = sample.weight.to_numpy().cumsum()
    return sample.anchor.to_numpy(dtype=np.int64)[np.searchsorted(reached, reached[-1] * np.arange(1, parts) / parts)]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where documents (doc_id, text) repeat an earlier one: doc_id and its `spans` (start, stop), in no order.

    Spans overlap and count in bytes of the text's UTF-8 form. Documents without repeats
    have no row; neither have null texts and texts shorter than LENGTH bytes.
    """
    texts = docs.select("doc_id", "text")
    shared = materialize(texts.select("doc_id", F.explode(_text_anchors("text")).alias("anchor")).groupBy("anchor")
                         .agg(F.count("*").alias("docs")).where("docs > 1"), "anchors")
    splitters = _splitters(shared)
    names, times = np.unique(splitters, return_counts=True)
    table = docs.sparkSession.sparkContext.broadcast(key_filter(shared, "anchor"))

    def suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (batch for frame in frames for batch in _batches(frame.sort_values("doc_id"))):
            rows, first = [], {}
            for doc_id, text in zip(frame.doc_id, frame.text, strict=True):
                repeats = []
                for offset, part in _slices(text):
                    anchor = anchors(part)
                    change = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
                    start = np.concatenate([[0], change])
                    stop = np.append(change, len(anchor))
                    kept = may_hold(table.value, anchor[start])
                    data = part.tobytes()
                    name = anchor[start[kept]]
                    end = np.searchsorted(splitters, name, "right")
                    # The documents of an anchor that is several boundaries are dealt over the partitions between them.
                    home = end - doc_id % np.maximum(1, end - np.searchsorted(splitters, name))
                    for a, b, name, to in zip(start[kept].tolist(), stop[kept].tolist(), name.tolist(), home.tolist(), strict=True):
                        for i in range(a, b, SPAN):
                            count = min(b, i + SPAN) - i
                            stretch = data[i:i + count + LENGTH - 1]
                            if not first.setdefault(stretch, doc_id) < doc_id:
                                rows.append((to, name, doc_id, offset + i, count, stretch))
                            elif repeats and sum(repeats[-1]) == offset + i:
                                repeats[-1][1] += count
                            else:
                                repeats.append([offset + i, count])
                rows += [(doc_id % (len(splitters) + 1), 0, doc_id, at, count, None) for at, count in repeats]
            yield pd.DataFrame(rows, columns=["home", "anchor", "doc_id", "at", "count", "bytes"])

    sorted_suffixes = (texts.mapInPandas(suffixes, f"home int, {SUFFIXES}").repartitionById(len(splitters) + 1, "home")
                       .drop("home").sortWithinPartitions("anchor", "bytes", "doc_id"))
    split = set(names[times > 1].tolist())
    compared = materialize(sorted_suffixes.mapInPandas(_compare(split), SUFFIXES), "compared")
    edges = (compared.where("bytes is not null")
             .select("doc_id", "at", "bytes", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("i"))
             .select("doc_id", (F.col("at") + F.col("i")).alias("at"),
                     F.substring("bytes", F.col("i") + 1, F.lit(LENGTH)).alias("string")))
    least = materialize(edges.groupBy("string").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                        .where("low < high").select("string", "low"), "edges")
    found = (compared.where("bytes is null").select("doc_id", "at", "count")
             .unionByName(edges.join(least, "string").where("doc_id > low").select("doc_id", "at", F.lit(1).alias("count"))))
    return found.groupBy("doc_id").agg(F.collect_list(
        F.struct(F.col("at").alias("start"), (F.col("at") + F.col("count") + LENGTH - 1).alias("stop"))).alias("spans"))


@F.pandas_udf(T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                            T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())]))
def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """The bytes of a text outside the spans, with the bytes and maximal runs removed."""
    rows = []
    for text, found in zip(texts, spans, strict=True):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        depth = np.zeros(len(data) + 1, dtype=np.int64)
        if found is not None:
            np.add.at(depth, [x["start"] for x in found], 1)
            np.add.at(depth, [x["stop"] for x in found], -1)
        gone = depth.cumsum()[:-1] > 0
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated passages from every document; returns counts and a digest of the bytes that are left."""
    docs = read_table(spark, data_dir, "documents")
    left = docs.select("doc_id", "text").join(repeated_spans(docs), "doc_id", "left")
    return (left.select("doc_id", cut("text", "spans").alias("left"))
            .select("doc_id", "left.n_bytes", "left.n_removed", "left.n_spans", F.sha2("left.kept", 256).alias("kept_sha256")))
