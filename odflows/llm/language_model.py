"""Score texts with a stupid-backoff language model of the corpus they are in.

The model counts words and pairs of neighbouring words. Its count table is dealt over
buckets by a 64-bit hash of the word or pair. Texts are packed in chunks of about CHUNK
words; a chunk sends each bucket its distinct words and pairs once, with how often it has
them, and gets back how often the corpus has them. So a common word costs one entry a chunk,
and what a task holds depends neither on the corpus nor on how common a word is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflows.sources.tables import materialize, read_table

WORD = re.compile(r"[^\W_]+")
CHUNK = 1 << 19     # words
BUCKETS = 512       # at least; more for more than 16 times as many chunks
BACKOFF = float(np.log(0.4))
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists of a column, one after the other."""
    parts = [x.flatten().to_numpy(zero_copy_only=False) for x in column.chunks]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _squeezed(numbers: np.ndarray) -> bytes:
    """Small numbers take little room when their high bytes stand together."""
    planes = np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _numbers(squeezed: pa.BinaryScalar, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(squeezed.as_buffer(), 8 * int(size), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def _packed(docs: DataFrame) -> DataFrame:
    """Chunks of documents: their ids and lengths, their distinct words' hashes, and each word's place among these.

    A word is a run of letters and digits in lower case. A null text has none.
    """
    def numbering() -> defaultdict:
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        return numbers

    def chunk(ids: list[pa.Array], found: list[np.ndarray], numbers: dict[str, int]) -> pa.RecordBatch:
        words = np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in numbers), np.uint64, len(numbers))
        lengths, codes, ids = np.array([len(x) for x in found], np.int32), np.concatenate(found), pa.concat_arrays(ids)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), _lists(lengths, [len(lengths)]),
             _lists(words.view(np.int64), [len(words)]), pa.array([_squeezed(codes)], pa.binary()), pa.array([len(codes)], pa.int64())],
            ["doc_ids", "lengths", "words", "codes", "n_words"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, numbers, size = [], [], numbering(), 0
        for batch in batches:
            start = 0
            for end, text in enumerate(batch.column(1).to_pylist(), 1):
                words = WORD.findall((text or "").lower())
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += 1 + len(words)
                if size >= CHUNK:
                    yield chunk([*ids, batch.column(0).slice(start, end - start)], found, numbers)
                    ids, found, numbers, size, start = [], [], numbering(), 0, end
            ids.append(batch.column(0).slice(start))
        if found:
            yield chunk(ids, found, numbers)

    schema = T.StructType([T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
                           T.StructField("lengths", T.ArrayType(T.IntegerType())), T.StructField("words", T.ArrayType(T.LongType())),
                           T.StructField("codes", T.BinaryType()), T.StructField("n_words", T.LongType())])
    return materialize(docs.select("doc_id", "text").mapInArrow(pack, schema)
                       .withColumn("chunk", F.monotonically_increasing_id()), "word-chunks")


def _keys(words: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """A chunk's distinct words and pairs as hashes, and how often it has each.

    Also the places of the words that follow another one in their text, and which pair each of them ends.
    """
    follows = np.ones(len(codes), dtype=bool)
    follows[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    at = np.flatnonzero(follows)
    pairs, which, times = np.unique(codes[at - 1] * len(words) + codes[at], return_inverse=True, return_counts=True)
    hashes = words.view(np.uint64)
    first, second = np.divmod(pairs, max(1, len(words)))
    return (np.concatenate([hashes, hashes[first] * FIRST + hashes[second] * SECOND]),
            np.concatenate([np.bincount(codes, minlength=len(words)), times]), at, which)


def _requests(chunks: DataFrame, buckets: int, counted: bool) -> DataFrame:
    """What each chunk sends to each bucket. Unless `counted`, it only asks, and its own words do not count."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk, words, lengths, codes, size = (batch.column(i)[row] for i in range(5))
                keys, times, _, _ = _keys(words.values.to_numpy(zero_copy_only=False), _numbers(codes, size.as_py()),
                                          lengths.values.to_numpy(zero_copy_only=False))
                bucket = (keys % np.uint64(buckets)).astype(np.int64)
                order, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)
                used = np.flatnonzero(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), pa.array(np.full(len(used), chunk.as_py())),
                     _lists(keys[order].view(np.int64), sizes[used]),
                     pa.array(map(_squeezed, np.split((times * counted)[order], np.cumsum(sizes[used]))[:-1]), pa.binary())],
                    ["bucket", "chunk", "keys", "times"])
    return chunks.select("chunk", "words", "lengths", "codes", "n_words").mapInArrow(
        ask, "bucket int, chunk bigint, keys array<bigint>, times binary")


def _add_up(requests: pa.Table) -> pa.Table:
    """Answer the requests to one bucket: how often the corpus has each key, in the order asked."""
    keys, which = np.unique(_flat(requests["keys"]), return_inverse=True)
    sizes = np.concatenate([x.value_lengths().to_numpy() for x in requests["keys"].chunks])
    times = np.concatenate([_numbers(x, n) for x, n in zip(requests["times"], sizes, strict=True)])
    counts = np.split(np.bincount(which, times, len(keys)).astype(np.int64)[which], np.cumsum(sizes))[:-1]
    return pa.table({"chunk": requests["chunk"], "bucket": requests["bucket"], "counts": pa.array(map(_squeezed, counts), pa.binary())})


def score_texts(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """Score documents (doc_id, text) with counts over all of them, or over another corpus (doc_id, text).

    Returns one row per document: n_words, log_score (natural logarithm, summed over the words)
    and mean_log_score. A text without words has score 0 and a null mean. The first word
    is scored by its own share of the corpus, and so is, times 0.4, a word that the corpus
    never has after the one before it. A word that the corpus lacks counts as one occurrence.
    """
    chunks = _packed(docs)
    model = chunks if corpus is None else _packed(corpus)
    size = model.agg(F.count("*").alias("chunks"), F.sum("n_words").alias("words")).first()
    total, buckets = float(np.log(max(1, size.words or 0))), max(BUCKETS, size.chunks // 16)
    requests = _requests(chunks, buckets, corpus is None)
    if corpus is not None:
        requests = requests.unionAll(_requests(model, buckets, True).withColumn("chunk", F.lit(None).cast("bigint")))
    answers = (requests.groupBy("bucket").applyInArrow(_add_up, "chunk bigint, bucket int, counts binary")
               .where("chunk is not null"))

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        words, lengths = _flat(chunk["words"]), _flat(chunk["lengths"])
        codes = _numbers(chunk["codes"][0], chunk["n_words"][0].as_py())
        keys, _, at, which = _keys(words, codes, lengths)
        bucket, counts = (keys % np.uint64(buckets)).astype(np.int64), np.zeros(len(keys))
        sizes = np.bincount(bucket, minlength=buckets)
        found = [_numbers(x, sizes[b.as_py()]) for b, x in zip(answers["bucket"], answers["counts"], strict=True)]
        order = np.argsort(answers["bucket"].to_numpy(), kind="stable")
        counts[np.argsort(bucket, kind="stable")] = np.concatenate([found[i] for i in order]) if found else 0
        logs, seen = np.log(np.maximum(counts, 1)), counts[len(words):] > 0
        gains = logs[codes] - total
        gains[at] = np.where(seen[which], logs[len(words):][which] - logs[codes[at - 1]], BACKOFF + gains[at])
        sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), gains, len(lengths))
        return pa.table({"doc_id": pa.chunked_array([x.flatten() for x in chunk["doc_ids"].chunks]),
                         "n_words": lengths.astype(np.int64), "log_score": sums.astype(np.float64)})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("log_score", T.DoubleType())])
    return (chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)
            .withColumn("mean_log_score", F.try_divide("log_score", "n_words")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of the whole documents table."""
    return score_texts(read_table(spark, data_dir, "documents"))
