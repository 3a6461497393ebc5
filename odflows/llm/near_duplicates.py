"""Group near-duplicate texts by SimHash fingerprints that differ in few bits.

All pairs of fingerprints within the distance are found by a generalised
pigeonhole: the 64 bits are split into parts, correlated bits together, and each
part gets a threshold of its own. Two fingerprints within the distance agree to
within the threshold in at least one part. Dynamic programming on estimated
candidate counts picks the thresholds, so that parts that many unrelated
fingerprints share are searched less widely.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflows.llm.components import connected_components
from odflows.llm.samples import hashed_sample
from odflows.sources.tables import materialize, read_table

BITS = 64
SEED = 42
MAX_PROBES = 10_000  # changes of one part that a query can list


def simhash(text: str | None, words: int = 4) -> int:
    """Fingerprint of a text as a signed 64-bit number.

    A-Z count as lower case, words are separated by white space (space, tab, line
    breaks), and every run of `words` words is hashed, repeats included. Shorter texts
    are hashed whole; null and blank texts have fingerprint 0. A bit is set if it is
    set in more than half of the hashes.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(x) + 1 for x in found])
    starts = np.concatenate([[0], ends[:-1]])
    size = min(words, len(found))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts[:len(found) - size + 1].tolist(), (ends[size - 1:] - 1).tolist(),
                                       strict=True)], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    return F.pandas_udf(lambda x: pd.Series([simhash(t, words) for t in x], dtype="int64"), T.LongType())(text)


@dataclass(frozen=True)
class Part:
    bits: tuple[int, ...]
    threshold: int  # differing bits searched for in this part; -1: the part is not searched

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """Every change of at most `threshold` bits of the part."""
        return [_signed(sum(1 << b for b in chosen)) for n in range(self.threshold + 1)
                for chosen in combinations(self.bits, n)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _grouped_bits(bits: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Split the bits into equal parts, each grown from the bit most correlated with those it has."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = -(-len(free) // (parts - k))
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(alike[np.ix_(free, group)].sum(axis=1).argmax())))
        groups.append(tuple(sorted(group)))
    return groups


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[Part]:
    """Choose parts and thresholds for `total` fingerprints, from a sample of them.

    A part of threshold t costs the probes it makes and the candidates it finds. The
    thresholds plus one add up to the distance plus one, which guarantees every pair.
    """
    total = max(1, total)
    bits = ((sample[:, None] >> np.arange(BITS)) & 1).astype(np.float64)
    best: tuple[float, list[Part]] = (np.inf, [])
    for count in range(1, distance + 2):
        groups = _grouped_bits(bits, count)
        # state: thresholds plus one used so far -> (cost, thresholds)
        state: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            own = bits[:, group]
            apart = own @ (1 - own.T) + (1 - own) @ own.T
            near = np.array([(np.triu(apart <= t, 1)).sum() for t in range(distance + 1)])
            share = near / max(1, len(sample) * (len(sample) - 1) / 2)
            cost = [0.0]
            for t in range(distance + 1):
                probes = sum(comb(len(group), n) for n in range(min(t, len(group)) + 1))
                cost.append(total * probes + total ** 2 * max(share[t], probes / 2 ** len(group))
                            if probes <= MAX_PROBES else np.inf)
            options: dict[int, tuple[float, list[int]]] = {}
            for used, (paid, chosen) in state.items():
                for more in range(distance + 2 - used):
                    new = (paid + cost[more], [*chosen, more - 1])
                    if used + more not in options or new[0] < options[used + more][0]:
                        options[used + more] = new
            state = options
        if distance + 1 in state and state[distance + 1][0] < best[0]:
            best = (state[distance + 1][0], [Part(g, t) for g, t in zip(groups, state[distance + 1][1], strict=True)])
    return best[1]


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _close_to_commonest(nodes: DataFrame, parts: list[Part], distance: int) -> DataFrame:
    """Pairs (a, b) of nodes where b has the commonest fingerprint of a block that both are in.

    Most fingerprints of a large group of near copies are close to it. Linking these first leaves few
    pairs between groups for the search that follows.
    """
    blocks = nodes.select("*", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(p.mask)) for p in parts]))
                          .alias("part", "value"))
    hub = blocks.groupBy("part", "value").agg(F.max(F.struct("n", "fingerprint", "id")).alias("hub"))
    hub = materialize(hub.select("part", "value", F.col("hub.fingerprint").alias("hub"), F.col("hub.id").alias("hub_id")),
                      "hubs")
    # Neither side is broadcast: there can be as many blocks as nodes in each part.
    return (blocks.hint("merge").join(hub, ["part", "value"]).where((F.col("id") != F.col("hub_id"))
                                                                    & (_apart("fingerprint", "hub") <= distance))
            .select(F.col("id").alias("a"), F.col("hub_id").alias("b")))


def _close_groups(nodes: DataFrame, parts: list[Part], distance: int) -> DataFrame:
    """Pairs (a, b) of groups that hold fingerprints within the distance. `nodes` has `fingerprint` and `group`.

    The list of probes is many times as long as the stored nodes from whose size Spark estimates it. Hence
    the sort-merge join: a broadcast of the probes would have to pass through the driver.
    """
    left = nodes.select(F.col("fingerprint").alias("x"), F.col("group").alias("a"), F.posexplode(
        F.array(*[F.col("fingerprint").bitwiseAND(F.lit(p.mask)) for p in parts])).alias("part", "value"))
    probes = F.array(*[F.array(*[F.col("fingerprint").bitwiseAND(F.lit(p.mask)).bitwiseXOR(F.lit(flip))
                                 for flip in p.flips()]) for p in parts])
    right = (nodes.select(F.col("fingerprint").alias("y"), F.col("group").alias("b"),
                          F.posexplode(probes).alias("part", "values"))
             .select("y", "b", "part", F.explode("values").alias("value")))
    return left.join(right.hint("merge"), (left.part == right.part) & (left.value == right.value) & (left.a < right.b)
                     & (_apart("x", "y") <= distance)).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4, sample_size: int = 2_000) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked by steps of at most `distance` bits.

    Returns one row per document: doc_id, fingerprint (a signed 64-bit number) and
    component_id, the smallest doc_id in its group. Equal fingerprints are one node of the
    graph, however many documents have them. The sample only decides how the bits are
    split; which pairs are found does not depend on it.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")), "nodes")
    total = nodes.count()
    sample = hashed_sample(nodes.select("fingerprint"), "fingerprint", sample_size).toPandas()
    parts = [p for p in plan_parts(sample.fingerprint.to_numpy(dtype=np.int64), total, distance) if p.threshold >= 0]
    first = connected_components(_close_to_commonest(nodes, parts, distance)).withColumnRenamed("node", "id")
    nodes = materialize(nodes.join(first, "id", "left")
                        .select("id", "fingerprint", F.coalesce("component", "id").alias("group")), "nodes")
    joined = connected_components(_close_groups(nodes, parts, distance)).withColumnRenamed("node", "group")
    grouped = materialize(nodes.join(joined, "group", "left")
                          .select("fingerprint", F.coalesce("component", "group").alias("component_id")), "groups")
    return prints.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table; the fingerprint is shown as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
