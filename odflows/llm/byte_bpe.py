"""Encode text to byte-level BPE token ids and decode ids to bytes.

Texts are split into words by the vocabulary's pattern, and each distinct word of a
task's texts is encoded once: higher-order functions fold the ranked merges over
the word's letters, looking pairs up in a literal map of ranks. Texts stay in their
partition, so encoding needs no exchange.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflows.sources.tables import read_table

# Unicode white space, written out because regular expression libraries differ on control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Contractions, letters, numbers and other signs, each with at most one space before them; then white space.
WORD = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+|["
        + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+")
BLOCK = 1_000_000    # characters of text whose new words are encoded together
LONG = 48            # longer words (in bytes) are merged with a heap, as folding takes time with the square of the length
VOCABULARY = 500_000  # distinct words that a task remembers before it starts anew
PLACE_BITS = 6       # enough for the places in a word of LONG bytes and its edges
RANK_BITS = 20       # a rank and two tokens fit in one bigint

EDGE = 0xFF          # a byte that UTF-8 never has

BLOCK_SCHEMA = "keys array<bigint>, sizes array<int>, codes array<int>, start int, words array<array<bigint>>, known array<array<int>>"
TEXT_SCHEMA = "doc_id bigint, token_ids array<int>, ids_sha256 string"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it several times."""
    return F.get(F.transform(F.array(value), use), 0)


class RankMap:
    """The ranks of joined pairs of tokens as literals of the query, found without a search.

    A pair is numbered by its two tokens, left and right, and stands at (number + shift) mod the
    table's size, where the shift depends on the number's group. The shifts are chosen so that no two
    pairs share a place. Each place holds the pair's number beside the rank, to tell other pairs apart.

    While a word is merged, it is an array of its tokens between two edges, which no token joins. Above
    each token stand its place in the word and, in the highest bits, the rank of its pair with the next.
    """

    def __init__(self, ranks: dict[bytes, int]):
        edge = max(ranks.values(), default=0) + 1
        if edge >= 1 << RANK_BITS or any(bytes([i]) not in ranks for i in range(256)):
            raise ValueError("the vocabulary must hold every single byte, and its ranks must be below 2^20 - 1")
        self.bits = bits = edge.bit_length()
        self._groups = edge + 1
        pairs = [(ranks[token[:i]] << bits | ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        # One more than a multiple of the groups: two pairs never agree in both group and place.
        self._size = self._groups * (2 * len(pairs) // self._groups + 2) + 1
        groups: dict[int, list[tuple[int, int]]] = {}
        for pair in pairs:
            groups.setdefault(pair[0] % self._groups, []).append(pair)
        shifts, table = [0] * self._groups, [1 << 62] * self._size
        free = bytearray(b"\1") * self._size
        for group, members in sorted(groups.items(), key=lambda x: -len(x[1])):
            start = group * 7919  # spreads the groups over the table, so that few shifts have to be tried
            shift = next(d % self._size for d in range(start, start + self._size)
                         if all(free[(k + d) % self._size] for k, _ in members))
            shifts[group] = shift
            for number, rank in members:
                at = (number + shift) % self._size
                free[at], table[at] = 0, number << bits | rank
        self._map = F.from_json(F.lit(json.dumps({"shifts": shifts, "ranks": table})), "shifts array<bigint>, ranks array<bigint>")
        # Single bytes below the rank of their pair with the next. EDGE stands for the edge of a word.
        letters = np.array([edge if i == EDGE else ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        rank = np.array([[ranks.get(bytes([i, j]), 1 << bits) if EDGE not in (i, j) else 1 << bits for j in range(256)] for i in range(256)])
        self.letters = (rank << bits + PLACE_BITS) + letters[:, None]

    def merge(self, words: Column) -> Column:
        """The token ids of each word, given as the array of its letters.

        The map is bound to a name first: each mention of a literal is a copy of it in every task.
        """
        return _let(self._map, lambda known: F.transform(words, lambda word: self._merge(word, known)))

    def _merge(self, word: Column, known: Column) -> Column:
        """Join the first pair of the lowest rank until no pair has one. A merge only changes the ranks before and after it."""
        bits, high = self.bits, self.bits + PLACE_BITS
        none, token = 1 << bits, (1 << bits) - 1

        def with_rank(part: Column) -> Column:
            """From a place and a pair of tokens: the first token, below its place and the pair's rank."""
            pair = part.bitwiseAND((1 << 2 * bits) - 1)
            at = (F.get(known["shifts"], (pair % self._groups).cast("int")) + pair) % self._size
            rank = F.get(known["ranks"], at.cast("int")).bitwiseXOR(F.shiftleft(pair, bits))
            return F.shiftleft(F.least(rank, F.lit(none)), high) + F.shiftright(part, bits)

        def joined(parts: Column, at: Column) -> Column:
            low = F.get(parts, at - 1)
            new = F.shiftright(low, high)
            before = F.shiftleft(F.get(parts, at - 2).bitwiseAND((1 << high) - 1), bits) + new
            after = F.shiftleft(low.bitwiseAND((1 << high) - none) + new, bits) + F.get(parts, at + 1).bitwiseAND(token)
            return F.flatten(F.array(F.slice(parts, F.lit(1), at - 2), F.transform(F.array(before, after), with_rank),
                                     F.slice(parts, at + 2, F.size(parts))))

        def step(parts: Column, _: Column) -> Column:
            low = F.array_min(parts)
            return F.when(low < none << high, _let(F.array_position(parts, low).cast("int"), lambda at: joined(parts, at))).otherwise(parts)

        # Besides the edges, at least two tokens are left, as the word is no token itself.
        return F.aggregate(F.slice(word, F.lit(5), F.size(word)), word, step, lambda parts: F.transform(
            F.slice(parts, F.lit(2), F.size(parts) - 2), lambda part: part.bitwiseAND(token).cast("int")))


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one long word, with a heap of pairs."""
    token = [word[i:i + 1] for i in range(len(word))]
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    pairs = [(ranks[x], i, x) for i in range(len(word) - 1) if (x := word[i:i + 2]) in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, i, joined = heapq.heappop(pairs)
        j = after[i]
        if not token[i] or j == len(word) or token[i] + token[j] != joined:
            continue
        token[i], token[j], after[i] = joined, b"", after[j]
        if after[j] < len(word):
            before[after[j]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < len(word) and (x := token[left] + token[right]) in ranks:
                heapq.heappush(pairs, (ranks[x], left, x))
    return [ranks[x] for x in token if x]


def _rows(schema: str, *columns: pa.Array | list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x) if isinstance(x, list) else x for x in columns], names=[x.split()[0] for x in schema.split(", ")])


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _words(ranks: dict[bytes, int], letters: np.ndarray, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the words of blocks of texts; each word is sent on once, with the block that first has it.

    Words that are tokens themselves and long words are encoded here (`known`); only the others are in `words`.
    """
    def encoded(word: bytes) -> list[int] | None:
        if word in ranks:
            return [ranks[word]]
        return merge_long(word, ranks) if len(word) > LONG else None

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(WORD).findall
        number: dict[str, int] = defaultdict(count().__next__)
        keys, sizes, codes, start, held = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            new = [w.encode("utf-8", "replace") for w in islice(reversed(number), len(number) - start)][::-1]
            ids = [encoded(w) for w in new]
            merged = [w for w, x in zip(new, ids, strict=True) if x is None]
            edge = bytes([EDGE])
            signs = np.frombuffer(b"".join(edge + w + edge for w in merged) + edge, np.uint8)
            lengths = np.array([len(w) + 2 for w in merged], np.int64)
            places = np.arange(len(signs) - 1) - np.repeat(lengths.cumsum() - lengths, lengths)
            words = _lists(lengths, letters[signs[:-1], signs[1:]] + (places << bits))
            one = np.ones(1, np.int64)
            return _rows(BLOCK_SCHEMA, pa.array([keys], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int32())),
                         _lists(one * sum(sizes), np.concatenate(codes)), pa.array([start], pa.int32()),
                         pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                         pa.array([ids], pa.list_(pa.list_(pa.int32()))))

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py() or ""
                found = find(text)
                keys.append(key.as_py())
                sizes.append(len(found))
                codes.append(np.fromiter(map(number.__getitem__, found), np.int32, len(found)))
                held += len(text)
                if held >= BLOCK:
                    yield block()
                    if len(number) > VOCABULARY:
                        number = defaultdict(count().__next__)
                    keys, sizes, codes, start, held = [], [], [], len(number), 0
        if keys:
            yield block()

    return blocks


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token ids of the texts of each block, put together from those of its words."""
    width = flat = None
    for keys, sizes, codes, start, known, ids in (row for batch in batches for row in zip(*batch.columns, strict=True)):
        if start.as_py() == 0:
            width, flat = np.zeros(0, np.int64), np.zeros(0, np.int32)
        known, ids = known.values, ids.values
        merged = known.is_null().to_numpy(zero_copy_only=False)
        new = known.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        new[merged] = ids.value_lengths().to_numpy()
        tokens = np.empty(new.sum(), np.int32)
        of_merged = np.repeat(merged, new)
        tokens[of_merged], tokens[~of_merged] = ids.flatten().to_numpy(), known.flatten().to_numpy()
        width, flat = np.concatenate([width, new]), np.concatenate([flat, tokens])
        first = width.cumsum() - width
        keys, sizes, codes = keys.values, sizes.values.to_numpy(), codes.values.to_numpy()
        end = np.append(0, np.cumsum(sizes, dtype=np.int64))
        for low in range(0, len(keys), 256):
            at = end[low:low + 257]
            words = codes[at[0]:at[-1]]
            counts = width[words]
            stop = np.append(0, counts.cumsum())
            tokens = flat[np.arange(stop[-1]) + np.repeat(first[words] - stop[:-1], counts)]
            cut = stop[at - at[0]]
            digests = [hashlib.sha256(tokens[a:b].astype("<u4")).hexdigest() for a, b in pairwise(cut)]
            yield _rows(TEXT_SCHEMA, keys[low:low + 256], _lists(np.diff(cut), tokens), digests)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The token ids of each text: `doc_id`, `token_ids` and `ids_sha256`, one row per row of `docs` (doc_id, text).

    The digest is that of the ids as little-endian unsigned 32-bit numbers, to check stored ids with.
    Null and empty texts have no tokens. Special tokens are treated as ordinary text.
    """
    table = RankMap(ranks)
    return (docs.select("doc_id", "text").mapInArrow(_words(ranks, table.letters, table.bits), BLOCK_SCHEMA)
            .select("keys", "sizes", "codes", "start", "known", table.merge(F.col("words")).alias("ids"))
            .mapInArrow(_texts, TEXT_SCHEMA))


def decode(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of the tokens, joined; ids that the vocabulary lacks add nothing."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    table = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(token_ids, lambda i: F.get(table, i)), ""))


def encode_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; returns the number of tokens and digests of ids and decoded bytes."""
    ranks = read_ranks(ranks_path)
    tokens = encode(read_table(spark, data_dir, "documents"), ranks)
    return tokens.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                         "ids_sha256", F.sha2(decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))
