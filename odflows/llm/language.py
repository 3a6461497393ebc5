"""Identify the language of a text by labelling its words with a linear-chain conditional random field.

Each word has features: the word itself, its prefixes, suffixes and letter
n-grams, and its entry in a lexicon of words typical of one language. Learned
transitions say how often neighbouring words change language. Forward-backward
gives each word a probability per language, also in texts that switch between
languages; the text's language is the one with the most words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflows.llm.samples import fold_of, hashed_sample, texts_of
from odflows.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
SLOTS = 1 << 16     # hashed features
STRETCH = 64        # words that are worked on one after the other; stretches go side by side
BLOCK = 1_000_000   # characters labelled at a time, which bounds the memory of a task
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case; a word has at least one letter."""
    found = WORD.findall((text or "").lower())
    # The pattern also takes signs such as a superscript two, which are no letters.
    return found if (text or "").isascii() else [w for w in found if any(map(str.isalpha, w))]


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of whole words: two arrays with each feature's slot and the number of its word."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    # All letters in one row, with a zero before and after each word.
    letters = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = (lengths + 1).cumsum()
    number = np.arange(len(words))
    base = np.uint64(0x110000)
    codes, owners = [np.array([zlib.crc32(w.encode("utf-8", "replace")) for w in words], dtype=np.uint64)], [number]
    for kind, at, way in ((1, ends - lengths, 1), (2, ends - 1, -1)):
        has, code = number, np.full(len(words), kind, dtype=np.uint64)
        for n in range(3):
            long = lengths[has] > n
            has = has[long]
            code = code[long] * base + letters[at[has] + n * way]
            codes.append(code)
            owners.append(has)
    inner = np.flatnonzero(letters)
    codes.append((letters[inner - 1] * base + letters[inner]) * base + letters[inner + 1])
    owners.append(np.repeat(number, lengths))
    mixed = ((np.concatenate(codes) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(SLOTS)
    return mixed.astype(np.int64), np.concatenate(owners)


def _sums(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of `values` by group."""
    return np.stack([np.bincount(groups, column, size) for column in values.T], axis=1)


def _marginals(scores: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over texts whose words follow each other in `scores` (words x labels).

    `lengths` has the words of each text, and a whole text is one chain. To work on many words
    at a time, texts are laid out in stretches. Each is first summed up as a matrix from its first
    label to its last, these matrices carry the messages from stretch to stretch, and then all
    stretches are filled in between the messages at their ends. Returns each word's label
    probabilities and the summed probabilities of the label pairs of neighbours.
    """
    labels = scores.shape[1]
    stretches = -(-lengths // STRETCH)
    total, first = stretches.sum(), stretches.cumsum() - stretches
    text = np.repeat(np.arange(len(lengths)), lengths)
    within = np.arange(len(scores)) - np.repeat(lengths.cumsum() - lengths, lengths)
    place = first[text] * STRETCH + within
    real = np.zeros(total * STRETCH, dtype=bool)
    real[place] = True
    real = real.reshape(-1, STRETCH).T[:, :, None]
    local = np.ones((total * STRETCH, labels))
    local[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    local = np.ascontiguousarray(local.reshape(-1, STRETCH, labels).transpose(1, 0, 2))
    step = np.exp(change)

    across = local[0][:, :, None] * np.eye(labels)
    for t in range(1, STRETCH):
        x = (across.reshape(-1, labels) @ step).reshape(-1, labels, labels) * local[t][:, None, :]
        across = np.where(real[t][:, :, None], x / x.max(axis=(1, 2), keepdims=True), across)
    before, after = np.ones((total, labels)), np.ones((total, labels))
    for k in range(1, stretches.max(initial=0)):
        here = first[stretches > k] + k
        x = np.einsum("bi,bij->bj", before[here - 1], across[here - 1]) @ step
        before[here] = x / x.sum(axis=1, keepdims=True)
    for k in range(stretches.max(initial=0) - 1, 0, -1):
        here = first[stretches > k] + k
        x = np.einsum("bij,bj->bi", across[here], after[here]) @ step.T
        after[here - 1] = x / x.sum(axis=1, keepdims=True)

    ahead, back = np.empty_like(local), np.empty_like(local)
    ahead[0] = before * local[0]
    ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
    for t in range(1, STRETCH):
        x = (ahead[t - 1] @ step) * local[t]
        ahead[t] = x / x.sum(axis=1, keepdims=True)
    back[-1] = after
    for t in range(STRETCH - 2, -1, -1):
        x = (local[t + 1] * back[t + 1]) @ step.T
        back[t] = np.where(real[t + 1], x / x.sum(axis=1, keepdims=True), after)
    ahead, local, back = (x.transpose(1, 0, 2).reshape(-1, labels)[place] for x in (ahead, local, back))
    both = ahead * back
    both /= both.sum(axis=1, keepdims=True)
    follows = np.flatnonzero(within)
    left, right = ahead[follows - 1], (local * back)[follows]
    norm = ((left @ step) * right).sum(axis=1)
    return both, step * ((left / norm[:, None]).T @ right)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray                # hashed features x languages
    lexicon: dict[str, int]            # word -> the language it is typical of
    lexicon_weight: float
    change: np.ndarray                 # languages x languages

    def word_scores(self, words: list[str]) -> np.ndarray:
        slots, owners = _features(words)
        scores = _sums(owners, self.weights[slots], len(words))
        typical = np.array([self.lexicon.get(w, -1) for w in words], dtype=np.int64)
        scores[np.flatnonzero(typical >= 0), typical[typical >= 0]] += self.lexicon_weight
        return scores

    def label_words(self, texts: list[list[str]]) -> np.ndarray:
        """Probability of each language for each word of the texts, one after the other."""
        words = [w for text in texts for w in text]
        if not words:
            return np.zeros((0, len(self.languages)))
        codes, distinct = pd.factorize(np.array(words, dtype=object))
        lengths = np.array([len(x) for x in texts], dtype=np.int64)
        return _marginals(self.word_scores(list(distinct))[codes], lengths, self.change)[0]


def fit_language_model(docs: DataFrame, labels: DataFrame, max_rows: int = 800, steps: int = 25) -> LanguageModel:
    """Fit to documents with a known language (`labels`: doc_id, lang).

    At most `max_rows` labelled documents are used, chosen by a hash of doc_id.
    Their words follow each other in one stream, so that chains also hold the
    changes from one language to the next. Without labelled rows the model knows no
    language and calls every text `und`.
    """
    sample = hashed_sample(labels.where("lang is not null"), "doc_id", max_rows)
    rows = texts_of(docs, sample).toPandas()
    rows = rows.iloc[np.argsort([zlib.crc32(str(x).encode()) for x in rows.doc_id], kind="stable")]
    languages = sorted(rows.lang.unique())
    words, truth = [], []
    for text, lang in zip(rows.text, rows.lang, strict=True):
        found = words_of(text)
        words += found
        truth += [languages.index(lang)] * len(found)
    truth = np.array(truth, dtype=np.int64)
    size = len(languages)
    if not words:
        return LanguageModel(languages, np.zeros((SLOTS, size)), {}, 0.0, np.zeros((size, size)))
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    seen = np.stack([np.bincount(codes[truth == k], minlength=len(distinct)) for k in range(size)], axis=1)
    typical = (seen.sum(axis=1) >= 20) & (seen.max(axis=1) >= 0.8 * seen.sum(axis=1))
    lexicon = {distinct[i]: int(seen[i].argmax()) for i in np.flatnonzero(typical)}
    slots, owners = _features(list(distinct))
    stream = np.array([len(words)])
    weights, change, bonus = np.zeros((SLOTS, size)), np.zeros((size, size)), 0.0
    past_w, past_c, past_b = np.full_like(weights, 1e-3), np.full_like(change, 1e-3), 1e-3
    true_pairs = np.bincount(truth[:-1] * size + truth[1:], minlength=size * size).reshape(size, size)
    best = seen.argmax(axis=1)
    for _ in range(steps):
        scores = _sums(owners, weights[slots], len(distinct))
        scores[np.flatnonzero(typical), best[typical]] += bonus
        found, pairs = _marginals(scores[codes], stream, change)
        missing = seen - _sums(codes, found, len(distinct))
        slope = _sums(slots, missing[owners], SLOTS) - 0.1 * weights
        slope_c = true_pairs - pairs - 0.1 * change
        slope_b = missing[np.flatnonzero(typical), best[typical]].sum() - 0.1 * bonus
        past_w += slope ** 2
        past_c += slope_c ** 2
        past_b += slope_b ** 2
        weights += 0.3 * slope / np.sqrt(past_w)
        change += 0.3 * slope_c / np.sqrt(past_c)
        bonus += 0.3 * slope_b / np.sqrt(past_b)
    return LanguageModel(languages, weights, lexicon, float(bonus), change)


def _pieces(texts: pd.Series) -> Iterator[tuple[list[int], list[list[str]]]]:
    """Numbers of texts with their words, in groups of about BLOCK characters."""
    rows, found, size = [], [], 0
    for i, text in enumerate(texts):
        rows.append(i)
        found.append(words_of(text))
        size += len(text or "")
        if size >= BLOCK:
            yield rows, found
            rows, found, size = [], [], 0
    if rows:
        yield rows, found


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of `lang` and `score`, the share of the text's words in that language.

    Null texts and texts without a letter get `und` with score 0; of equally
    frequent languages the first in the alphabet is taken.
    """
    @F.pandas_udf("lang string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        lang, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for rows, found in _pieces(texts) if model.languages else ():
            share = model.label_words(found)
            ends = np.cumsum([len(x) for x in found])
            sums = np.concatenate([np.zeros((1, len(model.languages))), share.cumsum(axis=0)])
            for row, words, end in zip(rows, found, ends, strict=True):
                if words:
                    mean = (sums[end] - sums[end - len(words)]) / len(words)
                    lang[row], score[row] = model.languages[int(mean.argmax())], float(min(1, max(0, mean.max())))
        return pd.DataFrame({"lang": lang, "score": score})
    return label(text)


def has_letters(text: Column) -> Column:
    """Whether a text has a word; no language is identified without one."""
    @F.pandas_udf("boolean")
    def some(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(words_of(x)) for x in texts], dtype=bool)
    return some(text)


def language_model_of(docs: DataFrame, max_rows: int = 800) -> LanguageModel:
    """Learn from the documents' own `lang`, leaving one document in four out."""
    known = docs.where(fold_of(F.col("doc_id"), 4) != 2).select("doc_id", "lang")
    return fit_language_model(docs, known, max_rows)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. `held_out` marks those that the model has not seen."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(language_model_of(docs), F.col("text"))
    return (docs.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
