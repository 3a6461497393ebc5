"""Find license notices in texts by diagonal voting.

A notice that stands in a text shares runs of words with its template. Each shared
run votes for a diagonal, its place in the text less its place in the template; a
whole notice gathers its votes on one diagonal, or on neighbouring ones where words
were added or left out. Every run of every text is hashed and joined to the
templates' runs. Only spans with enough votes are then compared with the template
word by word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflows.functions.once import with_computed
from odflows.sources.tables import materialize, read_table

SHORT, LONG = 2, 5  # words of a run, in templates of fewer than LONG words and in others
BLOCK = 500_000     # words hashed together
SIMILAR = 0.8       # least share of runs that a span and its template have in common
SLACK = 10          # one word in so many may be added or left out before a notice falls apart
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII but for digits and letters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FACTORS = {n: [np.uint64(xxhash.xxh64_intdigest(f"{n} {i}") | 1) for i in range(n)] for n in (SHORT, LONG)}


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    name: bool = False  # the plain name of a license, rather than a notice that grants it

    @property
    def words(self) -> list[str]:
        return [w.decode() for w in WORD.findall(self.text.encode().lower())]

    @property
    def size(self) -> int:
        return LONG if len(self.words) >= LONG else SHORT

    @property
    def runs(self) -> list[str]:
        """The runs of words, one for each place where one begins."""
        words = self.words
        return [" ".join(words[i:i + self.size]) for i in range(len(words) - self.size + 1)]


#: Names of licenses, and the sentences by which works are commonly put under a license.
TEMPLATES = [
    Template("mit", "MIT License", name=True),
    Template("apache", "Apache License", name=True),
    Template("gpl", "General Public License", name=True),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
             "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
             "Software, and to permit persons to whom the Software is furnished to do so"),
    Template("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
             "compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
             "your option) any later version"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
             "is hereby granted"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc0", "CC0 1.0 Universal"),
    *(Template(f"cc-{kind}", text) for kind, long in (
        ("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nc", "Attribution-NonCommercial"),
        ("by-nd", "Attribution-NoDerivatives"), ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
        ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"))
      for text in (f"licensed under CC {kind} 4.0", f"Creative Commons {long} 4.0 International License")),
]


def words_of(text: Column) -> Column:
    """The words of a text: runs of A-Z, a-z, digits and everything beyond ASCII. Null texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def run_hashes(words: list[bytes]) -> dict[int, np.ndarray]:
    """For each word, the hashes of the short and of the long run of words that begin there."""
    codes = np.zeros(len(words) + LONG, dtype=np.uint64)
    codes[:len(words)] = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    return {n: sum(codes[i:i + len(words)] * f for i, f in enumerate(factors)).view(np.int64) for n, factors in FACTORS.items()}


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word and size of run. The runs at a text's end go on into a gap, which equals no word."""
    for batch in batches:
        rows, places, words = [], [], []
        for row, text in enumerate(batch.column(1)):
            found = WORD.findall((text.as_py() or "").encode("utf-8", "replace").lower())
            words += found + [b""] * LONG
            rows.append(np.full(len(found) + LONG, row))
            places.append(np.arange(len(found) + LONG, dtype=np.int32))
            if len(words) >= BLOCK or row == len(batch) - 1:
                ids, at = batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places))
                for run in run_hashes(words).values():
                    yield pa.RecordBatch.from_arrays([ids, at, pa.array(run)], ["doc_id", "at", "run"])
                rows, places, words = [], [], []


def _runs(words: Column, size: Column) -> Column:
    """The distinct runs of `size` words."""
    starts = F.slice(words, F.lit(1), F.size(words) - size + 1)
    return F.array_distinct(F.transform(starts, lambda _, i: F.array_join(F.slice(words, i + 1, size), " ")))


def candidate_spans(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """Where texts may hold a template: doc_id, template (its number), start and stop in words."""
    spark = docs.sparkSession
    schema = T.StructType([docs.schema["doc_id"], T.StructField("at", T.IntegerType()), T.StructField("run", T.LongType())])
    found = docs.select("doc_id", "text").mapInArrow(_all_runs, schema)
    # Both tables are as small as the code above: a few hundred rows.
    runs = spark.createDataFrame(
        [(i, own, int(run)) for i, t in enumerate(templates)
         for own, run in enumerate(run_hashes([w.encode() for w in t.words])[t.size][:len(t.runs)])],
        "template int, own int, run bigint")
    rules = spark.createDataFrame([(i, t.size, len(t.words) // SLACK, SIMILAR * len(set(t.runs))) for i, t in enumerate(templates)],
                                  "template int, size int, slack int, needed double")
    votes = (found.join(F.broadcast(runs), "run")
             .groupBy("doc_id", "template", (F.col("at") - F.col("own")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
             .join(F.broadcast(rules), "template"))
    by_diagonal = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.col("slack")
    merged = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("notice", F.sum("apart").over(by_diagonal))
              .groupBy("doc_id", "template", "notice")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("start"),
                   (F.max("last") + F.first("size")).alias("stop"), F.first("needed").alias("needed")))
    return merged.where("votes >= needed").select("doc_id", "template", "start", "stop")


def find_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """The license notices of each text (doc_id, text): one row per row of `docs`.

    `notices` lists each place (template, label, name, start, stop, similarity), with
    places counted in words, and `n_words` has the text's length. A place counts if the text
    there shares at least SIMILAR of its runs of words with the template; the shortest
    templates must match exactly. Null and empty texts have no words and no notices. Rows that
    share a doc_id, or have none, are each judged by their own text.
    """
    spans = materialize(candidate_spans(docs, templates).groupBy(F.col("doc_id").alias("id"))
                        .agg(F.collect_list(F.struct("template", "start", "stop")).alias("spans")), "license-spans")
    texts = docs.select("doc_id", "text").join(spans, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    known = F.array(*(F.struct(F.lit(t.label).alias("label"), F.lit(t.name).alias("name"), F.lit(t.size).alias("size"),
                               F.array(*map(F.lit, dict.fromkeys(t.runs))).alias("runs")) for t in templates))

    def compared(span: Column) -> Column:
        template = F.get(known, span["template"])
        there = F.transform(F.sequence(span["start"], span["stop"] - 1), lambda i: F.translate(F.get("words", i), UPPER, LOWER))
        own = _runs(there, template["size"])
        shared = F.size(F.array_intersect(own, template["runs"]))
        return F.struct(span["template"].alias("template"), template["label"].alias("label"), template["name"].alias("name"),
                        span["start"].alias("start"), span["stop"].alias("stop"),
                        (shared / (F.size(own) + F.size(template["runs"]) - shared)).alias("similarity"))

    judged = with_computed(texts, words=words_of(F.col("text"))).select("doc_id", "words", "spans")
    notices = F.filter(F.transform(F.coalesce("spans", F.array()), compared), lambda n: n["similarity"] >= SIMILAR)
    return judged.select("doc_id", F.size("words").cast("bigint").alias("n_words"), notices.alias("notices"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses of every document: places that name one, and the labels of names and notices together.

    `score` is the similarity of the best match, 0 without one.
    """
    found = find_licenses(read_table(spark, data_dir, "documents"))
    named = F.filter("notices", lambda n: n["name"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    starts = F.transform("named", lambda n: n["start"].cast("bigint"))
    return (with_computed(found, named=named)
            .select("doc_id", "n_words", F.size("named").cast("bigint").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    labels(F.col("named")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("notices", lambda n: n["similarity"])), F.lit(0.0)).alias("score")))
