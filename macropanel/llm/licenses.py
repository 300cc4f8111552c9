"""Find license notices in documents by diagonal voting.

All runs of two words of every document are hashed and joined, in Spark, to the same
runs of the license templates. A match at word ``p`` of a document and word ``t`` of a
template votes for the diagonal ``p - t``, where the template would begin. Votes are
added per diagonal before the shuffle. Neighbouring diagonals, which an inserted or
missing word makes of one notice, are merged, and a span counts once its words have
been compared with the template's.

Phrases and short notices must stand word for word; longer notices need a similarity of
``MIN_SIMILARITY``. Words are runs of ASCII letters, digits and non-ASCII characters,
lower-cased in ASCII. Null and empty texts have no words. Rows that repeat an id are
each verified on their own text.
"""

from __future__ import annotations

from collections import defaultdict
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from macropanel.llm.text import LOWER, RollingHash, find_words, gram_hashes, text_blocks, words_of

GRAM_WORDS = 2
MIN_SIMILARITY = 0.8
#: Notices of fewer words must stand word for word too, or versions would be mixed up.
LONG_NOTICE = 10
#: Diagonals this far apart may belong to one notice.
MAX_DRIFT = 3
#: Phrases that name a license wherever they stand.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: Usual notices, as their licenses tell users to write them.
NOTICES = [
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
FOUND = "struct<n_words:bigint,spans:array<struct<template:int,start:int,end:int,similarity:double>>>"
_SPANS = pa.list_(pa.struct([("template", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("similarity", pa.float64())]))


@F.arrow_udf(ArrayType(LongType()))
def word_grams(texts: pa.Array) -> pa.Array:
    """Hashes of all runs of ``GRAM_WORDS`` words of each text, by first word."""
    parts = []
    for _, offsets, raw in text_blocks(texts):
        data = LOWER[raw]
        starts, ends, rows = find_words(data, offsets)
        grams, first = gram_hashes(RollingHash(data).of(starts, ends), rows, GRAM_WORDS)
        bounds = np.searchsorted(rows[first], np.arange(len(offsets)))
        parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def merge_diagonals(votes: list[dict]) -> list[tuple[int, int, int, int]]:
    """Join neighbouring diagonals of a template: (template, begin, end, votes), ends exclusive.

    Several notices can be open at once, so a phrase that recurs within a notice, on a far
    diagonal, doesn't part what stands on both sides of it.
    """
    merged: list[list[int]] = []
    open_: list[list[int]] = []
    for v in sorted(votes, key=lambda v: (v["template"], v["first"], v["diagonal"])):
        open_ = [m for m in open_ if m[0] == v["template"] and v["first"] <= m[2] + MAX_DRIFT]
        near = [m for m in open_ if 0 < abs(v["diagonal"] - m[4]) <= MAX_DRIFT]
        if near:
            to = min(near, key=lambda m: abs(v["diagonal"] - m[4]))
            to[2], to[3], to[4] = max(to[2], v["last"] + GRAM_WORDS), to[3] + v["votes"], v["diagonal"]
        else:
            merged.append([v["template"], v["first"], v["last"] + GRAM_WORDS, v["votes"], v["diagonal"]])
            open_.append(merged[-1])
    return [tuple(m[:4]) for m in merged]


def find_licenses(documents: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Every document as ``row`` with ``found``: its word count and verified template spans.

    Templates are numbered through ``phrases`` and then ``notices``, pairs of a label
    and a text; spans count words from 0, end exclusive.
    """
    spark = documents.sparkSession
    templates = [words_of(text) for _, text in [*phrases, *notices]]
    exact = len(phrases)
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate([*phrases, *notices])], "template int, text string")
    places = table.select("template", F.posexplode(word_grams("text")).alias("at", "gram"))
    grams = documents.select("doc_id", F.posexplode(word_grams("text")).alias("word", "gram"))
    votes = (
        grams.join(F.broadcast(places), "gram")
        .groupBy("doc_id", "template", (F.col("word") - F.col("at")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.min("word").alias("first"), F.max("word").alias("last"))
    )
    by_document = votes.groupBy(F.col("doc_id").alias("voted_id")).agg(
        F.collect_list(F.struct("template", "diagonal", "votes", "first", "last")).alias("votes")
    )

    def verified(text: str, votes: list[dict]) -> list[dict]:
        spans, words = {}, None
        whole = [v for v in votes if v["template"] < exact and v["votes"] >= len(templates[v["template"]]) - 1]
        likely = [(v["template"], v["first"], v["last"] + GRAM_WORDS, v["votes"]) for v in whole]
        long = [v for v in votes if v["template"] >= exact]
        likely += [m for m in merge_diagonals(long) if m[3] >= 0.5 * (len(templates[m[0]]) - 1)]
        for template, begin, end, _ in likely:
            words = words_of(text) if words is None else words
            wanted, stand = templates[template], words[begin:end]
            if template < exact:
                similarity = float(stand == wanted)
            else:
                similarity = SequenceMatcher(None, wanted, stand, autojunk=False).ratio()
            if similarity >= (MIN_SIMILARITY if len(wanted) >= LONG_NOTICE else 1):
                spans[template, begin] = {"template": template, "start": begin, "end": end, "similarity": similarity}
        return [spans[k] for k in sorted(spans)]

    @F.arrow_udf(FOUND)
    def verify(texts: pa.Array, votes: pa.Array) -> pa.Array:
        counts = [
            np.bincount(find_words(raw, offsets)[2], minlength=len(offsets) - 1) for _, offsets, raw in text_blocks(texts)
        ]
        spans = [verified(texts[i].as_py(), v.as_py()) if v.is_valid else [] for i, v in enumerate(votes)]
        n_words = pa.array(np.concatenate(counts) if counts else [], pa.int64())
        return pa.StructArray.from_arrays([n_words, pa.array(spans, _SPANS)], ["n_words", "spans"])

    rows = documents.select("doc_id", F.struct("*").alias("row"))
    rows = rows.join(by_document, F.col("doc_id").eqNullSafe(F.col("voted_id")), "left")
    return rows.select("row", verify("row.text", "votes").alias("found"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, places of license phrases, and the labels of all notices found."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = F.array(*[F.lit(label) for label, _ in [*PHRASES, *NOTICES]])
    spans = F.col("found.spans")
    base = F.filter(spans, lambda s: s["template"] < len(PHRASES))
    starts = F.transform(base, lambda s: s["start"].cast("long"))
    named = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda s: F.get(labels, s["template"])))), ",")
    return find_licenses(documents).select(
        "row.doc_id",
        "found.n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        named(base).alias("base_labels"),
        named(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["similarity"])), F.lit(0.0)).alias("score"),
    )
