"""Find and remove benchmark passages in training documents.

Every run of ten consecutive words of a benchmark item is a window; an item of
fewer words is one window. The windows of all items form a hash set that is
broadcast to the workers, which hash every run of words of their documents,
look it up and compare the words themselves before they report a hit. Documents
are never shuffled.

The broadcast is bounded: above ``max_windows`` windows the lookup becomes a
Spark join on the window hash, whose result is verified the same way.

Words are runs of ASCII letters, digits and non-ASCII characters; ASCII letters
are lower-cased. A null or empty text has no words and is never contaminated. An
item without words has no windows; an item with a null id can cause hits but is
not listed. Rows that repeat an id are each judged on their own text.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.text import (
    LOWER,
    RollingHash,
    cut_spans,
    find_words,
    gram_hashes,
    text_blocks,
    words_of,
)

WINDOW_WORDS = 10
#: About 100 bytes each, so at most some 50 MB are broadcast.
MAX_WINDOWS = 500_000

HITS = (
    "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"
)
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: ``words``, ``n_words`` and the ``items`` that hold them."""

    @F.arrow_udf("array<struct<words:string,n_words:int>>")
    def windows(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            words = words_of(text)
            size = min(window_words, len(words))
            runs = {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)} if size else ()
            rows.append([{"words": run.decode(), "n_words": size} for run in sorted(runs)])
        kind = pa.list_(pa.struct([("words", pa.string()), ("n_words", pa.int32())]))
        return pa.array(rows, kind)

    found = benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(windows("text")).alias("w"))
    return found.groupBy("w.words", "w.n_words").agg(F.sort_array(F.collect_set("item")).alias("items"))


class WindowIndex:
    """A hash set of windows by length, with the words of each for the final comparison."""

    def __init__(self, windows: list[tuple[str, int, list[str]]]):
        self.items = {words.encode(): items for words, _, items in windows}
        self.lengths = []
        for size, group in groupby(sorted(windows, key=lambda w: w[1]), key=lambda w: w[1]):
            hashes = []
            for _, offsets, data in text_blocks(pa.array([w[0] for w in group])):
                starts, ends, rows = find_words(data, offsets)
                hashes.append(gram_hashes(RollingHash(data).of(starts, ends), rows, size)[0])
            known = np.unique(np.concatenate(hashes))
            present = np.zeros(1 << 22, bool)
            present[known >> np.uint64(42)] = True
            self.lengths.append((size, known, present))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray):
        """Verified windows: (text index, first word, number of words, items)."""
        if not len(starts):
            return
        hashes = RollingHash(data).of(starts, ends)
        for size, known, present in self.lengths:
            grams, first = gram_hashes(hashes, rows, size)
            maybe = np.flatnonzero(present[grams >> np.uint64(42)])
            at = np.minimum(np.searchsorted(known, grams[maybe]), len(known) - 1)
            for i in first[maybe[known[at] == grams[maybe]]].tolist():
                words = b" ".join(
                    data[a:b].tobytes() for a, b in zip(starts[i : i + size], ends[i : i + size], strict=True)
                )
                if (items := self.items.get(words)) is not None:
                    yield int(rows[i]), i, size, items

    def scan(self, texts: pa.Array) -> pa.Array:
        """Hits of every text: word counts, items and the merged spans in code points."""
        n_words, n_hit, items, spans = [], [], [], []
        for _, offsets, raw in text_blocks(texts):
            data, size = LOWER[raw], len(offsets) - 1
            starts, ends, rows = find_words(data, offsets)
            edges = np.zeros(len(starts) + 1, np.int64)
            named: dict[int, set[str]] = {}
            for row, i, length, of in self.find(data, starts, ends, rows):
                edges[i] += 1
                edges[i + length] -= 1
                named.setdefault(row, set()).update(of)
            hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
            n_words.append(np.bincount(rows, minlength=size))
            n_hit.append(np.bincount(rows[hit], minlength=size))
            block_spans: list[list[dict]] = [[] for _ in range(size)]
            breaks = np.flatnonzero((np.diff(hit) > 1) | (np.diff(rows[hit]) > 0)) + 1
            for run in np.split(hit, breaks) if len(hit) else ():
                row = int(rows[run[0]])
                text = raw[offsets[row] : offsets[row + 1]]
                lead = (text & 0xC0) != 0x80  # first bytes of characters
                a, b = starts[run[0]] - offsets[row], ends[run[-1]] - offsets[row]
                at = int(np.count_nonzero(lead[:a]))
                block_spans[row].append({"start": at, "end": at + int(np.count_nonzero(lead[a:b]))})
            spans += block_spans
            items += [sorted(named.get(row, ())) for row in range(size)]
        flat = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
        return pa.StructArray.from_arrays(
            [flat(n_words), flat(n_hit), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(_SPAN))],
            ["n_words", "n_hit", "items", "spans"],
        )


def _broadcast_hits(spark: SparkSession, windows: list[tuple]) -> Column:
    shared = spark.sparkContext.broadcast(windows)
    cache: dict[str, WindowIndex] = {}

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array) -> pa.Array:
        if "index" not in cache:
            cache["index"] = WindowIndex(shared.value)
        return cache["index"].scan(texts)

    return scan


def _joined_hits(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Documents with ``hits``, found by joining all their word runs with the windows."""
    sizes = [row.n_words for row in windows.select("n_words").distinct().collect()]

    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        parts = []
        for _, offsets, raw in text_blocks(texts):
            data = LOWER[raw]
            starts, ends, rows = find_words(data, offsets)
            hashes = RollingHash(data).of(starts, ends)
            grams = [gram_hashes(hashes, rows, size) for size in sizes]
            key = np.concatenate([g for g, _ in grams] or [np.zeros(0, np.uint64)])
            row = np.concatenate([rows[first] for _, first in grams] or [np.zeros(0, np.int64)])
            order = np.argsort(row, kind="stable")
            bounds = np.searchsorted(row[order], np.arange(len(offsets)))
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(key[order].view(np.int64))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    @F.arrow_udf(HITS)
    def verify(texts: pa.Array, found: pa.Array) -> pa.Array:
        scanned = [
            WindowIndex([(w["words"], w["n_words"], w["items"]) for w in near or []]).scan(pa.array([text], pa.string()))
            for text, near in zip(texts.to_pylist(), found.to_pylist(), strict=True)
        ]
        return pa.concat_arrays(scanned) if scanned else WindowIndex([]).scan(texts)

    keyed = windows.select(F.get(keys("words"), F.lit(-1) + F.size(keys("words"))).alias("key"), F.struct("*").alias("w"))
    near = (
        documents.select("doc_id", F.explode(F.array_distinct(keys("text"))).alias("key"))
        .join(keyed, "key")
        .groupBy("doc_id")
        .agg(F.collect_set("w").alias("near"))
        .withColumnRenamed("doc_id", "near_id")
    )
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(
        near, F.col("doc_id").eqNullSafe(F.col("near_id")), "left"
    )
    return joined.select("row", verify("row.text", "near").alias("hits"))


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """Every document as the struct ``row``, with ``hits``: word counts, items and hit spans."""
    windows = benchmark_windows(benchmark, window_words)
    known = windows.limit(max_windows + 1).collect()
    if len(known) > max_windows:
        return _joined_hits(documents, windows)
    scan = _broadcast_hits(documents.sparkSession, [tuple(w) for w in known])
    return documents.select(F.struct("*").alias("row")).select("row", scan("row.text").alias("hits"))


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents with benchmark passages cut out; those with no other words are dropped.

    Columns stay as they are; ``n_chars``, where there is one, follows the text.
    """
    found = find_benchmark_text(documents, benchmark, **options)
    left = found.where((F.col("hits.n_hit") == 0) | (F.col("hits.n_hit") < F.col("hits.n_words")))
    text = cut_spans(F.col("row.text"), F.col("hits.spans"))
    return with_text(left, documents.columns, text, F.size("hits.spans") > 0)


def with_text(rows: DataFrame, columns: list[str], text: Column, changed: Column) -> DataFrame:
    """The columns of ``row`` with a new text, and ``n_chars`` counted anew where it changed."""
    values = {c: F.col("row").getField(c) for c in columns}
    values["text"] = text
    if "n_chars" in values:
        values["n_chars"] = F.when(changed, F.length(text).cast("long")).otherwise(values["n_chars"])
    return rows.select(*[value.alias(name) for name, value in values.items()])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items found in it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text")
    hits = F.col("hits")
    return find_benchmark_text(documents, benchmark).select(
        "row.doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"),
        F.array_join(hits["items"], ",").alias("items"),
    )
