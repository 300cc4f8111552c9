"""Mix sources to target weights in fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks of equal length.
Sources get shares of the output by weight; a source is repeated at most
``max_repeats`` times, and what it cannot fill is shared among the others. Every
output shard draws how many of its slots each source fills from a multinomial over
what the sources still owe, so shards are random mixes and the totals are met. The
slots of a source then walk through a pseudorandom permutation of its blocks, a new
one for each pass over it, and slots and blocks are joined by block index.

Only one row per source and shard reaches the driver. A source is laid out in
buckets of about ``BUCKET_WORDS`` words whose starts are summed first, so a source of
any size is spread over many tasks.

Words are separated by ASCII white space. Null texts have none; null is a source like
any other, after the named ones. Repeated rows are laid out one after the other. An
empty table gives an empty mix. The same rows always give the same mix.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.llm.text import text_size

BLOCK_WORDS = 128
SHARDS = 256
MAX_REPEATS = 3
BUCKET_WORDS = 1_000_000
#: Slots made by one row before they are spread over tasks.
SLOT_RUN = 4096
SEED = 20_240_101

_SOURCE_ROWS = (
    "source string, source_id int, weight double, source_size bigint, target double, n_blocks bigint, n_buckets bigint, "
    "steps array<bigint>, shifts array<bigint>"
)


def capped_shares(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Split all words by weight; no source gets more than ``max_repeats`` times its size."""
    shares, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total > max_repeats * sizes[i]}
        for i in full or free:
            shares[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / total
        left -= sum(shares[i] for i in full)
        free = free - full if full else set()
    return shares


def draw_shards(slots: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """How many slots of each source every shard holds; columns add up to ``slots``."""
    left, counts = slots.copy(), np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        wanted = -(-int(left.sum()) // (shards - shard))
        while (short := wanted - int(counts[shard].sum())) > 0:
            room = left - counts[shard]
            counts[shard] += np.minimum(random.multinomial(short, room / room.sum()), room)
        left -= counts[shard]
    return counts


def _permutations(n_blocks: int, passes: int, random: np.random.Generator) -> tuple[list[int], list[int]]:
    """Steps and shifts such that ``(step * i + shift) % n_blocks`` visits every block once."""
    steps, shifts = [], []
    for _ in range(passes):
        step = int(random.integers(1, max(2, min(n_blocks, (1 << 62) // max(1, n_blocks)))))
        while math.gcd(step, max(1, n_blocks)) != 1:
            step += 1
        steps.append(step)
        shifts.append(int(random.integers(0, max(1, n_blocks))))
    return steps, shifts


def plan_mix(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    max_repeats: int = MAX_REPEATS,
) -> tuple[DataFrame, DataFrame]:
    """The layout of all documents and the slots of the mix.

    Without ``weights`` the sources, in code point order with null last, weigh 1, 2,
    3, 1, 2, 3 and so on. The layout has each document as the struct ``row``, its
    ``size``, its source's columns and the place ``start`` of its first word. Slots
    have ``shard``, ``slot``, ``source_id`` and ``block``.
    """
    spark = documents.sparkSession
    found = documents.groupBy("source").agg(F.sum(text_size(F.col("text"))).alias("size")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.size for r in found]
    weighs = [float(weights[r.source] if weights else i % 3 + 1) for i, r in enumerate(found)]
    targets = capped_shares(sizes, weighs, max_repeats)
    random = np.random.default_rng(SEED)
    slots, rows = np.zeros(len(found), np.int64), []
    for i, (r, target) in enumerate(zip(found, targets, strict=True)):
        n_blocks = -(-r.size // block_words)
        passes = min(int(target // r.size), max_repeats) if r.size else 0
        slots[i] = min(passes * n_blocks + round((target - passes * r.size) / block_words), max_repeats * n_blocks)
        steps, shifts = _permutations(n_blocks, max_repeats, random)
        buckets = -(-r.size // BUCKET_WORDS) + 1
        rows.append((r.source, i, weighs[i], r.size, target, n_blocks, buckets, steps, shifts))
    sources = spark.createDataFrame(rows, _SOURCE_ROWS)

    measured = documents.select(
        F.struct("*").alias("row"),
        F.col("source").alias("of"),
        F.xxhash64("doc_id", "text").alias("place"),
        text_size(F.col("text")).alias("size"),
    )
    known = sources.select("source", "source_id", "source_size", "target", "n_buckets")
    measured = measured.join(F.broadcast(known) if len(rows) < 10_000 else known, F.col("of").eqNullSafe(F.col("source")))
    measured = measured.withColumn("bucket", F.pmod("place", "n_buckets")).drop("of", "n_buckets")
    before = Window.partitionBy("source_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        measured.groupBy("source_id", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .select("source_id", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("bucket_start"))
    )
    inside = Window.partitionBy("source_id", "bucket").orderBy("place", "size")
    layout = (
        measured.withColumn("rank", F.row_number().over(inside))
        .withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(starts, ["source_id", "bucket"])
        .withColumn("start", F.col("start") + F.col("bucket_start"))
        .drop("bucket_start", "place")
    )

    counts = draw_shards(slots, min(shards, max(1, int(slots.sum()))), random)
    firsts = np.cumsum(counts, axis=0) - counts
    within = np.cumsum(counts, axis=1) - counts
    drawn = [
        (s, i, int(counts[s, i]), int(firsts[s, i]), int(within[s, i])) for s, i in zip(*np.nonzero(counts), strict=True)
    ]
    drawn = [(int(s), int(i), *rest) for s, i, *rest in drawn]
    draws = spark.createDataFrame(drawn, "shard int, source_id int, n bigint, first bigint, within bigint")
    order = draws.join(F.broadcast(sources.select("source_id", "n_blocks", "steps", "shifts")), "source_id")
    runs = order.withColumn("run", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(SLOT_RUN))))
    each = runs.repartition("shard", "source_id", "run").withColumn(
        "k", F.explode(F.sequence("run", F.least(F.col("run") + SLOT_RUN, "n") - 1))
    )
    turn = F.col("first") + F.col("k")
    lap = F.floor(turn / F.col("n_blocks")).cast("int")
    index = turn % F.col("n_blocks")
    return layout, each.select(
        "shard",
        (F.col("within") + F.col("k")).alias("slot"),
        "source_id",
        ((F.get("steps", lap) * index + F.get("shifts", lap)) % F.col("n_blocks")).alias("block"),
    )


def _pieces(layout: DataFrame, block_words: int) -> DataFrame:
    """One row for every block that a document reaches into; one with null ``block`` if it has no words."""
    last = F.col("start") + F.col("size") - 1
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words)))
    begin = F.greatest(F.col("block") * block_words, "start")
    end = F.least((F.col("block") + 1) * block_words, last + 1)
    return layout.withColumn("block", F.explode_outer(blocks)).withColumns(
        {"first_word": begin - F.col("start"), "n_words": end - begin}
    )


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS, **options) -> DataFrame:
    """The mixed blocks: ``shard``, ``slot``, ``source``, ``doc_ids``, ``n_words`` and ``text``."""
    layout, slots = plan_mix(documents, block_words=block_words, **options)
    words = F.split(F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    spread = layout.where("size > 0").select(
        "source_id", "source", "start", "size", F.col("row.doc_id").alias("doc_id"), words.alias("words")
    )
    last = F.col("start") + F.col("size") - 1

    def piece(block):
        begin = F.greatest(block * block_words, F.col("start"))
        count = F.least((block + 1) * block_words, last + 1) - begin
        text = F.array_join(F.slice("words", (begin - F.col("start") + 1).cast("int"), count.cast("int")), " ")
        return F.struct(begin.alias("at"), F.col("doc_id"), count.alias("n"), text.alias("text"), block.alias("block"))

    spans = F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words))
    pieces = spread.select("source_id", "source", F.explode(F.transform(spans, piece)).alias("piece"))
    blocks = (
        pieces.groupBy("source_id", F.col("piece.block").alias("block"))
        .agg(F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("piece.at", "piece.doc_id", "piece.n", "piece.text"))).alias("of"))
    )
    return slots.join(blocks, ["source_id", "block"]).select(
        "shard",
        "slot",
        "source",
        F.col("of.doc_id").alias("doc_ids"),
        F.aggregate("of", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_words"),
        F.array_join("of.text", " ").alias("text"),
    )


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many words the mix takes from it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    layout, slots = plan_mix(documents)
    layout = layout.select("source_id", "bucket", "rank", "start", "size", "row.doc_id", "source_size", "target")
    times = slots.groupBy("source_id", "block").agg(F.count("*").alias("times"))
    taken = _pieces(layout, BLOCK_WORDS).join(times, ["source_id", "block"], "left")
    return (
        taken.groupBy("source_id", "bucket", "rank", "doc_id", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.col("times") * F.col("n_words")), F.lit(0)).alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )
