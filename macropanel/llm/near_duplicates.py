"""Near-duplicate documents by 64-bit SimHash, compared through pivot distances.

A document's fingerprint sets each bit that more than half of its word shingles'
XXH64 hashes set. Documents link when their fingerprints differ in few bits, and
a component is everything reachable over links.

Work is done on distinct fingerprints, so exact copies cost nothing. For each one
its Hamming distances to sixteen reference fingerprints (pivots) are computed
once. By the triangle inequality two fingerprints within ``radius`` bits have
distances within ``radius`` to every pivot, so a pair whose largest difference is
above that is discarded without comparing it; survivors are verified. Pivot
distances reject pairs but do not enumerate them, so pairs come from permuted
block tables, which miss none within the radius.

Tables of one row per component are written out before they are joined with all
documents, so that adaptive execution can split a component of very many rows.

Dense groups never give all their pairs. First, fingerprints that differ only
within one group of ``radius`` neighbouring bits hang on the smallest of them (at
most ``2**radius`` meet, all within the radius). The components made so far then
meet in the block tables, where only pairs between different components are
looked at, leaving the largest component of a table entry out as the first side.

Words are separated by ASCII white space; ASCII letters are lower-cased. A text of
fewer words than a shingle is one shingle; null and empty texts have fingerprint
zero and link like any other. Rows with a null id take part; a component's id is
the smallest id that is not null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.components import checkpointed, connected_components
from macropanel.llm.hamming import block_keys, distance, signed
from macropanel.llm.text import mix

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
PIVOTS = [int(v) for v in mix(np.arange(101, 117, dtype=np.uint64))]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), max(1, len(words) - shingle_words + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:size].tolist(), ends[-size:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=True)), np.uint64, size)
    votes = np.zeros(64, np.int64)
    for at in range(0, size, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > size, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (BIGINT) and ``text_hash`` of every row."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return documents.select("doc_id", of("text").alias("fingerprint"), F.xxhash64("text").alias("text_hash"))


def pivot_distances(value: Column) -> list[Column]:
    """Distances to all pivots, eight to a BIGINT with one byte each."""
    far = [distance(value, F.lit(signed(p))).cast("long") for p in PIVOTS]
    packed = []
    for at in range(0, len(far), 8):
        whole = far[at]
        for i, one in enumerate(far[at + 1 : at + 8], 1):
            whole = whole.bitwiseOR(F.shiftleft(one, 8 * i))
        packed.append(whole)
    return packed


def within_pivots(a: str, b: str, radius: int) -> Column:
    """Whether no pivot distance of two sides differs by more than ``radius``."""
    byte = lambda side, i: F.shiftright(F.col(f"{side}.pivots{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(255))
    close = F.lit(True)
    for i in range(len(PIVOTS)):
        close = close & (F.abs(byte(a, i) - byte(b, i)) <= radius)
    return close


def fingerprint_components(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Map each distinct ``fingerprint`` to the ``root`` of its component (a fingerprint)."""
    value = F.col("fingerprint")
    near_masks = [((1 << min(radius, 64 - at)) - 1) << at for at in range(0, 64, radius)]
    rest = [F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(~signed(m)))) for i, m in enumerate(near_masks)]
    stars = (
        values.select("fingerprint", F.explode(F.array(*rest)).alias("key"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("of"))
        .where(F.size("of") > 1)
        .select(F.explode(F.slice("of", 2, 1 << radius)).alias("fingerprint"), F.col("of")[0].alias("least"), "key")
        .where(distance(value, F.col("least")) <= radius)
    )
    first = connected_components(stars.select("fingerprint", "least"))
    first = values.join(first.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("part")
    )
    first = checkpointed(first)
    sizes = first.groupBy("part").agg(F.count("*").alias("part_size"))
    packed = [p.alias(f"pivots{i}") for i, p in enumerate(pivot_distances(value))]
    entries = first.join(sizes, "part").select(
        "fingerprint", "part", "part_size", *packed, F.explode(block_keys(value, radius)).alias("key")
    )
    shared = (
        entries.groupBy("key")
        .agg(
            F.min("part").alias("low"),
            F.max("part").alias("high"),
            F.max(F.struct("part_size", "part")).alias("largest"),
        )
        .where("low != high")
        .select("key", F.col("largest.part").alias("largest"))
    )
    entries = checkpointed(entries.join(shared, "key"))
    a, b = entries.where("part != largest").alias("a"), entries.alias("b")
    same = F.col("a.key") == F.col("b.key")
    apart = F.col("a.part") != F.col("b.part")
    near = distance(F.col("a.fingerprint"), F.col("b.fingerprint")) <= radius
    pairs = a.join(b, same & apart & within_pivots("a", "b", radius) & near)
    second = connected_components(pairs.select(F.col("a.part").alias("x"), F.col("b.part").alias("y")))
    return first.join(second.withColumnRenamed("node", "part"), "part", "left").select(
        "fingerprint", F.coalesce("root", "part").alias("root")
    )


def document_components(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and the ``root`` fingerprint of each row's component."""
    rows = checkpointed(fingerprints(documents, shingle_words))
    roots = checkpointed(fingerprint_components(rows.select("fingerprint").distinct(), radius))
    return checkpointed(rows.join(roots, "fingerprint"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each component, the one with the smallest id, with its columns as they are.

    Rows without an id are told apart by their texts and stay only where no row of
    their component has an id. Of rows that repeat both id and text, one stays.
    """
    key = lambda text_hash: [F.col("doc_id").isNull().alias("_no_id"), F.coalesce("doc_id", text_hash).alias("_key")]
    members = document_components(documents, shingle_words, radius).select("root", *key("text_hash"), F.col("text_hash").alias("_text"))
    kept = members.groupBy("root").agg(F.min(F.struct("_no_id", "_key", "_text")).alias("least")).select("least.*")
    rows = documents.select(F.struct("*").alias("row"), *key(F.xxhash64("text")), F.xxhash64("text").alias("_text"))
    same = ["_no_id", "_key", "_text"]
    return rows.join(kept, same, "left_semi").dropDuplicates(same).select("row.*")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest id of its component."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows = document_components(documents)
    names = checkpointed(rows.groupBy("root").agg(F.min("doc_id").alias("component_id")))
    return rows.join(names, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
