"""SimHash document fingerprints and the search for those within a Hamming radius.

Every word and every pair of neighbouring words is a term. Its hash votes on the 64
bits, for a set bit and against a clear one, with a weight of the term's length:
longer terms are rarer and tell more. A bit is set where the votes for it win.

``within_radius`` finds all fingerprints near given ones through permuted block
tables, which miss none within the radius; repeated fingerprints meet once.

Words are runs of ASCII letters, digits and non-ASCII characters, lower-cased in
ASCII. Texts without words, null ones among them, have fingerprint 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from macropanel.llm.components import checkpointed
from macropanel.llm.hamming import block_keys, distance
from macropanel.llm.text import LOWER, RollingHash, find_words, gram_hashes, text_blocks

BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
#: Bits in which the fingerprints of near documents differ at most.
RADIUS = 4
#: The report searches for documents near every one whose id is a multiple of this.
SEARCH_EVERY = 50
#: Queries whose keys are broadcast, at most about 20 MB of them.
BROADCAST_QUERIES = 30_000
#: Documents are put in order in ranges of about this many rows.
RANGE_ROWS = 5_000


def term_fingerprints(texts: pa.Array) -> np.ndarray:
    """Unsigned fingerprints of all texts."""
    parts = []
    for _, offsets, raw in text_blocks(texts):
        data = LOWER[raw]
        starts, ends, rows = find_words(data, offsets)
        words = RollingHash(data).of(starts, ends)
        pairs, first = gram_hashes(words, rows, 2)
        terms = np.concatenate([words, pairs])
        lengths = ends - starts
        weights = np.concatenate([lengths, lengths[first] + lengths[first + 1] if len(first) else lengths[:0]])
        owner = np.concatenate([rows, rows[first]])
        size = len(offsets) - 1
        values = np.zeros(size, np.uint64)
        total = np.bincount(owner, weights, size)
        for at in range(0, 64, 8):  # weights by the value of each hash byte, then by its bits
            byte = ((terms >> np.uint64(at)) & np.uint64(255)).astype(np.int64)
            votes = np.bincount(owner * 256 + byte, weights, size * 256).reshape(size, 256) @ BYTE_BITS
            for bit in range(8):
                values |= (2 * votes[:, bit] > total).astype(np.uint64) << np.uint64(at + bit)
        parts.append(values)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


@F.arrow_udf(LongType())
def text_fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text of a column, as a signed 64-bit value."""
    return pa.array(term_fingerprints(texts).view(np.int64))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - distance(a, b) / 64


def within_radius(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Distinct pairs of a query and a known ``fingerprint`` at most ``radius`` bits apart, with ``bits``.

    Up to ``BROADCAST_QUERIES`` different queries are sent to all tasks, so the tables of
    the known fingerprints need no shuffle; more are joined by key.
    """
    entries = lambda rows, name: rows.select(F.col("fingerprint").alias(name)).distinct().select(
        name, F.explode(block_keys(F.col(name), radius)).alias("key")
    )
    asked = entries(queries, "query")
    if queries.select("fingerprint").distinct().count() <= BROADCAST_QUERIES:
        asked = F.broadcast(asked)
    bits = distance(F.col("query"), F.col("fingerprint"))
    pairs = entries(known, "fingerprint").join(asked, "key").where(bits <= radius)
    return pairs.select("query", "fingerprint", bits.alias("bits")).distinct()


def near_counts(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct ``fingerprint`` of ``queries``, how many rows of ``known`` are within the radius (``n_near``).

    Rows of equal fingerprints are counted before the search, so a large group of copies is one entry.
    """
    sizes = known.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    pairs = within_radius(queries, sizes, radius).join(sizes, "fingerprint")
    return pairs.groupBy("query").agg(F.sum("rows").alias("n_near")).withColumnRenamed("query", "fingerprint")


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the row with the next smaller id; the last row gets the first's.

    Ids are cut into ranges of about ``RANGE_ROWS`` rows, so no task orders them all.
    Each range also gets a copy of the first row of the range below it. Null ids
    come last; rows that repeat an id follow each other by their text's hash.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count, low, high = rows.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    ranges = count // RANGE_ROWS + 1
    if low is None:
        low = high = 0
    width = (high - low) // ranges + 1
    place = F.coalesce(F.floor((F.lit(high) - F.col("doc_id")) / F.lit(width)), F.lit(ranges)).cast("long")
    rows = rows.select("doc_id", "text", place.alias("range"), F.xxhash64("text").alias("text_hash"))
    order = F.struct(F.coalesce(-F.col("doc_id"), F.lit((1 << 63) - 1)).alias("back"), "text_hash")
    firsts = rows.groupBy("range").agg(F.min(order).alias("first")).orderBy("range").collect()
    above = [(r.range, r["first"].back, r["first"].text_hash, firsts[i - 1].range) for i, r in enumerate(firsts)]
    heads = spark.createDataFrame(above, "range bigint, back bigint, text_hash bigint, above bigint")
    keyed = rows.withColumn("back", order["back"])
    copies = keyed.join(F.broadcast(heads), ["range", "back", "text_hash"]).select(
        "doc_id", "text", F.col("above").alias("range"), "text_hash", "back", F.lit(True).alias("copy")
    )
    both = keyed.select("doc_id", "text", "range", "text_hash", "back", F.lit(False).alias("copy")).union(
        copies.dropDuplicates(["range"])
    )
    follow = Window.partitionBy("range").orderBy("copy", "back", "text_hash")
    return both.withColumn("next_text", F.lead("text").over(follow)).where("not copy").select("doc_id", "text", "next_text")


def edited_text(text: Column, next_text: Column) -> Column:
    """The text with its last third replaced by as many first characters of the next."""
    cut = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - cut), F.substring(next_text, F.lit(1), cut))


def fingerprint_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How near each document's fingerprint stays to an edited copy's, and to another document's.

    ``n_near`` is the number of documents whose fingerprints lie within the radius, the
    document itself included, for every document whose id is a multiple of ``SEARCH_EVERY``.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows = with_next_text(documents).withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
    rows = checkpointed(
        rows.select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            text_fingerprint("text").alias("fingerprint"),
            text_fingerprint("edited").alias("changed"),
            text_fingerprint("next_text").alias("next"),
        )
    )
    searched = F.col("doc_id") % SEARCH_EVERY == 0
    near = near_counts(rows.where(searched).select("fingerprint"), rows.select("fingerprint"))
    written = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return rows.join(near, "fingerprint", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written("fingerprint").alias("fingerprint"),
        written("changed").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("changed")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
        F.when(searched, F.col("n_near")).alias("n_near"),
    )
