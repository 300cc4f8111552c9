"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each document's set of shingles is hashed with one function, and the 64 least hashes
are retained as its sketch. Documents with equal sets form a class, so copies cost
nothing; everything else works on classes.

1. Inverted lists of retained hashes screen the classes. A class enters only the lists of
   its rarest hashes, just so many that similar classes must meet in one: two sets of
   similarity 0.8 share all but a few of their retained hashes (for sets over 51
   shingles, 32 of 64 but for a chance below one in a billion; smaller sets exactly).
   A class that meets no other is done, and so are most documents.
2. The full sets of the others, made again from the texts, enter lists in the same way.
   There a fifth of a set is enough, and exact. Two members are compared only if what
   follows their common shingle in both sets leaves room for the overlap they need, so
   copies that were each edited much in their own places hardly ever are.
3. Pairs are compared by their full sets.

Lists never give all their pairs. First each member is compared with one hub, the
member whose shingles are shared most. After that only members that are still in
different components are paired.

Words are separated by ASCII white space, ASCII letters lower-cased. A text of fewer
words than a shingle is one shingle. Null and empty texts have no shingles and are
linked with nothing. Rows with a null id take part; a component's id is the smallest id
that is not null. Repeated ids are told apart by their texts. Other columns are not
read. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.components import checkpointed, connected_components
from macropanel.llm.text import LOWER, RollingHash, find_words, gram_hashes, text_blocks

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
RETAINED = 64
#: Retained hashes that similar sets share at least, if not all of both sets are retained.
SURELY_SHARED = 32

_CODES = np.arange(256)
NOT_SPACE = (_CODES != 0x20) & ((_CODES < 0x09) | (_CODES > 0x0D))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The ascending distinct shingle hashes of each text."""
    for _, offsets, data in text_blocks(texts):
        data = LOWER[data]
        starts, ends, rows = find_words(data, offsets, NOT_SPACE)
        words = RollingHash(data).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        hashes, first = gram_hashes(words, rows, shingle_words)
        places = np.arange(len(offsets))
        word_at, shingle_at = np.searchsorted(rows, places), np.searchsorted(rows[first], places)
        for row in range(len(offsets) - 1):
            own = hashes[shingle_at[row] : shingle_at[row + 1]]
            few = words[word_at[row] : word_at[row + 1]]
            if not len(own) and len(few):
                own = gram_hashes(few, np.zeros(len(few), np.int64), len(few))[0]
            yield np.unique(own.view(np.int64))


def sketches(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, the ``size`` and 128-bit ``digest`` of each set, and its ``retained`` hashes."""

    @F.arrow_udf("struct<size: bigint, digest: binary, retained: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, retained = [], [], []
        for hashes in shingle_sets(texts, shingle_words):
            sizes.append(len(hashes))
            digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
            retained.append(hashes[:RETAINED])
        parts = pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(retained, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(parts, ["size", "digest", "retained"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("sketch"))
    return rows.select("doc_id", "text_hash", "sketch.*")


def inverted_lists(sets: DataFrame, hashes: str, common: Column) -> DataFrame:
    """Lists of classes by ``value``, in which any two that share ``common`` of their ``hashes`` meet.

    Each entry has the class's ``size``, how many of its hashes are not rarer than the
    value (``rest``, itself included) and how much its hashes are shared (``weight``).
    """
    entries = sets.select("class", F.explode(hashes).alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("rows")).where("rows > 1")
    ranked = (
        entries.join(shared, "value")
        .groupBy("class")
        .agg(F.sort_array(F.collect_list(F.struct("rows", "value"))).alias("values"), F.sum(F.log("rows")).alias("weight"))
        .join(sets.select("class", "size", F.size(hashes).alias("kept"), common.alias("common")), "class")
    )
    # Hashes of one class alone are the rarest; they need no list.
    alone = F.col("kept") - F.size("values")
    listed = F.slice("values", F.lit(1), F.greatest(F.col("kept") - F.col("common") + 1 - alone, F.lit(0)).cast("int"))
    ranked = ranked.select("class", "size", (F.col("weight") / F.col("kept")).alias("weight"), F.size("values").alias("n"), F.posexplode(listed))
    return ranked.select("class", "size", "weight", "col.value", (F.col("n") - F.col("pos")).alias("rest"))


def screened(classes: DataFrame) -> DataFrame:
    """The classes whose retained hashes allow them to be similar to another one."""
    whole = math.floor(RETAINED * SIMILAR_PERCENT / 100)
    common = F.when(F.col("size") <= whole, F.ceil(F.col("size") * SIMILAR_PERCENT / 100)).otherwise(SURELY_SHARED)
    lists = checkpointed(inverted_lists(classes, "retained", common).select("value", "class"))
    met = lists.groupBy("value").agg(F.count("*").alias("rows")).where("rows > 1")
    return classes.join(lists.join(met, "value").select("class").distinct(), "class")


def full_sets(classes: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """``class``, ``size`` and all ``shingles`` of each class, made from the text of its member."""

    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array(list(shingle_sets(texts, shingle_words)), pa.list_(pa.int64()))

    member = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = documents.select(member.alias("member"), "text").join(classes.select("class", "size", "member"), "member")
    return found.dropDuplicates(["class"]).select("class", "size", shingles("text").alias("shingles"))


def can_be_similar(a: str, b: str) -> Column:
    """Whether two entries of a list may be the first shingle that two similar sets have in common."""
    sizes = [F.col(f"{side}.size") for side in (a, b)]
    most = F.least(*[F.col(f"{side}.rest") for side in (a, b)])
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * SIMILAR_PERCENT) & (
        most * (100 + SIMILAR_PERCENT) >= (sizes[0] + sizes[1]) * SIMILAR_PERCENT
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of pairs of classes ``x``, ``y``, those that are similar."""
    ordered = pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
    with_x = ordered.join(sets.select(F.col("class").alias("x"), F.col("shingles").alias("a")), "x")
    with_both = with_x.join(sets.select(F.col("class").alias("y"), F.col("shingles").alias("b")), "y")
    both = F.size(F.array_intersect("a", "b"))
    either = F.size("a") + F.size("b") - both
    return checkpointed(with_both.where(both * F.lit(100).cast("long") >= either * F.lit(SIMILAR_PERCENT).cast("long")).select("x", "y"))


def document_components(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, the ``size`` of its set, and ``component_id``, the smallest id reachable over links."""
    rows = checkpointed(sketches(documents.select("doc_id", "text"), shingle_words))
    # All rows of a class have an id or none has: a null id never stands for a row that has one.
    member = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    classes = rows.where("size > 0").groupBy("digest", "size", "retained").agg(member.alias("least"))
    classes = checkpointed(
        classes.select(
            F.monotonically_increasing_id().alias("class"),
            "digest",
            "size",
            "retained",
            F.struct("least.doc_id", "least.text_hash").alias("member"),
        )
    )
    sets = checkpointed(full_sets(screened(classes), documents, shingle_words))
    lists = checkpointed(inverted_lists(sets, "shingles", F.ceil(F.col("size") * SIMILAR_PERCENT / 100)))

    hub = F.max_by(F.struct("class", "size", "rest"), F.struct("weight", "class")).alias("hub")
    beside = lists.alias("own").join(lists.groupBy("value").agg(hub), "value").where("own.class != hub.class")
    beside = beside.where(can_be_similar("own", "hub")).select(F.col("own.class").alias("x"), F.col("hub.class").alias("y"))
    links = similar_pairs(beside, sets)

    parts = connected_components(links).toDF("class", "part")
    placed = lists.join(parts, "class", "left").withColumn("part", F.coalesce("part", "class"))
    in_list = placed.groupBy("value", "part").agg(F.count("*").alias("rows"))
    largest = in_list.groupBy("value").agg(F.max(F.struct("rows", "part"))["part"].alias("largest"), F.count("*").alias("parts"))
    placed = checkpointed(placed.join(largest.where("parts > 1"), "value"))
    apart = placed.where("part != largest").alias("own").join(placed.alias("other"), "value").where("own.part != other.part")
    apart = apart.where(can_be_similar("own", "other")).select(F.col("own.class").alias("x"), F.col("other.class").alias("y"))
    more = similar_pairs(apart, sets)

    roots = connected_components(links.union(more)).toDF("class", "root")
    rooted = classes.select("class", "digest", "member.doc_id").join(roots, "class", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "class"))
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = checkpointed(rooted.join(names, "root").select("digest", "component_id"))
    return rows.drop("retained").join(named, "digest", "left").select(
        "doc_id",
        "text_hash",
        "size",
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, its component and whether it is the one to keep."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return document_components(documents).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )
