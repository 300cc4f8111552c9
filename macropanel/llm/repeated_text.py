"""Remove text that repeats an earlier document, found with suffix arrays.

A byte goes if some string of ``MATCH_BYTES`` bytes around it also starts in a
document with a smaller id. No task could hold a suffix array of everything, so the
strings are dealt out first. Each string of that length has a key, the smallest hash
of its short substrings; equal strings have equal keys, and neighbours mostly share
one, so a key stands for a short piece of text. Pieces whose key occurs once cannot
repeat, and a piece whose digest a smaller id has too repeats whole; both are settled
before any text moves. One piece of each other kind meets the rest of its key, and
each task sorts their suffixes in two stages: those smaller than the suffix after them
directly, the rest by scanning the buckets of first bytes. Common prefixes of
neighbours in that order show every repeated string.

Keys are dealt out by range together with the id, so the rows of a very common key are
spread over tasks, and only different pieces of a key go on to the sorting.

Texts are UTF-8 bytes and matches never cross documents. Null texts are empty. A null
id counts as larger than all others; rows of the same id never repeat each other. An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.text import RollingHash, mix, text_blocks

MATCH_BYTES = 50
KEY_BYTES = 16
_PIECE = ["key", "digest", "check", "place"]
#: Another value for each byte, which makes a second hash independent of the first.
_OTHER_BYTES = np.argsort(mix(np.arange(256, dtype=np.uint64))).astype(np.uint8)
#: Most strings that one piece stands for.
PIECE_STRINGS = 64
#: Bytes of distinct pieces that are sorted at once.
SORT_BYTES = 4 << 20
LAST_ID = (1 << 63) - 1


def string_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of a run of texts: key, first string and number of strings."""
    none = np.zeros(0, np.int64)
    if len(data) < MATCH_BYTES:
        return none.astype(np.uint64), none, none
    starts = np.arange(len(data) - KEY_BYTES + 1)
    least = RollingHash(data).of(starts, starts + KEY_BYTES)
    width, reach = MATCH_BYTES - KEY_BYTES + 1, 1
    while reach < width:  # minimum over twice the reach, and at last over the whole width
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    whole = np.ones(len(least), bool)
    for end in offsets[1:-1]:
        whole[max(0, end - MATCH_BYTES + 1) : end] = False
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    after = np.flatnonzero(np.append(new | ~whole, True))
    count = after[np.searchsorted(after, first, "right")] - first
    parts = -(-count // PIECE_STRINGS)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(first, parts) + part * PIECE_STRINGS
    return np.repeat(least[first], parts), begin, np.minimum(np.repeat(first + count, parts) - begin, PIECE_STRINGS)


def byte_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one big-endian number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(64, np.uint8)]).astype(np.uint64)
    words = padded
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    return words


def suffix_array(text: np.ndarray, words: np.ndarray, lasts: np.ndarray | None = None, room: np.ndarray | None = None):
    """Suffixes in order of at least their first ``MATCH_BYTES`` bytes, by two-stage sorting.

    Zero bytes end the text and separate its pieces; ``text`` must end with one. Where
    only some suffixes of each piece matter, ``lasts`` has the last one of each piece
    and ``room`` the piece of each byte; the others are sorted only as far as needed.
    """
    size = len(text)
    rises = np.zeros(size, np.int8)
    rises[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    change = np.flatnonzero(rises)
    following = np.searchsorted(change, np.arange(size))
    small = np.append(rises[change] > 0, True)[following]  # smaller than the suffix after it
    wanted = np.ones(size, bool)
    if lasts is not None:
        anchors = np.flatnonzero(small)
        wanted = np.arange(size) <= anchors[np.searchsorted(anchors, lasts)][room]
    direct = np.flatnonzero(small & wanted)
    keys = [words[direct + at] for at in range(0, MATCH_BYTES + 7, 8)]
    direct = direct[np.lexsort(keys[::-1])]
    buckets = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):

        def hand_on(done: np.ndarray) -> np.ndarray:
            """Put the suffixes before sorted ones into their buckets; return those of this bucket."""
            before = done[done > 0] - 1
            before = before[~small[before] & wanted[before]]
            first = text[before]
            groups = np.argsort(first, kind="stable")
            bounds = np.flatnonzero(np.diff(first[groups])) + 1
            here = before[:0]
            for group in np.split(before[groups], bounds) if len(before) else ():
                if text[group[0]] == byte:
                    here = group
                else:
                    induced[text[group[0]]].append(group)
            return here

        run = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        while len(run):
            order.append(run)
            run = hand_on(run)
        own = direct[buckets[byte] : buckets[byte + 1]]
        order.append(own)
        hand_on(own)
    return np.concatenate(order)


def earliest_owners(pieces: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For every string of every piece, the smallest owner of a piece that holds it."""
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    words = byte_words(text)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begins = np.cumsum(lengths + 1) - lengths - 1
    piece = np.repeat(np.arange(len(pieces)), lengths + 1)
    order = suffix_array(text, words, begins + lengths - MATCH_BYTES, piece)
    order = order[begins[piece[order]] + lengths[piece[order]] - order >= MATCH_BYTES]
    shared = np.zeros(len(order), bool)  # whether the common prefix with the one before is long enough
    shared[1:] = True
    for at in (*range(0, MATCH_BYTES - 8, 8), MATCH_BYTES - 8):
        shared[1:] &= words[order[1:] + at] == words[order[:-1] + at]
    groups = np.flatnonzero(~shared)
    least = np.full(len(text), LAST_ID)
    if len(order):
        owner = owners[piece[order]]
        least[order] = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.append(groups, len(order))))
    return [least[a : a + n - MATCH_BYTES + 1] for a, n in zip(begins.tolist(), lengths.tolist(), strict=True)]


def short(keys: np.ndarray) -> np.ndarray:
    """The low 32 bits of keys."""
    return keys.astype(np.int32)


def _deal_keys(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Keys with the documents that have them, packed by ``part`` (of ``parts``); equal keys have equal parts.

    Within a part 32 bits of a key do: parts grow in number, not in size, and a chance
    match only lets a piece through to the comparison.

    Where several documents of a batch share a key, that it recurs is ``known``: those
    pairs stay together, and only one of them goes where the key is looked for. So a
    key that very many documents have never fills a part.
    """
    for batch in (b for b in batches if b.num_rows):
        uids = batch["uid"].to_numpy()
        pairs = []
        for row, offsets, data in text_blocks(batch["row"].field("text")):
            keys, first, _ = string_keys(data, offsets)
            pairs.append(np.stack([keys.view(np.int64), uids[row + np.searchsorted(offsets, first, "right") - 1]]))
        key, uid = np.concatenate(pairs, axis=1)
        order = np.lexsort((uid, key))
        key, uid = key[order], uid[order]
        other = np.append(True, (key[1:] != key[:-1]) | (uid[1:] != uid[:-1]))[: len(key)]
        key, uid = key[other], uid[other]
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        shared = (~new) | np.append(~new[1:], False)[: len(key)]
        for known, some in ((True, shared), (False, new)):
            part = (mix(key[some].view(np.uint64)) % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((uid[some], part))
            bounds = np.flatnonzero(np.diff(part[order], prepend=-1))
            offsets = pa.array(np.append(bounds, len(order)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(c[some][order])) for c in (uid, short(key))]
            goes_to = part[order][bounds]
            if known:  # any task can hand these on
                goes_to = (goes_to + int(uids[0])) % parts
            flags = pa.array([known] * len(bounds), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(goes_to), flags, *lists], ["part", "known", "uid", "key"])


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each document that other documents have too."""

    def by_document(uid: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(uid, kind="stable")
        bounds = np.flatnonzero(np.append(True, np.diff(uid[order]) != 0)[: len(uid)])
        keys = pa.ListArray.from_arrays(pa.array(np.append(bounds, len(uid)), pa.int32()), pa.array(key[order]))
        return pa.RecordBatch.from_arrays([pa.array(uid[order][bounds]), keys], ["uid", "keys"])

    held = [[np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]]
    for batch in batches:
        known = batch["known"]
        told = batch.filter(known)
        if told.num_rows:
            yield by_document(*[told[c].flatten().to_numpy() for c in ("uid", "key")])
        sought = batch.filter(pc.invert(known))
        part = np.repeat(sought["part"].to_numpy(), sought["key"].value_lengths().to_numpy())
        for column, values in zip(held, (*[sought[c].flatten().to_numpy() for c in ("uid", "key")], part), strict=True):
            column.append(values)
    uid, key, part = map(np.concatenate, held)
    order = np.lexsort((key, part))
    uid, key, part = uid[order], key[order], part[order]
    same = (key[1:] == key[:-1]) & (part[1:] == part[:-1])
    again = np.append(False, same)[: len(key)] | np.append(same, False)[: len(key)]
    yield by_document(uid[again], key[again])


def _pieces_of(texts: pa.Array, recurring: pa.Array) -> pa.Array:
    """Key, two digests and place (first string and number of strings) of each text's pieces with a recurring key."""
    parts = []
    for row, offsets, data in text_blocks(texts):
        keys, first, count = string_keys(data, offsets)
        rows = np.searchsorted(offsets, first, "right") - 1
        own = recurring.slice(row, len(offsets) - 1)
        wanted = np.stack([own.flatten().to_numpy(), np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())])
        pair = lambda key, of: (of << 32) + key
        kept = np.isin(pair(short(keys), rows), pair(*wanted))
        keys, first, count, rows = keys[kept], first[kept], count[kept], rows[kept]
        ends = first + count + MATCH_BYTES - 1
        digests = [RollingHash(d).of(first, ends).view(np.int64) for d in (data, _OTHER_BYTES[data])]
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        place = (first - offsets[rows]) * 128 + count
        fields = [pa.array(column) for column in (keys.view(np.int64), *digests, place)]
        parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, _PIECE)))
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE]))
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark pieces that repeat a smaller owner's, and those that must be compared byte by byte.

    Rows come by key and owner. A piece equal to an earlier one repeats it whole. The
    first of each kind is compared where its key has several kinds, or where the rows
    of its key may go on in another task. All others are dropped.
    """
    names = ["key", "digest", "check", "owner", "uid", "place"]
    held = [np.zeros(0, np.int64)] * 6
    edge = None  # the key that an earlier task may hold rows of

    def marks(columns: list[np.ndarray], repeated: np.ndarray) -> pa.RecordBatch:
        key, *_, uid, place = columns
        key = np.where(repeated, 0, key)  # not needed any more, and zeros pack well
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (uid, key, place, repeated)], ["uid", "key", "place", "repeated"])

    for batch in (b for b in batches if b.num_rows):
        rows = [np.concatenate([h, batch[n].to_numpy()]) for h, n in zip(held, names, strict=True)]
        order = np.lexsort(rows[3::-1])
        key, digest, check, owner, *_ = rows = [c[order] for c in rows]
        edge = batch["key"][0].as_py() if edge is None else edge
        new_key = np.append(True, key[1:] != key[:-1])
        new_kind = np.append(True, (digest[1:] != digest[:-1]) | (check[1:] != check[:-1])) | new_key
        least = owner[np.flatnonzero(new_kind)][np.cumsum(new_kind) - 1]
        repeated = owner > least
        kinds = np.bincount(np.cumsum(new_key) - 1, new_kind)[np.cumsum(new_key) - 1]
        last = key == batch["key"][batch.num_rows - 1].as_py()
        done = repeated | (~last & ((kinds > 1) | (key == edge)))
        yield marks([c[done] for c in rows], repeated[done])
        held = [c[last & ~repeated] for c in rows]
    if len(held[0]):
        yield marks(held, np.zeros(len(held[0]), bool))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of bytes that repeat a smaller owner, from pieces sorted by key and owner."""
    owners: dict[tuple[int, bytes], int] = {}
    rows: list[tuple[int, int, int, tuple[int, bytes]]] = []
    size = 0

    def spans() -> pa.RecordBatch:
        by_key = Counter(k for k, _ in owners)
        mixed = [k for k in owners if by_key[k[0]] > 1]  # equal pieces need no sorting
        least = {}
        if mixed:
            earliest = earliest_owners([k[1] for k in mixed], np.array([owners[k] for k in mixed]))
            for piece, strings in zip(mixed, earliest, strict=True):
                edges = np.flatnonzero(np.diff(strings < owners[piece], prepend=False, append=False)).tolist()
                least[piece] = list(zip(edges[::2], edges[1::2], strict=True))
        found = []
        for uid, owner, start, piece in rows:
            if owner > owners[piece]:
                found.append((uid, start, start + len(piece[1])))
            else:
                found += [(uid, start + a, start + b + MATCH_BYTES - 1) for a, b in least.get(piece, ())]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["uid", "start", "end"])

    key = None
    for batch in batches:
        for row_key, uid, owner, start, text in zip(*(batch[c].to_pylist() for c in ("key", "uid", "owner", "start", "piece")), strict=True):
            if size > SORT_BYTES or len(rows) > 200_000:
                yield spans()
                rows = []
                if row_key != key:
                    owners, size = {}, 0
                else:  # what has been seen of this key is needed for its other rows
                    owners = {k: v for k, v in owners.items() if k[0] == key}
                    size = -sum(len(k[1]) for k in owners)
            key = row_key
            piece = (row_key, text)
            if piece not in owners:
                owners[piece] = owner
                size += len(text)
            rows.append((uid, owner, start, piece))
    if rows:
        yield spans()


def whole_copies(documents: DataFrame) -> DataFrame:
    """``uid`` of each document whose whole text a smaller id has too."""
    owner = F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("owner")
    digest = F.xxhash64("text").alias("digest"), F.xxhash64(F.lit("another"), "text").alias("check")
    long = documents.where(F.octet_length("text") >= MATCH_BYTES)
    rows = long.select(F.xxhash64("doc_id", "text").alias("uid"), owner, *digest)
    first = rows.groupBy("digest", "check").agg(F.min("owner").alias("first"))
    return rows.join(first, ["digest", "check"]).where("owner > first").select("uid").distinct()


def find_repeats(documents: DataFrame) -> DataFrame:
    """Every document as ``row`` with ``repeats``, its byte spans (``start``, ``end``) that repeat others."""
    fields = ",".join(f"{name}:bigint" for name in _PIECE)
    pieces_of = F.arrow_udf(_pieces_of, f"array<struct<{fields}>>")
    texts = documents.select(F.xxhash64("doc_id", "text").alias("uid"), F.struct("*").alias("row"))
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = whole_copies(documents)
    recurring = (
        texts.join(copies, "uid", "left_anti")  # whole rows, so that all joins share one shuffle of them
        .mapInArrow(lambda batches: _deal_keys(batches, parts), "part bigint, known boolean, uid array<bigint>, key array<int>")
        .repartition("part")
        .mapInArrow(_recurring, "uid bigint, keys array<int>")
        .repartition("uid")
        .groupBy("uid")
        .agg(F.flatten(F.collect_list("keys")).alias("keys"))
    )
    owner = F.coalesce("row.doc_id", F.lit(LAST_ID)).cast("long").alias("owner")
    pieces = texts.join(recurring, "uid").select("uid", owner, F.explode(pieces_of("row.text", "keys")).alias("of"))
    judged = (
        pieces.select("of.key", "of.digest", "of.check", "owner", "uid", "of.place")
        .repartitionByRange("key", "owner")
        .sortWithinPartitions("key", "owner")
        .mapInArrow(_judge, "uid bigint, key bigint, place bigint, repeated boolean")
    )
    # Rows go to their documents as they are; lists would be larger.
    marks = judged.repartition("uid").groupBy("uid").agg(F.collect_list(F.struct("key", "place", "repeated")).alias("marks"))
    marked = texts.join(marks, "uid", "left")

    @F.arrow_udf("array<struct<key:bigint,start:bigint,piece:binary>>")
    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        bounds = np.append(0, np.cumsum(pc.list_value_length(wanted).to_numpy(zero_copy_only=False))).astype(np.int32)
        fields = wanted.flatten()
        places = fields.field("place").to_numpy()
        starts, ends = places // 128, places // 128 + places % 128 + MATCH_BYTES - 1
        pieces = []
        for text, a, b in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            data = text.as_buffer().to_pybytes()
            pieces += [data[i:j] for i, j in zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True)]
        columns = [fields.field("key"), pa.array(starts), pa.array(pieces, pa.binary())]
        return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(columns, ["key", "start", "piece"]))

    compared = marked.where("marks is not null").select(
        "uid",
        F.coalesce("row.doc_id", F.lit(LAST_ID)).cast("long").alias("owner"),
        F.explode(cut("row.text", F.filter("marks", lambda m: ~m["repeated"]))).alias("of"),
    )
    found = (
        compared.select("of.key", "owner", "uid", "of.start", "of.piece")
        .repartition("key")
        .sortWithinPartitions("key", "owner")
        .mapInArrow(_repeats, "uid bigint, start bigint, end bigint")
    )
    spans = found.repartition("uid").groupBy("uid").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    start = lambda m: F.floor(m["place"] / 128)
    whole = F.transform(
        F.filter("marks", lambda m: m["repeated"]),
        lambda m: F.struct(start(m).alias("start"), (start(m) + m["place"] % 128 + MATCH_BYTES - 1).alias("end")),
    )
    none = F.from_json(F.lit("[]"), "array<struct<start:bigint,end:bigint>>")
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.octet_length("row.text").cast("long").alias("end")))
    found = marked.join(spans, "uid", "left").join(copies.withColumn("copy", F.lit(True)), "uid", "left")
    parts = F.concat(F.coalesce(whole, none), F.coalesce("spans", none))
    return found.select("row", F.when(F.col("copy"), all_of_it).otherwise(parts).alias("repeats"))


def kept_bytes(text: str | None, repeats: list[dict] | None) -> tuple[bytes, int, int, int]:
    """What is left of a text, its size, the bytes removed and the number of removed runs."""
    data = (text or "").encode()
    kept, at, runs = [], 0, 0
    for span in sorted((r["start"], r["end"]) for r in repeats or ()):
        if span[0] > at or not runs:
            kept.append(data[at : span[0]])
            runs += 1
        at = max(at, span[1])
    kept.append(data[at:])
    left = b"".join(kept)
    return left, len(data), len(data) - len(left), runs


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Documents without repeated text; a character that is cut in part goes as a whole."""

    @F.arrow_udf("string")
    def rest(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), repeats.to_pylist(), strict=True)
        return pa.array([t if not r else kept_bytes(t, r)[0].decode("utf-8", "ignore") for t, r in pairs], pa.string())

    found = find_repeats(documents).withColumn("text", rest("row.text", "repeats"))
    return found.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat earlier documents, and a digest of the rest."""
    kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    def summary(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, repeats, strict=True):
            left, size, removed, runs = kept_bytes(text.as_py(), spans.as_py())
            rows.append((size, removed, runs, hashlib.sha256(left).hexdigest()))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_repeats(documents).select("row.doc_id", summary("row.text", "repeats").alias("of")).select("doc_id", "of.*")
