"""Scan words of many texts at once, as bytes.

Both word classes are defined on ASCII only and keep every other character, so
they can be found in UTF-8 bytes: all bytes of a multi-byte character are 0x80
or higher. Texts are taken in runs of about a megabyte, which bounds memory by
the longest single text whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_CODES = np.arange(256)
#: Digits, ASCII letters and every non-ASCII byte.
ALPHANUMERIC = (
    ((_CODES >= 0x30) & (_CODES <= 0x39))
    | ((_CODES >= 0x41) & (_CODES <= 0x5A))
    | ((_CODES >= 0x61) & (_CODES <= 0x7A))
    | (_CODES >= 0x80)
)
LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix((np.arange(1, 257, dtype=np.uint64)) * _BASE)


_KEPT_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64; those of usual runs are kept."""
    if size in _KEPT_POWERS:
        return _KEPT_POWERS[size]
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    if size <= 2 * BLOCK_BYTES:
        _KEPT_POWERS[size] = powers
    return powers


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, text offsets, bytes) for runs of rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffers = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(buffers[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = ALPHANUMERIC):
    """Start, end and text index of every word; words never cross texts."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


class RollingHash:
    """64-bit hashes of any byte ranges of one run of texts, from prefix sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(12, int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


def gram_hashes(word_hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of each run's first word."""
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _BASE + word_hashes[k : k + count]
    first = np.flatnonzero(rows[:count] == rows[size - 1 :])
    return mix(total[first]), first


def words_of(text: str | None) -> list[bytes]:
    """The lower-case alphanumeric words of one text."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    starts, ends, _ = find_words(data, np.array([0, len(data)]))
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def text_size(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cut_spans(text: Column, spans: Column, put: Column | None = None) -> Column:
    """The text without the given spans, each replaced by ``put`` of the span (default: nothing).

    ``spans`` is an ascending array of structs whose ``start`` and ``end`` count
    code points from 0, end exclusive, and do not overlap.
    """
    filled = put if put is not None else F.transform(spans, lambda s: F.lit(""))
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    pieces = F.transform(
        starts,
        lambda at, i: F.concat(
            F.substring(
                text, at + 1, F.coalesce(F.get(spans, i)["start"], F.length(text)) - at
            ),
            F.coalesce(F.get(filled, i), F.lit("")),
        ),
    )
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)
