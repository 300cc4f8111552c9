"""Find and collapse passages in which a text repeats itself over and over.

A run is a stretch of words with smallest period ``q``: words ``q`` apart are equal. It
counts from 24 words and three periods on, and is as long as its period allows.

Runs are found by block convolution. At each dyadic scale, of blocks of 8, 16, 32, ...
words, the sum of squared differences between a block and every place of the window
that follows comes from one exact convolution by number-theoretic transform. A sum of
zero is an occurrence of the block, and its distance a possible period, which is then
extended word by word in both directions. Periods from ``size`` to ``2 * size - 1`` are
sought with blocks of ``size`` words: a run of three periods holds a whole block that
recurs one period later. The smallest blocks also find all shorter periods.

Words are numbers to the transform: residues of a 64-bit hash, so a sum can be zero by
chance, which the extension notices. Blocks with a word that doesn't recur within the
window are skipped, as are blocks within runs that are known.

Words are separated by ASCII white space. Each row is worked on alone; repeated rows
and ids are treated alike. Null and empty texts have no runs and collapse to an empty
text. Memory is bounded by the longest text. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.text import RollingHash, find_words, mix, text_blocks

MIN_WORDS = 24
MIN_PERIODS = 3
SMALLEST_BLOCK = 8

_CODES = np.arange(256)
NOT_SPACE = (_CODES != 0x20) & ((_CODES < 0x09) | (_CODES > 0x0D))

#: A prime below 2**32 with roots of unity of every order up to 2**30, and a generator.
PRIME, GENERATOR = 3 * 2**30 + 1, 5
_P = np.uint64(PRIME)
#: Values that are transformed at once.
CHUNK = 1 << 20


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo the prime; ``count`` is a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % _P])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        root = powers(pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME), half)
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P * root % _P], axis=2)
        half //= 2
    return rows.reshape(count, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`transform`."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        root = powers(pow(GENERATOR, PRIME - 1 - (PRIME - 1) // (2 * half), PRIME), half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * root % _P
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P], axis=2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % _P


def block_distances(values: np.ndarray, starts: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the block at each start occurs again, ``least`` to ``2 * size - 1`` words on: (start, distance)."""
    places = 2 * size - least
    width = places + size - 1
    length = 1 << (width - 1).bit_length()
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * values % _P, dtype=np.uint64)])
    found = []
    step = max(1, CHUNK // length)
    for at in range(0, len(starts), step):
        some = starts[at : at + step]
        blocks = np.zeros((len(some), length), np.uint64)
        windows = blocks.copy()
        blocks[:, :size] = values[some[:, None] + np.arange(size - 1, -1, -1)]
        windows[:, :width] = values[some[:, None] + np.arange(least, least + width)]
        products = transform_back(transform(blocks) * transform(windows) % _P)[:, size - 1 : size - 1 + places]
        first = some[:, None] + np.arange(least, least + places)
        own = squares[some + size] - squares[some]
        sums = (squares[first + size] - squares[first] + own[:, None]) % _P
        row, place = np.nonzero(sums == 2 * products % _P)
        found.append((some[row], place + least))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def equal_words(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal those ``distance`` later."""
    count, size = 0, 64
    while True:
        if step > 0:
            low, high = at + count, min(at + count + size, len(words) - distance)
        else:
            low, high = max(at - count - size + 1, 0), at - count + 1
        if low >= high:
            return count
        differ = np.flatnonzero(words[low:high] != words[low + distance : high + distance])
        if len(differ):
            return count + int(differ[0] if step > 0 else high - low - 1 - differ[-1])
        count, size = count + high - low, 2 * size


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of 64-bit word hashes, by start and period."""
    total = len(words)
    order = np.argsort(words, kind="stable")
    recurs = np.full(total, total)
    same = words[order[1:]] == words[order[:-1]]
    recurs[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs = {}
    size = SMALLEST_BLOCK
    while MIN_PERIODS * size <= total:
        starts = np.arange(0, total - size, size)
        within = np.concatenate([[0], np.cumsum(recurs < 2 * size)])
        sought = within[starts + size] - within[starts] == size
        # Of blocks at the edge of a known run: where the run ends, and its period.
        edge, period = np.zeros(len(starts), np.int64), np.ones(len(starts), np.int64)
        for (low, high), known in sorted(runs.items(), key=lambda run: -run[1]):
            blocks = slice(-(-low // size), max(0, (high - size) // size + 1))
            edge[blocks], period[blocks] = high, known
            sought[blocks.start : max(0, (high - 3 * size) // size + 1)] = False
        if sought.any():
            padded = np.concatenate([words, mix(np.arange(3 * size, dtype=np.uint64) + np.uint64(total))]) % _P
            least = 1 if size == SMALLEST_BLOCK else size
            at, distance = block_distances(padded, starts[sought], size, least)
            block = at // size
            new = (at + distance + size > edge[block]) | (distance % period[block] != 0)
            at, distance = at[new], distance[new]
            by_distance = np.lexsort((at, distance))
            last = (0, 0)
            for start, q in zip(at[by_distance].tolist(), distance[by_distance].tolist(), strict=True):
                if last[0] == q and start + q + size <= last[1]:
                    continue
                low = start + 1 - equal_words(words, start, q, -1)
                high = start + equal_words(words, start, q, 1) + q
                last = (q, high)
                if high - low >= max(MIN_WORDS, MIN_PERIODS * q):
                    runs.setdefault((low, high), q)
        size *= 2
    return sorted((low, high - low, q) for (low, high), q in runs.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Add ``runs`` (start, length and period of each, in words) and ``collapsed``, the text without repeats.

    ``collapsed`` has its words joined by single spaces. Columns of these names are replaced.
    """

    @F.arrow_udf(f"struct<runs: {RUN_TYPE}, collapsed: string>")
    def work(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for first, offsets, data in text_blocks(texts):
            starts, ends, rows = find_words(data, offsets, NOT_SPACE)
            count = len(offsets) - 1
            found = [[] for _ in range(count)]
            if len(starts):
                # One word that equals no other ends each text.
                places = np.arange(len(starts)) + rows
                words = mix(np.arange(len(starts) + count, dtype=np.uint64) + np.uint64(1 << 63))
                words[places] = RollingHash(data).of(starts, ends)
                first_places = np.searchsorted(rows, np.arange(count)) + np.arange(count)
                for start, length, period in find_runs(words):
                    row = int(np.searchsorted(first_places, start, "right")) - 1
                    found[row].append((start - int(first_places[row]), length, period))
            raw = data.tobytes()
            for row, its_runs in enumerate(found):
                words = raw[offsets[row] : offsets[row + 1]].split()
                collapsed.append(b" ".join(without_repeats(words, its_runs) if its_runs else words).decode())
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in its_runs])
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())], ["runs", "collapsed"]
        )

    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("runs", "collapsed")]
    worked = documents.select(*rest, work("text").alias("_found"))
    return worked.select(*rest, F.col("_found.runs").alias("runs"), F.col("_found.collapsed").alias("collapsed"))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equal ones the first. Null where there is none."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
