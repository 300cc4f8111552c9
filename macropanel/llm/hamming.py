"""Keys under which 64-bit fingerprints within a small Hamming distance meet."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEPT_BLOCKS = 3


def signed(value: int) -> int:
    """An unsigned 64-bit value as Spark's BIGINT holds it."""
    return value - (1 << 64) if value >> 63 else value


def block_masks(radius: int) -> list[int]:
    """Masks of three blocks each; two fingerprints within ``radius`` bits agree on at least one.

    The 64 bits are cut into ``radius + 3`` blocks. At most ``radius`` of them can
    differ, so some three blocks are equal, and every choice of three has a mask.
    """
    count = radius + KEPT_BLOCKS
    edges = [round(64 * i / count) for i in range(count + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, KEPT_BLOCKS)]


def block_keys(fingerprint: Column, radius: int) -> Column:
    """One key per permuted block table, as an array."""
    return F.array(
        *[F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(signed(mask)))) for i, mask in enumerate(block_masks(radius))]
    )


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits."""
    return F.bit_count(a.bitwiseXOR(b))
