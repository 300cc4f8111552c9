"""Rounding rules.

Two rules are in use and they differ on ties:

* ``r2`` rounds stored measures: scale by 100 in double precision, round the
  result to the nearest integer with halves to even, scale back and turn -0
  into 0. ``rint`` is exactly that integer rounding and stays inside codegen.
* Reported means round half away from zero. Because the inputs already carry
  two decimals, means are computed exactly from integer cents, so the result
  does not depend on the order in which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: Column | str) -> Column:
    """Round to two decimals, halves to even on ``x * 100``; -0 becomes 0; null stays null."""
    return F.rint(_col(c) * 100.0) / 100.0 + F.lit(0.0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that it counts as missing everywhere."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals (Spark's ``round``)."""
    return F.round(_col(c), digits)


def cents(c: Column | str) -> Column:
    """A two-decimal value as an exact integer number of hundredths."""
    return F.rint(_col(c) * 100.0).cast("long")


def _quotient_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, in exact integer arithmetic (den > 0)."""
    twice = F.abs(num) * 2 + den
    step = den * 2
    q = ((twice - F.pmod(twice, step)) / step).cast("long")
    return F.when(num < 0, -q).otherwise(q)


def exact_mean_from_parts(total_cents: Column, n: Column, digits: int = 2) -> Column:
    """Mean of two-decimal values from ``(sum of cents, count)``, rounded half away from zero.

    ``digits`` is 2 or 1. A count of 0 (all null) gives null.
    """
    if digits not in (1, 2):
        raise ValueError("digits must be 1 or 2")
    scale = 1 if digits == 2 else 10
    den = F.greatest(n.cast("long"), F.lit(1).cast("long")) * scale
    q = _quotient_half_away(total_cents.cast("long"), den)
    return F.when(n > 0, q / float(100 // scale))


def exact_mean(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: exact mean of two-decimal values, rounded half away from zero."""
    c = _col(c)
    return exact_mean_from_parts(F.sum(cents(c)), F.count(c), digits)
