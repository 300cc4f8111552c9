"""Aggregates that are defined on every group, whatever its values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(a: str, b: str) -> Column:
    """Pearson correlation over the rows that have both; null where it is not defined.

    Spark's own ``corr`` fails in ANSI mode, which is the default, when either side is constant.
    """
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    deviations = F.stddev_pop(F.when(both, F.col(a))) * F.stddev_pop(F.when(both, F.col(b)))
    return F.nanvl(F.try_divide(F.covar_pop(a, b), deviations), F.lit(None).cast("double"))
