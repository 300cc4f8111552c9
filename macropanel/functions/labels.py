"""Classifiers that turn a measure into a label, all as native column expressions.

Where a label's text disagrees with its boundary, the boundary is what counts:
inflation bands close on the right, debt classes on the left, and the debt
alert colours use strict bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel import catalog as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inflation_band(c: Column | str) -> Column:
    """<=5 Low, <=10 Moderate, <=20 High, above Very High; null stays null."""
    x = _col(c)
    low, moderate, high, very_high = C.INFLATION_BANDS
    e1, e2, e3 = C.INFLATION_EDGES
    return (
        F.when(x <= e1, low)
        .when(x <= e2, moderate)
        .when(x <= e3, high)
        .when(x.isNotNull(), very_high)
    )


def debt_sustainability(c: Column | str) -> Column:
    """Null Unknown, <60 Sustainable, <90 Warning, otherwise Distress."""
    x = _col(c)
    sustainable, warning, distress = C.DEBT_CLASSES
    e1, e2 = C.DEBT_EDGES
    return (
        F.when(x.isNull(), C.DEBT_UNKNOWN)
        .when(x < e1, sustainable)
        .when(x < e2, warning)
        .otherwise(distress)
    )


def fx_regime(c: Column | str) -> Column:
    """>15 Sharp, >5 Moderate, >=0 Stable/Mild, below 0 Appreciation; null stays null."""
    x = _col(c)
    sharp, moderate, stable, appreciation = C.FX_REGIMES
    return (
        F.when(x > 15, sharp)
        .when(x > 5, moderate)
        .when(x >= 0, stable)
        .when(x.isNotNull(), appreciation)
    )


def credit_depth(c: Column | str) -> Column:
    """>20 Deep, >15 Moderate, otherwise Shallow, null included."""
    x = _col(c)
    deep, moderate, shallow = C.CREDIT_DEPTHS
    return F.when(x > 20, deep).when(x > 15, moderate).otherwise(shallow)


def alert_tier(c: Column | str) -> Column:
    """>90 red, >60 amber, otherwise green, null included."""
    x = _col(c)
    red, amber, green = C.ALERT_TIERS
    return F.when(x > 90, red).when(x > 60, amber).otherwise(green)


def decade(c: Column | str = "year") -> Column:
    """The decade a year falls in, as text: 2000-2009 gives '2000s'."""
    y = _col(c)
    return F.concat((y - F.pmod(y, F.lit(10))).cast("string"), F.lit("s"))
