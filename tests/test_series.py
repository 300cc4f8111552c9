"""Structural breaks against every possible cut, on made-up series."""

import itertools
import random

import numpy as np
import pytest
from helpers import wide_rows

from macropanel.plans import series as SE


def cheapest_cut(values, penalty=0.3):
    squares = lambda part: float(((part - part.mean()) ** 2).sum())
    whole, best = squares(values), None
    for count in range(len(values) // 3 or 1):
        for breaks in itertools.combinations(range(3, len(values) - 2), count):
            edges = [0, *breaks, len(values)]
            if count and min(np.diff(edges)) < 3:
                continue
            cost = sum(squares(values[a:b]) for a, b in itertools.pairwise(edges)) + penalty * whole * count
            if best is None or cost < best[0] - 1e-9 * whole:
                best = cost, edges[:-1]
    return best[1]


def test_periods_equal_the_cheapest_cut():
    rng = random.Random(5)
    series = [np.array([2.0, 2, 2, 8, 8, 8]), np.array([0.1] * 9), np.array([4.0]), np.array([1.0, 1, 9, 9, 9])]
    for _ in range(150):
        level, values = 0.0, []
        for _ in range(rng.randrange(1, 15)):
            level = rng.choice([level, level, level, rng.randrange(30)])
            values.append(level + rng.choice([0, 0, 1, -1, 0.5]))
        series.append(np.array(values, float))
    found = SE.steady_periods(series)
    assert found[:4] == [[0, 3], [0], [0], [0]]
    assert found == [cheapest_cut(values) for values in series]
    moved = [found for found, s in zip(SE.steady_periods([3 * s + 1000 for s in series]), series, strict=True)]
    assert moved == found


def test_periods_of_a_panel(spark):
    rows = [("A", 2000 + n, {"inflation_pct": value}) for n, value in enumerate([2.0, 2.0, 2.0, None, 8.0, 8.0, 8.0])]
    rows += [("A", 2004, {"inflation_pct": 7.0}), ("A", 1999, {"inflation_pct": 99.0}), ("B", 2001, {"inflation_pct": float("nan")})]
    found = SE.structural_breaks(wide_rows(spark, rows)).orderBy("period").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 2000, 2002, 3, 2.0), (2, 2004, 2006, 3, 8.0)]
    assert SE.structural_breaks(wide_rows(spark, rows[:0])).count() == 0


@pytest.mark.parametrize("rates,n", [([1.0, 1.2], 1), ([1.0, 1.15], 0), ([0.0, 5.0], 0), ([1.0, None, 9.0], 0)])
def test_depreciation_events(spark, rates, n):
    rows = [("A", 2010 + i, {"official_fx_rate": rate, "inflation_pct": 3.0 + i}) for i, rate in enumerate(rates)]
    found = {r.years_after: r for r in SE.inflation_around_depreciation(wide_rows(spark, rows)).collect()}
    assert sorted(found) == list(range(-3, 6)) and found[0].n_events == n
    assert found[0].median_change == (1.0 if n else None) and found[5].median_inflation is None
