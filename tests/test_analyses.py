"""Analyses and quality checks on small fact tables built here."""

from helpers import empty_lookup, full_row, wide_rows

from macropanel import catalog as C
from macropanel.operators import quality as Q
from macropanel.operators import transform as TR
from macropanel.plans import analyses as A
from macropanel.plans import outlook as O


def _fact(spark, rows, seq=True):
    return TR.transform_panel(wide_rows(spark, rows), empty_lookup(spark), with_sequence=seq)


def test_best_worst_with_few_rows_lists_each_row_twice(spark):
    fact = _fact(spark, [("A", 2000 + i, full_row(**{C.GROWTH: g})) for i, g in enumerate([1.0, 2.0, 3.0])])
    out = A.best_worst(fact).collect()
    assert len(out) == 6
    assert sorted(r["year"] for r in out if r["category"] == "Top 5") == [2000, 2001, 2002]


def test_best_worst_ties_go_to_earlier_year(spark):
    growth = [5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 1.0]
    fact = _fact(spark, [("A", 2000 + i, full_row(**{C.GROWTH: g})) for i, g in enumerate(growth)])
    top = sorted(r["year"] for r in A.best_worst(fact).collect() if r["category"] == "Top 5")
    assert top == [2000, 2001, 2002, 2003, 2004]


def test_pooled_best_worst_ties_by_entity_then_year(spark):
    fact = _fact(spark, [(e, 2000, full_row(**{C.GROWTH: 4.0})) for e in "FEDCBA"], seq=False)
    top = [(r["entity"], r["year"]) for r in A.pooled_best_worst(fact).collect() if r["category"] == "Top 5"]
    assert sorted(top) == [(e, 2000) for e in "ABCDE"]


def test_inflation_episodes_split_on_gap_and_low_year(spark):
    infl = {2000: 25.0, 2001: 30.0, 2002: 10.0, 2003: 21.0, 2005: 22.0, 2006: 40.0}
    fact = _fact(spark, [("A", y, full_row(**{C.INFLATION: v})) for y, v in infl.items()], seq=False)
    got = sorted(tuple(r) for r in A.inflation_episodes(fact).collect())
    assert got == [("A", 2000, 2001, 2, 30.0), ("A", 2003, 2003, 1, 21.0), ("A", 2005, 2006, 2, 40.0)]


def test_yearly_ranking_keeps_ten_with_code_ties(spark):
    rows = [(f"E{i:02d}", 2001, full_row(**{C.INFLATION: 5.0})) for i in range(12)]
    fact = _fact(spark, rows, seq=False)
    out = A.yearly_inflation_ranking(fact).orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, 11))
    assert [r["entity"] for r in out] == [f"E{i:02d}" for i in range(10)]


def test_growth_slope_matches_least_squares(spark):
    years = [2000, 2001, 2002, 2004]
    growth = [1.0, 2.0, 2.5, 5.0]
    fact = _fact(spark, [("A", y, full_row(**{C.GROWTH: g})) for y, g in zip(years, growth)], seq=False)
    row = A.growth_trend_slope(fact).first()
    n = len(years)
    mx, my = sum(years) / n, sum(growth) / n
    slope = sum((x - mx) * (y - my) for x, y in zip(years, growth)) / sum((x - mx) ** 2 for x in years)
    assert row["n_rows"] == 4 and abs(row["slope"] - slope) < 1e-9 and abs(row["mean_growth"] - my) < 1e-12


def test_growth_slope_null_for_one_distinct_year(spark):
    fact = _fact(spark, [("A", 2000, full_row()), ("A", 2000, full_row(**{C.GROWTH: 4.0}))], seq=False)
    assert A.growth_trend_slope(fact).first()["slope"] is None


def test_checks_fail_and_pass_at_bounds(spark):
    rows = [
        ("INFL", 2000, full_row(**{C.INFLATION: -5.0})),
        ("INFL_OK", 2000, full_row(**{C.INFLATION: -4.99})),
        ("GROW_LO", 2000, full_row(**{C.GROWTH: -20.0})),
        ("GROW_HI", 2000, full_row(**{C.GROWTH: 30.0})),
        ("GROW_BAD", 2000, full_row(**{C.GROWTH: 30.01})),
        ("FX0", 2000, full_row(**{C.FX: 0.004})),
        ("NULLINF", 2000, full_row(**{C.INFLATION: None, C.GROWTH: 1.0})),
        ("BOTH", 2000, full_row(**{C.INFLATION: None, C.GROWTH: None})),
        ("DUP", 2000, full_row()),
        ("DUP", 2000, full_row()),
        ("DUP", 2000, full_row()),
    ]
    counts = {r["entity"]: r for r in Q.checks_by_entity(_fact(spark, rows, seq=False)).collect()}
    assert counts["INFL"]["inflation_floor"] == 1 and counts["INFL_OK"]["inflation_floor"] == 0
    assert counts["GROW_LO"]["growth_range"] == 0 and counts["GROW_HI"]["growth_range"] == 0
    assert counts["GROW_BAD"]["growth_range"] == 1
    assert counts["FX0"]["fx_positive"] == 1
    assert counts["NULLINF"]["inflation_floor"] == 1 and counts["NULLINF"]["not_all_null"] == 0
    assert counts["BOTH"]["not_all_null"] == 1 and counts["BOTH"]["growth_range"] == 1
    assert counts["DUP"]["unique_key"] == 2


def test_quality_report_on_no_rows_passes(spark):
    empty = spark.createDataFrame([], C.FACT_SCHEMA)
    report = Q.quality_report(empty).collect()
    assert [r["check_name"] for r in report] == list(C.CHECK_NAMES)
    assert all(r["passed"] and r["violations"] == 0 and r["all_passed"] for r in report)
    assert Q.verdict(Q.quality_report(empty)) is True


def test_quality_report_flags_one_failure_everywhere(spark):
    fact = _fact(spark, [("A", 2000, full_row()), ("B", 2000, full_row(**{C.FX: 0.0}))], seq=False)
    report = {r["check_name"]: r for r in Q.quality_report(fact).collect()}
    assert report["FX rate positive"]["violations"] == 1
    assert not report["FX rate positive"]["passed"]
    assert all(not r["all_passed"] for r in report.values())


def test_scorecard_takes_last_row_of_latest_year(spark):
    rows = [
        ("A", 2001, full_row(**{C.INFLATION: 3.0})),
        ("A", 2005, full_row(**{C.INFLATION: 1.0})),
        ("A", 2005, full_row(**{C.INFLATION: 2.0})),
    ]
    reg = spark.createDataFrame([("A", 1, "Alpha", "economy", "North", "AAA", None, 1)],
                                "entity string, entity_id long, name string, kind string, region string, "
                                "currency string, updated_at timestamp, n_versions long")
    out = A.entity_scorecard(_fact(spark, rows), reg).first()
    assert (out["year"], out[C.INFLATION], out["name"], out["region"]) == (2005, 2.0, "Alpha", "North")


def test_band_transitions_count_self_moves(spark):
    infl = [3.0, 4.0, 12.0, 3.0]
    fact = _fact(spark, [("A", 2000 + i, full_row(**{C.INFLATION: v})) for i, v in enumerate(infl)])
    got = {(r["from_band"], r["to_band"]): r["n_transitions"] for r in A.band_transitions(fact).collect()}
    assert got == {("Low (<5%)", "Low (<5%)"): 1, ("Low (<5%)", "High (10-20%)"): 1, ("High (10-20%)", "Low (<5%)"): 1}


def test_series_export_keeps_null_positions(spark):
    rows = [("A", 2001, full_row(**{C.CREDIT: None})), ("A", 2000, full_row(**{C.CREDIT: None})),
            ("A", 2002, full_row(**{C.CREDIT: 17.0}))]
    out = A.series_export(_fact(spark, rows)).first()
    assert out["year"] == [2000, 2001, 2002]
    assert out[C.CREDIT] == [17.0, 17.0, 17.0]
    assert len(out["inflation_band"]) == 3


def test_records_export_writes_nulls(spark):
    import json

    fact = _fact(spark, [("A", 2000, full_row(**{C.DEBT: None}))], seq=False)
    rec = json.loads(A.records_export(fact.select(*C.SUMMARY_COLUMNS)).first()["record"])
    assert set(rec) == set(C.SUMMARY_COLUMNS)
    assert rec[C.DEBT] is None and rec["debt_sustainability"] == "Unknown"


def test_forecast_matches_closed_form_ar1(spark):
    infl = [10.0, 12.0, 11.0, 13.0, 12.5]
    fact = _fact(spark, [("A", 2000 + i, full_row(**{C.INFLATION: v})) for i, v in enumerate(infl)])
    row = O.inflation_forecast(fact).first()
    xs, ys = infl[:-1], infl[1:]
    mx, my = sum(xs) / 4, sum(ys) / 4
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    a = my - b * mx
    assert row["method"] == "ar1" and row["forecast_year"] == 2005
    assert abs(row["forecast_inflation"] - (a + b * 12.5)) < 1e-9


def test_forecast_held_out_beats_naive_on_mean_reverting_series(spark):
    # A series that alternates around 10 is predicted far better by AR(1) than by the last value.
    rows = []
    for e in range(5):
        for i in range(20):
            rows.append((f"E{e}", 2000 + i, full_row(**{C.INFLATION: 10.0 + (3.0 if i % 2 else -3.0) + 0.1 * e})))
    fact = TR.transform_panel(wide_rows(spark, rows), empty_lookup(spark), with_sequence=True)
    errors = O.forecast_errors(fact).collect()
    assert len(errors) == 5
    assert sum(r["model_error"] for r in errors) < sum(r["naive_error"] for r in errors) / 10


def test_distress_outlook_scores_every_entity(spark):
    rows = [("A", 2000 + i, full_row(**{C.DEBT: 80.0 + 5 * i})) for i in range(6)]
    rows += [("B", 2000, full_row(**{C.DEBT: 40.0}))]
    out = {r["entity"]: r for r in O.debt_distress_outlook(_fact(spark, rows)).collect()}
    assert set(out) == {"A", "B"}
    assert out["A"]["distress_probability"] is None  # in distress already
    assert out["B"]["n_history"] == 0 and out["B"]["distress_probability"] == 0.5


def test_correlation_is_null_where_a_series_is_constant(spark):
    rates = [1.0, 2.0, 3.0, 4.5]
    rows = [("flat", 2000 + i, full_row(**{C.FX: v})) for i, v in enumerate(rates)]
    rows += [("even", 2000 + i, full_row(**{C.FX: v, C.INFLATION: 100.0 / v})) for i, v in enumerate(rates)]
    rows += [("short", 2000 + i, full_row(**{C.FX: v})) for i, v in enumerate(rates[:2])]
    out = {r["entity"]: r for r in A.inflation_fx_correlation(_fact(spark, rows)).collect()}
    assert {e: r["n_pairs"] for e, r in out.items()} == {"flat": 3, "even": 3, "short": 1}
    assert out["flat"]["correlation"] is None and out["short"]["correlation"] is None
    # Changes of 100, 50 and 50 percent against inflation of 50, 33.33 and 22.22.
    assert abs(out["even"]["correlation"] - 0.9177) < 1e-3
