"""Plan shapes that keep the jobs scalable, checked on the physical plans."""

import re

from helpers import empty_lookup, full_row, plan_text, wide_rows

from macropanel import catalog as C
from macropanel.operators import transform as TR
from macropanel.plans import analyses as A


def _panel(spark):
    rows = [(f"E{e}", 2000 + y, full_row()) for e in range(4) for y in range(5)]
    lookup = spark.createDataFrame([("E1", 2001, 50.0)], C.DEBT_LOOKUP_SCHEMA)
    return wide_rows(spark, rows), lookup


def _panel_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning\(entity#\d+, \d+\)", plan))


def test_transform_needs_one_exchange_and_one_sort(spark):
    panel, lookup = _panel(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(TR.transform_panel(panel, lookup))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange for the panel and one for the pre-aggregated lookup (unless broadcast).
    assert _panel_exchanges(plan) <= 2
    assert plan.count("Sort [entity") == 1 or plan.count("Sort [entity") == 2 and "SortMergeJoin" in plan
    assert "SinglePartition" not in plan


def test_keyed_operators_never_use_a_single_partition(spark):
    panel, lookup = _panel(spark)
    fact = TR.transform_panel(panel, lookup, with_sequence=True)
    for df in (A.yearly_changes(fact), A.best_worst(fact), A.credit_depth(fact), A.inflation_episodes(fact),
               A.band_transitions(fact), A.decade_averages(fact), A.series_export(fact)):
        assert "SinglePartition" not in plan_text(df)


def test_no_python_evaluation_in_panel_jobs(spark):
    panel, lookup = _panel(spark)
    fact = TR.transform_panel(panel, lookup, with_sequence=True)
    for df in (fact, A.decade_averages(fact), A.yearly_changes(fact), A.indicator_quantiles(fact)):
        plan = plan_text(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from macropanel.sources.tables import read_table

    fact = TR.transform_panel(read_table(spark, sf001, "wide_panel"), read_table(spark, sf001, "debt_lookup"))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2000), LessThanOrEqual(year,2023)]" in plan
    q = A.high_inflation(fact)
    assert "ReadSchema" in plan_text(q)


def test_yearly_ranking_limits_before_exchange(spark):
    panel, lookup = _panel(spark)
    plan = plan_text(A.yearly_inflation_ranking(TR.transform_panel(panel, empty_lookup(spark))))
    assert "WindowGroupLimit" in plan


def test_refresh_windows_reuse_the_alignment_partitioning(spark, sf001):
    from macropanel.sources import payloads as P
    from macropanel.sources.registry import catalog_entries
    from macropanel.sources.tables import read_table

    catalog = catalog_entries(read_table(spark, sf001, "indicator_catalog"))
    status = P.current_status(read_table(spark, sf001, "api_payloads"), catalog)
    panel = P.seed_fallback(
        P.align_indicators(P.decode_status(status, catalog)), status,
        read_table(spark, sf001, "wide_panel"), read_table(spark, sf001, "economies"),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(TR.transform_panel(panel, read_table(spark, sf001, "debt_lookup"))).splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    window = next(i for i, line in enumerate(plan) if "Window [" in line)
    union = next(i for i, line in enumerate(plan) if "Union" in line and i > window)
    assert not any("Exchange" in line for line in plan[window:union])


def test_checkpoint_root_is_stable_within_a_session(spark):
    from macropanel.session import checkpoint_root

    assert checkpoint_root(spark) == checkpoint_root(spark)
