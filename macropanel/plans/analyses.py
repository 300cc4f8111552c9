"""Analyses over the fact table.

Each function takes the fact table (as built by ``transform_panel``; the ones
that need row order take it ``with_sequence``) and returns a DataFrame. All
are keyed by entity unless they pool entities on purpose. Keyed work reuses
the fact table's hash partitioning on ``entity``; pooled top-k and ranking
queries use limits that Spark applies per partition before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.functions import labels as L
from macropanel.functions.rounding import exact_mean, r2, round_half_away
from macropanel.functions.statistics import correlation


def macro_summary_report(fact: DataFrame) -> DataFrame:
    """Headline measures and both labels for every fact row, newest year first per entity."""
    return fact.select(
        "entity",
        "year",
        C.INFLATION,
        C.GROWTH,
        round_half_away(C.FX, 2).alias("usd_ghs_rate"),
        F.col(C.DEBT).alias("govt_debt_pct_gdp"),
        "inflation_band",
        "debt_sustainability",
    ).orderBy("entity", F.col("year").desc())


def decade_averages(fact: DataFrame) -> DataFrame:
    """Exact means per entity and decade: three measures to 2 decimals, debt to 1."""
    return (
        fact.groupBy("entity", L.decade("year").alias("decade"))
        .agg(
            exact_mean(C.INFLATION).alias("avg_inflation"),
            exact_mean(C.GROWTH).alias("avg_gdp_growth"),
            exact_mean(C.FX).alias("avg_usd_ghs"),
            exact_mean(C.DEBT, 1).alias("avg_debt_pct_gdp"),
        )
        .orderBy("entity", "decade")
    )


def high_inflation(fact: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Fact rows with inflation strictly above ``threshold``, highest first."""
    return (
        fact.where(F.col(C.INFLATION) > threshold)
        .select(
            "entity",
            "year",
            C.INFLATION,
            C.GROWTH,
            C.FX,
            F.col("real_gdp_proxy").alias("real_gdp_approx"),
        )
        .orderBy(F.col(C.INFLATION).desc(), "entity", "year")
    )


def yearly_changes(fact: DataFrame) -> DataFrame:
    """Absolute changes from the previous row of the entity for inflation, growth and FX.

    Needs the fact table with its sequence: the previous row (the previous row
    present, across gaps) is carried as ``prev_*``, so this is a projection.
    Keeps ``row_seq`` so that later operators can keep the order.
    """
    diffs = [r2(F.col(c) - F.col(f"prev_{c}")).alias(f"{c}_yoy") for c in C.CHANGE_MEASURES]
    return fact.select("entity", "year", *C.CHANGE_MEASURES, *diffs, "row_seq")


def latest_years(df: DataFrame, n: int, entity: str = "entity") -> DataFrame:
    """Rows whose year is among the entity's ``n`` greatest distinct years (repeats all kept)."""
    w = Window.partitionBy(entity).orderBy(F.col("year").desc())
    return df.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n).drop("_rank")


def recent_changes(changes: DataFrame, n: int = 10) -> DataFrame:
    """Newest ``n`` years of changes per entity, changes rounded half away to 2 decimals."""
    return (
        latest_years(changes, n)
        .select(
            "entity",
            "year",
            C.INFLATION,
            round_half_away(f"{C.INFLATION}_yoy", 2).alias("inflation_change"),
            C.GROWTH,
            round_half_away(f"{C.GROWTH}_yoy", 2).alias("gdp_change"),
            C.FX,
            round_half_away(f"{C.FX}_yoy", 2).alias("fx_change"),
        )
        .orderBy("entity", F.col("year").desc())
    )


def recent_changes_feed(changes: DataFrame, n: int = 15) -> DataFrame:
    """Newest ``n`` years of the stored changes per entity, columns as stored."""
    return latest_years(changes, n).select(*C.CHANGES_COLUMNS)


def debt_breakdown(fact: DataFrame) -> DataFrame:
    """Rows and exact mean growth and inflation per entity and debt sustainability class."""
    return (
        fact.groupBy("entity", "debt_sustainability")
        .agg(
            F.count(F.lit(1)).alias("years_count"),
            exact_mean(C.GROWTH).alias("avg_gdp_growth"),
            exact_mean(C.INFLATION).alias("avg_inflation"),
        )
        .orderBy(F.col("years_count").desc(), "entity", "debt_sustainability")
    )


def fx_regimes(fact: DataFrame) -> DataFrame:
    """Each row with an FX change, classified into a depreciation regime."""
    return (
        fact.where(F.col("fx_yoy_change_pct").isNotNull())
        .select(
            "entity",
            "year",
            C.INFLATION,
            "fx_yoy_change_pct",
            L.fx_regime("fx_yoy_change_pct").alias("fx_regime"),
        )
        .orderBy("year", "entity")
    )


def _top_per_entity(rows: DataFrame, label: str, descending: bool, k: int) -> DataFrame:
    growth = F.col(C.GROWTH).desc() if descending else F.col(C.GROWTH).asc()
    order = [growth, F.col("year"), F.col(C.INFLATION).asc_nulls_last(), F.col("row_seq")]
    w = Window.partitionBy("entity").orderBy(*order)
    ranked = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return ranked.withColumn("category", F.lit(label)).select(
        "entity", "category", "year", C.GROWTH, C.INFLATION
    )


def best_worst(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per entity, the ``k`` highest- and ``k`` lowest-growth rows, tagged.

    Ties at the cut go to the earlier year, then lower inflation. An entity with
    fewer than ``k`` rows appears whole in both groups.
    """
    rows = fact.where(F.col(C.GROWTH).isNotNull())
    top = _top_per_entity(rows, C.TOP_LABEL, True, k)
    return top.unionByName(_top_per_entity(rows, C.BOTTOM_LABEL, False, k))


def pooled_best_worst(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest- and ``k`` lowest-growth entity-years over all entities.

    Ties: smaller entity code, then earlier year, then lower inflation. Each side
    is an ``orderBy().limit(k)``, which Spark runs as a per-partition top-k.
    """
    rows = fact.where(F.col(C.GROWTH).isNotNull()).select("entity", "year", C.GROWTH, C.INFLATION)
    tie = [F.col("entity"), F.col("year"), F.col(C.INFLATION).asc_nulls_last()]
    top = rows.orderBy(F.col(C.GROWTH).desc(), *tie).limit(k).withColumn("category", F.lit(C.TOP_LABEL))
    bottom = rows.orderBy(F.col(C.GROWTH).asc(), *tie).limit(k).withColumn("category", F.lit(C.BOTTOM_LABEL))
    cols = ["category", "entity", "year", C.GROWTH, C.INFLATION]
    return top.select(*cols).unionByName(bottom.select(*cols))


def credit_depth(fact: DataFrame) -> DataFrame:
    """Private credit per row, its change from the previous row (2 dp) and its depth class."""
    change = F.col(C.CREDIT) - F.col(f"prev_{C.CREDIT}")
    return fact.select(
        "entity",
        "year",
        C.CREDIT,
        round_half_away(change, 2).alias("yoy_change"),
        L.credit_depth(C.CREDIT).alias("credit_depth"),
    ).orderBy("entity", "year")


def inflation_episodes(fact: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Maximal runs of consecutive calendar years with inflation above ``threshold``.

    Gaps and islands: within the high years of an entity, ``year - rank`` is
    constant along a run of consecutive years.
    """
    high = (
        fact.groupBy("entity", "year")
        .agg(F.max(C.INFLATION).alias("peak"))
        .where(F.col("peak") > threshold)
    )
    w = Window.partitionBy("entity").orderBy("year")
    runs = high.withColumn("_run", F.col("year") - F.row_number().over(w))
    return (
        runs.groupBy("entity", "_run")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            F.max("peak").alias("peak_inflation"),
        )
        .select(
            "entity",
            "start_year",
            "end_year",
            (F.col("end_year") - F.col("start_year") + 1).cast("int").alias("n_years"),
            "peak_inflation",
        )
    )


def yearly_inflation_ranking(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` entities with the highest inflation (ties to the smaller code).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per year in each map
    task before the exchange, so the per-year partitions stay small.
    """
    per_entity = (
        fact.where(F.col(C.INFLATION).isNotNull())
        .groupBy("entity", "year")
        .agg(F.max(C.INFLATION).alias(C.INFLATION))
    )
    w = Window.partitionBy("year").orderBy(F.col(C.INFLATION).desc(), F.col("entity"))
    ranked = per_entity.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "rank", "entity", C.INFLATION)


def growth_trend_slope(fact: DataFrame) -> DataFrame:
    """Per entity: rows with growth, their mean, and the least-squares slope on year."""
    rows = fact.where(F.col(C.GROWTH).isNotNull())
    return rows.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(C.GROWTH).alias("mean_growth"),
        F.regr_slope(F.col(C.GROWTH), F.col("year").cast("double")).alias("slope"),
    )


def long_indicators(fact: DataFrame, columns=C.INDICATORS) -> DataFrame:
    """Unpivot the indicator columns to ``(entity, year, indicator, value)``, nulls dropped."""
    long = fact.unpivot(["entity", "year"], list(columns), "indicator", "value")
    return long.where(F.col("value").isNotNull())


def indicator_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per indicator and decade, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per partition, so each group
    is reduced map-side; its rank error is at most ``n / accuracy``.
    """
    long = long_indicators(fact).withColumn("decade", L.decade("year"))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        long.groupBy("indicator", "decade")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "indicator",
            "decade",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
        )
    )


def inflation_fx_correlation(fact: DataFrame) -> DataFrame:
    """Per entity, Pearson correlation of inflation with the FX change over rows having both.

    Null where it is not defined: for a single pair, or when either series is constant.
    """
    pairs = fact.where(F.col(C.INFLATION).isNotNull() & F.col("fx_yoy_change_pct").isNotNull())
    return pairs.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        correlation(C.INFLATION, "fx_yoy_change_pct").alias("correlation"),
    )


def debt_alert_tiers(fact: DataFrame) -> DataFrame:
    """Dashboard colour tier of government debt for every fact row."""
    return fact.select("entity", "year", C.DEBT, L.alert_tier(C.DEBT).alias("alert_tier"))


def band_transitions(fact: DataFrame) -> DataFrame:
    """Counts of inflation band moves between consecutive rows of an entity, pooled.

    The previous row's band is the band of its (carried) inflation, so no window
    is needed; a first row has no previous inflation and is skipped.
    """
    pairs = fact.select(
        L.inflation_band(f"prev_{C.INFLATION}").alias("from_band"),
        F.col("inflation_band").alias("to_band"),
    ).where(F.col("from_band").isNotNull() & F.col("to_band").isNotNull())
    return pairs.groupBy("from_band", "to_band").agg(F.count(F.lit(1)).alias("n_transitions"))


def latest_rows(fact: DataFrame) -> DataFrame:
    """Each entity's row with the greatest year; on a repeated year the last in transform order.

    A ``max`` over a struct led by the ordering keys, so it is a partial
    aggregate rather than a sort of the whole entity.
    """
    cols = [c for c in fact.columns if c not in ("entity", "year", "row_seq")]
    best = F.max(F.struct("year", "row_seq", *cols)).alias("_best")
    return fact.groupBy("entity").agg(best).select("entity", "_best.*").drop("row_seq")


def entity_scorecard(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Latest-year scorecard per entity with name, region, every band and tier."""
    last = latest_rows(fact)
    names = registry.select("entity", "name", "region")
    return last.join(names, "entity", "left").select(
        "entity",
        "name",
        "region",
        "year",
        C.INFLATION,
        "inflation_band",
        "fx_yoy_change_pct",
        L.fx_regime("fx_yoy_change_pct").alias("fx_regime"),
        C.DEBT,
        "debt_sustainability",
        L.alert_tier(C.DEBT).alias("alert_tier"),
        C.CREDIT,
        L.credit_depth(C.CREDIT).alias("credit_depth"),
    )


def regional_decade_averages(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Decade averages per region of the entity's current registry row (null region is a group)."""
    regions = registry.select("entity", "region")
    rows = fact.join(regions, "entity", "left").withColumn("decade", L.decade("year"))
    return rows.groupBy("region", "decade").agg(
        F.count_distinct("entity").alias("n_entities"),
        F.count(F.lit(1)).alias("n_rows"),
        exact_mean(C.INFLATION).alias("avg_inflation"),
        exact_mean(C.GROWTH).alias("avg_gdp_growth"),
        exact_mean(C.DEBT, 1).alias("avg_debt_pct_gdp"),
    )


def series_export(fact: DataFrame) -> DataFrame:
    """One row per entity with every fact column as a list in ascending year order."""
    cols = [c for c in C.FACT_COLUMNS if c != "entity"]
    rows = F.sort_array(F.collect_list(F.struct("year", "row_seq", *[F.col(c).alias(f"_{c}") for c in cols])))
    grouped = fact.groupBy("entity").agg(rows.alias("_rows"))
    return grouped.select("entity", *[F.col("_rows")[f"_{c}"].alias(c) for c in cols])


def records_export(summary: DataFrame) -> DataFrame:
    """One JSON object per summary row with every key present; nulls written as null."""
    record = F.to_json(F.struct(*C.SUMMARY_COLUMNS), {"ignoreNullFields": "false"})
    return summary.select("entity", "year", record.alias("record"))

