"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

A folder of input tables holds one ``<name>.parquet`` dataset per table
(``wide_panel``, ``debt_lookup``, ``economies``, ``indicator_catalog``,
``api_payloads``, ``indicator_readings``). Jobs that write tables write them
under the session's warehouse root, in a folder of their own per input folder;
streaming jobs keep their checkpoints, and the tables they maintain, under
``spark.checkpoint.dir``.

Run parameters are keyword arguments: ``source_label`` and ``run_time`` stamp the
rows of loads, ``as_of`` names the moment a past state is wanted for, and
``base_url`` the indicator service. The first two default to ``catalog.DEFAULT_SOURCE_LABEL`` and
``catalog.DEFAULT_RUN_TIME`` so that reruns over the same inputs are identical.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from macropanel import catalog as C
from macropanel.operators import quality as Q
from macropanel.operators import transform as TR
from macropanel.plans import analyses as A
from macropanel.plans import comparison as CMP
from macropanel.plans import estimates as ES
from macropanel.plans import incremental as INC
from macropanel.plans import lineage as LI
from macropanel.plans import outlook as O
from macropanel.plans import pipeline as PL
from macropanel.plans import series as SE
from macropanel.plans import star as ST
from macropanel.plans import twins as TW
from macropanel.session import job_folder
from macropanel.sources import fetching as FE
from macropanel.sources import payloads as P
from macropanel.sources import readings as R
from macropanel.sources import registry as REG
from macropanel.sources import warehouse as WH
from macropanel.sources.tables import read_table

DEFAULT_BASE_URL = "https://stats.example.invalid/v2/area"
DEFAULT_AS_OF = datetime(2023, 1, 1, tzinfo=timezone.utc)
DEFAULT_REFETCH_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)
DEFAULT_LATER = datetime(2025, 1, 1, tzinfo=timezone.utc)
DEFAULT_SINCE = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _fact(
    spark: SparkSession,
    d: str,
    sequence: bool = False,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> DataFrame:
    panel, lookup = read_table(spark, d, "wide_panel"), read_table(spark, d, "debt_lookup")
    return TR.transform_panel(panel, lookup, source_label, run_time, with_sequence=sequence)


def _window_panel(spark: SparkSession, d: str) -> DataFrame:
    return TR.clean_measures(TR.analysis_window(read_table(spark, d, "wide_panel")))


def _catalog(spark: SparkSession, d: str) -> list[tuple[str, str]]:
    return REG.catalog_entries(read_table(spark, d, "indicator_catalog"))


def _registry(spark: SparkSession, d: str) -> DataFrame:
    return REG.economies_current(read_table(spark, d, "economies"))


def _valid_readings(spark: SparkSession, d: str) -> DataFrame:
    classified = R.classify_readings(
        read_table(spark, d, "indicator_readings"), _catalog(spark, d), read_table(spark, d, "economies")
    )
    return R.valid_readings(classified)


def _usable_readings(spark: SparkSession, d: str) -> DataFrame:
    return R.usable_readings(read_table(spark, d, "indicator_readings"), _catalog(spark, d))


def _latest(spark: SparkSession, d: str) -> DataFrame:
    latest = R.latest_readings(_usable_readings(spark, d))
    return R.registered_only(latest, read_table(spark, d, "economies"))


def _status(spark: SparkSession, d: str) -> DataFrame:
    return P.current_status(read_table(spark, d, "api_payloads"), _catalog(spark, d))


def _decoded(spark: SparkSession, d: str) -> DataFrame:
    return P.decode_status(_status(spark, d), _catalog(spark, d)).drop("fetched_at")


def _seeded(spark: SparkSession, d: str) -> DataFrame:
    status = _status(spark, d)
    aligned = P.align_indicators(P.decode_status(status, _catalog(spark, d)))
    return P.seed_fallback(aligned, status, read_table(spark, d, "wide_panel"), read_table(spark, d, "economies"))


# Fact table and its transform steps.


def transform_panel(
    spark: SparkSession,
    d: str,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> DataFrame:
    """The 16-column fact table built from the wide panel and the debt lookup."""
    return _fact(spark, d, False, source_label, run_time)


def gap_fill(spark: SparkSession, d: str) -> DataFrame:
    """Window rows with each indicator filled forward, then its leading gap backward."""
    return TR.gap_fill(_window_panel(spark, d)).select(*C.WIDE_SCHEMA.fieldNames())


def forward_fill(spark: SparkSession, d: str) -> DataFrame:
    """Window rows with each indicator carried forward only."""
    return TR.forward_fill(_window_panel(spark, d)).select(*C.WIDE_SCHEMA.fieldNames())


def round_measures(spark: SparkSession, d: str) -> DataFrame:
    """Every wide panel row with all indicator columns rounded by r2."""
    return TR.round_measures(TR.clean_measures(read_table(spark, d, "wide_panel")), list(C.INDICATORS))


def pct_change(spark: SparkSession, d: str) -> DataFrame:
    """FX rate and its year-on-year percent change per fact row."""
    return _fact(spark, d).select("entity", "year", C.FX, "fx_yoy_change_pct")


def real_gdp_proxy(spark: SparkSession, d: str) -> DataFrame:
    """Growth, inflation and the real growth proxy per fact row."""
    return _fact(spark, d).select("entity", "year", C.GROWTH, C.INFLATION, "real_gdp_proxy")


def lineage_stamp(
    spark: SparkSession,
    d: str,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Window rows stamped with the run's source label, load time and its text."""
    rows = TR.analysis_window(read_table(spark, d, "wide_panel")).select("entity", "year")
    return TR.lineage_stamp(rows, source_label, run_time)


def lookup_fallback(spark: SparkSession, d: str) -> DataFrame:
    """Window rows with a wholly missing debt series replaced from the debt lookup."""
    panel = _window_panel(spark, d)
    out = TR.apply_debt_lookup(panel, read_table(spark, d, "debt_lookup"))
    return out.select("entity", "year", C.DEBT, "from_lookup")


def missing_profile(spark: SparkSession, d: str) -> DataFrame:
    """Missing indicator cells per entity before and after gap filling."""
    return PL.missing_profile(read_table(spark, d, "wide_panel"))


def debt_alert_tier(spark: SparkSession, d: str) -> DataFrame:
    """Dashboard colour tier of debt per fact row."""
    return A.debt_alert_tiers(_fact(spark, d))


# The eight reports and other analyses of the fact table.


def macro_summary_report(spark: SparkSession, d: str) -> DataFrame:
    """Headline measures, FX rate to two decimals and both labels per fact row, newest year first."""
    return A.macro_summary_report(_fact(spark, d))


def decade_averages(spark: SparkSession, d: str) -> DataFrame:
    """Exact average inflation, growth, FX rate and debt per entity and decade."""
    return A.decade_averages(_fact(spark, d))


def high_inflation(spark: SparkSession, d: str) -> DataFrame:
    """Entity-years with inflation above 20 percent, highest first."""
    return A.high_inflation(_fact(spark, d))


def recent_changes(spark: SparkSession, d: str) -> DataFrame:
    """Newest ten years of absolute changes in inflation, growth and FX rate per entity."""
    return A.recent_changes(A.yearly_changes(_fact(spark, d, True)))


def debt_breakdown(spark: SparkSession, d: str) -> DataFrame:
    """Years, average growth and average inflation per entity and debt sustainability class."""
    return A.debt_breakdown(_fact(spark, d))


def fx_regime(spark: SparkSession, d: str) -> DataFrame:
    """Each year's FX change classified into a depreciation regime, beside inflation."""
    return A.fx_regimes(_fact(spark, d))


def best_worst(spark: SparkSession, d: str) -> DataFrame:
    """Five highest- and five lowest-growth fact rows per entity, tagged."""
    return A.best_worst(_fact(spark, d, True))


def credit_depth(spark: SparkSession, d: str) -> DataFrame:
    """Private credit per fact row with its change from the previous row and its depth class."""
    return A.credit_depth(_fact(spark, d, True))


def pooled_best_worst(spark: SparkSession, d: str) -> DataFrame:
    """Five highest- and five lowest-growth entity-years over all entities."""
    return A.pooled_best_worst(_fact(spark, d))


def inflation_episodes(spark: SparkSession, d: str) -> DataFrame:
    """Runs of consecutive high-inflation years per entity, with start, end, length and peak."""
    return A.inflation_episodes(_fact(spark, d))


def yearly_inflation_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Per year, the ten entities with the highest inflation."""
    return A.yearly_inflation_ranking(_fact(spark, d))


def growth_trend_slope(spark: SparkSession, d: str) -> DataFrame:
    """Least-squares trend of GDP growth over the years per entity."""
    return A.growth_trend_slope(_fact(spark, d))


def indicator_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 90th percentile of each indicator per decade."""
    return A.indicator_quantiles(_fact(spark, d))


def band_transition_counts(spark: SparkSession, d: str) -> DataFrame:
    """How often the inflation band moves between consecutive fact rows, pooled."""
    return A.band_transitions(_fact(spark, d, True))


def entity_scorecard(spark: SparkSession, d: str) -> DataFrame:
    """Latest-year scorecard per entity with name, region and every band and tier."""
    return A.entity_scorecard(_fact(spark, d, True), _registry(spark, d))


def regional_decade_averages(spark: SparkSession, d: str) -> DataFrame:
    """Decade averages of inflation, growth and debt per region."""
    return A.regional_decade_averages(_fact(spark, d), _registry(spark, d))


def inflation_fx_correlation(spark: SparkSession, d: str) -> DataFrame:
    """Per entity, correlation of inflation with the year-on-year FX change."""
    return A.inflation_fx_correlation(_fact(spark, d))


def inflation_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Next-year inflation per entity from an AR(1) fit on its own history."""
    return O.inflation_forecast(_fact(spark, d, True))


def debt_distress_outlook(spark: SparkSession, d: str) -> DataFrame:
    """Chance of each entity's debt being in the distress class next year."""
    return O.debt_distress_outlook(_fact(spark, d, True))


def inflation_forecast_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Held-out error of the inflation forecast on each entity's last year, beside carrying the last value."""
    return O.forecast_errors(_fact(spark, d, True))


def vulnerability_index(spark: SparkSession, d: str) -> DataFrame:
    """Per entity and year, its mean risk percentile among all entities and the measure that drives it."""
    return CMP.vulnerability_index(_fact(spark, d, True))


def peer_economies(spark: SparkSession, d: str) -> DataFrame:
    """The five most similar entities of each entity, by the medians of its indicators."""
    folder = job_folder(spark, "peer_economies", d)
    run_id = WH.publish(spark, folder, {"entity_profiles": CMP.entity_profiles(_fact(spark, d))})
    return CMP.peer_economies(WH.read_version(spark, folder, "entity_profiles", run_id))


def structural_breaks(spark: SparkSession, d: str) -> DataFrame:
    """Periods of steady level of every entity's indicator series."""
    return SE.structural_breaks(read_table(spark, d, "wide_panel"))


def inflation_around_depreciation(spark: SparkSession, d: str) -> DataFrame:
    """Median inflation in the years before and after a sharp currency depreciation."""
    return SE.inflation_around_depreciation(read_table(spark, d, "wide_panel"))


def copied_series(spark: SparkSession, d: str) -> DataFrame:
    """Entities whose series of an indicator is nearly the same as another entity's."""
    return TW.find_copied_series(spark, read_table(spark, d, "wide_panel"), job_folder(spark, "copied_series", d))


def missing_indicator_estimates(spark: SparkSession, d: str) -> DataFrame:
    """Estimates of the indicators that an entity has no value of, for each year it lists."""
    return ES.missing_indicator_estimates(read_table(spark, d, "wide_panel"), read_table(spark, d, "economies"))


# Quality checks.


def _check(spark: SparkSession, d: str, name: str) -> DataFrame:
    return Q.single_check(_fact(spark, d), name)


def check_unique_key(spark: SparkSession, d: str) -> DataFrame:
    """Per entity, rows whose year repeats (rows minus distinct years)."""
    return _check(spark, d, "unique_key")


def check_year_range(spark: SparkSession, d: str) -> DataFrame:
    """Year range over the raw wide panel, before the analysis window."""
    return Q.single_check(read_table(spark, d, "wide_panel"), "year_range")


def check_inflation_floor(spark: SparkSession, d: str) -> DataFrame:
    """Per entity, rows whose inflation is not above -5 percent (null offends)."""
    return _check(spark, d, "inflation_floor")


def check_growth_range(spark: SparkSession, d: str) -> DataFrame:
    """Per entity, rows whose growth is outside -20 to 30 percent (null offends)."""
    return _check(spark, d, "growth_range")


def check_fx_positive(spark: SparkSession, d: str) -> DataFrame:
    """Per entity, rows whose rounded FX rate is not positive (null offends)."""
    return _check(spark, d, "fx_positive")


def check_not_all_null(spark: SparkSession, d: str) -> DataFrame:
    """Per entity, rows with both inflation and growth missing."""
    return _check(spark, d, "not_all_null")


def regional_quality_report(spark: SparkSession, d: str) -> DataFrame:
    """The six checks' offending rows and failing entities per region."""
    return Q.checks_by_region(_fact(spark, d), _registry(spark, d))


def quality_report(spark: SparkSession, d: str) -> DataFrame:
    """The six checks over all fact rows, each with its violations, and the overall verdict."""
    return Q.quality_report(_fact(spark, d))


# Warehouse loads and exports.


def gated_load(
    spark: SparkSession,
    d: str,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the three tables only if every check passes; one row with the verdict."""
    result = PL.gated_load(spark, _fact(spark, d, True, source_label, run_time), job_folder(spark, "gated_load", d))
    return result.summary(spark)


def quarantine_load(
    spark: SparkSession,
    d: str,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load passing entities and hold back failing ones with the names of their failed checks."""
    return PL.quarantine_load(spark, _fact(spark, d, True, source_label, run_time), job_folder(spark, "quarantine_load", d))


def load_fact(
    spark: SparkSession,
    d: str,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Replace the fact table as a whole; returns the rows written."""
    return PL.load_fact(spark, _fact(spark, d, False, source_label, run_time), job_folder(spark, "load_fact", d))


def macro_summary(spark: SparkSession, d: str) -> DataFrame:
    """Replace the stored summary projection of the fact table; returns the rows written."""
    return PL.write_summary(spark, _fact(spark, d), job_folder(spark, "macro_summary", d))


def yearly_changes(spark: SparkSession, d: str) -> DataFrame:
    """Replace the stored year-on-year changes table; returns the rows written."""
    return PL.write_changes(spark, _fact(spark, d, True), job_folder(spark, "yearly_changes", d))


def warehouse_scan(spark: SparkSession, d: str) -> DataFrame:
    """The fact table as last published by a gated load (empty and typed if never published)."""
    warehouse = job_folder(spark, "warehouse_scan", d)
    PL.gated_load(spark, _fact(spark, d, True), warehouse)
    return WH.read_current(spark, warehouse, C.FACT_TABLE, C.FACT_SCHEMA)


def series_export(spark: SparkSession, d: str) -> DataFrame:
    """Per entity, every fact column as a list in ascending year order."""
    return A.series_export(_fact(spark, d, True))


def records_export(spark: SparkSession, d: str) -> DataFrame:
    """Summary rows as JSON objects, also written as JSON Lines."""
    summary = _fact(spark, d).select(*C.SUMMARY_COLUMNS)
    WH.write_json_lines(summary, f"{job_folder(spark, 'records_export', d)}/records")
    return A.records_export(summary)


def recent_changes_feed(spark: SparkSession, d: str) -> DataFrame:
    """Newest fifteen years of stored changes per entity."""
    return A.recent_changes_feed(A.yearly_changes(_fact(spark, d, True)))


# Registry and readings feed.


def economies_current(spark: SparkSession, d: str) -> DataFrame:
    """Current registry row per entity code, with its number of versions."""
    return _registry(spark, d)


def readings_dedup(spark: SparkSession, d: str) -> DataFrame:
    """One row per published value of the readings feed, copies dropped."""
    return R.readings_dedup(read_table(spark, d, "indicator_readings"))


def readings_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Invalid readings with their first reason; valid and invalid readings are written apart."""
    classified = R.classify_readings(
        read_table(spark, d, "indicator_readings"), _catalog(spark, d), read_table(spark, d, "economies")
    )
    folder = job_folder(spark, "readings_quarantine", d)
    clean = R.readings_dedup(R.valid_readings(classified)).drop("reason")
    bad = R.readings_quarantine(classified)
    WH.publish(spark, folder, {"readings_clean": clean, "readings_quarantine": bad})
    return WH.read_current(spark, folder, "readings_quarantine", bad.schema)


def latest_readings(spark: SparkSession, d: str) -> DataFrame:
    """Current value of every indicator, entity and year, latest vintage winning."""
    return _latest(spark, d)


def revision_summary(spark: SparkSession, d: str) -> DataFrame:
    """First and latest vintage of every published value and the total revision."""
    summary = R.revision_summary(_usable_readings(spark, d))
    return R.registered_only(summary, read_table(spark, d, "economies"))


def panel_as_of(spark: SparkSession, d: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The wide panel as it was known at ``as_of``, by default 2023-01-01."""
    return R.panel_as_of(_usable_readings(spark, d), as_of, read_table(spark, d, "economies"))


def panel_vintage_diff(spark: SparkSession, d: str) -> DataFrame:
    """Feed values added or revised between two as-of moments (registered entities only)."""
    diff = R.vintage_diff(_usable_readings(spark, d), DEFAULT_AS_OF, DEFAULT_LATER)
    return R.registered_only(diff, read_table(spark, d, "economies"))


def value_history_load(spark: SparkSession, d: str) -> DataFrame:
    """Replace the history of every published value and its known period; returns the rows written."""
    history = R.value_history(_usable_readings(spark, d), read_table(spark, d, "economies"))
    folder = job_folder(spark, "value_history_load", d)
    run_id = WH.publish(spark, folder, {"value_history": history})
    return WH.read_version(spark, folder, "value_history", run_id)


def classification_revisions(spark: SparkSession, d: str) -> DataFrame:
    """Revisions that moved a published year into another inflation band or debt class."""
    return R.classification_revisions(R.value_history(_usable_readings(spark, d), read_table(spark, d, "economies")))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Per source, readings, late readings and the worst delay in days."""
    return R.late_arrivals(read_table(spark, d, "indicator_readings"))


def approx_reading_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per indicator, exact readings and approximate distinct entity-years and entities."""
    return R.reading_coverage(_valid_readings(spark, d))


def source_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Per indicator, agreement of bulk panel values with the latest feed values."""
    return R.reconcile_sources(read_table(spark, d, "wide_panel"), _latest(spark, d))


def readings_fact_refresh(
    spark: SparkSession,
    d: str,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Fact table from the latest feed values, published only if every check passes."""
    panel = R.panel_as_of(_usable_readings(spark, d), None, read_table(spark, d, "economies"))
    fact = TR.transform_panel(panel, read_table(spark, d, "debt_lookup"), source_label, run_time, with_sequence=True)
    return PL.gated_load(spark, fact, job_folder(spark, "readings_fact_refresh", d)).rows


def incremental_fact_load(
    spark: SparkSession,
    d: str,
    since: datetime = DEFAULT_SINCE,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge readings received from ``since`` on into this job's fact table; returns the rows added or changed."""
    return INC.load_changes(
        spark,
        job_folder(spark, "incremental_fact_load", d),
        _usable_readings(spark, d),
        since,
        read_table(spark, d, "economies"),
        read_table(spark, d, "debt_lookup"),
        source_label,
        run_time,
    ).changes


def observation_star_load(spark: SparkSession, d: str) -> DataFrame:
    """Replace the star schema of current observations; returns its fact table."""
    economies, catalog = read_table(spark, d, "economies"), read_table(spark, d, "indicator_catalog")
    return ST.load_star(spark, _latest(spark, d), economies, catalog, job_folder(spark, "observation_star_load", d)).observations


def observation_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Decoded observations merged with the latest feed values; newer information wins."""
    from macropanel.plans.merge import upsert_observations

    status = _status(spark, d)
    target = TR.analysis_window(P.decode_status(status, _catalog(spark, d)))
    merged = upsert_observations(target, _latest(spark, d))
    folder = job_folder(spark, "observation_upsert", d)
    WH.publish(spark, folder, {"observations": merged})
    return WH.read_current(spark, folder, "observations", merged.schema)


# Service payloads.


def request_manifest(spark: SparkSession, d: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One service request per registered entity and catalog indicator, with its URL."""
    return P.request_manifest(read_table(spark, d, "economies"), _catalog(spark, d), base_url)


def refetch_manifest(
    spark: SparkSession, d: str, base_url: str = DEFAULT_BASE_URL, as_of: datetime = DEFAULT_REFETCH_TIME
) -> DataFrame:
    """Requests worth sending again: never fetched, failed, or fetched over a year before ``as_of``."""
    manifest = request_manifest(spark, d, base_url)
    return P.refetch_manifest(manifest, read_table(spark, d, "api_payloads"), _catalog(spark, d), as_of)


def fetch_payloads(
    spark: SparkSession, d: str, base_url: str = DEFAULT_BASE_URL, partitions: int | None = None
) -> DataFrame:
    """Request every series from the service over HTTP, land the raw answers and return them."""
    fetched = P.fetch_payloads(request_manifest(spark, d, base_url), partitions=partitions)
    return P.land_payloads(spark, fetched, job_folder(spark, "fetch_payloads", d))


def resumable_fetch_run(
    spark: SparkSession, d: str, base_url: str = DEFAULT_BASE_URL, max_attempts: int = FE.MAX_ATTEMPTS
) -> DataFrame:
    """Request every series over HTTP with retries, going on where a stopped run left off; one row per request."""
    manifest, folder = request_manifest(spark, d, base_url), job_folder(spark, "resumable_fetch_run", d)
    for _ in FE.fetch_with_retries(spark, manifest, folder, max_attempts=max_attempts):
        pass
    return FE.request_outcomes(manifest, FE.landed_attempts(spark, folder))


def service_refresh_run(
    spark: SparkSession,
    d: str,
    base_url: str = DEFAULT_BASE_URL,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
    partitions: int | None = None,
) -> DataFrame:
    """Whole run from the service over HTTP to the warehouse; returns the fact rows that were checked."""
    result = PL.service_refresh(
        spark,
        request_manifest(spark, d, base_url),
        _catalog(spark, d),
        read_table(spark, d, "wide_panel"),
        read_table(spark, d, "debt_lookup"),
        read_table(spark, d, "economies"),
        job_folder(spark, "service_refresh_run", d),
        P.http_transport,
        source_label,
        run_time,
        partitions,
    )
    return result.load.rows


def source_status(spark: SparkSession, d: str) -> DataFrame:
    """Per series, whether its current payload is usable, empty or failed."""
    return P.source_status(read_table(spark, d, "api_payloads"), _catalog(spark, d))


def decode_payloads(spark: SparkSession, d: str) -> DataFrame:
    """Long observations decoded from the usable current payloads."""
    return _decoded(spark, d)


def align_indicators(spark: SparkSession, d: str) -> DataFrame:
    """Decoded series aligned into one wide row per entity and year."""
    return P.align_indicators(_decoded(spark, d))


def seed_fallback(spark: SparkSession, d: str) -> DataFrame:
    """Aligned rows, or stand-in panel rows for entities with no usable series."""
    return _seeded(spark, d)


def indicator_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Span and gaps of each decoded series."""
    return P.indicator_coverage(_decoded(spark, d))


def fetch_failure_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per catalog code, landed requests and current-series outcomes."""
    status = P.source_status(read_table(spark, d, "api_payloads"), _catalog(spark, d))
    return P.fetch_failure_summary(read_table(spark, d, "api_payloads"), status, _catalog(spark, d))


def _refresh(spark: SparkSession, d: str, job: str, **lineage: str | datetime) -> PL.RefreshResult:
    return PL.full_refresh(
        spark,
        read_table(spark, d, "api_payloads"),
        _catalog(spark, d),
        read_table(spark, d, "wide_panel"),
        read_table(spark, d, "debt_lookup"),
        read_table(spark, d, "economies"),
        job_folder(spark, job, d),
        **lineage,
    )


def full_refresh_run(
    spark: SparkSession,
    d: str,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Whole refresh; returns the fact rows that were checked (and written when all checks pass)."""
    return _refresh(spark, d, "full_refresh_run", source_label=source_label, run_time=run_time).load.rows


def stage_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows per entity at each stage of a whole refresh."""
    return _refresh(spark, d, "stage_counts").stages


def fact_cell_lineage(spark: SparkSession, d: str) -> DataFrame:
    """Origin of every number of the refreshed facts: response, stand-in row or debt lookup, and the year observed."""
    folder, catalog = job_folder(spark, "fact_cell_lineage", d), _catalog(spark, d)
    run_id = WH.publish(spark, folder, {PL.SERIES_STATUS_TABLE: _status(spark, d)})
    status = WH.read_version(spark, folder, PL.SERIES_STATUS_TABLE, run_id)
    aligned = P.align_indicators(P.decode_status(status, catalog))
    panel = P.seed_fallback(aligned, status, read_table(spark, d, "wide_panel"), read_table(spark, d, "economies"))
    return LI.cell_lineage(panel, read_table(spark, d, "debt_lookup"), status, catalog)
