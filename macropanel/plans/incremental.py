"""Bring the loaded fact table up to date with newly arrived readings.

Only entities that new readings name are worked out again; gap filling, changes from the
previous row and the debt lookup never reach beyond one entity, so all others keep their
rows. A row whose values did not change keeps its source label and load time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.operators import quality as Q
from macropanel.operators.transform import transform_panel
from macropanel.plans import analyses as A
from macropanel.plans import pipeline as PL
from macropanel.sources import readings as R
from macropanel.sources import warehouse as WH

FACT_CHANGES_TABLE = "fact_changes"
LINEAGE = ("data_source", "loaded_at")


@dataclass
class ChangeLoad:
    """Outcome of an incremental load: the changed rows, the checks' verdict and report, and whether tables changed."""

    changes: DataFrame
    verdict: bool
    written: bool
    report: DataFrame


def changed_rows(fresh: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``fresh`` that ``current`` lacks ('insert') or holds with other values ('update'), by entity and year."""
    keys = list(C.KEYS)
    compared = [c for c in C.FACT_COLUMNS if c not in (*keys, *LINEAGE)]
    old = current.select(*keys, F.struct(*compared).alias("_old"))
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in compared])
    change = F.when(F.col("_old").isNull(), "insert").when(~equal, "update")
    return (
        fresh.join(old, keys, "left")
        .select(*keys, change.alias("change"), *[c for c in C.FACT_COLUMNS if c not in keys])
        .where("change is not null")
    )


def load_changes(
    spark: SparkSession,
    warehouse: str,
    usable: DataFrame,
    since: datetime,
    economies: DataFrame,
    debt_lookup: DataFrame,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> ChangeLoad:
    """Merge what readings received from ``since`` on change into the three warehouse tables.

    ``usable`` holds all usable readings, old and new. The six checks run over the
    whole updated table; unless all pass, the tables stay as they are. Without any
    change nothing is written either. The changed rows are kept as a table of their own.
    """
    run_id = WH.new_run_id()
    affected = usable.where(F.col("received_at") >= F.lit(since)).select("entity").distinct()
    panel = R.panel_as_of(usable.join(affected, "entity", "left_semi"), None, economies)
    fresh = PL.stage(
        spark, transform_panel(panel, debt_lookup, source_label, run_time, with_sequence=True), warehouse, run_id
    )
    current = WH.read_current(spark, warehouse, C.FACT_TABLE, C.FACT_SCHEMA)
    WH.write_version(changed_rows(fresh, current), warehouse, FACT_CHANGES_TABLE, run_id)
    changes = WH.read_version(spark, warehouse, FACT_CHANGES_TABLE, run_id)

    changed = changes.select(*C.FACT_COLUMNS)
    kept = current.join(changed.select(*C.KEYS), list(C.KEYS), "left_anti").select(*C.FACT_COLUMNS)
    WH.write_version(kept.unionByName(changed), warehouse, C.FACT_TABLE, run_id)
    updated = WH.read_version(spark, warehouse, C.FACT_TABLE, run_id)
    counts = Q.totals(updated)
    verdict = all(counts[c] == 0 for c in Q.CHECK_COLUMNS)
    written = verdict and not changes.isEmpty()
    if written:
        steps = WH.read_current(spark, warehouse, C.CHANGES_TABLE, C.CHANGES_SCHEMA)
        steps = steps.join(fresh.select("entity").distinct(), "entity", "left_anti").select(*C.CHANGES_COLUMNS)
        WH.write_version(updated.select(*C.SUMMARY_COLUMNS), warehouse, C.SUMMARY_TABLE, run_id)
        WH.write_version(
            steps.unionByName(A.yearly_changes(fresh).select(*C.CHANGES_COLUMNS)), warehouse, C.CHANGES_TABLE, run_id
        )
        tables = (C.FACT_TABLE, C.SUMMARY_TABLE, C.CHANGES_TABLE, FACT_CHANGES_TABLE)
        WH.commit(spark, warehouse, run_id, dict.fromkeys(tables))
    WH.remove_own_output(spark, f"{warehouse}/{PL.STAGING}/run_id={run_id}")
    return ChangeLoad(changes, verdict, written, Q.quality_report(updated))
