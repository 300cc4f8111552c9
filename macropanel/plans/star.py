"""Current observations as a star schema, tied to the registry version of their time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.sources import warehouse as WH

ECONOMY_DIMENSION = "dim_economy"
INDICATOR_DIMENSION = "dim_indicator"
OBSERVATION_FACTS = "fact_observation"

VERSION_COLUMNS = ("entity_id", "kind", "region", "currency")


def economy_versions(economies: DataFrame) -> DataFrame:
    """Every registry row with ``valid_from`` and ``valid_to``, the start of the entity's next row (null on the last)."""
    order = Window.partitionBy("entity").orderBy("updated_at", "entity_id")
    return economies.select(
        *C.ECONOMIES_SCHEMA.fieldNames(),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(order).alias("valid_to"),
        F.row_number().over(order).alias("version"),
    )


def observations_as_published(latest: DataFrame, versions: DataFrame) -> DataFrame:
    """Each current value with the registry version in force at its ``vintage``.

    Versions follow each other without gaps and the first also covers all earlier
    time, so each value meets exactly one. Of rows registered at the same moment,
    all but the last have an empty period.
    """
    registered = F.col("f.vintage") >= F.col("v.valid_from")
    in_force = (registered | (F.col("v.version") == 1)) & (F.col("v.valid_to").isNull() | (F.col("f.vintage") < F.col("v.valid_to")))
    joined = latest.alias("f").join(versions.alias("v"), (F.col("f.entity") == F.col("v.entity")) & in_force)
    return joined.select(
        "f.entity", "f.indicator", "f.year", "f.value", "f.vintage", *[f"v.{name}" for name in VERSION_COLUMNS]
    )


@dataclass
class StarLoad:
    """The three tables as written."""

    economies: DataFrame
    indicators: DataFrame
    observations: DataFrame


def load_star(spark: SparkSession, latest: DataFrame, economies: DataFrame, catalog: DataFrame, warehouse: str) -> StarLoad:
    """Replace both dimensions and the fact table, all at once."""
    versions = economy_versions(economies)
    tables = {
        ECONOMY_DIMENSION: versions.drop("version"),
        INDICATOR_DIMENSION: catalog,
        OBSERVATION_FACTS: observations_as_published(latest, versions),
    }
    run_id = WH.publish(spark, warehouse, tables)
    return StarLoad(*[WH.read_version(spark, warehouse, name, run_id) for name in tables])
