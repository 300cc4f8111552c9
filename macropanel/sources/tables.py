"""Typed reads of the input tables.

Every table is read with its declared schema, so no job infers types from
data and a missing column surfaces as an error at planning time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.catalog import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of ``<name>.parquet`` datasets."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables at once, in the order named."""
    return [read_table(spark, tables_dir, name) for name in names]
