"""Turn raw documents into a mixed training corpus, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what is left. ``run`` writes
every stage's result as Parquet under the session's shared checkpoint folder and
reads it back, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from macropanel.llm.decontaminate import remove_benchmark_text
from macropanel.llm.mixing import mix_sources
from macropanel.llm.near_duplicates import drop_near_duplicates
from macropanel.llm.pii import redact_personal_data
from macropanel.llm.toxicity import drop_toxic
from macropanel.session import checkpoint_root


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents scored as toxic; the model learns from the ``labels`` table."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the ``benchmark`` table out of the documents."""
    return remove_benchmark_text(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_personal_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target shares, in blocks of equal length."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the mixed blocks."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
