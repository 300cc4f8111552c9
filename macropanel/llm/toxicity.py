"""Toxicity scores from a factorization machine over hashed terms.

Every distinct term of a text is a feature: its words and the first six and eight
bytes of longer ones, so that inflected forms of an insult share evidence. A
factorization machine adds, to one weight per term, the inner product of the
factor vectors of every pair of terms present, which lets an insult count for more
beside a mention of a group than either does alone.

Only terms whose presence depends on the label take part, by a chi-squared test;
with hundreds of thousands of hashed terms the rest would only fit noise.

The model is fitted on at most ``sample_rows`` labelled documents, chosen by a
hash of their id; scoring covers every document in one pass without a shuffle.
Only the text is ever a feature. Null texts and texts without words get the score
of a text without terms. Labels that are null or without a document are ignored;
without any label of both kinds every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.text import LOWER, RollingHash, find_words, text_blocks

TERM_BITS = 18
FACTORS = 4
SAMPLE_ROWS = 20_000
PREFIX_BYTES = (6, 8)
#: Chi-squared statistic with the label that a term needs to take part.
MIN_ASSOCIATION = 15.0


def text_terms(texts: pa.Array):
    """Yield, for each run of texts, its size and the (text, term) pairs present, in text order."""
    for _, offsets, raw in text_blocks(texts):
        data = LOWER[raw]
        starts, ends, rows = find_words(data, offsets)
        hashing = RollingHash(data)
        hashes, owners = [hashing.of(starts, ends)], [rows]
        for size in PREFIX_BYTES:
            long = np.flatnonzero(ends - starts > size)
            hashes.append(~hashing.of(starts[long], starts[long] + size))
            owners.append(rows[long])
        terms = np.concatenate(hashes) >> np.uint64(64 - TERM_BITS)
        pairs = np.unique((np.concatenate(owners) << TERM_BITS) | terms.astype(np.int64))
        yield len(offsets) - 1, pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


def _sums(values: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of consecutive values by row; rows are ascending and may be missing."""
    total = np.zeros((size, *values.shape[1:]), np.float64)
    if len(rows):
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        total[rows[first]] = np.add.reduceat(values, first, axis=0, dtype=np.float64)
    return total


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


@dataclass
class FactorizationMachine:
    """Bias, one weight and one factor vector per hashed term."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, rows: np.ndarray, terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sums of its factor vectors."""
        vectors = self.factors[terms]
        sums = _sums(vectors, rows, size)
        pairs = (sums**2 - _sums(vectors**2, rows, size)).sum(axis=1) / 2
        return self.bias + _sums(self.weights[terms], rows, size) + pairs, sums

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = [_sigmoid(self.raw(rows, terms, size)[0]) for size, rows, terms in text_terms(texts)]
        return np.concatenate(parts) if parts else np.zeros(0)


def association(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Chi-squared statistic of each term's presence and the label, with Yates's correction."""
    size, count, positive = 1 << TERM_BITS, len(labels), labels.sum()
    seen = np.bincount(np.concatenate(terms), minlength=size)
    marks = np.repeat(labels, [len(t) for t in terms])
    toxic = np.bincount(np.concatenate(terms), marks, minlength=size)
    gap = np.maximum(np.abs(toxic * count - seen * positive) - count / 2, 0)
    return count * gap**2 / np.maximum(seen * (count - seen) * positive * (count - positive), 1)


def fit(terms: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 0.5):
    """Fit by logistic loss with per-parameter step sizes; the same rows give the same model."""
    random = np.random.default_rng(7)
    size = 1 << TERM_BITS
    share = min(max(float(labels.mean()), 1e-3), 1 - 1e-3)
    model = FactorizationMachine(
        float(np.log(share / (1 - share))),
        np.zeros(size, np.float32),
        random.normal(0, 0.01, (size, FACTORS)).astype(np.float32),
    )
    telling = association(terms, labels) >= MIN_ASSOCIATION
    model.factors[~telling] = 0
    terms = [t[telling[t]] for t in terms]
    steps = np.full((size, 1 + FACTORS), 1e-6, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(terms))
        for chosen in np.split(order, range(batch, len(order), batch)):
            rows = np.repeat(np.arange(len(chosen)), [len(terms[i]) for i in chosen])
            ids = np.concatenate([terms[i] for i in chosen])
            if not len(ids):
                continue
            raw, sums = model.raw(rows, ids, len(chosen))
            error = (_sigmoid(raw) - labels[chosen]) / np.sqrt(len(chosen))
            used, place = np.unique(ids, return_inverse=True)
            slope = error[rows]
            pulls = [slope, *(slope[:, None] * (sums[rows] - model.factors[ids])).T]
            gradient = np.stack([np.bincount(place, p, len(used)) for p in pulls], axis=1)
            gradient = np.clip(gradient, -1, 1)
            steps[used] += gradient**2
            change = rate * gradient / np.sqrt(steps[used])
            model.weights[used] -= change[:, 0]
            model.factors[used] -= 0.1 * change[:, 1:]
            model.bias -= rate * float(error.sum()) / np.sqrt(len(chosen))
    return model


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine | None:
    """Fit on at most ``sample_rows`` documents of ``labels`` (``doc_id``, ``toxic``)."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(sample_rows)
    )

    @F.arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        parts = []
        for size, rows, found in text_terms(texts):
            bounds = np.searchsorted(rows, np.arange(size + 1))
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", terms("text").alias("terms"), "toxic")
    table = rows.toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    toxic = table["toxic"].to_numpy().astype(np.float64)
    if len(np.unique(toxic)) < 2:
        return None
    lists = table["terms"].combine_chunks()
    bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    return fit([values[a:b] for a, b in zip(bounds, bounds[1:], strict=False)], toxic)


def toxicity_score(spark: SparkSession, model: FactorizationMachine | None, text: Column) -> Column:
    """Score of a text column, from 0 to 1."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast((model.bias, model.weights, model.factors))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(FactorizationMachine(*shared.value).score(texts), pa.float64())

    return score(text)


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """Documents that score below ``threshold``, with their columns as they are."""
    model = learn_toxicity(documents, labels, **options)
    scored = documents.select(F.struct("*").alias("row"))
    scored = scored.withColumn("score", toxicity_score(documents.sparkSession, model, F.col("row.text")))
    return scored.where(F.col("score") < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its score; a fifth of all ids is held out of the fit."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
