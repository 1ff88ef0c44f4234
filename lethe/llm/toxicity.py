"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Reviewers confirm toxic documents; of all the others nobody knows. So the classifier is trained
on positive and unlabelled data with the non-negative risk estimator: the unlabelled documents
count as clean, the share of toxic ones among them (the class prior) is subtracted by means of
the confirmed documents, and the difference is kept from falling below zero, where it would only
reward memorizing. With logistic loss the score estimates the probability of being toxic.

Features are the distinct words of the whole text and their first letters, hashed, so the model is a vector of fixed
size. Language, source and ids are no features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import as_bytes, map_batches, stored
from lethe.llm.positional_index import terms

BUCKETS = 1 << 20
MAX_POSITIVE = 4_000  # training documents of each kind at most; more add little to a weight
MAX_UNLABELLED = 8_000
MIN_POSITIVE = 3  # confirmed documents that must hold a word before it gets a weight,
MIN_EXCESS = 4.0  # and the deviations by which they must exceed its expected number
EPOCHS = 300
STEP = 0.05
DECAY = 1e-4
THRESHOLD = 0.3


def features(text: bytes) -> np.ndarray:
    """The buckets of a text's distinct words and of the beginnings that their forms share."""
    words = set(terms(text))
    marks = words.union([b"4" + w[:4] for w in words if len(w) > 4], [b"5" + w[:5] for w in words if len(w) > 5])
    return np.unique(np.fromiter(map(xxhash.xxh32_intdigest, marks), np.int64, len(marks)) % BUCKETS).astype(np.int32)


class Rows:
    """Documents as a sparse matrix of ones, from the numbers of the columns that each has."""

    def __init__(self, rows: list[np.ndarray]):
        self.count = len(rows)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.concatenate(rows).astype(np.int64)

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.count) + bias

    def gradient(self, by_row: np.ndarray, columns: int) -> np.ndarray:
        """Of the mean over rows: one value for each column, then the bias."""
        return np.append(np.bincount(self.column, by_row[self.row], columns), by_row.sum()) / self.count


@dataclass(frozen=True)
class Model:
    buckets: np.ndarray  # those with a weight, in order
    weights: np.ndarray
    bias: float

    def probability(self, text: bytes) -> float:
        margin = self.bias + self.weights[np.isin(self.buckets, features(text), assume_unique=True)].sum()
        return float(1 / (1 + np.exp(-margin)))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], columns: int, prior: float) -> np.ndarray:
    """A weight for each column, then the bias, that minimize the non-negative risk."""
    prior = min(max(prior, 1e-3), 0.999)
    w = np.zeros(columns + 1)
    w[-1] = np.log(prior / (1 - prior))
    if not positive or not unlabelled:
        return w
    p, u = Rows(positive), Rows(unlabelled)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, EPOCHS + 1):
        sp, su = (1 / (1 + np.exp(-x.margins(w[:-1], w[-1]))) for x in (p, u))
        # Logistic loss: log(1 + exp(-g)) on toxic documents, log(1 + exp(g)) on clean ones.
        clean_risk = -np.log(np.maximum(1 - su, 1e-12)).mean() + prior * np.log(np.maximum(1 - sp, 1e-12)).mean()
        clean = u.gradient(su, columns) - prior * p.gradient(sp, columns)
        g = prior * p.gradient(sp - 1, columns) + clean if clean_risk >= 0 else -clean
        g[:-1] += DECAY * w[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def _sampled(rows: DataFrame, most: int, confirmed: bool) -> DataFrame:
    """At most ``most`` distinct doc_ids, the same ones each time."""
    ids = rows.select("doc_id").where("doc_id is not null").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("confirmed", F.lit(confirmed))


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Only labels of 1 are used as such; the class prior is their share among the labels. Leave out
    of both tables what the model must not see. Without a confirmed document every score is the
    prior. The samples' bounds are MAX_POSITIVE and MAX_UNLABELLED.
    """
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    sample = _sampled(labels.where("toxic = 1"), MAX_POSITIVE, True).unionByName(
        _sampled(documents, MAX_UNLABELLED, False))

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array([features(t) for t in as_bytes(batch.column(1))], pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column(0), found], ["confirmed", "buckets"])

    own = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    read_schema = "confirmed boolean, buckets array<int>"
    rows = stored(map_batches(own.select("confirmed", "text"), read, read_schema), "toxicity-sample")
    toxic, others = rows.agg(F.count_if("confirmed"), F.count_if(~F.col("confirmed"))).first()
    expected = F.col("others") * (toxic / max(others, 1))
    chosen = (
        rows.select("confirmed", F.explode("buckets").alias("bucket")).groupBy("bucket")
        .agg(F.count_if("confirmed").alias("toxic"), F.count_if(~F.col("confirmed")).alias("others"))
        .where((F.col("toxic") >= MIN_POSITIVE) & (F.col("toxic") - expected >= MIN_EXCESS * F.sqrt(expected + 1)))
        .select("bucket").toPandas()
    )
    buckets = np.sort(chosen["bucket"].to_numpy(np.int32))

    def renumber(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [np.flatnonzero(np.isin(buckets, b)).astype(np.int32) for b in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(columns, pa.list_(pa.int32()))], ["confirmed", "buckets"])

    kept = map_batches(rows, renumber, read_schema).toPandas()
    sets = kept.groupby("confirmed")["buckets"].apply(list).to_dict()
    weights = fit(sets.get(True, []), sets.get(False, []), len(buckets), prior)
    return Model(buckets, weights[:-1], float(weights[-1]))


def score(model: Model, text: str = "text") -> Column:
    """The probability that the text in a column is toxic; a null text is empty."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.probability(t) for t in as_bytes(batch)], pa.float64())

    return scores(F.coalesce(text, F.lit("")))
