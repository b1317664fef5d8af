"""Score texts for toxicity with a sparse logistic regression over hashed words.

Features are the presence of words, of their first letters (so that inflected forms share one), of word
pairs, and of pairs with one word skipped. FTRL-proximal learning gives each feature its own rate and
leaves most weights at zero, so that the model is small enough to send to every task.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from math import exp

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dialsense.llm.common import carried, read_documents, stored
from dialsense.session import table_path

#: At most about so many labelled documents are learned from, chosen by hash.
MOST_LABELLED = 20_000
#: Documents a feature must be in to be learned, and passes over the sample.
LEAST_DOCUMENTS, EPOCHS = 4, 4
#: FTRL-proximal: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.2, 1.0, 1.5, 1.0
#: Letters that stand for a longer word, and words a worker remembers.
STEM, REMEMBERED = 5, 200_000

_APART = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


class _Words(dict):
    """Hashes of words: the whole word's in the lower half, its stem's in the upper one."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh32_intdigest(word) | xxhash.xxh32_intdigest(word[:STEM], 1) << 32
        if len(self) < REMEMBERED:  # frequent words come early
            self[word] = value
        return value


_WORDS = _Words()


def features(text: str | None) -> np.ndarray:
    """Hashed features of a text, as unsigned 32-bit numbers; some may repeat."""
    words = (text or "").lower().encode().translate(_APART).split()
    both = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    word, stem = both.astype(np.uint32), (both >> np.uint64(32)).astype(np.uint32)
    mixed = word * np.uint32(0x9E3779B1)
    return np.concatenate([word, stem, mixed[:-1] ^ word[1:], (mixed[:-2] + np.uint32(0x85EBCA6B)) ^ word[2:]])


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(features(t)).view(np.int32) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"])


def fit(examples: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(feature, weight, bias) of the features that keep a weight."""
    seen = np.zeros(1 << 24, np.uint8)
    for e in examples:
        at = e >> np.uint32(8)
        seen[at] += seen[at] < 255
    for i, e in enumerate(examples):  # in place, as the sample fills much of a worker's memory
        examples[i] = e[seen[e >> np.uint32(8)] >= LEAST_DOCUMENTS]
    names = np.concatenate([*examples, np.empty(0, np.uint32)])
    names.sort()
    names = names[np.append(True, names[1:] != names[:-1])[:len(names)]]
    rows = examples
    for i, e in enumerate(examples):
        rows[i] = np.append(np.searchsorted(names, e), len(names)).astype(np.int32)
    z, root = np.zeros(len(names) + 1), np.zeros(len(names) + 1)  # root: of the summed squares; the last is the bias
    free = np.append(np.full(len(names), L1), 0.0)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = z[at]
        return -np.sign(pull) * np.maximum(np.abs(pull) - free[at], 0.0) / ((BETA + root[at]) / ALPHA + L2)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS if len(examples) else 0):
        for i in order.permutation(len(examples)):
            at = rows[i]
            w = weights(at)
            slope = 1 / (1 + exp(-max(-35.0, min(35.0, w.sum())))) - labels[i]
            old = root[at]
            root[at] = new = np.sqrt(old * old + slope * slope)
            z[at] += slope - (new - old) / ALPHA * w
    w = weights(np.arange(len(names) + 1))
    kept = np.flatnonzero(w[:-1])
    return names[kept], w[kept], float(w[-1])


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels, examples = [], []
    for batch in batches:
        labels += batch.column("toxic").to_pylist()
        lists = batch.column("features")
        values, ends = lists.values.to_numpy().view(np.uint32), lists.offsets.to_numpy()
        examples += [values[a:b].copy() for a, b in zip(ends[:-1], ends[1:])]
    names, weights, bias = fit(examples, np.array(labels, float))
    yield pa.RecordBatch.from_arrays([pa.array([*names.tolist(), None], pa.int64()), pa.array([*weights, bias], pa.float64())], ["feature", "weight"])


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id; such documents are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> tuple[np.ndarray, np.ndarray, float]:
    """A model from about ``most`` labelled documents that aren't held out. A document with both labels is toxic."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(known.count(), 1))
    sample = stored(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)), "labelled-ids")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = stored(texts.select("toxic", "text").mapInArrow(_featurize, "toxic int, features array<int>"), "labelled-features")
    model = found.repartition(1).mapInArrow(_fit_sample, "feature long, weight double").collect()
    bias = next((r["weight"] for r in model if r["feature"] is None), 0.0)
    rest = sorted((r["feature"], r["weight"]) for r in model if r["feature"] is not None)
    return np.array([r[0] for r in rest], np.uint32), np.array([r[1] for r in rest], float), bias


def score_texts(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """(doc, score): each row as a struct, and how likely its text is toxic. A text without words gets the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        names, weights, bias = shared.value
        maybe = np.zeros(1 << 20, bool)
        maybe[names & np.uint32((1 << 20) - 1)] = True
        sums = np.full(len(texts), bias)
        for i, text in enumerate(texts):
            found = features(text)
            found = np.unique(found[maybe[found & np.uint32((1 << 20) - 1)]])
            at = np.minimum(np.searchsorted(names, found), len(names) - 1)
            sums[i] += weights[at[names[at] == found]].sum() if len(found) else 0.0
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return carried(docs, F.pandas_udf(score, DoubleType())(docs["text"]).alias("score"))


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``least`` or more."""
    return score_texts(docs, learn(docs, labels)).where(F.col("score") < least).select("doc.*")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that aren't held out."""
    docs = read_documents(spark, tables_dir)
    scored = score_texts(docs, learn(docs, spark.read.parquet(table_path(tables_dir, "labels"))))
    return scored.select("doc.doc_id", is_held_out(F.col("doc.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
