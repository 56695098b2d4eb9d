"""Toxicity scores by logistic regression over hashed word n-grams.

The model is fitted by FTRL-proximal: every weight has its own learning rate,
and the L1 term leaves only weights that the labels support, so the model is a
short list that fits in every task.  Features are the words, their stems (the
first ``STEM`` bytes, so that endings do not hide a word), word pairs and pairs
with one word between them that occur in a text, each counted once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import NOT_ALPHANUMERIC, hash_words, in_slices, mix, slices

#: Weights of the model; features share one where their hashes meet.
FEATURE_BITS = 22
STEM = 5
_MASK = np.uint64((1 << FEATURE_BITS) - 1)
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Model:
    """The non-zero weights by feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        out[self.features] = self.weights
        return out


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of all words, stems and pairs, repeats included."""
    words, bounds = hash_words(texts, NOT_ALPHANUMERIC)
    stems, _ = hash_words(texts, NOT_ALPHANUMERIC, STEM)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    owners, found = [owner, owner], [words, mix(stems)]
    for distance, factor in ((1, _PAIR), (2, _SKIP)):
        same = owner[distance:] == owner[:-distance]
        owners.append(owner[distance:][same])
        found.append(mix(words[:-distance] * factor + words[distance:])[same])
    return np.concatenate(owners), (np.concatenate(found) & _MASK).astype(np.int64)


def fit_ftrl(examples: list[tuple[np.ndarray, float]], passes: int, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 2.0, l2: float = 1.0) -> Model:
    """Fits weights to (distinct features, label) examples, in the given order."""
    z = np.zeros(1 << FEATURE_BITS)
    n = np.zeros(1 << FEATURE_BITS)
    bias = bias_n = 0.0

    def weights(at):
        zi = z[at]
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for at, label in examples:
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - label
            square = error * error
            z[at] += error - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / alpha * w
            n[at] += square
            bias_n += square
            bias -= error * alpha / (beta + np.sqrt(bias_n))
    kept = np.flatnonzero(np.abs(z) > l1)
    return Model(kept, weights(kept).astype(np.float32), float(bias))


def _leave_out_singles(examples: list) -> None:
    """Leaves out features of one text only.  Two passes move such a feature by
    less than 2, which the L1 term keeps at no weight."""
    texts = np.zeros(1 << FEATURE_BITS, dtype=np.int32)
    for at, _ in examples:
        texts[at] += 1
    for i, (at, label) in enumerate(examples):
        examples[i] = at[texts[at] > 1], label


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, passes: int = 2,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fits the model to the texts of labelled documents.

    ``max_rows`` bounds the labelled documents used (those whose id hashes
    lowest), and with it the one task that fits the model.  Rows without an id,
    label or text are left out.  Without any labelled document every score is 0.
    """
    order = F.xxhash64(F.col(id_col))
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"),
                      order.alias("order"))
              .orderBy("order", "id", "label").limit(max_rows))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"),
                                                           F.col(text_col).alias("text"))
    sample = (texts.join(F.broadcast(chosen), "id").select("order", "label", "text")
              .repartition(1).sortWithinPartitions("order", "label", "text"))

    def fit(batches):
        examples = []
        for batch in in_slices(batches):
            owners, found = _features(batch.column("text"))
            pairs = np.unique((owners << FEATURE_BITS) | found)
            edges = np.searchsorted(pairs, np.arange(batch.num_rows + 1) << FEATURE_BITS)
            at = (pairs & int(_MASK)).astype(np.int32)
            for i, label in enumerate(batch.column("label").to_pylist()):
                examples.append((at[edges[i]:edges[i + 1]], label))
        if examples:
            _leave_out_singles(examples)
            model = fit_ftrl(examples, passes)
            yield pa.record_batch({"feature": pa.array([-1, *model.features.tolist()], pa.int64()),
                                   "weight": pa.array([model.bias, *model.weights.tolist()])})

    rows = sample.mapInArrow(fit, "feature bigint, weight double").toPandas()
    if rows.empty:
        return Model(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32), -np.inf)
    bias = rows["feature"] < 0
    return Model(rows["feature"][~bias].to_numpy(), rows["weight"][~bias].to_numpy(dtype=np.float32),
                 float(rows["weight"][bias].iloc[0]))


def toxicity_scorer(spark: SparkSession, model: Model):
    """A column function that gives the likelihood, 0 to 1, that a whole text is
    toxic.  Null and empty texts get the score of a text without words."""
    shared = spark.sparkContext.broadcast(model)
    dense: list[np.ndarray] = []

    def score_slice(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
        owners, found = _features(texts)
        held = weights[found] != 0
        pairs = np.unique((owners[held] << FEATURE_BITS) | found[held])
        total = bias + np.bincount(pairs >> FEATURE_BITS, weights[pairs & int(_MASK)],
                                   minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -700, 700)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not dense:
            dense.append(shared.value.dense())
        bias = shared.value.bias
        if not len(texts) or not np.isfinite(bias):
            return pa.array(np.zeros(len(texts)))
        return pa.array(np.concatenate([score_slice(texts.slice(start, rows), dense[0], bias)
                                        for start, rows in slices(texts)]))

    return score


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row of ``docs``."""
    score = toxicity_scorer(docs.sparkSession, model)
    return docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("score"))
