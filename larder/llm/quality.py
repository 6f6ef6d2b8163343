"""A quality classifier: logistic regression on hashed word n-grams.

The model learns online, one document after the other, by follow-the-regularised-leader updates, which keep weights at
zero until there is enough evidence for them. Scoring a text is a sparse dot product of its n-gram shares and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import hash_words, mix, word_lists

FEATURES = 1 << 18
#: At most so many labelled documents are learnt from, chosen by a hash of their ids.
SAMPLE = 20_000
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.1
#: Shares of n-grams are small numbers; this brings them to the size that the learning rates are made for.
SCALE = 16.0


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts' words and word pairs, and the text that each is from.

    Runs of punctuation are words of their own. A pair of equal words is the same feature whatever the word.
    """
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([^\pL\pN\s]+)", r" \1 ")
    words, offsets = word_lists(apart)
    hashes = hash_words(words)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = owner[1:] == owner[:-1]
    pairs = hashes[1:][inside] ^ (hashes[:-1][inside])
    features = np.concatenate([mix(hashes), mix(pairs + np.uint64(1))]) % np.uint64(FEATURES)
    return features.astype(np.int64), np.concatenate([owner, owner[1:][inside]])


class FollowTheLeader:
    """FTRL-proximal logistic regression with a bias, one example at a time."""

    def __init__(self):
        self.z, self.n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        step = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / ALPHA
        self.z[at] += gradient - step * weights
        self.n[at] += gradient**2


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", sample: int = SAMPLE) -> np.ndarray:
    """Weights learnt from ``docs`` that have a label 0 or 1 in ``labels``, at most ``sample`` of them.

    The sample depends on ids alone and is learnt in the order of a hash of the ids, by one task. Without any labelled
    document all weights are 0.
    """
    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FollowTheLeader()
        for batch in batches:
            features, owner = ngrams(batch.column(0))
            order = np.argsort(owner, kind="stable")
            ends = np.cumsum(np.bincount(owner, minlength=batch.num_rows))
            for own, label in zip(np.split(features[order], ends[:-1]), batch.column(1).to_pylist()):
                at, times = np.unique(own, return_counts=True)
                model.learn(np.append(at, FEATURES), np.append(times * (SCALE / max(len(own), 1)), 1.0), label)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype("<f4").tobytes()])], ["weights"])

    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("labelled")).select(
        F.col(text_col).alias("text"), "label", F.xxhash64("labelled").alias("turn"), "labelled")
    found = rows.repartition(1).sortWithinPartitions("turn", "labelled", "label").select("text", "label").mapInArrow(
        run, "weights binary").collect()
    return np.frombuffer(found[0][0], "<f4") if found else np.zeros(FEATURES + 1, "<f4")


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``: how likely label 1 is, 0 to 1.

    Null and empty texts get the score of the bias alone. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, owner = ngrams(batch.column(1))
            sums = np.bincount(owner, shared.value[features], batch.num_rows)
            logit = SCALE * sums / np.maximum(np.bincount(owner, minlength=batch.num_rows), 1) + shared.value[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))],
                                             ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
