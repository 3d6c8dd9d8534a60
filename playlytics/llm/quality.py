"""Document quality by supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed to rows of
a table of learned vectors.  A document is the average of its rows, and a
softmax layer turns it into the probability of good quality.  Table and layer
are trained together by stochastic gradient descent.  As the average is linear,
scoring needs only each row's part in the difference of the two outputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.words import WHITE_SPACE, blocks, mixed, split_words


@dataclass(frozen=True)
class QualityTraining:
    """Parameters: most labelled documents to learn from, log2 of the number of
    vectors, their length, lengths of character n-grams in bytes, passes over
    the documents, learning rate and a seed."""

    most_docs: int = 6000
    bits: int = 18
    dimensions: int = 8
    n_grams: tuple[int, ...] = (2, 3, 4)
    passes: int = 4
    rate: float = 0.5
    seed: int = 1


#: Stands for a pair of equal words, whatever the word.
SAME_WORD_TWICE = np.uint64(0x5A3D)


def features(texts: list[str | None], how: QualityTraining) -> Iterator[np.ndarray]:
    """The hashed features of each text, one entry for each occurrence."""
    mask = np.uint32((1 << how.bits) - 1)
    for i, j in blocks(texts):
        words = split_words(texts[i:j], WHITE_SPACE)
        first, second = words.hash[:-1], words.hash[1:]
        pairs = np.where(first == second, SAME_WORD_TWICE, first * np.uint64(3) + second)
        single, pairs = (mixed(x).astype(np.uint32) & mask for x in (words.hash, pairs))
        letters = words.data.astype(np.uint32)
        grams = []
        for n in how.n_grams:
            h = np.full(max(0, len(letters) - n + 1), n, np.uint32)
            for k in range(n):
                h = (h ^ letters[k : k + len(h)]) * np.uint32(0x01000193)
            grams.append((h ^ (h >> np.uint32(15))) & mask)
        at = 1
        for text, a, b in zip(texts[i:j], words.bounds[:-1], words.bounds[1:]):
            size = len((text or "").encode())
            parts = [single[a:b], pairs[a : max(a, b - 1)]]
            parts += [g[at : max(at, at + size - n + 1)] for g, n in zip(grams, how.n_grams)]
            yield np.concatenate(parts)
            at += size + 1


def _trained(texts: list[str], labels: np.ndarray, how: QualityTraining) -> tuple[np.ndarray, float]:
    """Each vector's part in the log-odds of label 1, and the constant part."""
    rng = np.random.default_rng(how.seed)
    vectors = rng.uniform(-1, 1, (1 << how.bits, how.dimensions)).astype(np.float32) / how.dimensions
    output = rng.normal(0, 0.3, (how.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    steps, step = how.passes * len(texts), 0
    for _ in range(how.passes):
        order = rng.permutation(len(texts))
        for i, rows in zip(order, features([texts[k] for k in order], how)):
            rate = how.rate * (1 - step / steps)
            step += 1
            if not len(rows):
                continue
            rows, count = np.unique(rows, return_counts=True)
            weight = (count / count.sum()).astype(np.float32)
            hidden = weight @ vectors[rows]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error = error / error.sum() - np.eye(2, dtype=np.float32)[labels[i]]
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            # Frequent rows get their share of the step; the factor makes up for the many small shares.
            vectors[rows] -= (rate * len(rows)) * np.minimum(weight, 8 / len(rows))[:, None] * back
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def train_quality(docs: DataFrame, labels: DataFrame, how: QualityTraining = QualityTraining()) -> tuple[np.ndarray, float]:
    """A model from ``labels`` (doc_id, label 0 or 1) and the texts they belong to.

    Learns from at most ``most_docs`` labelled documents, drawn by a hash, in
    one task.  Without any, every document scores one half.
    """
    drawn = labels.where("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"]).select("doc_id", "label")
    drawn = drawn.orderBy(F.xxhash64("doc_id")).limit(how.most_docs)

    def run(batches):
        texts, labels = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            labels += batch["label"].to_pylist()
        parts, constant = _trained(texts, np.array(labels), how)
        yield pa.RecordBatch.from_arrays([pa.array([parts.astype("<f4").tobytes()]), pa.array([constant])], ["parts", "constant"])

    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").repartition(1).sortWithinPartitions("doc_id")
    model = sample.select("text", "label").mapInArrow(run, "parts binary, constant double").first()
    if model is None:
        return np.zeros(1 << how.bits, np.float32), 0.0
    return np.frombuffer(model["parts"], "<f4"), model["constant"]


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], how: QualityTraining = QualityTraining()) -> DataFrame:
    """doc_id and score (0 to 1) for every row; a null or empty text gets the constant part's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        parts, constant = shared.value
        for batch in batches:
            found = [parts[f].mean() if len(f) else 0.0 for f in features(batch["text"].to_pylist(), how)]
            scores = 1 / (1 + np.exp(-(np.array(found, np.float64) + constant)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
