"""Toxic passages by maximum-scoring segments.

Every word has a score: the logarithm of how much likelier it is in toxic than
in other documents, smoothed by a Dirichlet prior.  Words that don't differ
significantly share one score, which is slightly negative.  Ordinary words
thus lower a running sum and telling ones raise it.  One linear scan finds all
maximal segments of a document.  By extreme-value theory, the chance that
clean text of the same length has a segment of at least that sum falls
exponentially.  What the segments score beyond chance adds up to the
document's evidence, which labelled documents turn into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.tables import written
from playlytics.llm.words import PUNCTUATION, blocks, n_grams, split_words


@dataclass(frozen=True)
class ToxicityTraining:
    """Parameters: most labelled documents to learn from, log2 of the number of
    hashed words, documents' worth of prior for each word, and the standard
    errors by which a word's log-odds must differ from 0."""

    most_docs: int = 20_000
    bits: int = 20
    prior: float = 5.0
    significance: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Scores by hashed word; the size factor of the extreme-value law of clean
    text, P(sum > x) = 1 - exp(-factor * words * exp(-x)), whose decay is 1 as
    scores are log-odds; offset and slope from evidence to log-odds."""

    scores: np.ndarray
    factor: float
    offset: float
    slope: float


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, sum) of a sequence, in linear time.

    A segment is maximal when no part of it scores more and no longer segment
    with that property contains it.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    up = scores > 0
    first = np.flatnonzero(up & ~np.concatenate([[False], up[:-1]]))
    end = np.flatnonzero(up & ~np.concatenate([up[1:], [False]])) + 1
    # Each candidate: where it begins, where it ends, the sums before it and up to its end,
    # and the nearest earlier candidate that begins at a smaller sum.
    stack: list[tuple[int, int, float, float]] = []
    link: list[int] = []
    for a, b in zip(first.tolist(), end.tolist()):
        low, high = float(total[a]), float(total[b])
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= low:
                j = link[j]
            if j < 0 or stack[j][3] >= high:
                stack.append((a, b, low, high))
                link.append(j)
                break
            a, low = stack[j][0], stack[j][2]
            del stack[j:], link[j:]
    return [(a, b, high - low) for a, b, low, high in stack]


def best_sum(scores: np.ndarray) -> float:
    """The largest sum of a segment; 0 where no word raises the sum."""
    if not len(scores):
        return 0.0
    total = np.cumsum(scores)
    return max(0.0, float((total - np.minimum.accumulate(np.concatenate([[0.0], total[:-1]]))).max()))


def _scanned(texts: list[str | None], model: ToxicityModel):
    """For each text: words, largest segment sum, evidence, and the significant segments."""
    mask = np.uint64(len(model.scores) - 1)
    for i, j in blocks(texts):
        words = split_words(texts[i:j], PUNCTUATION)
        scores = model.scores[words.hash & mask].astype(np.float64)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            best = best_sum(scores[a:b])
            # What chance alone reaches in a clean text of this length.
            chance = max(0.0, float(np.log(model.factor * max(1, int(b - a)))))
            found = [x for x in maximal_segments(scores[a:b]) if x[2] > chance] if best > chance else []
            above = sum(x[2] - chance for x in found) if found else best - chance
            yield int(b - a), best, float(above), [dict(zip(("first_word", "end_word", "sum"), x)) for x in found]


def _evidence(docs: DataFrame, model: ToxicityModel, columns: str) -> DataFrame:
    """``columns`` of ``docs`` with what the scan finds in ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c.split()[0] for c in columns.split(", ")]
    segment = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("sum", pa.float64())])
    kinds = {"n_words": pa.int64(), "best": pa.float64(), "evidence": pa.float64(), "segments": pa.list_(segment)}

    def run(batches):
        for batch in batches:
            found = list(zip(*_scanned(batch["text"].to_pylist(), shared.value))) or [()] * len(kinds)
            new = [pa.array(x, kind) for x, kind in zip(found, kinds.values())]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *new], [*names, *kinds])

    return docs.select(*names, "text").mapInArrow(
        run, f"{columns}, n_words long, best double, evidence double, segments array<struct<first_word:long,end_word:long,sum:double>>"
    )


def _word_counts(labelled: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """How many documents of label 1 and of label 0 hold each hashed word."""

    def run(batches):
        for batch in batches:
            texts, labels = batch["text"].to_pylist(), np.array(batch["label"].to_pylist(), np.int64)
            for i, j in blocks(texts):
                words = split_words(texts[i:j], PUNCTUATION)
                doc = np.repeat(np.arange(j - i), np.diff(words.bounds))
                once = np.unique((doc << bits) + (words.hash & np.uint64((1 << bits) - 1)).astype(np.int64))
                cells, n = np.unique((once & ((1 << bits) - 1)) * 2 + labels[i:j][once >> bits], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    # One row for each hashed word and label at most.
    counted = labelled.select("text", "label").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(2 << bits)
    out[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return out[1::2], out[::2]


def _one_of_each_family(labelled: DataFrame) -> DataFrame:
    """``labelled`` with few of the documents that are copies of each other:
    one for each smallest hash of five neighbouring words.  Otherwise the words of a
    text that is often copied would look telling."""

    def run(batches):
        for batch in batches:
            texts, least = batch["text"].to_pylist(), []
            for i, j in blocks(texts):
                words = split_words(texts[i:j], PUNCTUATION)
                runs = (n_grams(words.hash[a:b], max(1, min(5, int(b - a)))) for a, b in zip(words.bounds[:-1], words.bounds[1:]))
                least += [int(r.min().view(np.int64)) if len(r) else 0 for r in runs]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "label", "text")), pa.array(least, pa.int64())], ["doc_id", "label", "text", "family"])

    marked = labelled.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text").mapInArrow(run, "doc_id long, label int, text string, family long")
    return marked.groupBy("family").agg(F.min(F.struct("doc_id", "label", "text")).alias("doc")).select("doc.*")


def log_odds(toxic: np.ndarray, clean: np.ndarray, how: ToxicityTraining) -> np.ndarray:
    """Log-odds of each word under a symmetric Dirichlet prior that the classes
    share by their size.  Words that don't differ significantly are pooled."""
    share = toxic.sum() / max(1.0, toxic.sum() + clean.sum())
    if not 0 < share < 1:
        return np.full(len(toxic), -1.0, np.float32)
    t, c = toxic + how.prior * share, clean + how.prior * (1 - share)
    odds = np.log(t / c * c.sum() / t.sum())
    plain = np.abs(odds) < how.significance * np.sqrt(1 / t + 1 / c)
    odds[plain] = min(-1e-3, np.log(t[plain].sum() / c[plain].sum() * c.sum() / t.sum()))
    return odds.astype(np.float32)


def train_toxicity(docs: DataFrame, labels: DataFrame, how: ToxicityTraining = ToxicityTraining()) -> ToxicityModel:
    """A model from ``labels`` (doc_id, label 0 or 1) and the texts they belong to.

    Learns from at most ``most_docs`` labelled documents, drawn by a hash.  The
    extreme-value law and the calibration come from scores that each half of
    them gets from the words of the other half.  Without labelled documents of both kinds every score is low.
    """
    drawn = labels.where("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"]).select("doc_id", "label")
    drawn = drawn.orderBy(F.xxhash64("doc_id")).limit(how.most_docs)
    labelled = _one_of_each_family(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    sample = written(labelled.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))), "toxicity")
    counts = [_word_counts(sample.where(F.col("half") == h), how.bits) for h in (0, 1)]
    scores = log_odds(*np.sum(counts, axis=0), how)
    # Each half is scored by the words of the other.
    crossed = [
        _evidence(sample.where(F.col("half") != h), ToxicityModel(log_odds(*counts[h], how), 1.0, 0.0, 1.0), "label int")
        for h in (0, 1)
    ]
    known = crossed[0].union(crossed[1]).select("label", "n_words", "best").toArrow()
    label, words, best = (known[c].to_numpy() for c in ("label", "n_words", "best"))
    if not 0 < label.sum() < len(label):
        return ToxicityModel(scores, 1.0, -5.0, 0.0)
    clean, words = label == 0, np.maximum(1, words)
    factor = float(clean.sum() / np.sum(words[clean] * np.exp(-best[clean])))
    evidence = best - np.maximum(0.0, np.log(factor * words))
    return ToxicityModel(scores, factor, *_logistic(np.clip(evidence, *EVIDENCE), label))


#: Evidence beyond these limits says no more.
EVIDENCE = (-5.0, 15.0)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic regression, by Newton's method with a little shrinkage."""
    design, weights = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (y - p) - 1e-3 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(weights[0]), float(max(0.0, weights[1]))


def _score(evidence: np.ndarray, model: ToxicityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-(model.offset + model.slope * np.clip(evidence, *EVIDENCE))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), n_words and segments (first_word, end_word, sum)
    for every row; a null or empty text has no segments and scores low."""
    found = _evidence(docs.select(F.col("doc_id").cast("long"), "text"), model, "doc_id long")
    evidence = F.greatest(F.lit(EVIDENCE[0]), F.least(F.lit(EVIDENCE[1]), "evidence"))
    score = 1 / (1 + F.exp(-(F.lit(model.offset) + F.lit(model.slope) * evidence)))
    return found.select("doc_id", score.alias("score"), "n_words", "segments")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            evidence = np.array([x[2] for x in _scanned(batch["text"].to_pylist(), shared.value)], np.float64)
            yield batch.filter(pa.array(_score(evidence, shared.value) < threshold))

    return docs.mapInArrow(run, docs.schema)
