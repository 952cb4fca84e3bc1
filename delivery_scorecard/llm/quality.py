"""Document quality by co-training two classifiers that see different sides of a document.

The text view sees how the text is written, the metadata view sees its source, language and
length. Each starts from labelled documents, then hands the unlabelled ones it is surest of to the
other as further examples, over several rounds. A view only needs to know how many good and bad
examples fall into each bin of its features, so Spark adds these up over all unlabelled documents.
Both views are calibrated on labelled documents kept aside, and their log-odds are added up to score
the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repetition import _covered, _repeats
from .words import Texts, chunks, ngram_hashes

#: Labelled documents that the models are fitted on, at most.
LABELLED_ROWS = 10_000
ROUNDS = 4
#: Share of the unlabelled documents that a view hands over from either end of its scores, more with
#: every round, and the least certainty that this takes.
HANDED_SHARE, MIN_CERTAINTY = 0.05, 0.9
#: Sure documents are ranked by log-odds in steps of one STEPS-th, up to MOST_ODDS.
STEPS, MOST_ODDS = 4, 12
#: Average examples that each bin is given, so that few real ones don't decide alone.
SMOOTHING = 2.0
#: Documents less likely to be good than this are not kept.
MIN_QUALITY = 0.3
BINS = 12
SOURCES = 256
#: How many of each view's features, the first ones, are codes below SOURCES and not quantities.
CODES = (0, 2)

TEXT_FEATURES = ("words", "word_length", "symbols", "exclamations", "capitals", "digits", "distinct",
                 "repeated", "line_words")
SCHEMA = "doc_id long, text_odds double, metadata_odds double, quality double, kept boolean"


def text_features(texts: Texts) -> np.ndarray:
    """One row per text of how it is written."""
    words, text, chars = texts.word_hashes(), texts.text_of_word(), texts.word_chars()
    count, size = np.maximum(texts.word_counts, 1), np.maximum(texts.per_text(np.ones(len(texts.data))), 1)
    data = texts.data
    at, runs = ngram_hashes(words, texts, 2)
    every = at[_repeats(text[at], runs)[0]]
    lines = np.bincount(texts.lines()[0], minlength=texts.count)
    return np.column_stack([
        np.log1p(texts.word_counts), np.bincount(text, chars, texts.count) / count,
        texts.per_text(np.isin(data, list(b"#*$%&|<>"))) / count, texts.per_text(data == ord("!")) / count,
        texts.per_text((data >= 65) & (data <= 90)) / size, texts.per_text((data >= 48) & (data <= 57)) / size,
        1 - np.bincount(text, _repeats(text, words)[1], texts.count) / count,
        np.bincount(text, _covered(len(words), every, every + 2), texts.count) / count,
        texts.word_counts / np.maximum(lines, 1)])


class View(NamedTuple):
    """An additive model over binned features, with its calibration."""

    edges: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def odds(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of good quality."""
        at = _binned(features, self.edges)
        return self.slope * self.weights[np.arange(at.shape[1]), at].sum(axis=1) + self.shift


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, f, "right") for e, f in zip(edges, features.T, strict=True)])


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _edges(features: np.ndarray, codes: int) -> np.ndarray:
    """Bounds between the bins of each feature: every code has its own bin, quantities have quantiles."""
    inner = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    if codes:
        inner = np.pad(inner, ((0, 0), (0, SOURCES - BINS)), constant_values=np.inf)
        inner[:codes] = np.arange(1, SOURCES)
    return inner


def _slots(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The bins of all features, numbered through."""
    at = _binned(features, edges)
    return at + np.arange(at.shape[1]) * (edges.shape[1] + 1)


def _descend(told: np.ndarray, good: np.ndarray, steps: int, ridge: float) -> tuple[np.ndarray, float]:
    """Weights of the columns and shift of a logistic regression."""
    told = np.column_stack((told, np.ones(len(good))))
    weights, moments = np.zeros(told.shape[1]), 1e-12
    for _ in range(steps):
        gradient = told.T @ (good - _chance(told @ weights)) / max(len(good), 1) - ridge * weights
        moments = moments + gradient**2
        weights = weights + 0.5 * gradient / np.sqrt(moments)
    return weights[:-1], float(weights[-1])


def fit_view(features: np.ndarray, good: np.ndarray, edges: np.ndarray, handed: np.ndarray | float = 0.0,
             steps: int = 300, ridge: float = 1e-3) -> View:
    """An additive model: log-odds of each bin from its bad and good examples, weighted per feature by
    logistic regression, then each bin's weight adjusted to the examples given one by one.

    `handed` adds bad and good examples per bin (two rows) to those. A bin without examples says nothing.
    """
    slots, count = _slots(features, edges), edges.shape[0] * (edges.shape[1] + 1)
    seen = np.array([np.bincount(slots[good == g].ravel(), minlength=count) for g in (0, 1)]) + handed
    seen = seen.reshape(2, edges.shape[0], -1)
    overall = seen.sum(axis=2, keepdims=True) + 1
    share = overall / overall.sum(axis=0)
    bad, fine = np.log((seen + SMOOTHING * share) / share)
    evidence = fine - bad
    weights, shift = _descend(evidence.ravel()[slots], good, steps, ridge)
    start = (weights[:, None] * evidence).ravel()
    weights, moments = start.copy(), 1e-12
    for _ in range(steps):
        error = good - _chance(weights[slots].sum(axis=1) + shift)
        gradient = np.bincount(slots.ravel(), np.repeat(error, len(edges)), count) / max(len(good), 1) - ridge * (weights - start)
        moments = moments + gradient**2
        weights += 0.5 * gradient / np.sqrt(moments)
    return View(edges, weights.reshape(evidence.shape), shift=shift)


def calibrated(view: View, features: np.ndarray, good: np.ndarray) -> View:
    """The view with its log-odds scaled and shifted to fit labels it was not fitted on."""
    raw, slope, shift = view.odds(features), 1.0, 0.0
    for _ in range(500):
        error = good - _chance(slope * raw + shift)
        slope, shift = slope + 0.02 * ((error * raw).mean() - 0.01 * (slope - 1)), shift + 0.5 * error.mean()
    return view._replace(slope=max(slope, 0.0), shift=max(slope, 0.0) * view.shift + shift)


def co_train(labelled: list[np.ndarray], good: np.ndarray,
             hand_over: Callable[[list[View], float], list[np.ndarray]] | None = None,
             rounds: int = ROUNDS) -> tuple[list[View], float]:
    """Both views' calibrated models and the log-odds of good quality among the labelled.

    `labelled` holds one feature matrix per view. `hand_over` takes both models and a share, and
    returns for each view the bad and good examples per bin that the other is surest of. A fifth of
    the labelled documents only serves calibration.
    """
    aside = np.arange(len(good)) % 5 == 0
    edges = [_edges(f, codes) for f, codes in zip(labelled, CODES, strict=True)]
    handed: list = [0.0, 0.0]
    for turn in range(rounds + 1):
        views = [fit_view(f[~aside], good[~aside], e, h) for f, e, h in zip(labelled, edges, handed, strict=True)]
        if hand_over is None:
            break
        if turn < rounds:
            handed = hand_over(views, HANDED_SHARE * (turn + 1))
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    return ([calibrated(v, f[aside], good[aside]) for v, f in zip(views, labelled, strict=True)],
            float(np.log(share / (1 - share))))


def _sure_examples(pool: DataFrame, views: list[View]) -> DataFrame:
    """How many documents that one view (`teacher`) is sure of fall into each bin (`slot`) of the other,
    by the teacher's log-odds in steps (`level`). Slot -1 counts the documents themselves."""
    least, levels = np.log(MIN_CERTAINTY / (1 - MIN_CERTAINTY)), 2 * STEPS * MOST_ODDS + 1
    shared = pool.sparkSession.sparkContext.broadcast(views)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views = shared.value
        widths = [views[1 - k].weights.size + 1 for k in (0, 1)]
        sums = [np.zeros(levels * w, np.int64) for w in widths]
        for batch in batches:
            features = _matrices(batch)
            for k in (0, 1):
                odds = views[k].odds(features[k])
                sure = np.abs(odds) >= least
                level = np.rint(np.clip(odds[sure], -MOST_ODDS, MOST_ODDS) * STEPS).astype(int) + STEPS * MOST_ODDS
                slots = np.column_stack((np.full(len(level), -1), _slots(features[1 - k][sure], views[1 - k].edges))) + 1
                sums[k] += np.bincount((level[:, None] * widths[k] + slots).ravel(), minlength=len(sums[k]))
        for k in (0, 1):
            at = np.flatnonzero(sums[k])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), k)), pa.array(at // widths[k] - STEPS * MOST_ODDS),
                                              pa.array(at % widths[k] - 1), pa.array(sums[k][at])], names=["teacher", "level", "slot", "n"])

    return (pool.select("written", "metadata").mapInArrow(add_up, "teacher long, level long, slot long, n long")
            .groupBy("teacher", "level", "slot").agg(F.sum("n").alias("n")))


def _surest(examples: pd.DataFrame, most: float, slots: int) -> np.ndarray:
    """Bad and good examples per bin from at most `most` documents at either end of a teacher's scores.

    The last level that fits only in part counts with that part of each of its documents.
    """
    out = np.zeros((2, slots))
    for good, sign in ((0, -1), (1, 1)):
        left = most
        for _, rows in sorted(examples[examples.level * sign > 0].groupby("level"), key=lambda found: -sign * found[0]):
            documents = rows.n[rows.slot == -1].sum()
            bins = rows[rows.slot >= 0]
            out[good, bins.slot] += bins.n * min(1.0, left / documents)
            left -= min(left, documents)
    return out


def _metadata(docs: DataFrame) -> list:
    """The metadata view's columns: hashed source and language, and the stated length."""
    return [F.pmod(F.xxhash64("source"), F.lit(SOURCES)).cast("double").alias("source_bucket"),
            F.pmod(F.xxhash64("lang"), F.lit(SOURCES)).cast("double").alias("lang_bucket"),
            F.log1p(F.greatest(F.coalesce(F.col("n_chars"), F.lit(0)), F.lit(0)).cast("double")).alias("stated_length")]


def _matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Both views' features, one row per document, from the last two columns."""
    return [c.flatten().to_numpy().reshape(len(batch), -1) if len(batch) else np.zeros((0, n))
            for c, n in zip(batch.columns[-2:], (len(TEXT_FEATURES), 3), strict=True)]


def _features(docs: DataFrame) -> DataFrame:
    """Both views' features of every document: `written` and `metadata`."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3, 4)])
            for row, end, texts in chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], *(pa.array(list(m), pa.list_(pa.float64())) for m in (text_features(texts), metadata[row:end]))],
                    names=["doc_id", "written", "metadata"])

    return docs.select(F.col("doc_id").cast("long"), "text", *_metadata(docs)).mapInArrow(
        extract, "doc_id long, written array<double>, metadata array<double>")


def quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Chance of good quality for every document's whole text and metadata.

    The models are fitted on at most `labelled_rows` labelled documents, chosen by hash, and
    co-trained with all documents without a label. Null text counts as empty, null metadata as a
    value of its own. Without labelled documents all are judged alike and kept. Repeated rows are
    scored one by one.
    """
    known = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("good")).dropna()
             .groupBy("doc_id").agg(F.min("good").alias("good")))
    features = _features(docs).join(known, "doc_id", "left").checkpoint()
    sample = (features.where("good is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
              .select("good", "written", "metadata").toPandas())
    if len(sample) >= 10:
        pool = features.where("good is null")
        size = pool.count()

        def hand_over(views: list[View], share: float) -> list[np.ndarray]:
            examples = _sure_examples(pool, views).toPandas()
            return [_surest(examples[examples.teacher == 1 - k], share * size, views[k].weights.size) for k in (0, 1)]

        models = co_train([np.array(sample[c].tolist()) for c in ("written", "metadata")], sample.good.to_numpy(float), hand_over)
    else:
        models = [View(np.zeros((n, 0)), np.zeros((n, 1))) for n in (len(TEXT_FEATURES), 3)], 0.0
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views, prior = shared.value
        for batch in batches:
            odds = [v.odds(f) for v, f in zip(views, _matrices(batch), strict=True)]
            chance = _chance(odds[0] + odds[1] - prior)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(odds[0]), pa.array(odds[1]), pa.array(chance), pa.array(chance >= MIN_QUALITY)],
                names=[f.split()[0] for f in SCHEMA.split(", ")])

    return features.select("doc_id", "written", "metadata").mapInArrow(score, SCHEMA)
