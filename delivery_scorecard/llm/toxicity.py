"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

One weight per feature gives a document its latent score; ordered thresholds on that score split
it into severity grades, so all grades share the weights. Features are words and word beginnings,
which also catches inflected forms. Labels that only say toxic or not are graded by how many
different telling features a toxic document holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .features import BUCKETS, labelled_sample, sums_per_text
from .words import chunks

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 10_000
#: Features kept by the fit: those seen in so many toxic documents, and so much more often there.
MIN_TOXIC_DOCS, MIN_RATE_RATIO = 4, 8.0
#: A toxic document's grade is 1, plus one for each of these counts of telling features it exceeds.
GRADE_COUNTS = (4, 12)
#: Documents with at least this expected severity are called toxic.
MIN_SEVERITY = 0.3

SCHEMA = "doc_id long, severity double, toxic boolean"


class SeverityModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade: the sum over thresholds of the chance to lie above each."""
        return _above(scores, self.thresholds).sum(axis=1)


def _above(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -50, 50)))


def fit_ordinal(docs: list[np.ndarray], grades: np.ndarray, kept: np.ndarray,
                steps: int = 400, rate: float = 0.3, ridge: float = 1e-4) -> SeverityModel:
    """Maximum-likelihood weights of the kept features, and ordered thresholds, by gradient steps."""
    slot = np.full(BUCKETS, -1)
    slot[kept] = np.arange(len(kept))
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    column = slot[np.concatenate(docs)] if docs else np.zeros(0, np.int64)
    row, column = row[column >= 0], column[column >= 0]
    top = max(1, int(grades.max(initial=0)))
    weights, first, gaps = np.zeros(len(kept)), 1.0, np.zeros(top - 1)
    moments = np.zeros(len(kept) + top)
    at = np.arange(len(docs))
    for _ in range(steps):
        thresholds = first + np.concatenate(([0], np.cumsum(np.exp(gaps))))
        scores = np.bincount(row, weights[column], len(docs))
        above = np.hstack([np.ones((len(docs), 1)), _above(scores, thresholds), np.zeros((len(docs), 1))])
        low, high = above[at, grades], above[at, grades + 1]
        slope_low, slope_high, chance = low * (1 - low), high * (1 - high), np.maximum(low - high, 1e-12)
        by_score = (slope_low - slope_high) / chance
        by_threshold = np.array([(slope_high / chance)[grades == k].sum() - (slope_low / chance)[grades == k + 1].sum()
                                 for k in range(top)])
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate((np.bincount(column, by_score[row], len(kept)) / len(docs) - ridge * weights,
                                   by_gap[:1] / len(docs), by_gap[1:] * np.exp(gaps) / len(docs)))
        moments += gradient**2
        step = rate * gradient / np.sqrt(moments + 1e-12)
        weights += step[:len(kept)]
        first += step[len(kept)]
        gaps += step[len(kept) + 1:]
    full = np.zeros(BUCKETS, np.float32)
    full[kept] = weights
    return SeverityModel(full, first + np.concatenate(([0], np.cumsum(np.exp(gaps)))))


def fit_severity(toxic: np.ndarray, docs: list[np.ndarray]) -> SeverityModel:
    """Model from documents' distinct features and their 0/1 labels.

    Without a labelled toxic document, every document gets severity near 0.
    """
    seen = [np.bincount(np.concatenate([d for d, t in zip(docs, toxic, strict=True) if t == k] or [np.zeros(0, int)]),
                        minlength=BUCKETS) for k in (0, 1)]
    rates = [(s + 0.5) / (n + 1) for s, n in zip(seen, ((toxic == 0).sum(), (toxic == 1).sum()), strict=True)]
    kept = np.flatnonzero((seen[1] >= MIN_TOXIC_DOCS) & (rates[1] >= MIN_RATE_RATIO * rates[0]))
    telling = np.zeros(BUCKETS, bool)
    telling[kept] = True
    counts = np.array([telling[d].sum() for d in docs], np.int64)
    grades = np.where(toxic == 1, 1 + sum((counts > c).astype(np.int64) for c in GRADE_COUNTS), 0)
    if not (toxic == 1).any():
        return SeverityModel(np.zeros(BUCKETS, np.float32), np.array([30.0]))
    return fit_ordinal(docs, grades, kept)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every document's whole text, and whether it counts as toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in chunks(batch.column(1), lower=True):
                severity = shared.value.expected(sums_per_text(texts, shared.value.weights))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(severity),
                                                  pa.array(severity >= MIN_SEVERITY)],
                                                 names=["doc_id", "severity", "toxic"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(score, SCHEMA)


def toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Severity of every document, by a model fitted on a bounded sample of the labelled ones.

    A null or empty text has no features and gets the severity of unremarkable text. Labels of
    unknown documents and null labels are ignored; repeated rows are scored one by one.
    """
    return score_severity(docs, fit_severity(*labelled_sample(docs, labels, "toxic", sample_rows)))


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents that the model does not call toxic, with all columns."""
    shared, text_column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [shared.value.expected(sums_per_text(texts, shared.value.weights)) < MIN_SEVERITY
                    for _, _, texts in chunks(batch.column(text_column), lower=True)]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return docs.mapInArrow(keep, docs.schema)
