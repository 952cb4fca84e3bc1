"""Hashed text features for linear models, and bounded labelled samples to fit them on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Texts, _range_hashes, chunks

#: A feature is a bucket of this many: a whole word, or the first bytes of a longer word.
BUCKETS = 1 << 20
PREFIX_BYTES = (5, 6, 7, 8, 9)


def word_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every word, then of the words' beginnings, length by length."""
    text = texts.text_of_word()
    yield text, (texts.word_hashes() % np.uint64(BUCKETS)).astype(np.int64)
    for size in PREFIX_BYTES:
        longer = texts.end - texts.start > size
        start = texts.start[longer]
        hashes = _range_hashes(texts._values, start, start + size) ^ np.uint64(size)
        yield text[longer], (hashes % np.uint64(BUCKETS)).astype(np.int64)


def sums_per_text(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's distinct features."""
    pairs = [text[held] * BUCKETS + bucket[held] for text, bucket in word_features(texts)
             for held in [weights[bucket] != 0]]
    pairs = np.unique(np.concatenate(pairs))
    return np.bincount(pairs // BUCKETS, weights[pairs % BUCKETS], texts.count)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels and distinct features of at most `rows` labelled documents, chosen by a hash of their id.

    One order over all labels keeps each class's share, however many labels there are. A document
    with two labels counts as the higher.
    """
    known = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).dropna()
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in chunks(batch.column(1), lower=True):
                pairs = np.unique(np.concatenate([t * BUCKETS + b for t, b in word_features(texts)]))
                cuts = np.searchsorted(pairs, np.arange(1, texts.count) * BUCKETS)
                found = [x.astype("<i4").tobytes() for x in np.split(pairs % BUCKETS, cuts)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(found, pa.binary())],
                                                 names=["label", "features"])

    held = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(extract, "label int, features binary").toPandas())
    return held["label"].to_numpy(np.int64), [np.frombuffer(x, "<i4") for x in held["features"]]
