"""Approximate nearest neighbours by a hash-prefix forest.

Every tree gives a vector a long string of bits, the sides of random hyperplanes it lies on, and
keeps the strings in a sorted array. A query descends in each tree to the rows that share its
longest prefix, then ascends in all trees at once, to ever shorter prefixes, until it has met enough
candidates, whose exact inner products decide. The bits tell directions only, so vectors of
different length are kept in layers with a forest each, and a query searches them all. Rows are
dealt into blocks with forests of their own, so an index of any size is a matter of more blocks;
queries are dealt into blocks too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows per block of the index and of the queries, on average.
INDEX_ROWS, QUERY_ROWS = 16_384, 4_096
TREES, BITS = 96, 20
#: A query ascends until it has met this many rows per row of the block, the same row counting once
#: per tree. Fewer are enough where near rows lie much nearer than the rest.
MET_SHARE = 0.4
#: Within a layer no vector is shorter than this share of the longest.
LAYER_RATIO = 0.8

SCHEMA = "query_id long, vec_id long, score double"


class Forest:
    """Sorted bit strings of some vectors, by tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS)).astype(np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One number of BITS bits per tree and vector."""
        norms = np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
        sides = (vectors / norms).astype(np.float32) @ self.planes > 0
        return (sides.reshape(len(vectors), TREES, BITS) @ (1 << np.arange(BITS)[::-1])).T

    def candidates(self, queries: np.ndarray, met: int) -> Iterator[np.ndarray]:
        """For each query the rows below the deepest level at which it has met `met` rows."""
        strings = self.strings(queries)
        low = np.zeros((BITS + 1, TREES, len(queries)), np.int32)
        high = np.full_like(low, len(self.vectors))
        for tree, held in enumerate(self.sorted):
            for depth in range(1, BITS + 1):
                free = BITS - depth
                start = strings[tree] >> free << free
                low[depth, tree] = np.searchsorted(held, start)
                high[depth, tree] = np.searchsorted(held, start + (1 << free))
        depth = np.maximum(((high - low).sum(axis=1) >= met).sum(axis=0) - 1, 0)
        for i, d in enumerate(depth):
            found = np.zeros(len(self.vectors), bool)
            for tree in range(TREES if d else 1):
                found[self.order[tree, low[d, tree, i]:high[d, tree, i]]] = True
            yield np.flatnonzero(found)


def layers(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of vectors of similar length, the longest first."""
    lengths = np.maximum(np.linalg.norm(vectors / np.abs(vectors).max(), axis=1), 1e-300)
    layer = np.floor(np.log(lengths / lengths.max()) / np.log(LAYER_RATIO))
    order = np.argsort(layer, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(layer[order])) + 1)


def nearest(index: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The `count` nearest rows of one block found for each query of another."""
    if index.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
    ids, vectors = index["vec_id"].to_numpy(), np.array(index["vector"].tolist(), np.float64)
    asked = np.array(queries["vector"].tolist(), np.float64)
    by_length, out = layers(vectors), []
    forests = [Forest(vectors[held]) for held in by_length]
    for start in range(0, len(asked), 256):
        part = asked[start:start + 256]
        found = zip(*(forest.candidates(part, max(int(MET_SHARE * len(held)), 4 * count * TREES))
                      for held, forest in zip(by_length, forests, strict=True)), strict=True)
        for query_id, query, met in zip(queries["vec_id"].to_numpy()[start:], part, found, strict=False):
            rows = np.concatenate([held[at] for held, at in zip(by_length, met, strict=True)])
            rows = rows[ids[rows] != query_id]
            scores = vectors[rows] @ query
            if len(rows) > count:
                held = scores >= np.partition(scores, -count)[-count]
                rows, scores = rows[held], scores[held]
            best = np.lexsort((ids[rows], -scores))[:count]
            out.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))


def usable(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `vector` in double precision, without vectors that are null, zero, or hold a
    null, NaN or infinite component, and without those whose number of components is not the
    commonest."""
    plain = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0))
    widths = plain.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    return plain.where(F.size("vector") == (widths[0]["width"] if widths else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The `count` rows of largest inner product found for each query, nearest first.

    Both tables have `vec_id` and `embedding`. Ties go to the smaller vec_id, and a query never
    finds its own id. Rows repeated in the index or the queries count once per vec_id.
    """
    index, asked = (usable(t).dropDuplicates(["vec_id"]) for t in (vectors, queries))
    blocks, parts = -(-index.count() // INDEX_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))))

    found = (dealt(index, "block", blocks, "part", parts).groupBy("block", "part")
             .cogroup(dealt(asked, "part", parts, "block", blocks).groupBy("block", "part"))
             .applyInPandas(lambda rows, some: nearest(rows, some, count), SCHEMA))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
