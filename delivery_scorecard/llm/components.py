"""Connected components of a graph given by its links, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links (16 bytes each) that one task handles. A graph of no more is contracted by a single task.
LINKS_PER_TASK = 250_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the links (high, low) of one task, every node with the smallest one that it reaches."""
    links = pa.Table.from_batches(batches, pa.schema([("high", pa.int64()), ("low", pa.int64())]))
    nodes, ends = np.unique(np.concatenate([c.to_numpy() for c in links.columns]), return_inverse=True)
    one, other = ends.reshape(2, -1)
    least = np.arange(len(nodes))
    while (least[one] != least[other]).any():
        low, high = np.minimum(least[one], least[other]), np.maximum(least[one], least[other])
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]
    reached = np.flatnonzero(least != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[reached]), pa.array(nodes[least[reached]])], names=["high", "low"])


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it can reach, for every node of the links (a, b).

    Each turn links a node's larger neighbours, then its smaller ones, to the smallest node around
    it, until every component is a star. Only minima are gathered per node, so a node may have any
    number of neighbours.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct().checkpoint()
    tasks, before = 1 + edges.count() // LINKS_PER_TASK, None
    edges = edges.coalesce(tasks)
    if tasks == 1:
        edges = edges.mapInArrow(_stars, "high long, low long").checkpoint()
    while tasks > 1:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        large = (both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
                 .coalesce(tasks).distinct().coalesce(tasks))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        edges = (small.select("high", "least").union(small.where("low > least").select("low", "least"))
                 .toDF("high", "low").coalesce(tasks).distinct().coalesce(tasks).checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.toDF("node", "component").union(edges.select("low", "low").distinct())
