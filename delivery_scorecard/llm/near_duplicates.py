"""Exact near-duplicate groups by a metric-space join under the Jaccard distance.

A document is its set of five-word shingles, and the distance is one minus the share of shingles
that two sets have in common. The pivots of the outer partition are single shingles in a fixed
order, rarest first. A document's nearest pivot is its own first shingle; by the triangle
inequality a partner within the distance R can only lie in the regions of the first R * size + 1 of
its shingles, so it is replicated to these. Inside a region the most central member, the one that
shares most regions, becomes the centre and all others are measured against it. What is then linked
to the centre needs no further comparison; the rest choose centres of their own, and again the
triangle inequality spares most members. This goes on until no member is left apart, so no link
between two groups is missed.

Which shingles count as rare only affects speed. Copies share one node, and inside a region no
pair is compared whose members are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import components
from .keys import sized
from .words import Texts, _range_hashes, chunks, mixed, ngram_hashes

SHINGLE_WORDS = 5
#: Two documents link when they share at least this percentage of their joint shingles.
SIMILAR_PERCENT = 75
#: Most frequent shingles that are ordered by frequency; the others come before them.
FREQUENT_SHINGLES, MIN_FREQUENCY = 1 << 20, 10
#: New centres that a region takes in one turn, at most; those left over wait for the next turn.
CENTRES_PER_TURN = 1024


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every text's distinct shingles, in order."""
    words = texts.word_hashes()
    at, hashes = ngram_hashes(words, texts, SHINGLE_WORDS)
    short = np.flatnonzero((texts.word_counts > 0) & (texts.word_counts < SHINGLE_WORDS))
    whole = _range_hashes(words, texts.first_word[short], texts.first_word[short + 1]) ^ texts.word_counts[short].astype(np.uint64)
    text = np.concatenate((texts.text_of_word()[at], short))
    hashes = np.concatenate((hashes, whole))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _nodes(text: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """One number per text that tells its set of shingles."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mixed(hashes + np.uint64(1)), out=sums[1:])
    bounds = np.searchsorted(text, np.arange(count + 1))
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _lists(text: np.ndarray, values: np.ndarray, count: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(count + 1)).astype(np.int32)),
                                    pa.array(values.view(np.int64)))


def _sketches(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Per text, for each of two to four bits a shingle, whether an odd number of shingles falls there.

    Two sketches differ in at most as many bits as their sets differ in shingles.
    """
    bits = np.int64(1) << np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64)
    ends = np.cumsum(bits)
    at = (ends - bits)[text] + (hashes & (bits[text] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(at, minlength=int(bits.sum())).astype(np.uint8) & 1
    offsets = np.append(0, ends // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(odd))])


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose sketches do not rule out that they link."""

    for batch in batches:
        sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
        apart = np.zeros(len(batch), np.int64)
        for i, sides in enumerate(zip(batch.column(4), batch.column(5))):
            small, large = sorted((np.frombuffer(side.as_buffer(), np.uint8) for side in sides), key=len)
            large = np.bitwise_xor.reduce(large.reshape(-1, len(small)), axis=0)
            apart[i] = np.bitwise_count(small ^ large).sum()
        near = pa.array((100 + SIMILAR_PERCENT) * apart <= (100 - SIMILAR_PERCENT) * sizes)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], names=["a", "b"])


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the documents that each is in.

    A shingle counts in the batches where two documents hold it, so little is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_sets(texts)[1] for _, _, texts in chunks(batch.column(0), lower=True)]
            every = np.sort(np.concatenate(found))
            first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else np.zeros(0, int)
            times = np.diff(np.append(first, len(every)))
            yield pa.RecordBatch.from_arrays([pa.array(every[first][times > 1].view(np.int64)), pa.array(times[times > 1])],
                                             names=["shingle", "docs"])

    top = (docs.select("text").mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
           .where(F.col("docs") >= MIN_FREQUENCY).orderBy(F.desc("docs"), "shingle").limit(FREQUENT_SHINGLES).toPandas())
    shingles, times = top["shingle"].to_numpy(np.int64).view(np.uint64), top["docs"].to_numpy(np.int64)
    order = np.argsort(shingles)
    return shingles[order], times[order]


def replicated(docs: DataFrame) -> DataFrame:
    """Every document with its number of shingles, its set's node and sketch, and the pivots it belongs to."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, times = frequent.value
        for batch in batches:
            for row, end, texts in chunks(batch.column(2), lower=True):
                text, hashes = shingle_sets(texts)
                sizes = np.bincount(text, minlength=texts.count)
                nodes = _nodes(text, hashes, texts.count)
                at = np.searchsorted(shingles, hashes)
                known = at < len(shingles)
                known[known] = shingles[at[known]] == hashes[known]
                often = np.zeros(len(hashes), np.int64)
                often[known] = times[at[known]]
                order = np.lexsort((often, text))
                place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                held = place <= np.repeat(sizes * (100 - SIMILAR_PERCENT) // 100, sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], batch.column(1)[row:end], pa.array(sizes), pa.array(nodes),
                     _lists(text[held], hashes[order][held], texts.count), _sketches(text, hashes, sizes)],
                    names=["doc_id", "text_hash", "n_shingles", "node", "pivots", "sketch"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(assign, "doc_id long, text_hash long, n_shingles long, node long, pivots array<long>, sketch binary"))


def _may_link(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Whether two sets can be similar if the shingle at these places is the first they share."""
    return (100 + SIMILAR_PERCENT) * F.least(size_a - place_a, size_b - place_b) >= SIMILAR_PERCENT * (size_a + size_b)


def _measured(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that may link, with their exact distance and whether they do.

    Pairs that sketches show to be apart are left out. For the others, the shingles of one text per
    node are gathered again and sent to the node's pairs.
    """
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = pairs.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(_close, "a long, b long").checkpoint()
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    wanted = (nodes.join(sized(sides.select("node").distinct()), "node")
              .select(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in chunks(batch.column(0), lower=True):
                text, hashes = shingle_sets(texts)
                yield pa.RecordBatch.from_arrays([pa.array(_nodes(text, hashes, texts.count)), _lists(text, hashes, texts.count)],
                                                 names=["node", "shingles"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(c.values.to_numpy(), c.offsets.to_numpy()) for c in (batch.column(2), batch.column(3))]
            shared, joint = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for i in range(len(batch)):
                one, other = (values[bounds[i]:bounds[i + 1]] for values, bounds in sides)
                shared[i] = len(np.intersect1d(one, other, assume_unique=True))
                joint[i] = len(one) + len(other) - shared[i]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(1 - shared / joint), pa.array(100 * shared >= SIMILAR_PERCENT * joint)],
                names=["a", "b", "distance", "linked"])

    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_hash") == F.col("its_hash"))
    sets = (docs.select("text", F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")).join(sized(wanted), same, "left_semi")
            .select("text").mapInArrow(collect, "node long, shingles array<long>"))
    return (sets.join(sized(sides), "node")
            .groupBy("a", "b").agg(F.first(F.when(F.col("node") == F.col("a"), F.col("shingles")), ignorenulls=True).alias("set_a"),
                                   F.first(F.when(F.col("node") == F.col("b"), F.col("shingles")), ignorenulls=True).alias("set_b"))
            .mapInArrow(measure, "a long, b long, distance double, linked boolean").checkpoint())


def _packed(placed: DataFrame, parts: int) -> DataFrame:
    """The pivots of all nodes, in one row per batch and part of the hash range.

    Each row lists its nodes once, with their sizes and how many of its pivots each has, so a pivot
    takes some ten bytes of the shuffle.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, rows = np.unique(batch.column(0).to_numpy(), return_index=True)
            batch = batch.take(pa.array(rows))
            pivots, bounds = batch.column(2).flatten().to_numpy().view(np.uint64), batch.column(2).offsets.to_numpy()
            held = np.diff(bounds)
            row, place = np.repeat(np.arange(len(nodes)), held), np.arange(len(pivots)) - np.repeat(bounds[:-1], held)
            part = (pivots % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, row = part[order], row[order]
            new_part = np.append(True, part[1:] != part[:-1])[:len(part)]
            heads = np.flatnonzero(new_part | np.append(True, row[1:] != row[:-1])[:len(row)])
            starts = np.flatnonzero(new_part)
            of_items = pa.array(np.append(starts, len(part)).astype(np.int32))
            of_nodes = pa.array(np.append(np.searchsorted(heads, starts), len(heads)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[starts]),
                 *(pa.ListArray.from_arrays(of_nodes, pa.array(x)) for x in (
                     nodes[row[heads]], batch.column(1).to_numpy()[row[heads]].astype(np.int32),
                     np.diff(np.append(heads, len(part))).astype(np.int32))),
                 *(pa.ListArray.from_arrays(of_items, pa.array(x)) for x in (
                     (pivots[order] >> np.uint64(32)).astype(np.uint32).view(np.int32), place[order].astype(np.int32)))],
                names=["part", "nodes", "sizes", "held", "pivots", "places"])

    return placed.select("node", "n_shingles", "pivots").mapInArrow(
        pack, "part int, nodes array<long>, sizes array<int>, held array<int>, pivots array<int>, places array<int>")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of the regions that hold more than one node, from all packed rows of a part.

    Of every pivot only the first node is kept in memory, however many follow. Pivots that agree in
    part and upper half count as one, which can only add comparisons.
    """
    pivot, node, size, place = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    sent = np.zeros(0, bool)
    for batch in batches:
        nodes, sizes, held, pivots, places = (batch.column(i).flatten().to_numpy() for i in range(1, 6))
        part = np.repeat(batch.column(0).to_numpy().astype(np.int64), np.diff(batch.column(4).offsets.to_numpy()))
        pivot = np.concatenate((pivot, part << 32 | pivots.view(np.uint32)))
        order = np.argsort(pivot, kind="stable")
        pivot = pivot[order]
        node = np.concatenate((node, np.repeat(nodes, held)))[order]
        size = np.concatenate((size, np.repeat(sizes, held)))[order]
        place = np.concatenate((place, places))[order]
        sent = np.concatenate((sent, np.zeros(len(places), bool)))[order]
        first = np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1])[:len(pivot)])
        if not len(first):
            continue
        many = np.diff(np.append(first, len(pivot)))
        shared = np.logical_or.reduceat(sent | (node != np.repeat(node[first], many)), first)
        out = np.repeat(shared, many) & ~sent
        yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (pivot, node, size, place)], names=["pivot", "node", "size", "place"])
        pivot, node, size, place, sent = pivot[first], node[first], size[first], place[first], shared


def _regions(placed: DataFrame) -> DataFrame:
    """Node, size and smallest place of every member of each region with more than one node.

    Near copies share most of their pivots, so many regions have the same members; these become one.
    """
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = (_packed(placed, parts).repartitionById(parts, F.col("part"))
               .mapInArrow(_shared, "pivot long, node long, size int, place int").checkpoint())
    same = members.groupBy("pivot").agg(F.xxhash64(F.sum(F.xxhash64("node").cast("decimal(38,0)"))).alias("region"))
    return (members.join(same, "pivot").groupBy("region", "node").agg(F.max("size").alias("size"), F.min("place").alias("place"))
            .withColumnRenamed("region", "pivot"))


def _links(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that connect all that any links connect."""
    members = _regions(placed).checkpoint()
    # The more regions a node shares, the more central it is among its near copies.
    members = members.join(members.groupBy("node").agg(F.count(F.lit(1)).alias("weight")), "node").checkpoint()
    row = F.min(F.struct("doc_id", "text_hash", "n_shingles", "sketch")).alias("row")
    nodes = (placed.drop("pivots").join(sized(members.select("node").distinct()), "node").groupBy("node").agg(row)
             .select("node", "row.*").checkpoint())
    centres = (members.groupBy("pivot").agg(F.max(F.struct("weight", "node", "size", "place")).alias("its"))
               .select("pivot", F.col("its.node").alias("centre"), F.col("its.size").alias("centre_size"), F.col("its.place").alias("centre_place")))
    members = members.join(centres, "pivot")
    first = (members.where("node != centre")
             .where(_may_link(F.col("size"), F.col("place"), F.col("centre_size"), F.col("centre_place")))
             .select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct())
    members = members.drop("centre_size", "centre_place")
    measured = _measured(docs, nodes, first)
    links = measured.where("linked").select("a", "b")
    members = (members.join(measured.select(F.col("a").alias("centre"), F.col("b").alias("node"), "distance"), ["centre", "node"], "left")
               .withColumn("turn", F.when(F.col("node") == F.col("centre"), 0)).checkpoint())
    reach, turn = (100 - SIMILAR_PERCENT) / 100 + 1e-9, 1
    while True:
        joined = sized(components(links))
        label = members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        home = joined.toDF("centre", "home")
        label = label.join(home, "centre", "left").withColumn("home", F.coalesce("home", "centre"))
        # Members apart from the first centre's group become centres, ever more of them per turn: one
        # more often connects most of a large group, which then needs no comparisons. Earlier centres
        # have met all others.
        waiting = F.row_number().over(Window.partitionBy("pivot").orderBy(F.desc("weight"), "node"))
        chosen = sized(label.where("component != home AND turn IS NULL").withColumn("waiting", waiting).where(F.col("waiting") <= min(32 ** (turn - 1), CENTRES_PER_TURN))
                       .select("pivot", *(F.col(c).alias(f"its_{c}") for c in ("node", "size", "place", "distance", "component"))))
        if chosen.isEmpty():
            return links
        # Near copies meet in many regions. A member takes each region's new centres as one list, and
        # equal lists count once, so a pair is not made again for every region that holds both.
        theirs = chosen.groupBy("pivot").agg(F.array_sort(F.collect_list(F.struct(*(c for c in chosen.columns if c != "pivot")))).alias("its"))
        meets = F.filter("its", lambda its: (F.col("component") != its["its_component"])
                         & F.coalesce(F.abs(F.col("distance") - its["its_distance"]) <= reach, F.lit(True))
                         & _may_link(F.col("size"), F.col("place"), its["its_size"], its["its_place"]))
        lists = label.where("turn IS NULL").join(theirs, "pivot").select("node", F.transform(meets, lambda its: its["its_node"]).alias("its")).distinct()
        pairs = (lists.select("node", F.explode("its").alias("its_node"))
                 .select(F.least("node", "its_node").alias("a"), F.greatest("node", "its_node").alias("b")).distinct())
        links = links.union(_measured(docs, nodes, pairs).where("linked").select("a", "b"))
        done = chosen.select("pivot", F.col("its_node").alias("node"), F.lit(turn).alias("now"))
        # A region in which nobody waits stays so, as groups only grow.
        members = (members.join(chosen.select("pivot").distinct(), "pivot", "left_semi").join(done, ["pivot", "node"], "left")
                   .withColumn("turn", F.coalesce("turn", "now")).drop("now").checkpoint())
        turn += 1


def _grouped(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, text hash, number of shingles and component of nodes; null without words."""
    placed = replicated(docs).checkpoint()
    held = placed.where("n_shingles > 0")
    joined = (held.select("doc_id", "text_hash", "n_shingles", "node").join(components(_links(docs, held)), "node", "left")
              .withColumn("component", F.coalesce("component", "node")).drop("node"))
    return joined.unionByName(placed.where("n_shingles = 0").select(
        "doc_id", "text_hash", "n_shingles", F.lit(None).cast("long").alias("component")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's number of shingles and its group: the smallest doc_id that links reach.

    Letters A-Z count as lower case. A text of fewer than five words is one shingle; a null text or
    one without words has none and stays alone. Repeated rows are copies of each other. Rows
    without a doc_id take part, and a group of only such rows has no id.
    """
    grouped = _grouped(docs).checkpoint()
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    held = grouped.join(smallest, "component").select("doc_id", "n_shingles", "component_id")
    return held.union(grouped.where("component IS NULL").select("doc_id", "n_shingles", "doc_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with all columns, one of each group: that of the smallest doc_id.

    Of equal rows one stays. Texts without words stay, as they are near nothing.
    """
    chosen = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("chosen")
    grouped = _grouped(docs).checkpoint()
    first = grouped.where("component IS NOT NULL").groupBy("component").agg(chosen).select(
        F.col("chosen.doc_id").alias("kept_id"), F.col("chosen.text_hash").alias("kept_hash"))
    again = grouped.where("component IS NOT NULL").groupBy("doc_id", "text_hash").agg(F.count("*").alias("rows"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    kept = (first.join(again, same).select("kept_id", "kept_hash", "rows")
            .union(grouped.where("component IS NULL").select("doc_id", "text_hash", F.lit(1).cast("long")).distinct()))
    kept = sized(kept)
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("row_id"),
                       F.xxhash64("text").alias("row_hash"))
    held = rows.join(kept, F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_hash") == F.col("kept_hash")))
    once, repeated = held.where("rows = 1"), held.where("rows > 1").dropDuplicates(["row_id", "row_hash"])
    return once.union(repeated).select("row.*")
