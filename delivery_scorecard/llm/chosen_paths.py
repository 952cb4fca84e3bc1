"""Near-duplicate groups by a chosen-path set similarity join.

A document is its set of four-word shingles. Its signature holds, for each of SIGNATURE hash functions,
the token that is smallest under that function; two documents agree on as large a share of these as
their sets have in common. The root of each of TREES trees sends a document to the branch of one of its
tokens. Where a branch holds few documents, all of them are compared. Where it holds many, the most
central one is compared with all others first, which connects large groups of copies; if few are left
apart from it, these are compared with everything in the branch. Else all go on along one or two tokens
chosen by the path so far. Similar documents keep meeting on the way, others part, and the trees are
independent, so a pair that one misses is met in another.

Signatures only spare comparisons; every link is made on the whole sets. Documents of one set are one
node throughout, and two that are connected already are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .words import Texts, _range_hashes, chunks, mixed, ngram_hashes

SHINGLE_WORDS = 4
#: Two documents link when they share at least this percentage of their joint shingles.
SIMILAR_PERCENT = 80
#: Hash functions of a signature, and trees. A pair at the threshold meets in a tree in about half of all
#: cases, so one in several thousand is missed.
SIGNATURE, TREES = 64, 10
#: Pairs that agree on fewer tokens are not compared; a linked pair does so once in 100,000 cases.
MIN_AGREEING = 37
#: Trees in which a document must have company; a linked pair meets in fewer once in 10,000 cases.
MIN_TREES = 3
#: Most documents, and most shingles together, that are compared in full with all others of a branch.
FEW, FEW_SHINGLES = 512, 4_000_000
#: Nodes (8 bytes each) that are sent to all tasks to pick their sets; for more, all sets are shuffled.
SENT_NODES = 100_000
#: Shingles looked at together when sets are compared.
_COLUMNS = 8192

_FACTORS = np.random.default_rng(13).integers(0, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

def _shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every text's distinct shingles, in order. Fewer words than a shingle has
    are one shingle together."""
    words = texts.word_hashes()
    at, hashes = ngram_hashes(words, texts, SHINGLE_WORDS)
    short = np.flatnonzero((texts.word_counts > 0) & (texts.word_counts < SHINGLE_WORDS))
    whole = _range_hashes(words, texts.first_word[short], texts.first_word[short + 1]) ^ texts.word_counts[short].astype(np.uint64)
    text, hashes = np.concatenate((texts.text_of_word()[at], short)), np.concatenate((hashes, whole))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def signatures(docs: DataFrame) -> DataFrame:
    """Every document's number of shingles, a hash `node` that tells its set, and its signature. Without
    words, node and signature are NULL."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in chunks(batch.column(1), lower=True):
                text, hashes = _shingle_sets(texts)
                bounds = np.searchsorted(text, np.arange(texts.count + 1))
                sizes = np.diff(bounds)
                held = np.flatnonzero(sizes)
                tokens = np.zeros((len(held), SIGNATURE), np.int32)
                for k, factor in enumerate(_FACTORS) if len(held) else ():
                    tokens[:, k] = (np.minimum.reduceat(hashes * factor, bounds[held]) >> np.uint64(20)).astype(np.uint32).view(np.int32)
                offsets = np.append(0, np.cumsum(sizes > 0)) * SIGNATURE
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row).cast(pa.int64()), pa.array(sizes), pa.array(_nodes(hashes, bounds), mask=sizes == 0),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens.ravel()), mask=pa.array(sizes == 0))],
                    names=["doc_id", "n_shingles", "node", "signature"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, node long, signature array<int>")


def _nodes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set of hashes, whatever its order."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(hashes + np.uint64(1))))
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The shingles of every document with words, and the node that tells its set.

    Half of each shingle's hash goes to disk. It suffices to compare two sets: two shingles of a pair of
    documents fall together once in thousands of pairs, and then count as one of hundreds.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in chunks(batch.column(0), lower=True):
                text, hashes = _shingle_sets(texts)
                bounds = np.searchsorted(text, np.arange(texts.count + 1))
                halves = pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))
                shingles = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), halves)
                yield pa.RecordBatch.from_arrays([pa.array(_nodes(hashes, bounds)), shingles], names=["node", "shingles"]).filter(pa.array(np.diff(bounds) > 0))

    return docs.select("text").mapInArrow(sets, "node long, shingles array<int>")


def _groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each of some sets the first one that links lead to."""
    sizes = np.array([len(x) for x in sets])
    shingles, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = held > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), _COLUMNS):
        some = slice(*np.searchsorted(column, (first, first + _COLUMNS)))
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[owner[some], column[some] - first] = 1
        shared += holds @ holds.T
    linked = 100 * shared >= SIMILAR_PERCENT * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        least = np.where(linked, group, len(sets)).min(axis=1)
        if (least == group).all():
            return group
        group = least


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar sets of each block; the rows (path, block, node, shingles) of a
    block arrive one after the other."""
    now, nodes, sets = None, [], []

    def links() -> pa.RecordBatch:
        groups = _groups(sets) if len(sets) > 1 else np.zeros(len(sets), int)
        members, ids = np.flatnonzero(groups != np.arange(len(sets))), np.array(nodes, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids[groups[members]]), pa.array(ids[members])], names=["a", "b"])

    for batch in batches:
        shingles = batch.column(3)
        for row, (path, block, node) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
            if (path, block) != now:
                yield links()
                now, nodes, sets = (path, block), [], []
            nodes.append(node)
            sets.append(shingles[row].values.to_numpy())
    yield links()


def _branches(rows: DataFrame) -> DataFrame:
    """The rows of every branch that isn't connected yet, with its most central document, how many are
    connected with that one (`core`), and how many are apart and with how many shingles."""
    centres = (rows.groupBy("path").agg(F.max(F.struct("weight", "node", "label")).alias("centre"), F.min("label").alias("low"), F.max("label").alias("high"))
               .where("low != high").drop("low", "high"))
    rows = rows.join(centres, "path").withColumn("apart", F.col("label") != F.col("centre.label"))
    sizes = rows.groupBy("path").agg(
        F.count_if(~F.col("apart")).alias("core"), F.count_if("apart").alias("others"), F.sum(F.when(F.col("apart"), F.col("n_shingles"))).alias("shingles"),
        F.bit_xor(F.xxhash64("node")).alias("who"))
    few = (F.col("others") <= FEW) & (F.col("shingles") <= FEW_SHINGLES)
    return rows.join(sizes.withColumn("few", few).drop("others", "shingles"), "path")


def _sets_of(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets that a join with `nodes` needs, picked before they are shuffled if the nodes are few."""
    nodes = nodes.distinct().checkpoint()
    return sets.join(F.broadcast(nodes), "node", "left_semi") if nodes.count() <= SENT_NODES else sets


def _compared_in_full(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links from comparing the documents apart with all of their branch. The core is cut into blocks, and
    those apart join each block."""
    # Branches of the same documents, as copies make them in every tree, are compared once.
    once = rows.groupBy("core", "who").agg(F.min("path").alias("path")).select("path")
    blocks = F.ceil(F.col("core") / FEW).cast("int")
    block = F.when(F.col("apart"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), blocks).cast("int")))
    dealt = rows.join(once, "path").select("path", F.explode(block).alias("block"), "node").checkpoint()
    return (dealt.join(_sets_of(dealt.select("node"), sets), "node").select("path", "block", "node", "shingles")
            .repartition("path", "block").sortWithinPartitions("path", "block").mapInArrow(_compared, "a long, b long"))


def _confirmed(pairs: DataFrame, known: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of nodes (a, b, and further columns) that are linked, by their signatures and then by their sets."""
    def sides(table: DataFrame, column: str) -> DataFrame:
        return (pairs.join(table.select(F.col("node").alias("a"), F.col(column).alias("one")), "a")
                .join(table.select(F.col("node").alias("b"), F.col(column).alias("other")), "b"))

    columns = pairs.columns
    agreeing = F.size(F.filter(F.zip_with("one", "other", lambda x, y: x == y), lambda same: same))
    pairs = sides(known, "signature").where(agreeing >= MIN_AGREEING).select(*columns).checkpoint()
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), sets)
    shared = F.size(F.array_intersect("one", "other"))
    return sides(sets, "shingles").where(100 * shared >= SIMILAR_PERCENT * (F.size("one") + F.size("other") - shared)).select(*columns)


def _followed(rows: DataFrame) -> DataFrame:
    """The rows on the branches of the one or two tokens that their path chooses."""
    def branch(turn: int) -> Column:
        chosen = F.pmod(F.xxhash64("path", F.lit(turn)), F.lit(SIGNATURE)).cast("int")
        return F.xxhash64("path", chosen, F.get("signature", chosen))

    two = F.xxhash64("path") % 4 == 0
    return rows.withColumn("path", F.explode(F.when(two, F.array_distinct(F.array(branch(1), branch(2)))).otherwise(F.array(branch(1)))))


def similar_sets(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that connect all groups of similar sets."""
    nodes = signed.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    roots = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda k: F.xxhash64(k, F.get("signature", k)))
    rows = nodes.select("node", F.explode(roots).alias("path")).checkpoint()
    shared = rows.join(rows.groupBy("path").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "path")
    # The more branches a document shares, and with the more others, the more central it is.
    company = shared.groupBy("node").agg(F.count(F.lit(1)).alias("trees"), F.sum("members").alias("weight")).where(F.col("trees") >= MIN_TREES)
    known = nodes.join(company, "node").withColumn("label", F.struct("weight", "node")).checkpoint()
    sets = (shingle_sets(docs).groupBy("node").agg(F.first("shingles").alias("shingles")).join(known.select("node"), "node", "left_semi").checkpoint())
    rows = shared.select("path", "node").join(known.select("node", "n_shingles", "weight", "label"), "node").checkpoint()

    links = [docs.sparkSession.createDataFrame([], "a long, b long")]
    while not rows.isEmpty():
        many = _branches(rows).where("not few and apart")
        pairs = many.select(F.col("centre.node").alias("a"), F.col("node").alias("b"), F.col("centre.label").alias("higher"), "label").distinct().checkpoint()
        if not pairs.isEmpty():
            found = _confirmed(pairs, known, sets).checkpoint()
            links.append(found.select("a", "b"))
            # Labels are joined as their documents are: each takes the highest one that it was linked with.
            up = (found.select(F.least("label", "higher").alias("label"), F.greatest("label", "higher").alias("higher"))
                  .groupBy("label").agg(F.max("higher").alias("higher")))
            rows = rows.join(up, "label", "left").withColumn("label", F.coalesce("higher", "label")).drop("higher")
        met = _branches(rows).checkpoint()
        links.append(_compared_in_full(met.where("few"), sets).checkpoint())
        going_on = met.where("not few").select(*rows.columns).join(known.select("node", "signature"), "node")
        rows = _followed(going_on).drop("signature").checkpoint()
    return reduce(DataFrame.union, links)


def chosen_path_groups(docs: DataFrame) -> DataFrame:
    """Every document with the size of its set, the smallest doc_id of its group, and whether it stays.

    A document without words has no shingles and a group of its own. A missing doc_id never names a group;
    such a row stays only if its group has no other. Equal rows are in one group and all have its doc_id.
    """
    signed = signatures(docs).checkpoint()
    grouped = components(similar_sets(signed, docs))
    ids = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least")).join(grouped, "node", "left")
    ids = ids.withColumn("component", F.coalesce("component", "node")).checkpoint()
    named = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    named = ids.join(named, "component").select("node", "component_id")
    alone = signed.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (signed.where("node is not null").join(named, "node").select("doc_id", "n_shingles", "component_id").union(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
