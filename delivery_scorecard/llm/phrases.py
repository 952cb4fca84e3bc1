"""Collocations: phrases of two or three words that occur together far more often than apart.

Every shard of the texts counts its phrases in a weighted acyclic automaton. Its sorted phrases are
added one after the other, each adding only the states by which it leaves the one before: a state for
its first two words, which is the prefix, and an arc for a third. The weight of an arc is how often the
phrase ends there, so a prefix occurs as often as the weights in its range add up to. Automata are cut
into ranges of prefixes, the ranges of all shards are united and their weights summed, and phrases
that are too rare are dropped. The parts that a phrase is compared with are looked up in the united
automata: what comes first is a prefix on the phrase's own path, and the rest is a path of its own.

Words are 64-bit hashes that include the language, so the phrases of different languages never meet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .words import Texts, chunks, mixed, word_bytes

#: Fewest occurrences of a phrase.
MIN_COUNT = 10
#: A phrase is dropped if a longer one that contains it has at least this percentage of its occurrences.
CONTAINED_PERCENT = 50
#: Phrases reported per language.
TOP = 2000
#: Score of a phrase whose parts never occur apart.
SCORE_UNIT = 1_000_000

#: Characters that end a piece of text; no phrase goes across them. Words are parted by these and by blanks and tabs.
PIECE_ENDS = b".,;:!?\n\v\f\r"
_IS_WORD = word_bytes(PIECE_ENDS + b" \t")
_IN_PIECE = word_bytes(PIECE_ENDS)

#: Words in a shard, below 2**21 so that three of them fit one number; and paths held while uniting.
SHARD_WORDS, HELD_PATHS = 1 << 20, 1 << 21
_WORD_BITS = 21
#: Ranges of prefixes for each task that unites them; a task holds one range at a time.
RANGES_PER_TASK = 16

WORDS = "word long, lang string, text string, n long"
AUTOMATON = "part int, first array<long>, second array<long>, arcs array<int>, third array<long>, weight array<long>"
PHRASES = "first long, second long, third long, n long, prefix_n long"


def _hashed_words(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, Texts, np.ndarray]]:
    """For runs of rows of (lang, text): the language of each text, the texts, and their words' hashes."""
    langs = pc.fill_null(batch.column(0), "und")
    for row, end, texts in chunks(batch.column(1), lower=True, is_word=_IS_WORD):
        some = langs.slice(row, end - row)
        codes = {lang: zlib.crc32(lang.encode()) + 1 for lang in pc.unique(some).to_pylist()}
        salts = mixed(np.array([codes[lang] for lang in some.to_pylist()], np.uint64))
        yield some, texts, texts.word_hashes() ^ salts[texts.text_of_word()]


def count_words(docs: DataFrame) -> DataFrame:
    """Every word in lower case with its hash, language and occurrences. A missing language is `und`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for langs, texts, hashes in _hashed_words(batch):
                if len(hashes):
                    words, at, n = np.unique(hashes, return_index=True, return_counts=True)
                    # The words and the gaps between them in turn, as one array over the texts' bytes.
                    bounds = np.column_stack((texts.start, texts.end)).ravel()
                    body = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(texts.data)])
                    spelt = pc.ascii_lower(body.take(pa.array(2 * at)).cast(pa.large_string())).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), langs.take(pa.array(texts.text_of_word()[at])), spelt, pa.array(n)],
                                                     names=["word", "lang", "text", "n"])

    return docs.select("lang", "text").mapInArrow(count, WORDS).groupBy("word", "lang", "text").agg(F.sum("n").alias("n"))


def _paths(words: np.ndarray, pieces: np.ndarray, starts: int) -> tuple[np.ndarray, ...]:
    """First, second and third word (0: the piece ends) and occurrences of the distinct phrases that
    begin at the first `starts` words, sorted."""
    known, ids = np.unique(words, return_inverse=True)
    ids = np.append(ids, (0, 0))
    pieces = np.append(pieces, (-1, -1))
    third = np.where(pieces[:-2] == pieces[2:], ids[2:] + 1, 0)
    keys = ((ids[:-2] << 2 * _WORD_BITS) | (ids[1:-1] << _WORD_BITS) | third)[:starts][(pieces[:-2] == pieces[1:-1])[:starts]]
    keys, n = np.unique(keys, return_counts=True)
    low = (1 << _WORD_BITS) - 1
    return known[keys >> 2 * _WORD_BITS], known[(keys >> _WORD_BITS) & low], np.append(np.uint64(0), known)[keys & low], n


def _automata(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """The automaton of sorted phrases, a row for each range of prefixes."""
    part = (mixed(first + mixed(second)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, first, second, third, n = (x[order] for x in (part, first, second, third, n))
    leaves = np.ones(len(n), bool)
    leaves[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (part[1:] != part[:-1])
    state = np.flatnonzero(leaves)
    rows = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    arc_bounds = np.append(rows, len(n)).astype(np.int32)
    state_bounds = np.searchsorted(state, arc_bounds).astype(np.int32)

    def lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))

    return pa.RecordBatch.from_arrays(
        [pa.array(part[rows].astype(np.int32)), lists(state_bounds, first[state].view(np.int64)), lists(state_bounds, second[state].view(np.int64)),
         lists(state_bounds, np.diff(np.append(state, len(n))).astype(np.int32)), lists(arc_bounds, third.view(np.int64)), lists(arc_bounds, n)],
        names=["part", "first", "second", "arcs", "third", "weight"])


def shard_automata(docs: DataFrame, parts: int) -> DataFrame:
    """The phrase counts of every shard of the texts as automata, cut into `parts` ranges of prefixes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pieces, held, last = [], [], 0, 0

        def shards() -> Iterator[pa.RecordBatch]:
            every, piece = np.concatenate(words), np.concatenate(pieces)
            for at in range(0, len(every), SHARD_WORDS):
                paths = _paths(every[at:at + SHARD_WORDS + 2], piece[at:at + SHARD_WORDS + 2], SHARD_WORDS)
                if len(paths[0]):
                    yield _automata(*paths, parts)

        for batch in batches:
            for _, texts, hashes in _hashed_words(batch):
                ended = np.cumsum(~_IN_PIECE[texts.data])[texts.start] if len(hashes) else hashes.view(np.int64)
                piece = ended + texts.text_of_word() + last
                last = int(piece[-1]) + 1 if len(piece) else last
                words.append(hashes)
                pieces.append(piece)
                held += len(hashes)
                if held >= SHARD_WORDS:
                    yield from shards()
                    words, pieces, held = [], [], 0
        if held:
            yield from shards()

    return docs.select("lang", "text").mapInArrow(build, AUTOMATON)


def _united(automata: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """The sorted paths of several automata, with the weights of equal ones summed."""
    first, second, third, n = (np.concatenate(x) for x in zip(*automata))
    order = np.lexsort((third, second, first))
    first, second, third, n = (x[order] for x in (first, second, third, n))
    at = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1])))
    return first[at], second[at], third[at], np.add.reduceat(n, at)


def _frequent(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """The frequent phrases of a united range, each with the occurrences of its first two words."""
    state = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
    prefix_n = np.add.reduceat(n, state)
    on_path = np.repeat(prefix_n, np.diff(np.append(state, len(n))))
    pairs, triples = state[prefix_n >= MIN_COUNT], np.flatnonzero((third != 0) & (n >= MIN_COUNT))
    at = np.concatenate((pairs, triples))
    return pa.RecordBatch.from_arrays(
        [pa.array(first[at]), pa.array(second[at]),
         pa.array(np.concatenate((np.zeros(len(pairs), np.int64), third[triples])), mask=np.arange(len(at)) < len(pairs)),
         pa.array(np.concatenate((on_path[pairs], n[triples]))), pa.array(on_path[at])], names=["first", "second", "third", "n", "prefix_n"])


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent phrases of every range; its automata arrive one after the other."""
    now, held, paths = None, [], 0
    for batch in batches:
        parts, columns = batch.column(0).to_pylist(), batch.columns[1:]
        for row, part in enumerate(parts):
            if part != now and held:
                yield _frequent(*_united(held))
                held, paths = [], 0
            now = part
            first, second, arcs, third, n = (c[row].values.to_numpy() for c in columns)
            held.append((np.repeat(first, arcs), np.repeat(second, arcs), third, n))
            paths += len(n)
            if paths >= HELD_PATHS:
                held, paths = [_united(held)], 0
    if held:
        yield _frequent(*_united(held))


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """Phrases of two and three words (`third` is NULL for two) with MIN_COUNT occurrences n or more."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (shard_automata(docs, tasks * RANGES_PER_TASK).repartition(tasks, "part").sortWithinPartitions("part")
            .mapInArrow(_unite, PHRASES))


def collocations(docs: DataFrame) -> DataFrame:
    """The TOP phrases of each language by how much oftener they occur than their parts do.

    With a, l and r the occurrences of a phrase and of the two parts of a cut, the cut scores
    SCORE_UNIT * a * a / (l * r), rounded down; a phrase has the score, l and r of its lowest cut, the first
    among equals. A phrase is left out if a longer one holds it in CONTAINED_PERCENT of its occurrences.
    n is the number of words in the language. Missing texts are empty; equal rows count each time.
    """
    every = count_words(docs).checkpoint()
    totals = every.groupBy("lang").agg(F.sum("n").alias("total"))
    words = every.where(F.col("n") >= MIN_COUNT)
    phrases = frequent_phrases(docs).checkpoint()
    pairs, triples = phrases.where("third is null"), phrases.where("third is not null")

    longer = reduce(DataFrame.union, [triples.select(*ends, "n") for ends in (("first", "second"), ("second", "third"))]).toDF("first", "second", "n")
    held = longer.groupBy("first", "second").agg(F.max("n").alias("longest_n"))
    pairs = (pairs.join(held, ["first", "second"], "left").where(F.coalesce(100 * F.col("longest_n") < CONTAINED_PERCENT * F.col("n"), F.lit(True)))
             .select("first", "second", "third", "n", "prefix_n", F.lit(None).cast("long").alias("rest_n")))
    rests = phrases.where("third is null").select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("rest_n"))
    candidates = pairs.union(triples.join(rests, ["second", "third"]).select("first", "second", "third", "n", "prefix_n", "rest_n"))

    def spelt(place: str, *further: str) -> DataFrame:
        return words.select(F.col("word").alias(place), F.col("text").alias(f"{place}_text"), F.col("n").alias(f"{place}_n"), *further)

    candidates = candidates.join(spelt("first", "lang"), "first").join(spelt("second"), "second").join(spelt("third"), "third", "left")

    def cut(k: int, left: str, right: str) -> Column:
        # Numbers of 38 digits keep the products exact; a score itself is at most SCORE_UNIT.
        a, l, r = (F.col(c).cast("decimal(18,0)") for c in ("n", left, right))
        score = F.call_function("div", F.lit(SCORE_UNIT).cast("decimal(7,0)") * a * a, l * r)
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    lowest = F.when(F.col("third").isNull(), cut(1, "first_n", "second_n")).otherwise(F.least(cut(1, "first_n", "rest_n"), cut(2, "prefix_n", "third_n")))
    scored = candidates.select("lang", F.concat_ws(" ", "first_text", "second_text", "third_text").alias("phrase"), F.col("n").alias("a"), lowest.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= TOP).join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
