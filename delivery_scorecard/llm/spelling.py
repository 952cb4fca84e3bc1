"""Spelling variants of frequent words, grouped under the commonest spelling.

Letters are hashed to a few symbols, which folds the vocabulary into far fewer reduced words. Every
reduced word is given its full neighbourhood of one deleted, replaced or inserted symbol; joined with
the reduced words that exist, this finds all words that can be one letter apart, and the letters
themselves then decide. A word's form is its commonest neighbour if that is much more frequent, and
following the forms leads to the root that names its group.

Reduced words and their neighbours are 64-bit polynomials over the symbols, so a neighbourhood is
computed without making its strings; two of them falling together only costs a comparison.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest word that is grouped, in letters, and its fewest occurrences.
MIN_LETTERS, MIN_COUNT = 6, 5
#: How many times as frequent as a word its form is.
FORM_RATIO = 5
#: One in so many (document, word) pairs is read with a letter left out, as a typing slip.
SLIP_EVERY = 199
#: Symbols that letters are hashed to. More symbols mean fewer comparisons and larger neighbourhoods.
SYMBOLS = 6

_RUN, _OTHER = re.compile("[a-zÀ-ÿ]+"), re.compile("[^A-Za-zÀ-ÿ]")
#: Characters of a text that are searched at a time, and distinct words that a task holds.
_PART_CHARS, _HELD_WORDS = 1 << 20, 400_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _parts(text: str) -> Iterator[str]:
    """The text with A-Z in lower case, cut between words."""
    at = 0
    while at < len(text):
        cut = _OTHER.search(text, at + _PART_CHARS)
        end = cut.end() if cut else len(text)
        yield text[at:end].encode().lower().decode()
        at = end


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of at least MIN_LETTERS letters with its occurrences n in the whole texts.

    Where SLIP_EVERY divides the crc32 of `<doc_id>:<word>`, the document's occurrences of the word are
    read without the letter at crc32 % length. A missing doc_id counts as empty text, a missing text
    has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen: Counter[str] = Counter()
                for part in _parts(text.as_py() or ""):
                    seen.update(_RUN.findall(part))
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in seen.items():
                    if len(word) >= MIN_LETTERS:
                        code = zlib.crc32(word.encode(), start)
                        if code % SLIP_EVERY == 0:
                            at = code % len(word)
                            word = word[:at] + word[at + 1:]
                        held[word] += n
                if len(held) >= _HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys()), pa.array(held.values(), pa.int64())], names=["word", "n"])
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.char_length("word") >= MIN_LETTERS))


def _symbols(word: str) -> np.ndarray:
    """The letters of a word as symbols 1 to SYMBOLS."""
    return np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size, _BASE))))


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and counts with the code of each one's reduced word."""
    for batch in batches:
        words = [_symbols(word) for word in batch.column(0).to_pylist()]
        powers = _powers(max(map(len, words), default=0))
        codes = np.array([(w * powers[:len(w)]).sum() for w in words], np.uint64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], names=["word", "n", "reduced"])


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes of each reduced word, given by one of its words, and of all within one edit of it."""
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    for batch in batches:
        for reduced, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            symbols = _symbols(word)
            powers = _powers(len(symbols))
            before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols * powers[:-1])))
            after = before[-1] - before
            deleted = before[:-1] + after[1:] * _INVERSE
            replaced = (after[1:] + before[:-1])[:, None] + every * powers[:-1, None]
            inserted = (before + after * _BASE)[:, None] + every * powers[:, None]
            near = np.unique(np.concatenate((deleted, replaced.ravel(), inserted.ravel()))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), reduced)), pa.array(near)], names=["reduced", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of words (word, near, near_n) that one edit turns into each other."""
    reduced = words.mapInArrow(_reduced, "word string, n long, reduced long").checkpoint()
    shapes = reduced.groupBy("reduced").agg(F.min("word").alias("word"))
    meeting = (shapes.mapInArrow(_neighbourhoods, "reduced long, near_reduced long")
               .join(shapes.select(F.col("reduced").alias("near_reduced")), "near_reduced"))
    others = reduced.select(F.col("reduced").alias("near_reduced"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (reduced.drop("n").join(meeting, "reduced").join(others, "near_reduced")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """The last form that each word of (word, form) leads to.

    Every turn doubles the distance followed. Forms grow in frequency by FORM_RATIO, so no chain
    is long and none is a circle.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if reached.where("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word with its form, its root, its occurrences, its number of near words and the
    form's occurrences.

    `form` is the near word of most occurrences, the first in code-point order among equals, if it has
    FORM_RATIO times the word's own; else it is NULL and the word is its own root.
    """
    words = word_counts(docs).where(F.col("n") >= MIN_COUNT).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    around = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    found = words.join(around, "word", "left").withColumn("is_form", -F.col("best.less") >= FORM_RATIO * F.col("n")).checkpoint()
    form = F.when(F.col("is_form"), F.col("best.near"))
    led = roots(found.where("is_form").select("word", form.alias("form")))
    return found.join(led, "word", "left").select(
        "word", form.alias("form"), F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("is_form"), -F.col("best.less")).alias("form_n"))
