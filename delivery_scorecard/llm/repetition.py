"""Quality rules on repetition: how much of a text lies inside repeated lines and word runs.

Repeated runs of several lengths are found with rolling hashes over all texts of a batch at once,
and the characters they cover are measured against all characters in words. The limits are the
ones published for the MassiveText corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import Texts, chunks, mixed, ngram_hashes

#: Largest share of word characters inside second and later occurrences of runs of so many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters inside repeated lines.
LINE_LIMIT = 0.20
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = ("dup_line_share", *(f"dup_{n}_word_share" for n in RUN_LIMITS))
SCHEMA = ("doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", base_failed boolean, kept boolean, "
          + ", ".join(f"{c} double" for c in _SHARES))


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the items that occur again in their text: all occurrences, and all but the first."""
    keys = hashes ^ mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    every, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    every[order[:-1][same]] = True
    return every | later, later


def _covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Flags of the words inside any of the ranges."""
    steps = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Counts, covered shares and verdict of each text."""
    words, text, chars = texts.word_hashes(), texts.text_of_word(), texts.word_chars()
    total = len(words)

    def per_text(weights: np.ndarray) -> np.ndarray:
        return np.bincount(text, weights, texts.count)

    out = {"n_words": texts.word_counts, "word_chars": per_text(chars).astype(np.int64),
           "n_symbols": texts.per_text(np.isin(texts.data, list(SYMBOLS)))}
    line_text, line_hash, first, last = texts.lines()
    later = _repeats(line_text, line_hash)[1]
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=texts.count)
    base = np.maximum(out["word_chars"], 1)
    out["dup_line_share"] = per_text(chars * _covered(total, first[later], last[later])) / base
    at, runs = ngram_hashes(words, texts, 3)
    every = at[_repeats(text[at], runs)[0]]
    repeated = np.zeros(total, bool)
    repeated[every] = True
    out["n_repeat_words"] = per_text(_covered(total, every, every + 3)).astype(np.int64)
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
    out["kept"] = ~out["base_failed"] & (out["dup_line_share"] <= LINE_LIMIT)
    for size, limit in RUN_LIMITS.items():
        at, runs = ngram_hashes(words, texts, size)
        held = repeated[at]  # a run can only repeat where the shorter run does
        at, runs = at[held], runs[held]
        every, later = _repeats(text[at], runs)
        again, repeated = at[later], np.zeros(total, bool)
        repeated[at[every]] = True
        share = per_text(chars * _covered(total, again, again + size)) / base
        out[f"dup_{size}_word_share"] = share
        out["kept"] &= share <= limit
    return out


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Repetition counts and verdict per document, over whole texts.

    `kept` is false for texts of under MIN_WORDS words, for texts half covered by three-word runs
    that occur twice, and for texts over LINE_LIMIT or one of RUN_LIMITS. A null text counts as
    empty and is not kept; repeated rows are judged one by one; other columns are ignored.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in chunks(batch.column(1)):
                found = measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], *(pa.array(found[n]) for n in names[1:])], names=names)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(judge, SCHEMA)
