"""Packing documents into as few fixed-length training sequences as possible.

A grouping genetic algorithm searches the packings: a child takes whole well-filled sequences from
one parent into the other, sequences holding a document twice dissolve, and the displaced
documents go where they fit best. Documents are dealt into blocks of bounded size; several islands
evolve each block apart and send their best packing on to the next island between epochs.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import chunks

#: Pieces per block, on average.
BLOCK_PIECES = 2000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 8, 4
REMEMBERED_WORDS = 300_000

#: The pre-tokenizer's rule of byte-level encodings, and what it comes to where no two blanks meet:
#: without looking ahead, it is matched in one fast pass.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SINGLE_BLANKS_PATTERN = PATTERN.replace(r"\s+(?!\S)|\s+", r"\s")
BEYOND_LATIN = re.compile("[^\x00-\u024f]")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class TextEncoder:
    """Token ids of texts under a byte-level tokenizer file.

    Latin texts are encoded whole. In others each different word is encoded once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        described = json.loads(self.tokenizer.to_str())
        self.special = [t["content"] for t in described["added_tokens"]]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in described["model"]["vocab"].items()
                 if token not in self.special}
        self.latin, self.latin_single_blanks = (
            tiktoken.Encoding("latin", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for pattern in (PATTERN, SINGLE_BLANKS_PATTERN))
        self.known: dict[str, bytes] = {}

    def _is_latin(self, text: str) -> bool:
        return (text.isascii() or not BEYOND_LATIN.search(text)) and not any(s in text for s in self.special)

    def _word(self, word: str) -> bytes:
        encode = self.latin.encode_ordinary if self._is_latin(word) else self._encode_any
        return array("I", encode(word)).tobytes()

    def _encode_any(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, text: str) -> array:
        """The text's token ids. A token may start with one blank but never spans one, so a text that
        is not Latin is cut before single blanks; one with other runs of blanks is encoded whole."""
        single = "  " not in text and "\n " not in text and text.replace("\n", "").isprintable()
        if self._is_latin(text):
            single = single and " \n" not in text and "\n\n" not in text
            return array("I", (self.latin_single_blanks if single else self.latin).encode_ordinary(text))
        if not single:
            return array("I", self._encode_any(text))
        first, *words = text.split(" ")
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in {w for w in words if w not in self.known}:
            self.known[word] = self._word(" " + word)
        return array("I", b"".join([self._word(first), *map(self.known.__getitem__, words)]))


_encoders: dict[str, TextEncoder] = {}


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of `capacity` with the rest in front."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already fill the cores
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = TextEncoder(tokenizer_path)
        encoder = _encoders[tokenizer_path]
        for batch in batches:
            for row, end, texts in chunks(batch.column(1)):
                body, rows = texts.data.tobytes(), []
                for i, doc_id in enumerate(batch.column(0)[row:end].to_pylist()):
                    ids = encoder.ids(body[texts.offsets[i]:texts.offsets[i + 1]].decode())
                    ids.append(end_id)
                    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b]))
                             for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
                fields = [f.split() for f in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if kind == "int" else pa.int64())
                     for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)], names=[n for n, _ in fields])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: list[list[int]], capacity: int) -> list[list[int]]:
    """The bins with the documents of `order` added, each where it leaves least room."""
    by_room: dict[int, list[int]] = {}
    sizes = lengths.tolist()
    rooms = 0  # bit r is set where some bin has r free places
    for k, held in enumerate(bins):
        room = capacity - sum(map(sizes.__getitem__, held))
        by_room.setdefault(room, []).append(k)
        rooms |= 1 << room
    for item in order.tolist():
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            k, room = len(bins), capacity
            bins.append([])
        bins[k].append(item)
        by_room.setdefault(room - size, []).append(k)
        rooms |= 1 << (room - size)
    return bins


def fills(lengths: np.ndarray, bins: list[list[int]], capacity: int) -> np.ndarray:
    """How full each bin is, from 0 to 1."""
    length = lengths.tolist().__getitem__
    return np.fromiter((sum(map(length, held)) for held in bins), float, len(bins)) / capacity


def quality(lengths: np.ndarray, bins: list[list[int]], capacity: int) -> float:
    """Mean squared fill: of two packings with as many bins, the more uneven one is nearer to saving one."""
    return float((fills(lengths, bins, capacity)**2).sum() / max(len(bins), 1))


def crossed(lengths: np.ndarray, one: list[list[int]], other: list[list[int]], capacity: int,
            random: np.random.Generator) -> list[list[int]]:
    """A packing with some of the fullest bins of `one` put into `other`."""
    fill = fills(lengths, one, capacity)
    chosen = [one[k] for k in np.flatnonzero(random.random(len(one)) < 0.5 * fill**8)]
    placed = np.zeros(len(lengths), bool)
    placed[[i for b in chosen for i in b]] = True
    taken = placed.tolist().__getitem__
    whole, loose = list(map(list, chosen)), []
    for held in other:
        if any(map(taken, held)) or random.random() < 0.02:
            loose += [i for i in held if not placed[i]]
        else:
            whole.append(list(held))
    loose = np.array(loose, int)
    return best_fit(lengths, loose[np.argsort(-lengths[loose], kind="stable")], whole, capacity)


def evolved(lengths: np.ndarray, capacity: int, seed: int, elites: list[list[list[int]]]) -> list[list[int]]:
    """The best packing after GENERATIONS of crossing, starting from the elites and best-fit ones."""
    random = np.random.default_rng(seed)

    def rated(packing: list[list[int]]) -> tuple[float, list[list[int]]]:
        return -quality(lengths, packing, capacity), packing

    people = list(map(rated, elites))
    while len(people) < POPULATION:
        noise = lengths * (1 + 0.1 * len(people) * random.random(len(lengths)))
        people.append(rated(best_fit(lengths, np.argsort(-noise, kind="stable"), [], capacity)))
    people.sort(key=lambda person: person[0])
    least = -(-int(lengths.sum()) // capacity)
    for _ in range(GENERATIONS):
        if len(people[0][1]) <= least:
            break
        a, b = random.choice(POPULATION, 2, replace=False)
        people[-1] = rated(crossed(lengths, people[a][1], people[b][1], capacity, random))
        people.sort(key=lambda person: person[0])
    return people[0][1]


def _evolve_islands(items: DataFrame, capacity: int) -> DataFrame:
    """One epoch on every island of every block. `bin` is the island's own packing so far, and
    `visiting` the one that came from its neighbour; both are null at the start."""

    def epoch(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("item", ignore_index=True)
        elites = [list(block.index.to_series().groupby(block[c]).agg(list)) for c in ("bin", "visiting")
                  if block[c].notna().all()]
        best = evolved(block["length"].to_numpy(), capacity, int(block["island"].iloc[0]) + 7 * len(elites), elites)
        bins = np.zeros(len(block), np.int64)
        for k, held in enumerate(best):
            bins[held] = k
        return block.assign(bin=bins, visiting=None, bins=len(best))

    return items.groupBy("block", "island").applyInPandas(
        epoch, "item long, length long, block long, island int, bin long, visiting long, bins long")


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of every document lies in the packed sequences.

    Only documents longer than `capacity` are cut. A null or empty text is a document of its end
    id alone. Repeated rows are packed once per row; other columns are ignored.
    """
    pieces = (tokenized_pieces(docs, tokenizer_path, capacity, end_id)
              .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    short = pieces.where(F.col("length") < capacity)
    blocks = -(-short.count() // BLOCK_PIECES) or 1
    none = F.lit(None).cast("long")
    islands = (short.select("item", "length", F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"),
                            F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"))
               .withColumns({"bin": none, "visiting": none, "bins": none}))
    for turn in range(EPOCHS):
        if turn:
            guest = islands.select("item", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).cast("int").alias("island"),
                                   F.col("bin").alias("guest"))
            islands = islands.join(guest, ["item", "island"]).withColumn("visiting", F.col("guest")).drop("guest")
        islands = _evolve_islands(islands, capacity).checkpoint()
    best = islands.groupBy("block").agg(F.min(F.struct("bins", "island"))["island"].alias("island"))
    placed = islands.join(best, ["block", "island"]).select("item", (F.col("block") * F.lit(1 << 32) + F.col("bin")).alias("bin"))
    whole = pieces.where(F.col("length") == capacity)
    before = Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    shared = (short.join(placed, "item").withColumn("sequence_id", 2 * F.col("bin"))
              .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))))
    return (shared.drop("bin", "item")
            .unionByName(whole.withColumns({"sequence_id": 2 * F.col("item") + 1, "offset": F.lit(0).cast("long")}).drop("item")))
