"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end on a line of words, which is cut into
equal blocks. Slots of the mix are dealt to sources by van der Corput points mapped through the
cumulative number of slots each source may fill, so every stretch of the mix holds the sources
close to their shares. A source's slots, in order, take its blocks in order, starting again at its
first block when all are taken. A slot is never searched for or sorted globally: ranks and line
positions are running totals within small hash ranges plus the totals of the ranges before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .keys import sized

#: Weights of the sources in code-point order, repeating; the mix's size relative to the corpus;
#: and the most often that a source, and so a document, may be repeated.
WEIGHTS, MIX_SIZE, MOST_REPEATS = (3, 1, 2), 1.5, 2
BLOCK_WORDS = 1024
#: Rows that one task puts in order, on average.
RANGE_ROWS = 10_000

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words: the gaps around them, less one."""
    return F.when(text.isNull(), 0).otherwise(F.size(F.split(text, _WORD, -1)) - 1).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, from one row per source with its `source_size`.

    Shares follow the weights; what a source's limit of MOST_REPEATS times its size leaves over
    goes to the others by weight. Sources reach their limit in the order of limit over weight.
    """
    everyone = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS) + 1))
    limited = sizes.select("source", "source_size", weight.cast("double").alias("weight"),
                           (F.col("source_size") * float(MOST_REPEATS)).alias("limit"),
                           (F.sum("source_size").over(everyone) * MIX_SIZE).alias("mix"))
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = limited.withColumns({
        "limits_before": F.sum("limit").over(earlier) - F.col("limit"),
        "weight_left": F.sum("weight").over(everyone) - F.sum("weight").over(earlier) + F.col("weight")})
    full = F.col("limit") / F.col("weight") * F.col("weight_left") + F.col("limits_before") <= F.col("mix")
    level = ((F.col("mix") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everyone))
             / F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everyone))
    return (filled.withColumn("full", full)
            .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level))
            .select("source", "source_size", "target"))


def running_total(rows: DataFrame, group: str, order: str, value: str, ranges: int) -> DataFrame:
    """The rows with `before`: the sum of `value` over the group's rows with a smaller `order`.

    `order` is a long spread evenly over all longs; each of the `ranges` of it is summed apart, so
    a group of any size is spread over many tasks.
    """
    width = (1 << 64) // ranges + 1
    ranged = rows.withColumn("range", F.floor(F.col(order) / F.lit(float(width))))
    totals = (ranged.groupBy(group, "range").agg(F.sum(value).alias("total"))
              .withColumn("ranges_before", F.sum("total").over(Window.partitionBy(group).orderBy("range")) - F.col("total"))
              .select(F.col(group).alias("its_group"), F.col("range").alias("its_range"), "ranges_before"))
    inside = Window.partitionBy(group, "range").orderBy(order, value).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(totals, F.col(group).eqNullSafe(F.col("its_group")) & (F.col("range") == F.col("its_range")))
            .withColumn("before", F.col("ranges_before") + F.sum(value).over(inside) - F.col(value))
            .drop("range", "its_group", "its_range", "ranges_before"))


def schedule(targets: DataFrame) -> DataFrame:
    """Every slot of the mix: its `position` (a long to sort by), source, block, and how many of
    the block's words it takes. A source's last block may be shorter, as may its last slot."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    again = F.greatest(F.round("target").cast("long") - F.col("source_size"), F.lit(0).cast("long"))
    first = F.least(F.round("target").cast("long"), F.col("source_size"))
    slots = (F.ceil(first / BLOCK_WORDS) + F.ceil(again / BLOCK_WORDS)).cast("long")
    dealt = (targets.where(F.col("target") >= 0.5)
             .select("source", blocks.alias("blocks"), first.alias("first"), again.alias("again"), slots.alias("slots"))
             .withColumn("points_before", F.sum("slots").over(Window.orderBy(F.col("source").asc_nulls_last())) - F.col("slots")))
    spread = (dealt.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / RANGE_ROWS))))
              .repartition("source", "part")
              .withColumn("point", F.explode(F.sequence(
                  F.col("points_before") + F.col("part") * RANGE_ROWS,
                  F.col("points_before") + F.least(F.col("slots"), (F.col("part") + 1) * RANGE_ROWS) - 1))))
    # The van der Corput sequence visits point p of 2**64 at the step that is p with its bits reversed.
    position = F.conv(F.reverse(F.lpad(F.bin("point"), 64, "0")), 2, -10).cast("long")
    return spread.withColumns({"position": position, "one": F.lit(1).cast("long")})


def mixed(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, and how many whole copies that makes.

    Null text has no words and is never taken; null is a source of its own, the last. Documents
    are shuffled by a hash of id and text size, so reruns agree. Repeated rows take their own
    places. `copies` counts the passes that take the document's first word.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"),
                       F.xxhash64("text").alias("text_hash"))
    rows = rows.withColumns({"row": F.monotonically_increasing_id(),
                             "shuffled": F.xxhash64("doc_id", "text_hash", "size")}).checkpoint()
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    line = running_total(rows, "source", "shuffled", "size", -(-rows.count() // RANGE_ROWS) or 1)
    planned = schedule(targets)
    slots = running_total(planned, "source", "position", "one", -(-planned.count() // RANGE_ROWS) or 1)
    # The first pass takes the first slots, the second pass starts again at the first block.
    once = F.ceil(F.col("first") / BLOCK_WORDS)
    turn = (F.col("before") >= once).cast("int")
    block = F.col("before") - turn * once
    taken = F.least(F.lit(BLOCK_WORDS), F.when(turn == 0, F.col("first")).otherwise(F.col("again")) - block * BLOCK_WORDS)
    slots = slots.select(F.col("source").alias("slot_source"), block.alias("slot_block"),
                         (block * BLOCK_WORDS + taken).alias("slot_end"))
    start, end = F.col("before"), F.col("before") + F.col("size")
    spans = (line.where("size > 0").select("row", "source", start.alias("start"), end.alias("end"), F.explode(F.sequence(
        F.floor(start / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block")))
    from_word = F.greatest("start", F.col("block") * BLOCK_WORDS)
    to_word = F.least("end", (F.col("block") + 1) * BLOCK_WORDS, "slot_end")
    held = (spans.join(slots, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("slot_block")))
            .groupBy("row").agg(F.sum(F.greatest(to_word - from_word, F.lit(0))).alias("taken"),
                                F.sum(((from_word == F.col("start")) & (to_word > from_word)).cast("long")).alias("copies")))
    nothing = F.lit(0).cast("long")
    targets = targets.withColumnRenamed("source", "of_source")
    return (rows.join(held, "row", "left").join(targets, F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", nothing).alias("taken"),
                    F.coalesce("copies", nothing).alias("copies"), "text_hash"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all columns, each as often as the mix takes it whole.

    Equal rows share their copies evenly. Texts without words are in no block and not in the mix.
    """
    copies = (mixed(docs).groupBy("doc_id", "text_hash").agg(F.round(F.avg("copies")).cast("int").alias("copies"))
              .where("copies > 0").toDF("mixed_id", "mixed_hash", "copies"))
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("row_id"),
                       F.xxhash64("text").alias("row_hash"))
    same = F.col("row_id").eqNullSafe(F.col("mixed_id")) & (F.col("row_hash") == F.col("mixed_hash"))
    return rows.join(sized(copies), same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
