"""Rule tables: validation, interval building, binning and score lookup.

A rule table lists inclusive lower edges with a label each; a value falls in the bin of the
greatest edge not above it, and the last bin is open to +inf. Values that fall in no bin
(missing, below the first edge, NaN or +inf) and bins with a negative label get bin 0.

Rule tables are small hand-kept sheets. They are validated with Spark, then their few edges
are read once and compiled into a single CASE expression, which keeps
the binning inside generated code instead of a range join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import RULE_PROBLEMS, SCORED_CATEGORIES

# Problems that make binning or lookup ambiguous; a scoring run stops on any of them.
BLOCKING_PROBLEMS = ("null_label", "null_edge", "repeated_label", "repeated_edge")


class RuleTableError(ValueError):
    """A rule table cannot be used for scoring."""


def _is_missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def table_problems(table: DataFrame, table_name: str, label_col: str, edge_col: str,
                   score_cols: tuple[str, ...]) -> DataFrame:
    """Every problem of one rule table, one row each (see `rule_problems`)."""
    label, edge = F.col(label_col), F.col(edge_col)
    none_s, none_i, none_d = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("double")

    def row(problem: str, column: str, bin_label: Column, value: Column) -> list[Column]:
        return [F.lit(table_name).alias("table_name"), F.lit(problem).alias("problem"),
                F.lit(column).alias("column_name"), bin_label.cast("int").alias("bin_label"),
                value.cast("double").alias("value")]

    parts = [
        table.where(label.isNull()).select(*row("null_label", label_col, none_i, edge)),
        table.where(_is_missing(edge)).select(*row("null_edge", edge_col, label, none_d)),
        (table.where(label.isNotNull()).groupBy(label.alias("l")).count().where("count >= 2")
         .select(*row("repeated_label", label_col, F.col("l"), none_d))),
        (table.where(~_is_missing(edge)).groupBy(edge.alias("e")).count().where("count >= 2")
         .select(*row("repeated_edge", edge_col, none_i, F.col("e")))),
        table.where(label < 0).select(*row("negative_label", label_col, label, none_d)),
    ]
    if score_cols:
        cells = table.select(label.alias("l"), *score_cols).unpivot(
            ["l"], list(score_cols), "column_name", "score")
        parts.append(cells.where(_is_missing(F.col("score"))).select(
            F.lit(table_name).alias("table_name"), F.lit("null_score").alias("problem"),
            "column_name", F.col("l").cast("int").alias("bin_label"), none_d.alias("value")))
    return reduce(DataFrame.unionByName, parts)


def rule_problems(ot_scores: DataFrame, if_scores: DataFrame) -> DataFrame:
    """All problems of both rule tables; no rows means both are valid."""
    out = table_problems(ot_scores, "ot_scores", "ot_bin", "time_dev", SCORED_CATEGORIES).unionByName(
        table_problems(if_scores, "if_scores", "if_bin", "delivered_perc", ("if_score",)))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in RULE_PROBLEMS.fields])


def validated_bins(table: DataFrame, table_name: str, label_col: str, edge_col: str) -> list[tuple[float, int]]:
    """Check a rule table and return its (edge, label) pairs sorted by edge.

    Raises RuleTableError on NULL or repeated labels or edges.
    """
    found = (table_problems(table, table_name, label_col, edge_col, ())
             .where(F.col("problem").isin(*BLOCKING_PROBLEMS)).select("problem").distinct().collect())
    if found:
        raise RuleTableError(f"{table_name}: {', '.join(sorted(r['problem'] for r in found))}")
    return sorted((float(r[1]), int(r[0])) for r in table.select(label_col, edge_col).collect())


@dataclass(frozen=True)
class ScoreRules:
    """A validated pair of rule tables with their bins."""

    ot_scores: DataFrame
    if_scores: DataFrame
    ot_bins: list[tuple[float, int]]
    if_bins: list[tuple[float, int]]


def validated_rules(tables, ot_name: str = "ot_scores", if_name: str = "if_scores") -> ScoreRules:
    """The two named rule tables, checked; raises RuleTableError on NULL or repeated labels or edges."""
    ot, fill = tables[ot_name], tables[if_name]
    return ScoreRules(ot, fill, validated_bins(ot, ot_name, "ot_bin", "time_dev"),
                      validated_bins(fill, if_name, "if_bin", "delivered_perc"))


def assign_bin(x: Column, bins: list[tuple[float, int]]) -> Column:
    """Bin label of `x` by left-closed intervals; 0 when unbinnable or the label is negative.

    The edges are halved at each step, so a table of any length takes few comparisons per row.
    """
    def within(held: list[tuple[float, int]]) -> Column:
        if len(held) == 1:
            return F.lit(max(held[0][1], 0))
        middle = len(held) // 2
        return F.when(x >= F.lit(held[middle][0]), within(held[middle:])).otherwise(within(held[:middle]))

    return (F.when(x.isNull() | F.isnan(x) | (x == F.lit(float("inf"))), F.lit(0))
            .otherwise(within([(float("-inf"), 0), *bins])))


def interval_rows(table: DataFrame, edge_col: str) -> DataFrame:
    """Add lower_edge and upper_edge (the next larger edge, +inf for the largest).

    The window spans the whole rule table, a hand-kept sheet.
    """
    w = Window.orderBy(F.col(edge_col))
    return (table.withColumn("lower_edge", F.col(edge_col))
            .withColumn("upper_edge", F.coalesce(F.lead(edge_col).over(w), F.lit(float("inf")))))


def ot_scores_long(ot_scores: DataFrame, categories: tuple[str, ...] = SCORED_CATEGORIES) -> DataFrame:
    """One row per time bin and category: ot_bin, category_abbr, ot_score (NULL cells kept)."""
    return ot_scores.select("ot_bin", *categories).unpivot(
        ["ot_bin"], list(categories), "category_abbr", "ot_score")


def lookup_on_time_score(df: DataFrame, ot_scores: DataFrame) -> DataFrame:
    """Attach ot_score by (ot_bin, category_abbr); NULL when the pair is not in the table."""
    return df.join(ot_scores_long(ot_scores), ["ot_bin", "category_abbr"], "left")


def lookup_in_full_score(df: DataFrame, if_scores: DataFrame) -> DataFrame:
    """Attach if_score by if_bin; NULL when the bin is not in the table."""
    return df.join(if_scores.select("if_bin", "if_score"), "if_bin", "left")
