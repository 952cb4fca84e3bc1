"""Reports over the DE scorecard: averages, totals, rankings, trends and score diagnostics.

Every report aggregates the scorecard lines with map-side partial aggregation before its
shuffle, so a supplier or site holding a large share of the lines costs one partial row per
task, not a hot partition. Window functions only run after that aggregation, over at most one
row per (group, week), and week order comes from a small broadcast week index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar_key, ratio
from ..rules import DE, MarketRules
from ..schemas import SCORED_CATEGORIES
from ..sources.tables import Tables, job_over_tables, scan_calendar
from .de import DE_SCORECARD_SQL, DE_SCORED_LINES_SQL, de_extract, de_scorecard
from .sql_parts import ratio_sql

SCORES = ("ot_score", "if_score", "iq_score", "composite_score")


def _count() -> Column:
    return F.count(F.lit(1))


def _share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def score_averages(scorecard: DataFrame, keys: list[str], *extra: Column) -> DataFrame:
    """Line count and mean part and composite scores per group (NULL keys form groups)."""
    return scorecard.groupBy(*keys).agg(
        _count().alias("line_count"),
        *[F.avg(s).alias(f"avg_{s}") for s in SCORES],
        *extra,
    )


def week_index(calendar: DataFrame) -> DataFrame:
    """Business weeks numbered 1, 2, ... in the order of their earliest calendar day.

    The calendar holds one row per day, so the week list is small; it is numbered by one
    window over the whole list.
    """
    weeks = calendar.groupBy("business_week").agg(F.min("date_key").alias("first_day"))
    numbered = weeks.select("business_week",
                            F.row_number().over(Window.orderBy("first_day")).alias("week_index"))
    return numbered


def supplier_week_scorecard(tables: Tables) -> DataFrame:
    """Mean scores per supplier and business week."""
    return score_averages(de_scorecard(tables), ["supplier", "business_week"])


def supplier_scorecard(tables: Tables) -> DataFrame:
    """Mean scores per supplier over the whole history, with its number of active weeks."""
    return score_averages(de_scorecard(tables), ["supplier"],
                          F.countDistinct("business_week").alias("week_count"))


def dc_week_scorecard(tables: Tables) -> DataFrame:
    """Mean scores per distribution centre and business week."""
    return score_averages(de_scorecard(tables), ["dc", "business_week"])


def category_week_scorecard(tables: Tables) -> DataFrame:
    """Mean scores per product category and business week."""
    return score_averages(de_scorecard(tables), ["category_abbr", "business_week"])


def supplier_dc_scorecard(tables: Tables) -> DataFrame:
    """Mean scores per supplier and distribution centre."""
    return score_averages(de_scorecard(tables), ["supplier", "dc"])


def sku_scorecard(tables: Tables) -> DataFrame:
    """Mean scores per SKU, with the number of suppliers delivering it."""
    return score_averages(de_scorecard(tables), ["sku_code"],
                          F.countDistinct("supplier").alias("supplier_count"))


def supplier_week_quantities(tables: Tables) -> DataFrame:
    """Unit totals per supplier and business week."""
    return de_scorecard(tables).groupBy("supplier", "business_week").agg(
        _count().alias("line_count"),
        F.sum("total_ordered_units").alias("ordered_units"),
        F.sum("total_received_units").alias("received_units"),
        F.sum("rejected_units").alias("rejected_units"),
        F.sum("out_of_spec_units").alias("out_of_spec_units"),
        F.sum("final_usable_units").alias("final_usable_units"),
    )


# Means are compared at 12 decimals when ranking: scores lie in [0, 1], so this is far below
# any real difference and far above the noise of summing doubles in a different order, which
# would otherwise let the partitioning of a run decide a tie.
RANK_DECIMALS = 12


def _ranked_supplier_weeks(tables: Tables) -> DataFrame:
    return (supplier_week_scorecard(tables)
            .where(F.col("supplier").isNotNull() & F.col("avg_composite_score").isNotNull())
            .withColumn("rank_key", F.round("avg_composite_score", RANK_DECIMALS)))


def worst_suppliers_per_week(tables: Tables, k: int = 10) -> DataFrame:
    """The k suppliers with the lowest mean composite score in each business week."""
    w = Window.partitionBy("business_week").orderBy(F.col("rank_key").asc(), F.col("supplier").asc())
    return (_ranked_supplier_weeks(tables).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("business_week", "rank", "supplier", "avg_composite_score", "line_count"))


def supplier_week_rank(tables: Tables) -> DataFrame:
    """Every supplier's rank within its business week, best mean composite score first."""
    ordered = Window.partitionBy("business_week").orderBy(F.col("rank_key").desc())
    whole = Window.partitionBy("business_week")
    return _ranked_supplier_weeks(tables).select(
        "supplier", "business_week", "avg_composite_score",
        F.rank().over(ordered).alias("rank_in_week"),
        F.count(F.lit(1)).over(whole).alias("suppliers_in_week"))


def _supplier_weeks_indexed(tables: Tables, *aggs: Column) -> DataFrame:
    """Per non-NULL supplier and week: the given aggregates and the week's calendar position."""
    sc = de_scorecard(tables).where(F.col("supplier").isNotNull())
    per_week = sc.groupBy("supplier", "business_week").agg(*aggs)
    return per_week.join(week_index(tables.business_calendar), "business_week", "inner")


def supplier_rolling_scorecard(tables: Tables, weeks: int = 4) -> DataFrame:
    """Composite score over the current and the previous `weeks` − 1 calendar weeks."""
    per_week = _supplier_weeks_indexed(
        tables, _count().alias("n"), F.sum("composite_score").alias("s"),
        F.count("composite_score").alias("c"))
    w = Window.partitionBy("supplier").orderBy("week_index").rangeBetween(-(weeks - 1), 0)
    s, c = F.sum("s").over(w), F.sum("c").over(w)
    return per_week.select(
        "supplier", "business_week",
        F.when(c > 0, s / c).alias("rolling_composite"),
        F.sum("n").over(w).alias("rolling_line_count"))


def supplier_week_change(tables: Tables) -> DataFrame:
    """Change of a supplier's mean composite score against its previous active week."""
    per_week = _supplier_weeks_indexed(tables, F.avg("composite_score").alias("avg_composite_score"))
    w = Window.partitionBy("supplier").orderBy("week_index")
    return per_week.select(
        "supplier", "business_week", "avg_composite_score",
        F.lag("business_week").over(w).alias("prev_business_week"),
        (F.col("avg_composite_score") - F.lag("avg_composite_score").over(w)).alias("change"))


def supplier_fill_trend(tables: Tables) -> DataFrame:
    """Per supplier and active week: ordered and received units, the fill ratio (received over
    ordered, ±inf when nothing was ordered) and its change against the previous active week, which
    is NULL between two weeks without orders."""
    per_week = _supplier_weeks_indexed(
        tables, _count().alias("line_count"), F.sum("total_ordered_units").alias("ordered_units"),
        F.sum("total_received_units").alias("received_units"))
    per_week = per_week.withColumn("fill_ratio", ratio("received_units", "ordered_units"))
    w = Window.partitionBy("supplier").orderBy("week_index")
    return per_week.select(
        "supplier", "business_week", "line_count", "ordered_units", "received_units", "fill_ratio",
        F.lag("business_week").over(w).alias("prev_business_week"),
        F.nanvl(F.col("fill_ratio") - F.lag("fill_ratio").over(w), F.lit(None).cast("double")).alias("fill_change"))


def supplier_late_streaks(tables: Tables) -> DataFrame:
    """Each supplier's longest run of consecutive calendar weeks that were late on average."""
    per_week = _supplier_weeks_indexed(tables, F.avg("time_dev_hours").alias("mean_dev"))
    late = per_week.where(F.col("mean_dev") > 0)
    by_week = Window.partitionBy("supplier").orderBy("week_index")
    runs = (late.withColumn("run", F.col("week_index") - F.row_number().over(by_week))
            .groupBy("supplier", "run")
            .agg(_count().cast("int").alias("longest_streak"),
                 F.max("week_index").alias("end_index"),
                 F.max_by("business_week", "week_index").alias("streak_end_week")))
    best = Window.partitionBy("supplier").orderBy(F.col("longest_streak").desc(), F.col("end_index").desc())
    return (runs.withColumn("pick", F.row_number().over(best)).where(F.col("pick") == 1)
            .select("supplier", "longest_streak", "streak_end_week"))


def dc_category_pivot(tables: Tables) -> DataFrame:
    """Mean composite score of each scored category, one column per category, per centre."""
    sc = de_scorecard(tables)
    return sc.groupBy("dc").agg(*[
        F.avg(F.when(F.col("category_abbr") == c, F.col("composite_score"))).alias(c)
        for c in SCORED_CATEGORIES])


def de_week_totals(tables: Tables) -> DataFrame:
    """Lines, suppliers, units and mean composite score per business week."""
    return de_scorecard(tables).groupBy("business_week").agg(
        _count().alias("line_count"),
        F.countDistinct("supplier").alias("supplier_count"),
        F.sum("total_ordered_units").alias("ordered_units"),
        F.sum("total_received_units").alias("received_units"),
        F.avg("composite_score").alias("avg_composite_score"))


def ot_bin_distribution(tables: Tables) -> DataFrame:
    """Scored lines per category and on-time bin, and how many received nothing."""
    return (de_scorecard(tables, keep_bins=True).groupBy("category_abbr", "ot_bin")
            .agg(_count().alias("line_count"),
                 F.count_if(F.col("total_received_units") == 0).alias("received_zero_count")))


def if_bin_distribution(tables: Tables) -> DataFrame:
    """Scored lines and units per in-full bin."""
    return (de_scorecard(tables, keep_bins=True).groupBy("if_bin")
            .agg(_count().alias("line_count"),
                 F.sum("total_ordered_units").alias("ordered_units"),
                 F.sum("total_received_units").alias("received_units")))


def over_delivered_lines(tables: Tables) -> DataFrame:
    """Scored lines that received more units than ordered, with the surplus."""
    sc = de_scorecard(tables)
    return (sc.where(F.col("total_received_units") > F.col("total_ordered_units"))
            .select("business_week", "supplier", "po_number", "sku_code", "total_ordered_units",
                    "total_received_units",
                    (F.col("total_received_units") - F.col("total_ordered_units")).alias("surplus_units")))


def undelivered_lines(tables: Tables) -> DataFrame:
    """Eligible order lines with no recorded arrival (scored as never delivered)."""
    return (de_extract(tables).where(F.col("actual_delivery_date_time").isNull())
            .select("po_number", "supplier", "sku_code", "delivery_date_time_start",
                    "total_ordered_units", "total_received_units"))


def unscored_lines(tables: Tables) -> DataFrame:
    """Scorecard lines without a composite score, with their bins and the reason."""
    sc = de_scorecard(tables, keep_bins=True).where(F.col("composite_score").isNull())
    cat = F.col("category_abbr")
    reason = (F.when(cat.isNull() | ~cat.isin(list(SCORED_CATEGORIES)), "unknown_category")
              .when(F.col("ot_score").isNull(), "missing_ot_score")
              .otherwise("missing_if_score"))
    return sc.select("po_number", "supplier", "business_week", "sku_code", "category_abbr",
                     "ot_bin", "if_bin", reason.alias("reason"))


def order_level_otif(tables: Tables) -> DataFrame:
    """Each order judged as a whole: on time and in full only when every line is."""
    agg = de_scorecard(tables).groupBy("po_number").agg(
        F.max("supplier").alias("supplier"), F.max("dc").alias("dc"),
        F.max("business_week").alias("business_week"),
        _count().alias("line_count"),
        F.count_if(F.col("time_dev_hours") == 0).alias("on_time_lines"),
        F.count_if(F.col("delivered_perc") >= 1).alias("in_full_lines"))
    on_time = F.col("on_time_lines") == F.col("line_count")
    in_full = F.col("in_full_lines") == F.col("line_count")
    return agg.select("po_number", "supplier", "dc", "business_week", "line_count", "on_time_lines",
                      "in_full_lines", on_time.alias("order_on_time"), in_full.alias("order_in_full"),
                      (on_time & in_full).alias("order_otif"))


def scorecard_grouping_sets(tables: Tables) -> DataFrame:
    """Composite score by centre and category, with subtotals and a grand total."""
    cube = de_scorecard(tables).cube("dc", "category_abbr").agg(
        F.grouping_id().alias("gid"),
        _count().alias("line_count"),
        F.count("composite_score").alias("scored_lines"),
        F.avg("composite_score").alias("avg_composite_score"))
    level = (F.when(F.col("gid") == 0, "dc_category").when(F.col("gid") == 1, "dc")
             .when(F.col("gid") == 2, "category").otherwise("total"))
    return cube.select(level.alias("level"), "dc", "category_abbr", "line_count", "scored_lines",
                       "avg_composite_score")


def supplier_activity_span(tables: Tables) -> DataFrame:
    """When each supplier was first and last scored, and in how many weeks and orders."""
    return de_scorecard(tables).groupBy("supplier").agg(
        F.min("delivery_date_time_start").alias("first_window_start"),
        F.max("delivery_date_time_start").alias("last_window_start"),
        F.countDistinct("business_week").alias("active_weeks"),
        F.countDistinct("po_number").alias("order_count"),
        _count().alias("line_count"))


def supplier_share_per_dc(tables: Tables, top: int = 5) -> DataFrame:
    """The suppliers with most ordered units in each centre and their share of its units."""
    per = de_scorecard(tables).groupBy("dc", "supplier").agg(
        F.sum("total_ordered_units").alias("ordered_units"))
    dc_total = F.sum("ordered_units").over(Window.partitionBy("dc"))
    order = Window.partitionBy("dc").orderBy(F.col("ordered_units").desc(), F.col("supplier").asc_nulls_last())
    ranked = (per.withColumn("dc_ordered_units", dc_total)
              .withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= top))
    return ranked.select("dc", "rank", "supplier", "ordered_units", "dc_ordered_units",
                         _share(F.col("ordered_units"), F.col("dc_ordered_units")).alias("share"))


def supplier_peer_comparison(tables: Tables) -> DataFrame:
    """Each supplier's mean composite score beside that of its peers: for every line, the other suppliers'
    mean at the same centre in the same category.

    Lines without peers are left out of both means. NULL is a supplier of its own. All sums are taken per
    centre, category and supplier first, so no line meets another.
    """
    own = de_scorecard(tables).where("composite_score is not null").groupBy("dc", "category_abbr", "supplier").agg(
        _count().alias("n"), F.sum("composite_score").alias("score"))
    place = Window.partitionBy("dc", "category_abbr")
    others = F.sum("n").over(place) - F.col("n")
    peers = own.withColumns({"others": others, "others_score": F.sum("score").over(place) - F.col("score")})
    compared = F.col("others") > 0
    lines = F.sum(F.when(compared, F.col("n")).otherwise(0))
    return peers.groupBy("supplier").agg(
        F.sum("n").alias("line_count"), lines.alias("compared_lines"),
        _share(F.sum(F.when(compared, F.col("score"))), lines).alias("avg_composite_score"),
        _share(F.sum(F.when(compared, F.col("n") * F.col("others_score") / F.col("others"))), lines).alias("avg_peer_score"))


def weekday_lateness(tables: Tables) -> DataFrame:
    """Mean time deviation and on-time share per centre and weekday of the window start."""
    sc = de_scorecard(tables).withColumn("weekday", F.date_format("delivery_date_time_start", "EEE"))
    agg = sc.groupBy("dc", "weekday").agg(
        _count().alias("line_count"),
        F.avg("time_dev_hours").alias("avg_time_dev_hours"),
        F.count_if(F.col("time_dev_hours") == 0).alias("on_time"),
        F.count("time_dev_hours").alias("timed"))
    return agg.select("dc", "weekday", "line_count", "avg_time_dev_hours",
                      _share(F.col("on_time"), F.col("timed")).alias("on_time_share"))


def calendar_dropped_lines(tables: Tables, rules: MarketRules = DE) -> DataFrame:
    """Extracted lines the scorecard drops because their business week is not found, by cause."""
    cal = (scan_calendar(tables.business_calendar, rules.calendar_cutoff)
           .select(F.col("date_key").alias("lookup_day"), F.lit(True).alias("found")))
    fact = de_extract(tables, rules).select(
        "delivery_date_time_start",
        calendar_key("delivery_date_time_start", rules.week_shift_days).alias("lookup_day"))
    missing = fact.join(cal, "lookup_day", "left").where(F.col("found").isNull())
    cause = (F.when(F.col("delivery_date_time_start").isNull(), "no_window_start")
             .when(F.col("lookup_day") < F.lit(rules.calendar_cutoff), "before_cutoff")
             .otherwise("outside_calendar"))
    return missing.groupBy(cause.alias("cause")).agg(_count().alias("line_count"))


def time_dev_quantiles_approx(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time deviation per supplier."""
    sc = de_scorecard(tables).where(F.col("time_dev_hours").isNotNull())
    q = F.percentile_approx("time_dev_hours", [0.5, 0.9, 0.99], accuracy)
    return (sc.groupBy("supplier").agg(_count().alias("n"), q.alias("q"))
            .select("supplier", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def dc_week_composite_quantiles_approx(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of composite scores per centre and week."""
    sc = de_scorecard(tables).where(F.col("composite_score").isNotNull())
    q = F.percentile_approx("composite_score", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (sc.groupBy("dc", "business_week").agg(_count().alias("n"), q.alias("q"))
            .select("dc", "business_week", "n", *[F.col("q")[i].alias(name) for i, name in
                                                  enumerate(("p25", "p50", "p75", "p90"))]))


supplier_week_scorecard_job = job_over_tables(supplier_week_scorecard)
supplier_scorecard_job = job_over_tables(supplier_scorecard)
dc_week_scorecard_job = job_over_tables(dc_week_scorecard)
category_week_scorecard_job = job_over_tables(category_week_scorecard)
supplier_dc_scorecard_job = job_over_tables(supplier_dc_scorecard)
sku_scorecard_job = job_over_tables(sku_scorecard)
supplier_week_quantities_job = job_over_tables(supplier_week_quantities)
worst_suppliers_per_week_job = job_over_tables(worst_suppliers_per_week)
supplier_week_rank_job = job_over_tables(supplier_week_rank)
supplier_rolling_scorecard_job = job_over_tables(supplier_rolling_scorecard)
supplier_week_change_job = job_over_tables(supplier_week_change)
supplier_fill_trend_job = job_over_tables(supplier_fill_trend)
supplier_late_streaks_job = job_over_tables(supplier_late_streaks)
dc_category_pivot_job = job_over_tables(dc_category_pivot)
de_week_totals_job = job_over_tables(de_week_totals)
ot_bin_distribution_job = job_over_tables(ot_bin_distribution)
if_bin_distribution_job = job_over_tables(if_bin_distribution)
over_delivered_lines_job = job_over_tables(over_delivered_lines)
undelivered_lines_job = job_over_tables(undelivered_lines)
unscored_lines_job = job_over_tables(unscored_lines)
order_level_otif_job = job_over_tables(order_level_otif)
scorecard_grouping_sets_job = job_over_tables(scorecard_grouping_sets)
supplier_activity_span_job = job_over_tables(supplier_activity_span)
supplier_share_per_dc_job = job_over_tables(supplier_share_per_dc)
supplier_peer_comparison_job = job_over_tables(supplier_peer_comparison)
weekday_lateness_job = job_over_tables(weekday_lateness)
calendar_dropped_lines_job = job_over_tables(calendar_dropped_lines)
time_dev_quantiles_approx_job = job_over_tables(time_dev_quantiles_approx)
dc_week_composite_quantiles_approx_job = job_over_tables(dc_week_composite_quantiles_approx)


# Reference SQL (DuckDB dialect) of the reports, each over the scorecard reference SQL.
_SC = f"WITH sc AS ({DE_SCORECARD_SQL})"
_AVGS = ("count(*) AS line_count, avg(ot_score) AS avg_ot_score, avg(if_score) AS avg_if_score, "
         "avg(iq_score) AS avg_iq_score, avg(composite_score) AS avg_composite_score")
_WEEKS = ("wk AS (SELECT business_week, row_number() OVER (ORDER BY min(date_key)) AS wi "
          "FROM business_calendar GROUP BY business_week)")

SUPPLIER_WEEK_SCORECARD_SQL = f"{_SC} SELECT supplier, business_week, {_AVGS} FROM sc GROUP BY ALL"
SUPPLIER_SCORECARD_SQL = (f"{_SC} SELECT supplier, {_AVGS}, count(DISTINCT business_week) AS week_count "
                          "FROM sc GROUP BY ALL")
DC_WEEK_SCORECARD_SQL = f"{_SC} SELECT dc, business_week, {_AVGS} FROM sc GROUP BY ALL"
CATEGORY_WEEK_SCORECARD_SQL = f"{_SC} SELECT category_abbr, business_week, {_AVGS} FROM sc GROUP BY ALL"
SUPPLIER_DC_SCORECARD_SQL = f"{_SC} SELECT supplier, dc, {_AVGS} FROM sc GROUP BY ALL"
SKU_SCORECARD_SQL = (f"{_SC} SELECT sku_code, {_AVGS}, count(DISTINCT supplier) AS supplier_count "
                     "FROM sc GROUP BY ALL")
SUPPLIER_WEEK_QUANTITIES_SQL = f"""{_SC}
SELECT supplier, business_week, count(*) AS line_count,
       CAST(sum(total_ordered_units) AS BIGINT) AS ordered_units,
       CAST(sum(total_received_units) AS BIGINT) AS received_units,
       CAST(sum(rejected_units) AS BIGINT) AS rejected_units,
       sum(out_of_spec_units) AS out_of_spec_units, sum(final_usable_units) AS final_usable_units
FROM sc GROUP BY ALL"""
WORST_SUPPLIERS_PER_WEEK_SQL = f"""
WITH s AS ({SUPPLIER_WEEK_SCORECARD_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY business_week
                     ORDER BY round(avg_composite_score, 12), supplier) AS INT) AS rank
      FROM s WHERE supplier IS NOT NULL AND avg_composite_score IS NOT NULL)
SELECT business_week, rank, supplier, avg_composite_score, line_count FROM r WHERE rank <= 10"""
SUPPLIER_WEEK_RANK_SQL = f"""
WITH s AS ({SUPPLIER_WEEK_SCORECARD_SQL})
SELECT supplier, business_week, avg_composite_score,
       CAST(rank() OVER (PARTITION BY business_week ORDER BY round(avg_composite_score, 12) DESC) AS INT)
           AS rank_in_week,
       count(*) OVER (PARTITION BY business_week) AS suppliers_in_week
FROM s WHERE supplier IS NOT NULL AND avg_composite_score IS NOT NULL"""
SUPPLIER_ROLLING_SCORECARD_SQL = f"""{_SC}, {_WEEKS},
sw AS (SELECT supplier, business_week, wi, count(*) AS n, sum(composite_score) AS s,
              count(composite_score) AS c
       FROM sc JOIN wk USING (business_week) WHERE supplier IS NOT NULL GROUP BY ALL)
SELECT a.supplier, a.business_week,
       CASE WHEN sum(b.c) > 0 THEN sum(b.s) / sum(b.c) END AS rolling_composite,
       sum(b.n) AS rolling_line_count
FROM sw a JOIN sw b ON a.supplier = b.supplier AND b.wi BETWEEN a.wi - 3 AND a.wi
GROUP BY a.supplier, a.business_week"""
SUPPLIER_WEEK_CHANGE_SQL = f"""{_SC}, {_WEEKS},
sw AS (SELECT supplier, business_week, wi, avg(composite_score) AS avg_composite_score
       FROM sc JOIN wk USING (business_week) WHERE supplier IS NOT NULL GROUP BY ALL)
SELECT supplier, business_week, avg_composite_score,
       lag(business_week) OVER (PARTITION BY supplier ORDER BY wi) AS prev_business_week,
       avg_composite_score - lag(avg_composite_score) OVER (PARTITION BY supplier ORDER BY wi) AS change
FROM sw"""
SUPPLIER_FILL_TREND_SQL = f"""{_SC}, {_WEEKS},
sw AS (SELECT supplier, business_week, wi, count(*) AS line_count, sum(total_ordered_units) AS ordered_units,
              sum(total_received_units) AS received_units
       FROM sc JOIN wk USING (business_week) WHERE supplier IS NOT NULL GROUP BY ALL),
f AS (SELECT *, {ratio_sql('received_units', 'ordered_units')} AS fill_ratio FROM sw)
SELECT supplier, business_week, line_count, ordered_units, received_units, fill_ratio,
       lag(business_week) OVER (PARTITION BY supplier ORDER BY wi) AS prev_business_week,
       CASE WHEN NOT isnan(fill_ratio - lag(fill_ratio) OVER (PARTITION BY supplier ORDER BY wi))
            THEN fill_ratio - lag(fill_ratio) OVER (PARTITION BY supplier ORDER BY wi) END AS fill_change
FROM f"""
SUPPLIER_LATE_STREAKS_SQL = f"""{_SC}, {_WEEKS},
sw AS (SELECT supplier, wi, avg(time_dev_hours) AS m
       FROM sc JOIN wk USING (business_week) WHERE supplier IS NOT NULL GROUP BY ALL),
late AS (SELECT supplier, wi, wi - row_number() OVER (PARTITION BY supplier ORDER BY wi) AS g
         FROM sw WHERE m > 0),
runs AS (SELECT supplier, count(*) AS len, max(wi) AS end_wi FROM late GROUP BY supplier, g),
best AS (SELECT *, row_number() OVER (PARTITION BY supplier ORDER BY len DESC, end_wi DESC) AS pick FROM runs)
SELECT b.supplier, CAST(b.len AS INT) AS longest_streak, wk.business_week AS streak_end_week
FROM best b JOIN wk ON wk.wi = b.end_wi WHERE b.pick = 1"""
DC_CATEGORY_PIVOT_SQL = (f"{_SC} SELECT dc, " + ", ".join(
    f"avg(CASE WHEN category_abbr = '{c}' THEN composite_score END) AS {c}" for c in SCORED_CATEGORIES)
    + " FROM sc GROUP BY dc")
DE_WEEK_TOTALS_SQL = f"""{_SC}
SELECT business_week, count(*) AS line_count, count(DISTINCT supplier) AS supplier_count,
       CAST(sum(total_ordered_units) AS BIGINT) AS ordered_units,
       CAST(sum(total_received_units) AS BIGINT) AS received_units,
       avg(composite_score) AS avg_composite_score
FROM sc GROUP BY ALL"""
OT_BIN_DISTRIBUTION_SQL = f"""
SELECT category_abbr, CAST(ot_bin AS INT) AS ot_bin, count(*) AS line_count,
       count(*) FILTER (WHERE total_received_units = 0) AS received_zero_count
FROM ({DE_SCORED_LINES_SQL}) GROUP BY ALL"""
IF_BIN_DISTRIBUTION_SQL = f"""
SELECT CAST(if_bin AS INT) AS if_bin, count(*) AS line_count,
       CAST(sum(total_ordered_units) AS BIGINT) AS ordered_units,
       CAST(sum(total_received_units) AS BIGINT) AS received_units
FROM ({DE_SCORED_LINES_SQL}) GROUP BY ALL"""
OVER_DELIVERED_LINES_SQL = f"""{_SC}
SELECT business_week, supplier, po_number, sku_code, total_ordered_units, total_received_units,
       total_received_units - total_ordered_units AS surplus_units
FROM sc WHERE total_received_units > total_ordered_units"""
UNDELIVERED_LINES_SQL = f"""
SELECT po_number, supplier, sku_code, delivery_date_time_start, total_ordered_units, total_received_units
FROM de_extract WHERE actual_delivery_date_time IS NULL"""
UNSCORED_LINES_SQL = f"""
SELECT po_number, supplier, business_week, sku_code, category_abbr,
       CAST(ot_bin AS INT) AS ot_bin, CAST(if_bin AS INT) AS if_bin,
       CASE WHEN category_abbr IS NULL OR category_abbr NOT IN ({", ".join(f"'{c}'" for c in SCORED_CATEGORIES)})
                 THEN 'unknown_category'
            WHEN ot_score IS NULL THEN 'missing_ot_score' ELSE 'missing_if_score' END AS reason
FROM ({DE_SCORED_LINES_SQL}) WHERE composite_score IS NULL"""
ORDER_LEVEL_OTIF_SQL = f"""{_SC},
o AS (SELECT po_number, max(supplier) AS supplier, max(dc) AS dc, max(business_week) AS business_week,
             count(*) AS line_count,
             count(*) FILTER (WHERE time_dev_hours = 0) AS on_time_lines,
             count(*) FILTER (WHERE delivered_perc >= 1) AS in_full_lines
      FROM sc GROUP BY po_number)
SELECT *, on_time_lines = line_count AS order_on_time, in_full_lines = line_count AS order_in_full,
       on_time_lines = line_count AND in_full_lines = line_count AS order_otif
FROM o"""
SCORECARD_GROUPING_SETS_SQL = f"""{_SC}
SELECT CASE GROUPING(dc, category_abbr) WHEN 0 THEN 'dc_category' WHEN 1 THEN 'dc'
            WHEN 2 THEN 'category' ELSE 'total' END AS level,
       dc, category_abbr, count(*) AS line_count, count(composite_score) AS scored_lines,
       avg(composite_score) AS avg_composite_score
FROM sc GROUP BY CUBE (dc, category_abbr)"""
SUPPLIER_ACTIVITY_SPAN_SQL = f"""{_SC}
SELECT supplier, min(delivery_date_time_start) AS first_window_start,
       max(delivery_date_time_start) AS last_window_start,
       count(DISTINCT business_week) AS active_weeks, count(DISTINCT po_number) AS order_count,
       count(*) AS line_count
FROM sc GROUP BY supplier"""
SUPPLIER_SHARE_PER_DC_SQL = f"""{_SC},
p AS (SELECT dc, supplier, CAST(sum(total_ordered_units) AS BIGINT) AS ordered_units FROM sc GROUP BY ALL),
r AS (SELECT *, CAST(sum(ordered_units) OVER (PARTITION BY dc) AS BIGINT) AS dc_ordered_units,
             CAST(row_number() OVER (PARTITION BY dc ORDER BY ordered_units DESC, supplier ASC NULLS LAST) AS INT) AS rank
      FROM p)
SELECT dc, rank, supplier, ordered_units, dc_ordered_units,
       CASE WHEN dc_ordered_units <> 0 THEN CAST(ordered_units AS DOUBLE) / dc_ordered_units END AS share
FROM r WHERE rank <= 5"""
WEEKDAY_LATENESS_SQL = f"""{_SC}
SELECT dc, strftime(delivery_date_time_start, '%a') AS weekday, count(*) AS line_count,
       avg(time_dev_hours) AS avg_time_dev_hours,
       CASE WHEN count(time_dev_hours) > 0
            THEN CAST(count(*) FILTER (WHERE time_dev_hours = 0) AS DOUBLE) / count(time_dev_hours) END
           AS on_time_share
FROM sc GROUP BY ALL"""
CALENDAR_DROPPED_LINES_SQL = f"""
WITH f AS (SELECT delivery_date_time_start,
                  strftime(CAST(delivery_date_time_start AS DATE) + 1, '%Y-%m-%d') AS lookup_day
           FROM de_extract),
c AS (SELECT date_key FROM business_calendar WHERE date_key >= '2018-01-01')
SELECT CASE WHEN delivery_date_time_start IS NULL THEN 'no_window_start'
            WHEN lookup_day < '2018-01-01' THEN 'before_cutoff' ELSE 'outside_calendar' END AS cause,
       count(*) AS line_count
FROM f LEFT JOIN c ON c.date_key = f.lookup_day WHERE c.date_key IS NULL GROUP BY 1"""
SUPPLIER_PEER_COMPARISON_SQL = f"""{_SC},
scored AS (SELECT dc, category_abbr, supplier, composite_score FROM sc WHERE composite_score IS NOT NULL),
sellers AS (SELECT DISTINCT dc, category_abbr, supplier FROM scored),
peer AS (SELECT s.dc, s.category_abbr, s.supplier, avg(o.composite_score) AS score
         FROM sellers s JOIN scored o ON o.dc = s.dc AND o.category_abbr = s.category_abbr AND o.supplier IS DISTINCT FROM s.supplier
         GROUP BY ALL)
SELECT l.supplier, count(*) AS line_count, count(p.score) AS compared_lines,
       avg(l.composite_score) FILTER (WHERE p.score IS NOT NULL) AS avg_composite_score, avg(p.score) AS avg_peer_score
FROM scored l LEFT JOIN peer p ON p.dc = l.dc AND p.category_abbr = l.category_abbr AND p.supplier IS NOT DISTINCT FROM l.supplier
GROUP BY l.supplier"""
