"""Finding secrets with a trigram index, so that most rules only run on texts that may match.

From each rule's pattern follows a Boolean query: strings that any match must contain, and their
trigrams. The texts holding each trigram are its postings; intersecting the postings gives a
rule's candidates, and only these are searched with the pattern. Rules without a mandatory trigram
search all texts.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keys import sized


class Rule(NamedTuple):
    """A kind of secret: the group `value` of a match needs at least `least` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
#: Kinds that count towards the summary columns.
BASE_KINDS = ("assign", "access", "hex")
#: Alternatives followed per stretch of a pattern before it counts as open.
MOST_STRINGS = 64


def _strings(kind: str, value: object) -> set[str] | None:
    """All strings, in lower case, that one element of a parsed pattern matches, if they are few."""
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(c).lower() for _, c in value}
    if kind in ("BRANCH", "SUBPATTERN"):
        parts = [_joined(part) for part in (value[1] if kind == "BRANCH" else [value[3]])]
        return None if None in parts else set().union(*parts)
    if kind == "MAX_REPEAT" and tuple(value[:2]) == (0, 1):
        held = _joined(value[2])
        return None if held is None else held | {""}
    return None


def _joined(items: object) -> set[str] | None:
    strings = {""}
    for kind, value in items:
        more = _strings(str(kind), value)
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; a match contains at least one string of each set."""
    clauses = [{""}]
    for kind, value in re._parser.parse(pattern):
        more = _strings(str(kind), value)
        if more is None or len(clauses[-1]) * len(more) > MOST_STRINGS:
            clauses.append({""})
        else:
            clauses[-1] = {a + b for a in clauses[-1] for b in more}
    return [c for c in clauses if min(map(len, c)) >= 3]


def trigrams(string: str) -> list[str]:
    return sorted({string[i:i + 3] for i in range(len(string) - 2)})


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """`text_hash` of every text that some indexed rule may match, with those rules' kinds."""
    queries = {rule.kind: mandatory_strings(rule.pattern) for rule in rules}
    wanted = sorted({t for query in queries.values() for clause in query for s in clause for t in trigrams(s)})
    lowered = F.lower("text")
    postings = docs.select(F.xxhash64("text").alias("text_hash"), F.explode(F.array_compact(F.array(
        *(F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in wanted)))).alias("trigram"))
    held = postings.groupBy("text_hash").agg(F.collect_set("trigram").alias("held"))

    def met(query: list[set[str]]) -> Column:
        every = F.lit(True)
        for clause in query:
            some = F.lit(False)
            for string in sorted(clause):
                some = some | (F.size(F.array_except(F.array(*map(F.lit, trigrams(string))), "held")) == 0)
            every = every & some
        return every

    kinds = F.array_compact(F.array(*(F.when(met(query), F.lit(kind)) for kind, query in queries.items() if query)))
    return held.select("text_hash", kinds.alias("kinds")).where(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, number: int) -> Column:
    """Start, rule number and end of each of the rule's matches, in characters.

    The text around the matches is cut out with the same pattern; lengths add up to positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.value)).alias("value"))
    none = F.array().cast("array<struct<start:bigint,rule:int,end:bigint>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        held = F.coalesce(F.length(part["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(held, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), step, lambda done: done["found"])


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's secrets: counts and checksum of the base kinds, and all spans.

    Spans are kind:start:end in characters with the end exclusive, by start and then by rule. Null
    and empty texts have none. Repeated rows are searched one by one.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64("text").alias("text_hash")).join(
        sized(candidates(docs, rules)), "text_hash", "left")
    none = F.array().cast("array<struct<start:bigint,rule:int,end:bigint>>")
    found = []
    for number, rule in enumerate(rules):
        indexed = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) if mandatory_strings(rule.pattern) else F.lit(True)
        found.append(F.when(indexed & F.col("text").rlike(rule.pattern), spans(F.col("text"), rule, number)).otherwise(none))
    names = F.array(*(F.lit(rule.kind) for rule in rules))

    def listed(held: Column) -> Column:
        return F.array_join(F.transform(held, lambda s: F.concat_ws(":", F.element_at(names, s["rule"] + 1), s["start"], s["end"])), ",")

    def of_rule(number: int) -> Column:
        return F.size(F.filter("found", lambda s: s["rule"] == number)).cast("long").alias(f"n_{rules[number].kind}")

    base = [i for i, rule in enumerate(rules) if rule.kind in BASE_KINDS]
    rows = known.select("doc_id", F.array_sort(F.concat(*found)).alias("found"))
    return rows.select("doc_id", *map(of_rule, base),
                       F.sha2(listed(F.filter("found", lambda s: s["rule"].isin(base))), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))
