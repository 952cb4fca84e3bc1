"""Connected components against a search from every node."""

from __future__ import annotations

import random

import pytest

from delivery_scorecard.llm import components as graph


def reached(links: list[tuple[int, int]]) -> dict[int, int]:
    """Each linked node's smallest reachable node, by repeated merging."""
    groups = {n: {n} for a, b in links if a != b for n in (a, b)}
    for a, b in links:
        if a != b and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for n in groups[b]:
                groups[n] = groups[a]
    return {n: min(g) for n, g in groups.items()}


@pytest.mark.parametrize("links_per_task", [250_000, 100])
def test_every_node_gets_its_smallest_reachable_one(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    numbers = random.Random(5)
    chain = [(i + 1, i) for i in range(-40, 40)]
    star = [(1000, n) for n in range(1001, 1100)]
    links = chain + star + star[:3] + [(7, 7), (500, 500)] + [(numbers.randrange(2000, 2300), numbers.randrange(2000, 2300)) for _ in range(150)]
    found = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found}) and dict(map(tuple, found)) == reached(links)


def test_no_links(spark):
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0
