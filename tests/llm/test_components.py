"""Connected groups against a plain union-find."""

import random

import pytest

from fleetops.llm import components


@pytest.mark.parametrize("per_task", [10**6, 40])
def test_connected_matches_union_find(spark, monkeypatch, per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(1000, 1060)] + [(500, i) for i in range(501, 560)]
    links += [(draw.randrange(300), draw.randrange(300)) for _ in range(140)] + [(7, 7)]
    low = {x: x for pair in links for x in pair}
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    rows = spark.createDataFrame(links, "a long, b long").repartition(4)
    assert {tuple(r) for r in components.connected(rows).collect()} == {(x, c) for x, c in low.items() if x != c}


def test_no_links(spark):
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0
