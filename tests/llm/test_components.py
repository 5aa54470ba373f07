"""Connected components against a plain union of sets."""

import random

import pytest

from skyledger.llm.components import connected_components


def expected(links):
    group = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(joined, joined))
    return {node: min(nodes) for node, nodes in group.items()}


@pytest.mark.parametrize("at_once", [8, 1000])
def test_components_match_union_of_sets(spark, at_once):
    rng = random.Random(3)
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)]
    links = chain + [(f"n{rng.randrange(60):02}", f"n{rng.randrange(60):02}") for _ in range(45)] + [("x", "x"), ("y", None)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a string, b string"), at_once).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
