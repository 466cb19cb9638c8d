"""Connected components against a plain search."""

import random

from huurlens.operators.components import connected_components


def expected(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


def test_random_graphs_chains_and_hubs(spark):
    rng = random.Random(8)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    order = rng.sample(range(1000, 1200), 200)
    links += list(zip(order, order[1:])) + [(5000, 5001 + i) for i in range(300)] + [(7, 7), (None, 3), (9999, None)]
    links += links[:20]
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0
