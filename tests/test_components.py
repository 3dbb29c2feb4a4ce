import random

from tallyrank.operators.components import connected_components


def directly(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_long_chain_is_one_component(spark):
    pages = list(range(2000))
    random.Random(1).shuffle(pages)
    assert set(components(spark, list(zip(pages, pages[1:]))).values()) == {0}


def test_random_graph_and_odd_edges(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges = [e for e in edges if e[0] != e[1]]
    assert components(spark, [*edges, *edges[:5], (None, 3), (4, None), (900, 900)]) == directly(edges)
    assert components(spark, []) == {}
