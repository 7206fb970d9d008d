import random
from collections import defaultdict

from cumulus.operators import components
from cumulus.operators.components import link_components
from cumulus.operators.network import connected_components, hop_distances


def _brute(links):
    near = defaultdict(set)
    for a, b in links:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    out = {}
    for start in sorted(near):
        todo = [start] if start not in out else []
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


def _components(spark, links):
    frame = spark.createDataFrame(links, "a long, b long")
    rows = link_components(frame, "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_links_repeats_loops_and_nulls(spark):
    random.seed(4)
    links = [(random.randrange(120), random.randrange(120)) for _ in range(80)]
    links += links[:10] + [(7, 7), (None, 3), (500, None), (501, 501)]
    assert _components(spark, links) == _brute(links)


def test_no_links(spark):
    assert _components(spark, []) == {}


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    star = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda pairs: rounds.append(1) or star(pairs))
    assert set(_components(spark, [(i, i + 1) for i in range(300)]).values()) == {0}
    assert len(rounds) <= 15


def test_chain_of_groups_is_one_component_with_right_distances(spark):
    members = spark.createDataFrame([(p, g) for g in range(12) for p in (g, g + 1)] + [(99, 50)], "p long, g long")
    got = {r.p: (r.component_id, r.component_size) for r in connected_components(members, "p", "g").collect()}
    assert got == {p: (0, 13) for p in range(13)} | {99: (99, 1)}
    assert {r.p: r.hops for r in hop_distances(members, "p", "g", 0).collect()} == {p: p for p in range(13)}
