from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

from cumulus.plans import network
from tests.reference import assert_same_rows


def _lines(folder):
    t = pq.read_table(f"{folder}/game_details.parquet", columns=["player_id", "game_id"]).to_pylist()
    return [(r["player_id"], r["game_id"]) for r in t]


def _neighbours(lines):
    by_game = defaultdict(set)
    for p, g in lines:
        by_game[g].add(p)
    nbr = defaultdict(set)
    for players in by_game.values():
        for p in players:
            nbr[p] |= players - {p}
    return nbr


def test_components_match_brute_force(spark, sf0001):
    lines = _lines(sf0001)
    nbr = _neighbours(lines)
    nodes = {p for p, _ in lines}
    comp = {}
    for start in nodes:
        if start in comp:
            continue
        seen, todo = {start}, deque([start])
        while todo:
            for q in nbr[todo.popleft()]:
                if q not in seen:
                    seen.add(q)
                    todo.append(q)
        for q in seen:
            comp[q] = (min(seen), len(seen))
    got = {r.player_id: (r.component_id, r.component_size)
           for r in network.player_graph_components(spark, sf0001).collect()}
    assert got == comp


def test_pagerank_solves_the_equation(spark, sf0001):
    lines = _lines(sf0001)
    nbr = _neighbours(lines)
    nodes = sorted({p for p, _ in lines})
    n = len(nodes)
    rank = {p: 1.0 / n for p in nodes}
    for _ in range(300):
        dangling = sum(rank[p] for p in nodes if not nbr[p])
        new = {p: 0.15 / n + 0.85 * (sum(rank[u] / len(nbr[u]) for u in nbr[p]) + dangling / n) for p in nodes}
        rank = new
    got = {r.player_id: r.rank for r in network.player_pagerank(spark, sf0001).collect()}
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert all(abs(got[p] - rank[p]) <= 1e-3 * rank[p] for p in nodes)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_costar_edges_and_distance(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(network.actor_costar_edges(spark, data), network.ACTOR_COSTAR_EDGES_SQL, data)
    assert_same_rows(network.actor_costar_distance(spark, data), network.ACTOR_COSTAR_DISTANCE_SQL, data)
