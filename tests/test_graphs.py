from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from celltally.operators.communities import detect_communities
from celltally.operators.components import symmetrise_edges, connected_components
from celltally.operators.pagerank import pagerank
from celltally.reports.mobility import antenna_rank, antenna_tracking_areas
from tests.support import brute_force
from tests.support.rows import make_df, collect_tuples
from tests.support.sql import sql_rows


def node_table(nodes):
    return make_df("node long", [(node,) for node in nodes])


def edge_table(edges):
    return make_df(
        "src long, dst long, weight long", [(*edge, edges[edge]) for edge in edges]
    )


def handover_graph(snapshot_dir: str) -> tuple[list[str], Counter]:
    antennas = sql_rows(
        snapshot_dir,
        "SELECT DISTINCT antenna_id FROM telemetry_archive "
        "WHERE antenna_id IS NOT NULL AND id IS NOT NULL AND timestamp IS NOT NULL",
    )
    handovers = sql_rows(
        snapshot_dir, "SELECT from_antenna, to_antenna FROM handover_events"
    )
    return [antenna for (antenna,) in antennas], Counter(handovers)


def test_connected_components_on_long_chain_star_and_isolated_nodes():
    chain = list(pairwise(Random(0).sample(range(80), 80)))
    edges = [*chain, *((100, leaf) for leaf in range(101, 120)), (130, 130), chain[0]]
    components_df = connected_components(
        node_table(range(140)), edge_table(Counter(edges))
    )
    assert brute_force.group_by_label(
        dict(collect_tuples(components_df))
    ) == brute_force.components(range(140), edges)


def test_pagerank_on_directed_cycle_with_dangling_and_isolated_nodes():
    nodes = list(range(7))
    edges = {(0, 1): 1, (1, 2): 1, (2, 3): 1, (3, 0): 9, (3, 4): 1, (5, 0): 1}
    scores = dict(collect_tuples(pagerank(node_table(nodes), edge_table(edges))))
    assert scores == pytest.approx(brute_force.pagerank(nodes, edges), rel=0.01)


def test_detects_communities_in_ring_of_cliques():
    cliques = [range(start, start + 5) for start in range(0, 20, 5)]
    edges = Counter(pair for clique in cliques for pair in combinations(clique, 2))
    edges.update([(4, 5), (9, 10), (14, 15), (19, 0)])
    communities_df = detect_communities(
        node_table(range(21)), symmetrise_edges(edge_table(edges), "weight")
    )
    assert brute_force.group_by_label(dict(collect_tuples(communities_df))) == set(
        map(frozenset, [*cliques, [20]])
    )


def test_antenna_rank_is_within_one_percent_of_exact_solution(spark, odd_snapshot):
    scores = dict(collect_tuples(antenna_rank(spark, odd_snapshot)))
    assert scores == pytest.approx(
        brute_force.pagerank(*handover_graph(odd_snapshot)), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_tracking_areas_are_connected_with_modularity_close_to_sequential_louvain(
    spark, data_dir
):
    snapshot_dir = str(data_dir / "sf0.01")
    antennas, edges = handover_graph(snapshot_dir)
    rows = collect_tuples(antenna_tracking_areas(spark, snapshot_dir))
    areas = {antenna: area for antenna, area, _ in rows}
    internal_edges = [(src, dst) for src, dst in edges if areas[src] == areas[dst]]
    components = brute_force.components(antennas, internal_edges)
    assert areas == {
        antenna: min(component) for component in components for antenna in component
    }
    for antenna, _, handover_count in rows:
        assert handover_count == sum(
            count for edge, count in edges.items() if antenna in edge
        )
    baseline_modularity = brute_force.modularity(edges, brute_force.louvain(edges))
    assert brute_force.modularity(edges, areas) >= baseline_modularity - 0.05
