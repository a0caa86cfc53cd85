import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmart.graph import distance, queries
from reelmart.graph.communities import find_communities, propagate_labels
from reelmart.graph.costars import CostarGraph
from reelmart.graph.pagerank import pagerank
from reelmart.session import changed_settings
from reelmart.specs import build_spec_sql
from tests.support import create_df, collect_sorted, run_sql


def build_costar_graph(spark, casts):
    return CostarGraph(create_df(spark, zip(casts), "actors_raw string"))


def assert_solves_pagerank(result, edges):
    names = sorted({src for src, _, _ in edges})
    index_by_name = {name: index for index, name in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for src, dst, weight in edges:
        weights[index_by_name[dst], index_by_name[src]] = weight * (src != dst)
    transitions = weights / np.maximum(weights.sum(axis=0), 1)
    expected_ranks = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transitions, np.full(len(names), 0.15)
    )
    assert [row[:2] for row in result] == list(
        zip(names, (weights > 0).sum(axis=0), strict=True)
    )
    assert [row[2] for row in result] == pytest.approx(expected_ranks, rel=0.001)


def modularity(labels, edges):
    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    volumes = Counter()
    for src, _, weight in non_loop_edges:
        volumes[labels[src]] += weight
    internal_weight = sum(
        weight for src, dst, weight in non_loop_edges if labels[src] == labels[dst]
    )
    total_weight = volumes.total()
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def test_actor_influence_matches_exact_pagerank(spark, odd_dir):
    edges = run_sql(build_spec_sql("costar_links"), odd_dir)[1]
    assert_solves_pagerank(
        collect_sorted(queries.actor_influence(spark, odd_dir)), edges
    )


def test_pagerank_converges_on_a_hub_and_a_chain(spark, as_if_large):
    hub = [f"Hub|Extra {n}" for n in range(1500)]
    chain = [f"Link {n}|Link {n + 1}" for n in range(60) for _ in range(1 + n % 5)]
    edges_df = build_costar_graph(
        spark, [*hub, *chain, "Hub|Link 0", "Alone", None]
    ).links()
    assert_solves_pagerank(collect_sorted(pagerank(edges_df)), collect_sorted(edges_df))


def test_distances_cover_all_reachable_vertices(spark, monkeypatch):
    monkeypatch.setattr(distance, "LEVELS_PER_ARCHIVE", 4)
    chain = [f"{a}|{b}" for a, b in zip("DEFGHIJ", "EFGHIJK", strict=True)]
    graph = build_costar_graph(
        spark, [*["A|C|B"] * 4, "A", "C|D", "B|D|Unknown", *chain, "X|Y|Unknown"]
    )
    distances_df = distance.compute_distances_from_top_vertex(graph.links())
    assert collect_sorted(graph.named(distances_df, "vertex", "via")) == [
        ("A", 0, None),
        ("B", 1, "A"),
        ("C", 1, "A"),
        *zip("DEFGHIJK", range(2, 10), "BDEFGHIJ", strict=True),
        ("X", None, None),
        ("Y", None, None),
    ]


def test_communities_have_high_modularity_and_stay_within_components(spark, odd_dir):
    result = collect_sorted(queries.actor_communities(spark, odd_dir))
    component_by_actor = {
        row[0]: row[1]
        for row in run_sql(build_spec_sql("costar_components"), odd_dir)[1]
    }
    members = defaultdict(list)
    for actor, community, _ in result:
        members[community].append(actor)

    assert [row[0] for row in result] == sorted(component_by_actor)
    for actor, community, size in result:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert component_by_actor[actor] == component_by_actor[community]
    edges = run_sql(build_spec_sql("costar_links"), odd_dir)[1]
    assert modularity({row[0]: row[1] for row in result}, edges) >= 0.6


def test_communities_are_robust_to_hub_vertex_and_partition_count(spark):
    rng = random.Random(4)
    casts = ["Pair A|Pair B"] * 2
    for n in range(360):
        members = rng.sample([f"{n % 10}-{member}" for member in range(6)], 3)
        casts.append("|".join([*members, "Star" if n % 3 == 0 else ""]))

    def compute_labels():
        graph = build_costar_graph(spark, casts)
        return dict(
            collect_sorted(graph.named(find_communities(graph.links()), "vertex"))
        )

    labels = compute_labels()
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert compute_labels() == labels

    assert labels["Pair A"] == labels["Pair B"]
    group_label_sets = {
        frozenset(labels[f"{group}-{member}"] for member in range(6))
        for group in range(10)
    }
    assert sorted(map(len, group_label_sets)) == [1] * 10


def test_label_propagation_converges_to_local_optimum_or_raises(spark):
    rng = random.Random(5)
    casts = [f"{n}|{n + 1}|{n + rng.randrange(2, 5)}" for n in range(60)]
    edges_df = build_costar_graph(spark, casts).links()
    with pytest.raises(RuntimeError, match="did not settle"):
        propagate_labels(edges_df, max_passes=3)

    labels = dict(collect_sorted(propagate_labels(edges_df)))
    edges = collect_sorted(edges_df)
    final_modularity = modularity(labels, edges)
    for src, dst, _ in edges:
        assert (
            modularity(labels | {src: labels[dst]}, edges) <= final_modularity + 1e-12
        )
