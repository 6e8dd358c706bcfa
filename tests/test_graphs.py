"""Tests for connected components, k-cores and mutual neighbour groups against brute force on long chains, cycles and hubs."""

import random
from collections import Counter
from math import nan

import numpy as np
import pytest

from itemsim.operators import components, graphs
from itemsim.operators.search import Ranking
from itemsim.queries import rating_matrix, similarity
from tests.brute_force import brute_force_top_k, self_exclusions
from tests.support import (
    create_df,
    collect_sorted,
    write_rating_events,
    write_wide_vectors,
)


def make_edge_case_pairs() -> list[tuple[int, int]]:
    rng = random.Random(0)
    sparse = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(170)]
    dense = [(rng.randrange(100, 115), rng.randrange(100, 115)) for _ in range(80)]
    hub = [(0, 2000 + n) for n in range(300)]
    chain = [(100, 3000)] + [(3000 + n // 2, 3000 + (n + 1) // 2) for n in range(400)]
    cycle = [(5000 + n // 2, 5000 + (n + 1) // 2 % 50) for n in range(100)]
    return rng.sample(
        pairs := sorted({*sparse, *dense, *hub, *chain, *cycle, (2**62, 2**62)}),
        len(pairs),
    )


def brute_force_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_k_core(pairs, min_degree: int) -> set:
    core = set(pairs)
    while True:
        product_degrees, user_degrees = Counter(pair[0] for pair in core), Counter(
            pair[1] for pair in core
        )
        low_degree_pairs = {
            (product, user)
            for product, user in core
            if min(product_degrees[product], user_degrees[user]) < min_degree
        }
        if not low_degree_pairs:
            return core
        core -= low_degree_pairs


@pytest.mark.parametrize("edges_per_task", [components.MAX_EDGES_PER_TASK, 10])
def test_rating_graph_components_match_brute_force(
    spark, tmp_path, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", edges_per_task)
    pairs = make_edge_case_pairs()
    edges = [(("product", product), ("user", user)) for product, user in pairs]
    expected = []
    for node, members in brute_force_components(
        {node for edge in edges for node in edge}, edges
    ).items():
        products = [id_hash for side, id_hash in members if side == "product"]
        expected.append(
            (*node, min(products), len(products), len(members) - len(products))
        )
    data_dir = write_rating_events(tmp_path, [(*pair, None) for pair in pairs])
    assert collect_sorted(
        rating_matrix.rating_graph_components(spark, data_dir)
    ) == sorted(expected)


def test_core_filter_keeps_all_finite_ratings_of_k_core_pairs(spark, tmp_path):
    pairs = make_edge_case_pairs()
    ratings = [(*pair, 4.0) for pair in pairs + pairs[::2]]
    core = brute_force_k_core(pairs, 2)
    # If the NaN rating counted as an edge, it would turn the long chain into a cycle.
    data_dir = write_rating_events(tmp_path, [*ratings, (100, 3200, nan)])
    expected = [
        (rating_id, *rating)
        for rating_id, rating in enumerate(ratings)
        if rating[:2] in core
    ]
    assert collect_sorted(rating_matrix.rating_core_filter(spark, data_dir)) == expected


@pytest.mark.parametrize("minimum", [3, 50])
def test_k_core_matches_brute_force_for_higher_min_degree(spark, minimum):
    pairs = make_edge_case_pairs()
    actual = graphs.find_k_core(
        create_df(spark, pairs, "product_hash BIGINT, user_hash BIGINT"), minimum
    )
    assert collect_sorted(actual) == sorted(brute_force_k_core(pairs, minimum))


def test_neighbour_groups_use_only_mutual_edges(spark, tmp_path):
    rng = np.random.default_rng(1)
    arc = np.pad(
        [(np.cos(n / 100), np.sin(n / 100)) for n in range(150)], ((0, 0), (0, 14))
    )
    vectors = dict(
        enumerate(
            np.vstack([arc, rng.normal(size=(100, 16)), np.ones((30, 16))]).astype(
                np.float32
            )
        )
    )
    knn_edges = {
        (row[0], row[2])
        for row in brute_force_top_k(
            vectors, vectors, Ranking(cosine=True), self_exclusions(vectors)
        )
    }
    mutual_edges = [(src, dst) for src, dst in knn_edges if (dst, src) in knn_edges]
    degrees = Counter(src for src, _ in mutual_edges)
    expected = [
        (node, min(component), len(component), degrees[node])
        for node, component in brute_force_components(vectors, mutual_edges).items()
    ]
    data_dir = write_wide_vectors(
        tmp_path, [*vectors.items(), (-1, np.zeros(16, np.float32))]
    )
    assert (
        collect_sorted(similarity.mutual_neighbour_groups(spark, data_dir)) == expected
    )
