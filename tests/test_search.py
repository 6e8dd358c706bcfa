"""Compare each search strategy with brute force, using vectors that trigger ties and rounding errors."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from itemsim.operators.search import Ranking, SearchLimits, VectorSearch, block, cells
from itemsim.operators.search.cones import (
    Cones,
    Grid,
    Planes,
    spherical_kmeans,
    nearest_axes,
    to_polar,
)
from itemsim.queries.similarity import (
    approx_product_neighbours,
    cosine_product_neighbours,
)
from tests.brute_force import brute_force_top_k, self_exclusions
from tests.support import (
    assert_close,
    get_executed_plan,
    create_df,
    collect_sorted,
    get_shuffle_write_total,
    write_wide_vectors,
)

SEARCH_STRATEGIES = {
    "broadcast_catalogue": SearchLimits(broadcast_queries=-1),
    "broadcast_queries": SearchLimits(tile_rows=100),
    "cells": SearchLimits(broadcast_bytes=0, broadcast_queries=-1, tile_rows=150),
    "longest_first": SearchLimits(
        broadcast_bytes=28_000, broadcast_queries=-1, tile_rows=150
    ),
}


def make_edge_case_vectors(n: int, rank: int, seed: int = 0) -> dict[int, np.ndarray]:
    """Generate vectors with zero, negated, doubled, huge, tiny and rounded cases; a third duplicate one high-norm vector."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0.4, 1, (n, rank)) * rng.lognormal(0, 0.4, (n, 1))
    vectors[1::7] = np.round(vectors[1::7])
    vectors[::3] = 3.0
    for row, scale in zip(range(1, n, 3), (0, -1, 2, 1e18, 1e-30)):
        vectors[row] = scale * vectors[-1]
    return dict(zip((rng.permutation(n) - n // 2).tolist(), vectors.astype(np.float32)))


def create_vector_df(spark, vectors: dict):
    return create_df(spark, vectors.items(), "id BIGINT, features ARRAY<FLOAT>")


def search_single_block(vectors: dict, ranking: Ranking) -> list[tuple]:
    vectors = {item_id: vector for item_id, vector in vectors.items() if vector.any()}
    items = pa.table({"id": list(vectors), "features": list(vectors.values())})
    queries = items.append_column(
        "banned", pa.array([[item_id] for item_id in vectors])
    )
    queries = queries.append_column("bar", pa.array([ranking.floor] * len(vectors)))
    matches = block.search_block(queries.to_batches(), items, ranking)
    return collect_sorted(pa.Table.from_batches(matches, block.MATCH_TYPES))


@pytest.mark.parametrize("way", SEARCH_STRATEGIES)
@pytest.mark.parametrize(
    "rank, ranking",
    [(3, Ranking()), (16, Ranking(cosine=True)), (2, Ranking(k=3, floor=2.0))],
)
def test_neighbours_match_brute_force(spark, way, rank, ranking):
    vectors = make_edge_case_vectors(900, rank)
    catalogue_df = create_vector_df(spark, vectors)
    result_df = VectorSearch(catalogue_df, ranking, SEARCH_STRATEGIES[way]).neighbours(
        catalogue_df
    )
    assert_close(
        collect_sorted(result_df),
        brute_force_top_k(vectors, vectors, ranking, self_exclusions(vectors)),
        1e-12,
    )


@pytest.mark.parametrize("way", SEARCH_STRATEGIES)
def test_per_query_similarity_threshold_is_inclusive(spark, way):
    vectors = make_edge_case_vectors(400, 3)
    exact = brute_force_top_k(vectors, vectors, Ranking(), self_exclusions(vectors))
    thresholds = {
        query: similarity
        for query, rank, _, similarity in exact
        if rank == 2 and query % 2
    }
    rows = [
        (query_id, vector, thresholds.get(query_id))
        for query_id, vector in vectors.items()
    ]
    queries_df = create_df(spark, rows, "id BIGINT, features ARRAY<FLOAT>, bar DOUBLE")
    result_df = VectorSearch(
        create_vector_df(spark, vectors), limits=SEARCH_STRATEGIES[way]
    ).challengers(queries_df)
    assert collect_sorted(result_df) == sorted(
        row for row in exact if row[3] >= thresholds.get(row[0], 0)
    )


@pytest.mark.parametrize("way", ["broadcast_catalogue", "cells", "longest_first"])
def test_excluded_items_do_not_count_towards_top_k(spark, way):
    items = make_edge_case_vectors(600, 3)
    users = make_edge_case_vectors(200, 3, seed=1)
    exclusions = {}
    for user, rank, item, _ in brute_force_top_k(users, items, Ranking(k=40), {}):
        if rank % 3:
            exclusions.setdefault(user, []).append(item)
    exclusions[0], exclusions[1] = list(items), list(items)[:-4]
    pairs = [
        (user, item)
        for user, excluded_items in exclusions.items()
        for item in excluded_items
    ]
    exclusions_df = create_df(
        spark,
        [*pairs, *pairs[:50], (None, 1), (2, None), (2, 10**6)],
        "user BIGINT, item BIGINT",
    )
    result_df = VectorSearch(
        create_vector_df(spark, items), limits=SEARCH_STRATEGIES[way]
    ).best_items(create_vector_df(spark, users), exclusions_df)
    assert_close(
        collect_sorted(result_df),
        brute_force_top_k(users, items, Ranking(), exclusions),
        1e-12,
    )


@pytest.mark.parametrize("way", SEARCH_STRATEGIES)
def test_rounded_similarity_ties_are_broken_by_id(spark, way):
    vectors = dict(
        enumerate(
            np.random.default_rng(1).normal(0.3, 0.1, (500, 3)).astype(np.float32)
        )
    )
    points = np.array(list(vectors.values()), float)
    scores = np.rint(10 * points @ points.T) - 99 * np.eye(500)
    expected = np.argsort(-scores, kind="stable")[:, :10]
    catalogue_df = create_vector_df(spark, vectors)
    actual = collect_sorted(
        VectorSearch(
            catalogue_df, Ranking(decimals=1), SEARCH_STRATEGIES[way]
        ).neighbours(catalogue_df)
    )
    assert [row[2] for row in actual] == expected.ravel().tolist()


def make_long_tailed_vectors(n: int, rank: int, seed: int = 0) -> dict[int, np.ndarray]:
    rng = np.random.default_rng(seed)
    return dict(
        enumerate(
            (rng.uniform(0.5, 1, (n, rank)) * rng.lognormal(0, 1, (n, 1))).astype(
                np.float32
            )
        )
    )


@pytest.mark.parametrize("rank", [1, 8])
def test_only_users_unresolved_by_highest_norm_items_are_routed_to_cells(spark, rank):
    items = make_long_tailed_vectors(1500, rank)
    users = make_long_tailed_vectors(100, rank, seed=1)
    items[0], users[0] = -items[0] / 1000, -users[0]
    exclusions = {
        user: [item]
        for user, _, item, _ in brute_force_top_k(users, items, Ranking(k=1), {})
        if user
    }
    exclusions[1] = sorted(items, key=lambda item: np.linalg.norm(items[item]))[20:]
    exclusions_df = create_df(
        spark,
        [(user, item) for user in exclusions for item in exclusions[user]],
        "user BIGINT, item BIGINT",
    )
    search = VectorSearch(
        create_vector_df(spark, items), limits=SearchLimits(broadcast_bytes=70_000)
    )
    route_home = cells.CellIndex.route_home
    with mock.patch.object(
        cells.CellIndex, "route_home", autospec=True, side_effect=route_home
    ) as route_spy:
        actual = collect_sorted(
            search.best_items(create_vector_df(spark, users), exclusions_df)
        )
    assert_close(actual, brute_force_top_k(users, items, Ranking(), exclusions), 1e-12)
    assert collect_sorted(route_spy.call_args.args[1].select("id")) == [(0,), (1,)]


def test_skips_cell_search_when_highest_norm_items_resolve_most_queries(spark):
    vectors = make_long_tailed_vectors(1000, 3)
    vectors |= {item_id: -vectors[item_id] / 1000 for item_id in range(5)}
    catalogue_df = create_vector_df(spark, vectors)
    result_df = VectorSearch(
        catalogue_df, limits=SearchLimits(70_000, broadcast_queries=5)
    ).neighbours(catalogue_df)
    assert "FlatMapCoGroupsInArrow" not in get_executed_plan(result_df)
    assert_close(
        collect_sorted(result_df),
        brute_force_top_k(vectors, vectors, Ranking(), self_exclusions(vectors)),
        1e-12,
    )


def make_clustered_vectors(n: int, cluster_std: float = 0.7) -> dict[int, np.ndarray]:
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 1, (20, 16))[rng.integers(20, size=n)] + rng.normal(
        0, cluster_std, (n, 16)
    )
    vectors[:20], vectors[20], vectors[21] = vectors[22], 0, -vectors[22]
    return dict(enumerate(vectors.astype(np.float32)))


def scored_pair_fraction(vectors: dict, ranking: Ranking) -> float:
    """Return the fraction of all pairs scored by an exact single-block search."""
    with mock.patch.object(
        block._BatchSearch,
        "_visit",
        autospec=True,
        side_effect=block._BatchSearch._visit,
    ) as visit_spy:
        search_single_block(vectors, ranking)
    visit_args = [call.args for call in visit_spy.call_args_list]
    return (
        sum(
            np.diff(batch_search.block.bounds)[strip] * len(rows)
            for batch_search, strip, rows in visit_args
        )
        / len(vectors) ** 2
    )


def test_cosine_scored_pair_fraction_decreases_with_catalogue_size():
    small, medium, large = (
        scored_pair_fraction(make_clustered_vectors(n, 0.4), Ranking(cosine=True))
        for n in (500, 3000, 18_000)
    )
    # Each query's own cluster contains about 5% of the vectors.
    assert large < medium < small / 2 and large < 0.06


def test_cosine_search_prunes_most_pairs_despite_wide_bounding_cones():
    rng = np.random.default_rng(6)
    points = rng.normal(1, 1, (200, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.5, (20_000, 16)
    )
    assert (
        scored_pair_fraction(
            dict(enumerate(rng.permutation(points).astype(np.float32))),
            Ranking(cosine=True),
        )
        < 0.15
    )


def test_cosine_search_prunes_cells_that_pass_cone_bound(spark):
    vectors = make_clustered_vectors(2000, 0.4)
    catalogue_df = create_vector_df(spark, vectors)
    with mock.patch.object(
        cells.Cells, "scan", autospec=True, side_effect=cells.Cells.scan
    ) as scan_spy:
        result_df = VectorSearch(
            catalogue_df, Ranking(cosine=True), SearchLimits(0, -1, 500)
        ).neighbours(catalogue_df)
    index, routed_df, _ = scan_spy.call_args.args
    assert (
        routed_df.selectExpr("avg(size(cells))").first()[0] < (len(index.cells) - 1) / 2
    )
    assert_close(
        collect_sorted(result_df),
        brute_force_top_k(
            vectors, vectors, Ranking(cosine=True), self_exclusions(vectors)
        ),
        1e-12,
    )


def test_cosine_neighbours_handle_duplicate_ids_and_zero_or_null_vectors(
    spark, tmp_path
):
    vectors = make_clustered_vectors(300)
    data_dir = write_wide_vectors(
        tmp_path, [*vectors.items(), (50, vectors[50]), (-1, None)]
    )
    # A duplicate row is a separate item that can also match the original. As a query, its ID gets every match twice.
    exact = brute_force_top_k(
        vectors,
        vectors | {50.5: vectors[50]},
        Ranking(cosine=True),
        self_exclusions(vectors),
    )
    exact = [
        (query, rank, int(item), similarity) for query, rank, item, similarity in exact
    ]
    expected = [row for row in exact if row[0] != 50]
    expected += [
        (50, 2 * row[1] - offset, *row[2:])
        for row in exact
        if row[0] == 50 and row[1] <= 5
        for offset in (0, 1)
    ]
    assert_close(
        collect_sorted(cosine_product_neighbours(spark, data_dir)), expected, 1e-12
    )


def test_peak_memory_is_bounded_with_many_queries_and_strips():
    points = np.random.default_rng(0).normal(size=(100_000, 3))
    items = pa.table({"id": np.arange(len(points)), "features": list(points)})
    queries = (
        items[:10_000]
        .append_column("banned", [[[0]] * 10_000])
        .append_column("bar", [np.zeros(10_000)])
    )
    with mock.patch.object(block, "_STRIP_ITEMS", 16):
        index = block.Block(items, Ranking())
    tracemalloc.start()
    n_matches = sum(batch.num_rows for batch in index.matches(queries.to_batches()))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(index.bounds) > 6000 and n_matches == 100_000 and peak_bytes < 100 << 20


@pytest.mark.parametrize("n", [60, 5000])
def test_approximate_search_is_deterministic_and_returns_full_lists_with_high_recall(
    spark, tmp_path, configure, n
):
    vectors = make_clustered_vectors(n)
    with mock.patch.object(
        cells.Cells, "scan", autospec=True, side_effect=cells.Cells.scan
    ) as scan_spy:
        actual = collect_sorted(
            approx_product_neighbours(
                spark, write_wide_vectors(tmp_path, vectors.items())
            )
        )
    candidate_index, routed_df, _ = scan_spy.call_args.args
    n_scored = (
        routed_df.selectExpr("cells[0] AS cell")
        .join(candidate_index.members, "cell")
        .count()
    )
    assert n_scored / n**2 < scored_pair_fraction(vectors, Ranking()) * (
        0.1 if n > 1000 else 0.6
    )

    configure({"spark.sql.shuffle.partitions": "1"})
    catalogue_df = create_vector_df(spark, vectors).repartition(7)
    assert (
        collect_sorted(
            VectorSearch(catalogue_df, limits=SearchLimits(0, 0, 100)).neighbours(
                catalogue_df, 0.95
            )
        )
        == actual
    )
    exact = brute_force_top_k(vectors, vectors, Ranking(), self_exclusions(vectors))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    true_positives = {(query, item) for query, _, item, _ in actual} & {
        (query, item) for query, _, item, _ in exact
    }
    assert 0.9 <= len(true_positives) / len(exact) < 1
    for query, _, item, similarity in actual[::97]:
        assert similarity == pytest.approx(vectors[query].astype(float) @ vectors[item])


@pytest.mark.parametrize("way", SEARCH_STRATEGIES)
def test_empty_query_set_returns_no_rows(spark, way):
    catalogue_df = create_vector_df(spark, make_edge_case_vectors(50, 3))
    assert (
        VectorSearch(catalogue_df, limits=SEARCH_STRATEGIES[way])
        .neighbours(catalogue_df.limit(0))
        .count()
        == 0
    )


def test_large_catalogue_search_avoids_cross_join(spark):
    catalogue_df = create_vector_df(spark, make_edge_case_vectors(400, 3))
    plan = get_executed_plan(
        VectorSearch(
            catalogue_df, Ranking(cosine=True), SEARCH_STRATEGIES["cells"]
        ).neighbours(catalogue_df)
    )
    assert "FlatMapCoGroupsInArrow" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_tile_results_are_not_reranked_before_merge(spark):
    catalogue_df = create_vector_df(spark, make_edge_case_vectors(400, 3))
    plan = get_executed_plan(
        VectorSearch(
            catalogue_df, Ranking(cosine=True), SEARCH_STRATEGIES["cells"]
        ).neighbours(catalogue_df)
    )
    assert "row_number(), 10, Final" in plan and "row_number(), 10, Partial" not in plan


def test_results_resolved_in_assigned_cell_are_not_shuffled(spark):
    vectors = dict(
        enumerate(np.random.default_rng(7).normal(size=(3000, 2)).astype(np.float32))
    )
    catalogue_df = create_vector_df(spark, vectors)
    ranking = Ranking(cosine=True)
    result_df = VectorSearch(
        catalogue_df, ranking, SearchLimits(0, -1, 1500)
    ).neighbours(catalogue_df)
    shuffle_records_before = get_shuffle_write_total(spark, "Records")
    actual = collect_sorted(result_df)
    assert (
        get_shuffle_write_total(spark, "Records") - shuffle_records_before
        < len(actual) / 4
    )
    assert_close(
        actual,
        brute_force_top_k(vectors, vectors, ranking, self_exclusions(vectors)),
        1e-12,
    )


def test_cell_search_returns_one_list_per_query_id_and_skips_zero_or_null_vectors(
    spark,
):
    angles = np.linspace(0, 6, 300)
    catalogue_df = create_vector_df(
        spark, dict(enumerate(np.c_[np.cos(angles), np.sin(angles)].astype(np.float32)))
    )
    rows = [
        (-1, [1.0, 0.0]),
        (-1, [1.0, 0.0]),
        (-2, [2.0, 0.0]),
        (-2, [-1.0, 0.0]),
        (-3, [0.0, 0.0]),
        (-4, None),
    ]
    queries_df = create_df(spark, rows, "id BIGINT, features ARRAY<FLOAT>")
    result_df = VectorSearch(
        catalogue_df, Ranking(k=2), SEARCH_STRATEGIES["cells"]
    ).neighbours(queries_df)
    assert collect_sorted(result_df.drop("similarity")) == [
        (-2, 1, 0),
        (-2, 2, 1),
        (-1, 1, 0),
        (-1, 2, 0),
    ]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.integers(2, 1200),
    st.integers(1, 20),
    st.integers(1, 30),
    st.booleans(),
    st.integers(4, 256),
)
def test_block_search_matches_brute_force(n, rank, k, cosine, strip_items):
    vectors = make_edge_case_vectors(n, rank, seed=strip_items)
    ranking = Ranking(k, cosine)
    with mock.patch.multiple(
        block,
        _STRIP_ITEMS=strip_items,
        _MIN_CELL_ITEMS=3 * strip_items,
        _MAX_CEILINGS=9999,
    ):
        actual = search_single_block(vectors, ranking)
    assert_close(
        actual,
        brute_force_top_k(vectors, vectors, ranking, self_exclusions(vectors)),
        1e-12,
    )


def test_near_ties_are_ranked_exactly_when_candidate_buffer_overflows(monkeypatch):
    monkeypatch.setattr(block, "_MAX_CANDIDATES", 5000)
    perturbations = np.random.default_rng(3).integers(-3, 4, (1500, 4)) * 2.0**-23
    vectors = dict(enumerate((1 + perturbations).astype(np.float32)))
    expected = brute_force_top_k(vectors, vectors, Ranking(), self_exclusions(vectors))
    assert_close(search_single_block(vectors, Ranking()), expected, 1e-15)


def test_approximate_search_finds_sole_positive_neighbour_outside_candidate_lists(
    spark,
):
    cluster = np.abs(np.random.default_rng(4).normal(1, 0.3, (3000, 3)))
    catalogue_df = create_vector_df(
        spark,
        dict(
            enumerate(
                np.vstack([cluster, [-1, 0, 0], [-0.01, 1, 1]]).astype(np.float32)
            )
        ),
    )
    result_df = VectorSearch(catalogue_df).neighbours(catalogue_df, recall=0.5)
    assert [row[2] for row in collect_sorted(result_df) if row[0] == 3000] == [3001]


def test_cone_upper_bounds_hold_for_all_members():
    directions, norms = to_polar(np.random.default_rng(5).normal(0.5, 1, (2000, 5)))
    grid = Grid(directions[:300], norms[:300], 12)
    cell_ids, cosines = grid.assign(directions, norms)
    for cell_id in np.unique(cell_ids):
        cone = Cones.around(
            grid.axes[[cell_id]],
            cosines[cell_ids == cell_id].min(keepdims=True),
            np.ones(1),
        )
        assert (
            cone.ceilings(directions)[0]
            >= (directions @ directions[cell_ids == cell_id].T).max(axis=1)
        ).all()


@pytest.mark.parametrize("rank", [1, 2, 16])
@pytest.mark.parametrize("scatter", [0, 1e-7, 1e-3, 1, 100])
def test_plane_upper_bounds_hold_for_all_members(rank, scatter):
    directions, _ = to_polar(np.random.default_rng(5).normal(1, scatter, (2000, rank)))
    axes = spherical_kmeans(directions, 12)
    labels = nearest_axes(directions, axes)
    axes = axes[np.unique(labels)]
    clusters = [directions[labels == label] for label in np.unique(labels)]
    max_similarities = np.array(
        [(cluster @ directions.T).max(axis=0) for cluster in clusters]
    )
    supporting_planes = Planes.touching(
        [cluster.astype(np.float32) for cluster in clusters], axes, directions[-50:]
    )
    for planes in (supporting_planes, Planes(axes, axes)):
        assert (planes.ceilings(directions) >= max_similarities).all()


@pytest.mark.parametrize("arguments", [{"k": 0}, {"floor": -1.0}])
def test_ranking_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Ranking(**arguments)


def test_peak_memory_is_bounded_for_large_block_of_near_duplicates():
    rng = np.random.default_rng(0)
    ids = np.arange(100_000)
    vectors = np.tile(rng.normal(size=(1000, 16)), (100, 1)) * rng.normal(
        1, 1e-4, (len(ids), 16)
    )
    items = pa.table(
        {
            "id": ids,
            "features": list(vectors.astype(np.float32)),
            "banned": list(ids[:, None]),
        }
    )
    queries = items[:5000].append_column("bar", pa.array(np.zeros(5000))).to_batches()
    tracemalloc.start()
    try:
        n_matches = sum(
            map(len, block.search_block(queries, items, Ranking(cosine=True)))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_matches == 50_000 and peak_bytes < 128 << 20
