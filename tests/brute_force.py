"""Brute-force nearest neighbour search, used as a reference implementation in tests."""

import numpy as np

from itemsim.operators.search import Ranking


def brute_force_top_k(
    queries: dict, items: dict, ranking: Ranking, exclusions: dict
) -> list[tuple]:
    """Return top-k (query, rank, item, similarity) rows for vectors keyed by id, skipping each query's `exclusions`."""
    item_ids = np.array(list(items))
    item_matrix = np.array(list(items.values()), dtype=float)
    rows = []
    for query_id, vector in queries.items():
        similarity = ranking_score = sum(item_matrix.T * vector.astype(float)[:, None])
        if ranking.cosine:
            norms = np.sqrt(sum(item_matrix.T**2)) * np.sqrt(
                sum(vector.astype(float) ** 2)
            )
            similarity = similarity / np.where(norms > 0, norms, 1)
            ranking_score = np.round(similarity, 9)
        order = np.lexsort((item_ids, -ranking_score))
        order = order[
            (similarity[order] > ranking.floor)
            & ~np.isin(item_ids[order], exclusions.get(query_id, []))
        ]
        rows += [
            (query_id, rank, item_ids[idx], similarity[idx])
            for rank, idx in enumerate(order[: ranking.k], 1)
        ]
    return rows


def self_exclusions(vectors: dict) -> dict:
    """Return a mapping that excludes each vector from its own neighbour list."""
    return {vector_id: [vector_id] for vector_id in vectors}
