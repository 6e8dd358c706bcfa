"""Top-k search over factor vectors by dot product or cosine similarity, without materialising pairs as rows."""

from itemsim.operators.search.ranking import Ranking, best_matches
from itemsim.operators.search.vector_search import (
    SearchLimits,
    VectorSearch,
    neighbours,
    query_tasks,
)

__all__ = [
    "Ranking",
    "SearchLimits",
    "VectorSearch",
    "best_matches",
    "neighbours",
    "query_tasks",
]
