"""Top-k ranking configuration and merging of partial results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.operators.groups import top_n_per_group

MATCH_SCHEMA = "query BIGINT, rank INT, item BIGINT, similarity DOUBLE"
# Compare cosine similarities to nine decimal places so that rescaling a vector doesn't change the ranking.
COSINE_STEPS = 1e9


@dataclass(frozen=True)
class Ranking:
    """Configuration for selecting up to `k` items with the highest similarity above `floor`.

    Similarity is the dot product, or cosine similarity if `cosine` is set. If `decimals` is set, similarities are
    rounded to that many decimal places for comparison. Ties are broken by ascending item id.
    """

    k: int = 10
    cosine: bool = False
    floor: float = 0.0
    decimals: int | None = None

    def __post_init__(self) -> None:
        if self.k < 1 or not self.floor >= 0:
            raise ValueError("k must be at least 1, and floor must not be negative")

    @property
    def steps(self) -> float | None:
        """Scale factor for rounding similarities, or None if they are not rounded."""
        if self.decimals is not None:
            return 10.0**self.decimals
        return COSINE_STEPS if self.cosine else None

    @property
    def tie_width(self) -> float:
        """Maximum difference between two similarities that rank as a tie."""
        return 1 / self.steps if self.steps else 0.0


def best_matches(matches: DataFrame, ranking: Ranking) -> DataFrame:
    """Merge partial results over disjoint sets of items into the overall top k for each query."""
    score = (
        F.rint(F.col("similarity") * ranking.steps)
        if ranking.steps
        else F.col("similarity")
    )
    return top_n_per_group(
        matches.drop("rank"), ["query"], [score.desc(), "item"], ranking.k
    ).select(*matches.columns)
