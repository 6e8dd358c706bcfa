"""Baseline predictor for evaluating factor models: global mean plus a product bias and a user bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.operators.alternation import RatingMatrix, by_side
from itemsim.operators.events import USER
from itemsim.operators.rating_blocks import Rule


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Return (side, id_hash, n_ratings, bias, global_mean), fitting products and then users in each iteration.

    Each bias is sum(rating - global mean - the other side's bias) / (n_ratings + `damping`).
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    with RatingMatrix(ratings) as matrix:
        blocks = matrix.blocks()
        mean = matrix.mean
        last_step = 2 * iterations
        rule = Rule(
            columns=["bias"],
            n_terms=1,
            terms=lambda biases, counts, totals: iter(
                totals - counts * mean - counts * biases
            ),
            solve=lambda residual_sums, n_ratings, _: residual_sums
            / (n_ratings + damping),
        )
        biases_by_step = blocks.alternate(
            blocks.ids(USER).withColumn("bias", F.lit(0.0)),
            USER,
            rule,
            [last_step - 1, last_step],
        )
        return by_side(
            biases_by_step[last_step - 1], biases_by_step[last_step]
        ).withColumn("global_mean", F.lit(mean))
