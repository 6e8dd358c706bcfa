"""Quality filter: heuristic rules reject clearly bad documents, and boosted trees on text statistics score the rest."""

from collections.abc import Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.frames import with_struct_fields
from itemsim.llm.kernels.trees import BoostingSettings, Forest, fit_forest
from itemsim.llm.statistics import (
    FEATURES,
    MAX_EXAMPLES,
    sample_training_data,
    feature,
    with_statistics,
)

# Regardless of the labels, the score is non-increasing in features marked -1 and non-decreasing in those marked 1.
MONOTONE_CONSTRAINTS = MappingProxyType(
    {
        "repeat_share": -1,
        "dup_line_share": -1,
        "symbol_share": -1,
        "upper_share": -1,
        "letter_share": 1,
    }
)


def fit_filter(
    docs: DataFrame,
    labels: DataFrame,
    directions: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting: BoostingSettings = BoostingSettings(),
    max_examples: int = MAX_EXAMPLES,
) -> Forest:
    """Fit the model on up to `max_examples` labels (doc_id, quality). With no labels, every document scores 0.5."""
    if not set(directions) <= set(FEATURES) or not set(directions.values()) <= {
        -1,
        0,
        1,
    }:
        raise ValueError(
            f"directions must map some of {', '.join(FEATURES)} to -1, 0 or 1"
        )
    constraints = np.array([directions.get(name, 0) for name in FEATURES])
    return fit_forest(
        *sample_training_data(docs, labels, max_examples), constraints, boosting
    )


def with_quality_verdicts(
    docs: DataFrame,
    forest: Forest,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the text statistics, the model's `score`, `base_failed` and `kept`, using only each row's text.

    A document fails the base rules if it has too few words (including null and empty texts) or too many words in
    repeated passages. Any other document is kept if it scores at least `min_score`.
    """

    @F.arrow_udf("DOUBLE")
    def predict_score(*features: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(np.column_stack(features)))

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    verdicts = F.struct(
        predict_score(*map(feature, FEATURES)).alias("score"),
        base_failed.alias("base_failed"),
    )
    scored = with_struct_fields(with_statistics(docs), verdicts)
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score)
    )
