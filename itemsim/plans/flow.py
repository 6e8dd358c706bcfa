"""Resumable end-to-end pipeline from a raw review dump to similar products."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import als, dictionary
from itemsim.operators.als import AlsSettings
from itemsim.operators.ratings import MIN_REVIEWS, to_numeric_ratings
from itemsim.operators.reviews import IS_INCOMPLETE, select_quarantine_rows
from itemsim.operators.search import Ranking, VectorSearch
from itemsim.operators.serving import answer_queries
from itemsim.plans.preprocess import build_dictionary_lines, build_rating_lines
from itemsim.sources.dumps import read_reviews
from itemsim.sources.folders import exists, publish, publishing, read_note, write_note
from itemsim.sources.models import read_product_vectors, save_model
from itemsim.sources.text import (
    read_query_items,
    read_written_dictionary,
    read_written_ratings,
)


def run_flow(
    spark: SparkSession,
    dump: str,
    queries: str,
    output: str,
    min_reviews: int = MIN_REVIEWS,
    settings: AlsSettings = AlsSettings(),
    ranking: Ranking = Ranking(),
) -> DataFrame:
    """Preprocess a dump, train a model and answer a list of queries. Rerun to resume an interrupted run.

    Each stage publishes its own folder and is skipped if that folder already exists:
    `prepared` (ratings, dictionary, quarantine), `model`, and `answers` (neighbours, skipped).
    """
    request = {
        "dump": dump,
        "queries": queries,
        "min_reviews": min_reviews,
        **asdict(settings),
        **asdict(ranking),
    }
    _save_or_validate_request(spark, f"{output}/request", request)
    prepared_path, model_path, answers_path = (
        f"{output}/{stage}" for stage in ("prepared", "model", "answers")
    )
    if not exists(spark, prepared_path):
        _preprocess_dump(spark, dump, prepared_path, min_reviews)
    if not exists(spark, model_path):
        ratings = to_numeric_ratings(
            read_written_ratings(spark, f"{prepared_path}/ratings")
        )
        save_model(als.fit(ratings, settings), settings, model_path)
    if not exists(spark, answers_path):
        search = VectorSearch(
            read_product_vectors(spark, f"{model_path}/products", settings.rank),
            ranking,
        )
        product_dictionary = dictionary.from_entries(
            read_written_dictionary(spark, f"{prepared_path}/dictionary")
        )
        results = answer_queries(
            read_query_items(spark, queries), product_dictionary, search, explain=True
        )
        publish(
            spark, answers_path, neighbours=results.neighbours, skipped=results.skipped
        )
    return spark.read.parquet(f"{answers_path}/neighbours")


def _preprocess_dump(
    spark: SparkSession, dump: str, output: str, min_reviews: int
) -> None:
    """Write the ratings and dictionary files from a single scan of the dump."""
    reviews = read_reviews(spark, dump, split_rows=True)
    publish(
        spark,
        output,
        ratings=build_rating_lines(reviews, min_reviews),
        dictionary=build_dictionary_lines(reviews, min_reviews),
        quarantine=select_quarantine_rows(
            reviews, f"({IS_INCOMPLETE}) OR reason = 'bad_score'"
        ),
    )


def _save_or_validate_request(spark: SparkSession, folder: str, request: dict) -> None:
    """Save the run's inputs and settings, or check they match the saved ones before completed stages are reused."""
    if not exists(spark, folder):
        with publishing(spark, folder) as staging:
            write_note(spark, f"{staging}/request.json", json.dumps(request))
    elif json.loads(read_note(spark, f"{folder}/request.json")) != request:
        raise FileExistsError(f"{folder} records a run with other inputs or settings")
