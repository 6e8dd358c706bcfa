"""Jobs that find similar products for a query list or for the whole catalogue."""

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import als, dictionary
from itemsim.operators.als import AlsSettings
from itemsim.operators.events import PRODUCT
from itemsim.operators.factors import RANK, filter_valid_vectors
from itemsim.operators.neighbour_lists import (
    PACKED_SCHEMA,
    as_neighbour_table,
    get_incremental_list_updates,
    find_packed_neighbours,
    unpack_neighbours,
)
from itemsim.operators.ratings import (
    invalid_lines,
    parse_rating_lines,
    select_valid_ratings,
)
from itemsim.operators.search import Ranking, VectorSearch, neighbours
from itemsim.operators.serving import answer_queries
from itemsim.plans.intake import fail_on_rejects
from itemsim.scratch import materialise_with_count
from itemsim.session import run_concurrently
from itemsim.sources.folders import publishing, read_back, write_parts
from itemsim.sources.models import read_product_vectors
from itemsim.sources.text import (
    read_dictionary,
    read_lines,
    read_numbered_lines,
    read_query_items,
)
from itemsim.sources.versioned import VersionedTable


def train_and_serve(
    spark: SparkSession,
    ratings: str,
    dictionary_file: str,
    queries: str,
    output: str,
    settings: AlsSettings = AlsSettings(),
    ranking: Ranking = Ranking(),
    strict: bool = False,
) -> DataFrame:
    """Train an ALS model on a ratings file and find the most similar products for each query id.

    Writes `neighbours`, `skipped` (unknown and untrained query ids) and `quarantine` (invalid rating and
    dictionary lines). If `strict` is set, any invalid line fails the job.
    """
    with publishing(spark, output) as staging:
        rating_lines = parse_rating_lines(read_lines(spark, ratings))
        dictionary_lines = dictionary.parse_dictionary_lines(
            read_numbered_lines(spark, dictionary_file)
        )
        rejects = invalid_lines(dictionary_lines).unionByName(
            invalid_lines(rating_lines), allowMissingColumns=True
        )
        if strict:
            fail_on_rejects(rejects)
        model, query_items, _ = run_concurrently(
            spark,
            lambda: als.fit(select_valid_ratings(rating_lines), settings),
            lambda: read_query_items(spark, queries),
            lambda: write_parts(staging, quarantine=rejects),
        )
        search = VectorSearch(
            filter_valid_vectors(model.products, settings.rank), ranking
        )
        results = answer_queries(
            query_items, dictionary.from_lines(dictionary_lines), search, explain=True
        )
        write_parts(staging, neighbours=results.neighbours, skipped=results.skipped)
    return read_back(results.neighbours, f"{output}/neighbours")


def serve_queries(
    spark: SparkSession,
    products: str,
    dictionary_file: str,
    queries: str,
    output: str,
    rank: int = RANK,
    ranking: Ranking = Ranking(),
) -> DataFrame:
    """Find the most similar products for each query id, using stored product vectors.

    Writes `neighbours` and `skipped` (unknown and untrained query ids).
    """
    with publishing(spark, output) as staging:
        search = VectorSearch(read_product_vectors(spark, products, rank), ranking)
        results = answer_queries(
            read_query_items(spark, queries),
            read_dictionary(spark, dictionary_file),
            search,
        )
        write_parts(staging, neighbours=results.neighbours, skipped=results.skipped)
    return read_back(results.neighbours, f"{output}/neighbours")


def list_catalogue(
    spark: SparkSession,
    products: str,
    output: str,
    rank: int = RANK,
    ranking: Ranking = Ranking(),
    recall: float = 1.0,
) -> DataFrame:
    """Precompute `neighbours` for every product, using exact search or approximate search with a target `recall`."""
    with publishing(spark, output) as staging:
        table = as_neighbour_table(
            neighbours(read_product_vectors(spark, products, rank), ranking, recall)
        )
        write_parts(staging, neighbours=table)
    return read_back(table, f"{output}/neighbours")


def neighbour_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the published neighbour table. It has one row per product, so an upsert also removes stale neighbours."""
    return VersionedTable(spark, path, PACKED_SCHEMA, key=[PRODUCT])


def refresh_neighbours(
    spark: SparkSession,
    products: str,
    table: str,
    rank: int = RANK,
    ranking: Ranking = Ranking(),
) -> DataFrame:
    """Incrementally update a neighbour table with new products, rewriting only the lists that change.

    Creates the table if it doesn't exist. Existing vectors must not change; a retrained model needs a new table.
    """
    return upsert_neighbours(
        read_product_vectors(spark, products, rank),
        neighbour_table(spark, table),
        ranking,
    )


def upsert_neighbours(
    vectors: DataFrame, table: VersionedTable, ranking: Ranking = Ranking()
) -> DataFrame:
    """Upsert the neighbour lists added or changed by new products; return them with each pair's `previous_rank`."""
    version = table.next_version()
    if version == 0:
        changes = find_packed_neighbours(vectors, ranking).selectExpr(
            "*", "CAST(NULL AS ARRAY<BIGINT>) AS previous"
        )
    else:
        changes = get_incremental_list_updates(table.read(), vectors, ranking)
    changes, n_changes = materialise_with_count(changes)
    if n_changes:
        table.commit(version, changes.drop("previous"))
    previous_rank = (
        "INT(nullif(array_position(previous, neighbour_hash), 0)) AS previous_rank"
    )
    return unpack_neighbours(changes).selectExpr("* EXCEPT (previous)", previous_rank)
