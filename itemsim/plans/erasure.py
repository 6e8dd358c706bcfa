"""Apply user erasure requests to the stored ratings and the trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions.text import parse_strict_integer
from itemsim.operators import least_squares
from itemsim.operators.als import REG, FactorModel
from itemsim.operators.dictionary import parse_dictionary_lines
from itemsim.operators.events import PRODUCT, USER
from itemsim.operators.factors import RANK, filter_valid_vectors
from itemsim.operators.groups import skew_join
from itemsim.operators.ratings import MIN_REVIEWS, parse_rating_lines
from itemsim.plans.intake import fail_on_rejects
from itemsim.scratch import materialise
from itemsim.sources.folders import publishing, read_back, write_parts
from itemsim.sources.models import read_factors
from itemsim.sources.text import read_lines, read_numbered_lines


def erase_listed_users(
    spark: SparkSession,
    requests: str,
    ratings: str,
    dictionary_file: str,
    products: str,
    users: str,
    output: str,
    rank: int = RANK,
    reg: float = REG,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Copy the ratings, dictionary and model, excluding the users listed in a text file with one hash per line.

    Any non-empty line that is not a valid hash fails the job, so no request is silently skipped.
    """
    requests_df = (
        read_lines(spark, requests)
        .filter("line_text <> ''")
        .withColumn(USER, parse_strict_integer("line_text"))
    )
    fail_on_rejects(requests_df.filter(F.isnull(USER)))
    model = read_factors(spark, products, users)
    return erase_users(
        requests_df, ratings, dictionary_file, model, output, rank, reg, min_reviews
    )


def erase_users(
    requests: DataFrame,
    ratings: str,
    dictionary_file: str,
    model: FactorModel,
    output: str,
    rank: int = RANK,
    reg: float = REG,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Write `ratings`, `dictionary`, `products` and `users` without the user hashes in `requests`; return `report`.

    A product rated by an erased user is dropped if it falls below `min_reviews`. Otherwise it is refitted from its
    remaining users' vectors, or left untrained if they have none. Invalid rating lines are not copied because they
    cannot be attributed to a user. The inputs are not modified; delete them once the new tables are in use.
    """
    spark = requests.sparkSession
    erased_users = materialise(requests.select(USER).dropna().distinct())
    with publishing(spark, output) as staging:
        valid_lines = (
            parse_rating_lines(read_lines(spark, ratings))
            .filter("problem IS NULL")
            .drop("file_name")
        )
        lines = materialise(
            skew_join(
                valid_lines,
                erased_users.withColumn("is_erased", F.lit(True)),
                USER,
                "left",
            )
        )
        report = materialise(
            _build_erasure_report(lines, model, rank, reg, min_reviews)
        )

        dropped_products = report.filter("action = 'dropped'").select(PRODUCT)
        unchanged_products = model.products.join(
            report.filter("action <> 'untouched'"), PRODUCT, "left_anti"
        )
        features = F.array(*least_squares.elements(rank)).cast("array<float>")
        entries = parse_dictionary_lines(read_numbered_lines(spark, dictionary_file))
        text = F.col("line_text").alias("value")
        write_parts(
            staging,
            report=report,
            ratings=skew_join(
                lines.filter("is_erased IS NULL"),
                dropped_products,
                PRODUCT,
                "left_anti",
            ).select(text),
            dictionary=skew_join(entries, dropped_products, PRODUCT, "left_anti")
            .orderBy("line_no")
            .select(text),
            products=unchanged_products.union(
                report.filter("action = 'refitted'").select(PRODUCT, features)
            ),
            users=model.users.join(erased_users, USER, "left_anti"),
        )
    return read_back(report, f"{output}/report")


def _build_erasure_report(
    lines: DataFrame, model: FactorModel, rank: int, reg: float, min_reviews: int
) -> DataFrame:
    """Return (product_hash, n_erased, n_left, action, f1, f2, ...) for every rated product."""
    factor_cols = least_squares.elements(rank)
    remaining = lines.filter("is_erased IS NULL")
    counts = lines.groupBy(PRODUCT).agg(
        F.count("is_erased").alias("n_erased"),
        F.count_if(F.isnull("is_erased")).alias("n_left"),
    )
    affected = skew_join(
        remaining, counts.filter("n_erased > 0").select(PRODUCT), PRODUCT, "left_semi"
    )
    review_counts = (
        affected.selectExpr(PRODUCT, USER, "split_part(line_text, ',', 3)")
        .distinct()
        .groupBy(PRODUCT)
        .count()
    )
    user_factors = least_squares.spread_features(
        filter_valid_vectors(model.users, rank, USER), USER, rank
    )
    equations = least_squares.normal_equations(
        skew_join(affected, user_factors, USER), PRODUCT, rank
    )
    refitted_factors = least_squares.solve(equations, rank, reg)
    stored_factors = filter_valid_vectors(model.products, rank).selectExpr(
        f"id AS {PRODUCT}", "features AS stored"
    )
    action_sql = f"""
        CASE WHEN n_erased = 0 THEN 'untouched'
             WHEN coalesce(count, 0) < {min_reviews} THEN 'dropped'
             WHEN refitted IS NULL THEN 'untrained'
             ELSE 'refitted'
        END"""
    features = F.expr(
        "CASE action WHEN 'untouched' THEN stored WHEN 'refitted' THEN refitted END"
    )
    return (
        counts.join(review_counts, PRODUCT, "left")
        .join(
            refitted_factors.select(PRODUCT, F.array(*factor_cols).alias("refitted")),
            PRODUCT,
            "left",
        )
        .join(stored_factors, PRODUCT, "left")
        .withColumn("action", F.expr(action_sql))
        .select(
            PRODUCT,
            "n_erased",
            "n_left",
            "action",
            *[features[i].alias(name) for i, name in enumerate(factor_cols)],
        )
    )
