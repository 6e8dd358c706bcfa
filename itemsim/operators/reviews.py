"""Parse raw review records into fields and validate them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions import reviews as tags
from itemsim.functions.columns import select_without_pushdown
from itemsim.functions.text import split_paragraphs, parse_strict_decimal

RATING_FIELDS = {
    "product_id": tags.PRODUCT_TAG,
    "user_id": tags.USER_TAG,
    "score_text": tags.SCORE_TAG,
}
STANDARD_FIELDS = {
    "product_id": tags.PRODUCT_TAG,
    "title": tags.TITLE_TAG,
    "user_id": tags.USER_TAG,
    "score_text": tags.SCORE_TAG,
    "time_text": tags.TIME_TAG,
    "summary": tags.SUMMARY_TAG,
}

# SQL predicates for parsed reviews. Every review is exactly one of anonymous, usable or incomplete.
_IS_COMPLETE = (
    "product_id IS NOT NULL AND user_id IS NOT NULL AND score_text IS NOT NULL"
)
IS_USABLE = f"NOT is_anonymous AND {_IS_COMPLETE}"
IS_INCOMPLETE = f"NOT is_anonymous AND NOT ({_IS_COMPLETE})"
HAS_PRODUCT_ID = "NOT is_anonymous AND product_id IS NOT NULL"
MISSING_PRODUCT_ID = "NOT is_anonymous AND product_id IS NULL"

QUARANTINE_SCHEMA = (
    "record_id BIGINT, dump_name STRING, reason STRING, record_text STRING"
)

_REJECT_REASON = """
    CASE WHEN coalesce(record_text, '') = '' THEN 'empty'
         WHEN is_anonymous THEN 'anonymous'
         WHEN product_id IS NULL THEN 'no_product'
         WHEN user_id IS NULL THEN 'no_user'
         WHEN score_text IS NULL THEN 'no_score'
         WHEN score IS NULL THEN 'bad_score'
         WHEN contains(product_id, ',') THEN 'comma_in_id'
    END"""


def split_reviews(records: DataFrame) -> DataFrame:
    """Explode `record_text` into one row per block of consecutive non-empty lines, with LF line endings."""
    return records.withColumn("record_text", F.explode(split_paragraphs("record_text")))


def extract_fields(
    records: DataFrame, fields: Mapping[str, str] = STANDARD_FIELDS
) -> DataFrame:
    """Replace `record_text` with one column per (name, tag) in `fields`, plus `review_text` and `is_anonymous`."""
    body = tags.extract_review_body("record_text", "head").alias("review_text")
    return _with_fields(records, fields).select(
        *records.drop("record_text").columns, *fields, body, "is_anonymous"
    )


def parse_reviews(
    records: DataFrame,
    extra_tags: Sequence[str] = (),
    keep_anonymous_text: bool = False,
) -> DataFrame:
    """Add product_id, user_id, score_text, is_anonymous and the first rejection `reason`, if any.

    Values of `extra_tags` are appended to `score_text`, comma-separated and empty if missing. The large
    `record_text` is kept only for malformed records, and for anonymous ones if `keep_anonymous_text` is set.
    """
    extra_values = [
        F.concat(F.lit(","), F.ifnull(tags.extract_tag_value("head", tag), F.lit("")))
        for tag in extra_tags
    ]
    should_keep_text = (
        F.isnotnull("reason") if keep_anonymous_text else F.col("reason") != "anonymous"
    )
    return (
        _with_fields(records, RATING_FIELDS)
        .withColumn("score", parse_strict_decimal("score_text"))
        .withColumn("reason", F.expr(_REJECT_REASON))
        .withColumn("score_text", F.concat("score_text", *extra_values))
        .withColumn("record_text", F.when(should_keep_text, F.col("record_text")))
        .drop("head", "score")
    )


def select_quarantine_rows(reviews: DataFrame, condition: str) -> DataFrame:
    """Return the parsed reviews matching `condition`, projected to the quarantine schema."""
    return reviews.filter(condition).select(
        "record_id", "dump_name", "reason", "record_text"
    )


def _with_fields(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    values = {name: tags.extract_tag_value("head", tag) for name, tag in fields.items()}
    parsed = select_without_pushdown(**values, is_anonymous=tags.is_anonymous("head"))
    return records.withColumn("head", tags.extract_review_header("record_text")).select(
        "*", parsed
    )
