"""Expressions for parsing a review record: tagged lines (the header) followed by free text (the body)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field tags in the dump format. Each is followed by a colon, a space and the value.
PRODUCT_TAG = "product/productId"
TITLE_TAG = "product/title"
USER_TAG = "review/userId"
SCORE_TAG = "review/score"
TIME_TAG = "review/time"
SUMMARY_TAG = "review/summary"
TEXT_TAG = "review/text"
ANONYMOUS_MARKER = "review/userId: unknown"

_BODY_START = f"{TEXT_TAG}: "


def extract_review_header(record: Column | str) -> Column:
    """Return everything before the first `review/text` line, so that tags quoted in the body are ignored."""
    header = F.substring_index(
        F.substring_index(record, f"\n{_BODY_START}", 1), f"\r{_BODY_START}", 1
    )
    return F.when(_starts_with_body(record), "").otherwise(header)


def extract_review_body(record: Column | str, header: Column | str) -> Column:
    """Return the review text with line breaks preserved, or null if it is missing or empty."""
    tag_position = F.when(_starts_with_body(record), 1).otherwise(F.length(header) + 2)
    return F.nullif(F.substr(record, tag_position + len(_BODY_START)), F.lit(""))


def extract_tag_value(header: Column | str, tag: str) -> Column:
    """Return the untrimmed rest of the line after the tag's first occurrence, or null if it is missing or empty."""
    escaped_tag = "".join(char if char.isalnum() else f"\\{char}" for char in tag)
    return F.nullif(
        F.regexp_extract(header, rf"{escaped_tag}: ([^\r\n]*)", 1), F.lit("")
    )


def is_anonymous(header: Column | str) -> Column:
    """Check whether the header contains the anonymous marker. Also matches user ids such as `unknown7`; never null."""
    return F.coalesce(F.contains(header, F.lit(ANONYMOUS_MARKER)), F.lit(False))


def _starts_with_body(record: Column | str) -> Column:
    return F.startswith(record, F.lit(_BODY_START))
