"""Unit tests for column expressions."""

from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from itemsim.functions import reviews, text, times, vectors
from itemsim.functions.hashing import id_hash, set_fingerprint
from tests.support import create_df, make_review, string_hash


def evaluate(spark, expression, values, data_type="STRING") -> list:
    return (
        create_df(spark, [(value,) for value in values], f"x {data_type}")
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def assert_evaluates_to(spark, expression, cases: dict, data_type="STRING") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_id_hash(spark):
    known_hashes = {
        None: None,
        "": 0,
        "A": 65,
        "Aa": 2112,
        "BB": 2112,
        "polygenelubricants": -(2**31),
        "😀x": 54959989,
    }
    assert_evaluates_to(
        spark,
        id_hash("x"),
        known_hashes
        | {name: string_hash(name) for name in ("héllo", "日本", " a", "z" * 500)},
    )


def test_set_fingerprint_ignores_order_but_not_pairing(spark):
    rows = [
        (1, 7, 1.0),
        (1, 8, 0.0),
        (2, 8, -0.0),
        (2, 7, 1.0),
        (3, 7, 0.0),
        (3, 8, 1.0),
    ]
    fingerprints = dict(
        create_df(spark, rows, "g INT, a INT, b DOUBLE")
        .groupBy("g")
        .agg(set_fingerprint("a", "b"))
        .collect()
    )
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]


def test_parse_strict_integer(spark):
    valid = {
        "5": 5,
        " +5 ": 5,
        "-0": 0,
        "0000000000007": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [None, "", "2147483648", "5.0", "\t5", "5\n", "- 5", "1e3", "５"]
    assert_evaluates_to(
        spark, text.parse_strict_integer("x"), valid | dict.fromkeys(invalid)
    )


def test_parse_strict_decimal(spark):
    invalid = [None, "", "NaN", "inf", ".5", "5.", "1e3", "4,5", "5d", "5\r"]
    assert_evaluates_to(
        spark,
        text.parse_strict_decimal("x"),
        {"5": 5.0, " -4.50 ": -4.5, "+9": 9.0} | dict.fromkeys(invalid),
    )


def test_split_paragraphs(spark):
    cases = {
        None: None,
        "": [],
        "\r\n\n": [],
        "a\nb": ["a\nb"],
        "a\r\nb\rc": ["a\nb\nc"],
        "\na\n\n\nb\n": ["a", "b"],
        "a\n\rb\r\r\nc": ["a", "b", "c"],
        "a\n \nb\u2028\x85c": ["a\n \nb\u2028\x85c"],
    }
    assert_evaluates_to(spark, text.split_paragraphs("x"), cases)


@pytest.mark.parametrize("max_bytes", [1, 2, 3, 4, 7])
def test_truncate_to_bytes_keeps_whole_code_points(spark, max_bytes):
    values = ["", "abcdefgh", "éééé", "a😀😀", "😀日本"]
    expected = {
        value: value.encode()[:max_bytes].decode(errors="ignore") for value in values
    }
    assert_evaluates_to(spark, text.truncate_to_bytes("x", max_bytes), expected)


def test_extract_tag_value_uses_first_occurrence_in_header(spark):
    cases = {
        make_review(score=" 4 "): " 4 ",
        make_review(ending="\r"): "5.0",
        make_review(title="See review/score: 9"): "9",
        make_review(title="See review/text: below"): "5.0",
        make_review(score=None, text="x\nreview/score: 1"): None,
        make_review(score=""): None,
        None: None,
    }
    assert_evaluates_to(
        spark,
        reviews.extract_tag_value(
            reviews.extract_review_header("x"), reviews.SCORE_TAG
        ),
        cases,
    )


def test_extract_tag_value_treats_regex_metacharacters_literally(spark):
    assert_evaluates_to(
        spark,
        reviews.extract_tag_value("x", "a.b(c)"),
        {"a.b(c): 1": "1", "aXb(c): 1": None},
    )


def test_extract_review_body(spark):
    cases = {
        make_review(text="a\r\n\nb", ending="\r\n"): "a\r\n\nb",
        "review/text: 😀": "😀",
        make_review(text=""): None,
        make_review(text=None): None,
    }
    assert_evaluates_to(
        spark,
        reviews.extract_review_body("x", reviews.extract_review_header("x")),
        cases,
    )


def test_is_anonymous_matches_case_sensitive_prefix(spark):
    anonymous = [make_review(user="unknown"), make_review(user="unknown7")]
    non_anonymous = [
        make_review(user="Unknown"),
        make_review(text="review/userId: unknown"),
        None,
    ]
    assert_evaluates_to(
        spark,
        reviews.is_anonymous(reviews.extract_review_header("x")),
        {case: case in anonymous for case in anonymous + non_anonymous},
    )


def test_utc_date_and_hour_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    before_midnight = datetime(2023, 3, 1, 23, 45, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)
    assert_evaluates_to(
        spark,
        times.utc_date("x"),
        {before_midnight: date(2023, 3, 1), before_epoch: date(1969, 12, 31)},
        "TIMESTAMP",
    )
    assert_evaluates_to(
        spark,
        times.utc_hour("x"),
        {before_midnight: datetime(2023, 3, 1, 23, tzinfo=UTC)},
        "TIMESTAMP",
    )


def test_is_valid_vector_requires_finite_values_and_expected_dimension(spark):
    values = [[3, 4], [0, 0], [1], [1, 2, 3], [1, None], [nan, 1], [1, -inf], [], None]
    norm_col = F.when(vectors.is_valid_vector("x", 2), vectors.length("x", 2))
    assert evaluate(spark, norm_col, values, "ARRAY<FLOAT>") == [5.0, 0.0, *[None] * 7]
