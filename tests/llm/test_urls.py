"""Tests for URL rules and for the URL language models on held-out data. All hosts are synthetic."""

import math
from collections import Counter

import pytest

from itemsim.llm import queries, urls
from itemsim.llm.urls import (
    Rule,
    fit_url_model,
    build_seed_examples,
    with_rule_verdicts,
    with_url_verdicts,
)
from tests.llm.support import run_duckdb_query, with_conflicting_columns, words
from tests.support import create_df, collect_sorted

EXAMPLES_SCHEMA = "url STRING, is_rejected BOOLEAN"


def make_pages(spark, page_urls):
    return with_conflicting_columns(
        create_df(spark, enumerate(page_urls), "page_id BIGINT, url STRING"),
        "host",
        "Verdict",
        "text",
    )


def make_urls(n, seed, is_spam):
    hosts = words(
        n,
        seed,
        (
            ("win", "bet", "x", "777", "-go")
            if is_spam
            else ("lib", "ra", "ry", "news", "ka")
        ),
    )
    return [
        f"https://{host}.example/{path}"
        for host, path in zip(hosts, words(n, (seed, "path")))
    ]


def test_url_parsing_and_rule_matching(spark):
    cases = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?a=/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "x://Ü.org/fr/a\nb://c": ("Ü.org", "/fr/a\nb://c", "org/fr/", "allow"),
        "http://planet/": ("planet", "/", None, None),
        "example.net/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    verdicts_df = with_rule_verdicts(
        make_pages(spark, cases), queries.URL_RULES
    ).select("page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in collect_sorted(verdicts_df)] == list(cases.values())
    tied_df = with_rule_verdicts(
        make_pages(spark, ["a://b/"]), [Rule("block", "b"), Rule("allow", "b")]
    )
    assert tied_df.select("verdict").first()[0] == "block"


def test_seed_example_labels(spark):
    pages = make_pages(
        spark,
        [
            "a://casino.org/fr/",
            "a://my-casino.org/",
            "a://roads.org/",
            "a://x.net/",
            None,
        ],
    )
    assert [
        row[1] for row in collect_sorted(build_seed_examples(pages, queries.URL_RULES))
    ] == [False, True, False, True]


@pytest.mark.parametrize("broadcast_grams", [None, 20, 0])
def test_log_likelihood_ratio_matches_smoothed_ngram_reference(spark, broadcast_grams):
    def get_transitions(url):
        return [(f"^^{url}"[i : i + 2], char) for i, char in enumerate(f"{url}\n")]

    def log_likelihood(url, training_urls):
        counts = Counter(
            (history[k:], char)
            for training_url in training_urls
            for history, char in get_transitions(training_url)
            for k in range(3)
        )
        total = 0.0
        for history, char in get_transitions(url):
            probability = 1 / 96
            for context in ("", history[1:], history):
                if context_counts := [
                    n
                    for (ngram_context, _), n in counts.items()
                    if ngram_context == context
                ]:
                    probability = (
                        counts[context, char] + len(context_counts) * probability
                    ) / (sum(context_counts) + len(context_counts))
            total += math.log(probability)
        return total / (len(url) + 1)

    urls_by_label = (["abc", "abd", "abc", "b"], ["xab", "xxé"])
    test_urls = ["abc", "xabz", "é", ""]
    counts = urls._count_ngrams(
        create_df(
            spark,
            [
                (url, bool(label))
                for label, label_urls in enumerate(urls_by_label)
                for url in label_urls
            ],
            EXAMPLES_SCHEMA,
        ),
        2,
    )
    model = urls.UrlModel(2, *urls._build_markov_models(counts))
    if broadcast_grams is not None:
        model = urls.UrlModel(
            2,
            *urls._build_markov_models(
                urls._filter_frequent_contexts(counts, broadcast_grams)
            ),
            stored=counts,
        )
    expected_ratios = [
        log_likelihood(url, urls_by_label[1]) - log_likelihood(url, urls_by_label[0])
        for url in test_urls
    ]
    scores = collect_sorted(
        with_url_verdicts(make_pages(spark, test_urls), [], model).select(
            "page_id", "score"
        )
    )
    assert [math.log(score / (1 - score)) for _, score in scores] == pytest.approx(
        expected_ratios
    )


def test_model_handles_held_out_urls_edge_cases_and_single_class_training(spark):
    rows = [
        (url, is_spam)
        for is_spam in (False, True)
        for url in make_urls(400 - 300 * is_spam, "seen", is_spam)
    ]
    examples = create_df(
        spark, [*rows, rows[0], (None, True), ("a://b", None)], EXAMPLES_SCHEMA
    )
    pages = make_pages(
        spark,
        [
            *make_urls(50, "new", False),
            *make_urls(50, "new", True),
            None,
            "",
            "x" * 200_000,
        ],
    )
    model = fit_url_model(examples)
    predictions = collect_sorted(
        with_url_verdicts(pages, [], model, 0.5).select("page_id", "verdict", "score")
    )
    assert (
        sum(
            (verdict == "block") == (page_id >= 50)
            for page_id, verdict, _ in predictions[:100]
        )
        >= 97
    )
    assert (
        all(0 <= score <= 1 for *_, score in predictions)
        and predictions[100][1:] == predictions[101][1:]
    )
    assert collect_sorted(with_url_verdicts(pages.limit(0), [], model)) == []
    single_class_df = with_url_verdicts(
        pages, [], fit_url_model(examples.filter("is_rejected"))
    )
    assert set(collect_sorted(single_class_df.select("verdict", "score"))) == {
        ("allow", 0.5)
    }


def test_model_over_broadcast_limit_gives_same_scores(spark):
    rows = [
        (url, is_spam)
        for is_spam in (False, True)
        for url in make_urls(200, "seen", is_spam)
    ]
    broadcast_model, split_model = (
        fit_url_model(create_df(spark, rows, EXAMPLES_SCHEMA), broadcast_grams=limit)
        for limit in (100_000, 1500)
    )
    assert (
        0
        < len(split_model.accepted.grams) + len(split_model.rejected.grams)
        <= 1500
        < len(broadcast_model.accepted.grams)
    )
    test_urls = [
        *make_urls(30, "new", False),
        *make_urls(30, "new", True),
        None,
        "",
        "x" * 200_000,
    ] * 2
    pages = with_conflicting_columns(
        create_df(spark, enumerate(test_urls), "page_id BIGINT, url STRING"),
        "share",
        "Score",
        "text",
    )
    expected, actual = (
        with_url_verdicts(pages, [], model) for model in (broadcast_model, split_model)
    )
    assert actual.columns == expected.columns
    assert dict(actual["page_id", "score"].collect()) == pytest.approx(
        dict(expected["page_id", "score"].collect())
    )
    assert collect_sorted(with_url_verdicts(pages.limit(0), [], split_model)) == []


def test_url_filter_rule_verdicts_match_duckdb(spark, data_root):
    data_dir = data_root / "sf0.01"
    verdicts_df = queries.url_filter(spark, str(data_dir))
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    )
    assert collect_sorted(rule_verdicts_df) == run_duckdb_query(
        queries.URL_RULE_VERDICTS_SQL, data_dir
    )
