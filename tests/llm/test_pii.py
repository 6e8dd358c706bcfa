"""Tests for PII patterns (against reference regexes) and the tagger. All names, numbers and credentials are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from itemsim.llm.kernels.crf import Graph, Weights, compute_marginals
from itemsim.llm.kernels.mentions import CHAIN
from itemsim.llm.pii import fit_tagger, mask_pii, with_pii_spans
from itemsim.llm.pii_examples import generate_synthetic_examples
from itemsim.llm.pii_patterns import find_pattern_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LETTER = "Okonkwo came late. We thank Dr. Amara Okonkwo here, and OKONKWO agrees. Then Brindle left, as Brindle does."


def is_valid_match(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "card":
        luhn_terms = [
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        ]
        return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    return (
        max(map(int, match.split("."))) <= 255
        if kind == "ip"
        else kind == "email" or 10 <= len(digits) <= 15
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        generate_synthetic_examples(
            make_corpus(
                spark, [*[make_text(70, n) for n in range(900)], *EDGE_CASE_TEXTS]
            )
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ (é٣",
                "a@b.c",
                ".1",
                "0255",
                ".256",
                "1.2.3",
                "+1",
                "0000",
                "4242 4242",
            ]
        )
    )
)
def test_patterns_match_reference_regexes(fragments):
    text = "".join(fragments * 2)
    matches = [
        (kind, match)
        for kind, pattern in PLAIN_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    assert list(find_pattern_spans(text)) == [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def test_patterns_handle_long_repetitive_input():
    for text in (
        "1" * 500_000,
        "a" * 500_000 + "@",
        "@a.b " * 100_000,
        "9" * 9000 + ".1.1.1",
        "+1" + " " * 500_000,
    ):
        assert list(find_pattern_spans(text)) == []


@pytest.mark.parametrize(
    "further_edges, tolerance", [([(1, 3)], 1e-9), ([(2, 3), (0, 3)], 0.02)]
)
def test_marginals_match_enumeration_on_tree_and_cyclic_graphs(
    further_edges, tolerance
):
    rng = np.random.default_rng(0)
    edges = [(0, 1), (1, 2), *further_edges]
    weights = Weights(rng.normal(size=(3, 4)), rng.normal(0, 0.7, (3, 3, len(edges))))
    exact = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        pairwise_score = sum(
            weights.pairwise[labels[a], labels[b], edge_type]
            for edge_type, (a, b) in enumerate(edges)
        )
        exact[labels, range(4)] += np.exp(
            weights.unary[labels, range(4)].sum() + pairwise_score
        )
    marginals, _ = compute_marginals(
        Graph(np.arange(4)[None], np.array(edges).T, np.arange(len(edges))), weights
    )
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_name_labels_only_within_document(spark, tagger):
    docs = make_corpus(
        spark, [LETTER, "Okonkwo came late, said the Dr.", "Brindle left."]
    ).coalesce(1)
    masked = "[NAME] came late. We thank Dr. [NAME] here, and [NAME] agrees. Then Brindle left, as Brindle does."
    assert by_id(mask_pii(docs, tagger), "text") == [masked, *by_id(docs, "text")[1:]]
    pairwise = tagger.weights.pairwise * (np.arange(4) == CHAIN)
    linear_chain_tagger = tagger._replace(
        weights=Weights(tagger.weights.unary, pairwise)
    )
    assert by_id(mask_pii(docs, linear_chain_tagger), "text")[0] == LETTER.replace(
        "Amara Okonkwo", "[NAME]"
    )


def test_masks_lowercase_values_and_repeated_mentions(spark, tagger):
    # The names and the password are synthetic.
    expected_by_text = {
        "my name is john smith": "my name is [NAME]",
        "We thank Dr. Okonkwo here, and okonkwo agrees.": "We thank Dr. [NAME] here, and [NAME] agrees.",
        "password: swordfish, so type swordfish there": "password: [SECRET], so type [SECRET] there",
        "password: swordfish and then swordfish again": "password: [SECRET] and then [SECRET] again",
        "john smith and okonkwo ate swordfish": "john smith and okonkwo ate swordfish",
        "Brindle left, as brindle does.": "Brindle left, as brindle does.",
    }
    assert by_id(
        mask_pii(make_corpus(spark, expected_by_text).coalesce(1), tagger), "text"
    ) == list(expected_by_text.values())


def test_held_out_span_precision_and_recall(spark, tagger):
    examples = generate_synthetic_examples(
        make_corpus(spark, [make_text(70, -n) for n in range(1, 301)]), 300
    )
    rows = with_pii_spans(
        examples.withColumnRenamed("spans", "planted"), tagger
    ).collect()
    expected, predicted = (
        {(n, *span) for n, row in enumerate(rows) for span in row[column]}
        for column in ("planted", "spans")
    )
    assert len(expected & predicted) > 0.9 * max(len(expected), len(predicted))


def test_span_detection_and_masking_handle_edge_cases(spark, tagger):
    text = '\U0001f600 Mr. Ab1@example.org, +0 0000 0000 00000 and password = "x7Kq29fmA" at 192.0.2.1'
    clean_texts = [
        *EDGE_CASE_TEXTS,
        make_text(20_000, "clean"),
        make_text(200, "loud").replace(".", "").upper(),
        "Tamilo " * 3000,
    ]
    docs = with_conflicting_columns(make_corpus(spark, [text, *clean_texts]), "spans")
    spans = [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in by_id(with_pii_spans(docs, tagger), "spans")
    ]
    assert spans[0] == [
        ("email", 6, 21),
        ("phone", 23, 41),
        ("card", 24, 41),
        ("secret", 58, 67),
        ("ip", 72, 81),
    ]
    assert not any(spans[1:])
    masked_texts = [
        '\U0001f600 Mr. [EMAIL], [PHONE] and password = "[SECRET]" at [IP]',
        *clean_texts,
    ]
    assert by_id(mask_pii(docs.union(docs), tagger), "text") == [
        masked for masked in masked_texts for _ in range(2)
    ]
    assert collect_sorted(mask_pii(docs.limit(0), tagger)) == []


def test_untrained_tagger_predicts_no_spans(spark):
    untrained_tagger = fit_tagger(
        generate_synthetic_examples(make_corpus(spark, [])).limit(0)
    )
    assert by_id(
        with_pii_spans(make_corpus(spark, [LETTER]), untrained_tagger), "spans"
    ) == [[]]
