"""Detect and mask personally identifiable information (PII) with regexes and a skip-chain CRF.

Regexes find fixed-format PII. The conditional random field (Sutton and McCallum, 2004) adds names, secrets and account
numbers. Its edges connect both adjacent tokens and distant identical or similar ones, so a name that follows a cue
once is recognised throughout the document.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.frames import Arrays, sanitise_text, make_text_udf, with_struct_fields
from itemsim.llm.kernels.arrays import combine_hashes
from itemsim.llm.kernels.crf import (
    N_SWEEPS,
    Graph,
    Weights,
    compute_marginals,
    compute_unary_potentials,
    fit_weights,
)
from itemsim.llm.kernels.mentions import (
    CHAIN,
    CHAINED,
    CUES,
    EDGE_KINDS,
    GAP,
    LOOK,
    ROLE,
    TEMPLATES,
    WORD,
    find_mentions,
)
from itemsim.llm.pii_examples import SPANS_SCHEMA
from itemsim.llm.pii_patterns import KINDS, find_pattern_spans

LABELS = (None, "name", "secret", "account")

_PRIOR_WEIGHT = 6.0
_MIN_TEXTS = 5
_MIN_CUE_SHARE = 0.8
_KIND_ORDER = {kind: index for index, kind in enumerate([*KINDS, *LABELS])}

Span = tuple[str, int, int]


class Tagger(NamedTuple):
    """A fitted CRF: its vocabulary of sorted feature hashes, and its weights."""

    vocabulary: np.ndarray
    weights: Weights


def fit_tagger(
    examples: DataFrame,
    max_examples: int = 2000,
    max_chars: int = 5000,
    steps: int = 70,
) -> Tagger:
    """Fit a tagger on up to `max_examples` hash-sampled rows (text, spans) of at most `max_chars` characters each.

    Spans are (kind, start, end) in code points. Kinds not in `LABELS` are ignored. A tagger fitted on no examples
    detects nothing beyond the regex matches.
    """
    eligible = examples.select(sanitise_text("text").alias("text"), "spans").filter(
        F.length("text") <= max_chars
    )
    return _fit_on_sample(
        eligible.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect(),
        steps,
    )


def with_pii_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `spans`: the (kind, start, end) of all detected PII in code points, sorted by start and then by kind.

    CRF spans never overlap regex spans. Detection uses only each row's text, and null or empty texts have no spans.
    """
    return with_struct_fields(
        docs,
        make_text_udf(lambda texts: [_detect_spans(texts, tagger)], SPANS_SCHEMA)(
            "text"
        ),
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first. Nulls are preserved.
    """

    def mask_batch(texts: pa.Array, is_null: pa.Array) -> Arrays:
        masked = [
            _mask_spans(text, spans)
            for text, spans in zip(texts.to_pylist(), _detect_spans(texts, tagger))
        ]
        return [
            pa.array(masked, pa.string(), mask=is_null.to_numpy(zero_copy_only=False))
        ]

    return with_struct_fields(
        docs, make_text_udf(mask_batch, "text STRING")("text", F.isnull("text"))
    )


def _fit_on_sample(
    sample: Sequence[tuple[str, list[Span] | None]], steps: int
) -> Tagger:
    # Select cues over all tokens and separately over salient tokens, since a cue may also be an ordinary word.
    text_ids, is_salient, graph, labels = _build_labelled_graph(sample)
    scopes = [
        (template, subset) for template in CUES for subset in (slice(None), is_salient)
    ]
    cues = np.concatenate(
        [
            _select_features(
                cue, graph.features[cue, subset], text_ids[subset], labels[subset] > 0
            )
            for cue, subset in scopes
        ]
    )
    word_features = _select_features(WORD, graph.features[WORD], text_ids, labels > 0)
    text_ids, _, graph, labels = _build_labelled_graph(sample, cues)
    other_features = [
        _select_features(template, graph.features[template], text_ids, labels > 0)
        for template in (LOOK, GAP, ROLE)
    ]
    vocabulary = np.unique(np.concatenate([cues, word_features, *other_features]))
    prior = _build_prior_weights(len(TEMPLATES) + len(vocabulary))
    return Tagger(
        vocabulary,
        fit_weights(_index_features(graph, vocabulary), labels, prior, steps),
    )


def _build_labelled_graph(
    sample: Sequence[tuple[str, list[Span] | None]], cues: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, Graph, np.ndarray]:
    """Return the text indices, salience flags, graph and labels of the sample's CRF variables."""
    text_ids, starts, ends, is_salient, graph = find_mentions(
        pa.array([text for text, _ in sample], pa.string()), cues
    )
    labels = np.zeros(len(text_ids), int)
    offsets = np.searchsorted(text_ids, np.arange(len(sample) + 1))
    for (_, spans), token_slice in zip(sample, map(slice, offsets, offsets[1:])):
        for kind, start, end in (
            span
            for span in spans or []
            if span and None not in span and span[0] in LABELS
        ):
            labels[token_slice][
                (starts[token_slice] < end) & (ends[token_slice] > start)
            ] = LABELS.index(kind)
    return text_ids, is_salient, graph, labels


def _select_features(
    template: int, features: np.ndarray, text_ids: np.ndarray, is_pii: np.ndarray
) -> np.ndarray:
    """Select the features of a template that get their own weights.

    Rare features, such as individual names, are dropped because the model would memorise them instead of learning the
    edge weights. Since repeated PII can follow any word, a context feature is kept only if it nearly always
    precedes PII.
    """
    _, first_per_text = np.unique(combine_hashes(features, text_ids), return_index=True)
    unique_features, inverse, n_texts = np.unique(
        features[first_per_text], return_inverse=True, return_counts=True
    )
    pii_rates = np.bincount(inverse, is_pii[first_per_text]) / n_texts
    is_informative = (
        (template in (LOOK, GAP, ROLE))
        | (pii_rates >= _MIN_CUE_SHARE)
        | ((template == WORD) & (pii_rates == 0))
    )
    return unique_features[is_informative & (n_texts >= _MIN_TEXTS)]


def _index_features(graph: Graph, vocabulary: np.ndarray) -> Graph:
    """Map feature hashes to indices: one out-of-vocabulary index per template, then the vocabulary, then the bias."""
    positions = np.searchsorted(vocabulary, graph.features)
    is_known = np.append(vocabulary, np.uint64(0))[positions] == graph.features
    indices = np.where(
        is_known, len(TEMPLATES) + positions, np.array(TEMPLATES)[:, None]
    )
    return graph._replace(
        features=np.vstack(
            [indices, np.full(indices.shape[1], len(TEMPLATES) + len(vocabulary))]
        )
    )


def _build_prior_weights(bias_index: int) -> Weights:
    """Build the prior: PII is rare, linked tokens share a label, and a linked group is as rare as a single token."""
    is_pii = np.arange(len(LABELS)) > 0
    same_label = np.eye(len(LABELS))
    unary = np.zeros((len(LABELS), bias_index + 1))
    unary[is_pii, bias_index] = -_PRIOR_WEIGHT
    bias_correction = is_pii[None, :, None] * (np.array(EDGE_KINDS) != CHAINED)
    return Weights(
        unary, _PRIOR_WEIGHT * (bias_correction + same_label[:, :, None] - 1)
    )


def _detect_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for text_id in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")).tolist():
        spans_by_text[text_id] = list(find_pattern_spans(texts[text_id].as_py()))
    pattern_masks: dict[int, np.ndarray] = {}
    for text_id, kind, start, end in _predict_spans(texts, tagger):
        if text_id not in pattern_masks:
            pattern_masks[text_id] = np.zeros(
                max((span[2] for span in spans_by_text[text_id]), default=0), bool
            )
            for span in spans_by_text[text_id]:
                pattern_masks[text_id][span[1] : span[2]] = True
        if not pattern_masks[text_id][start:end].any():
            spans_by_text[text_id].append((kind, start, end))
    return [
        sorted(spans, key=lambda span: (span[1], _KIND_ORDER[span[0]]))
        for spans in spans_by_text
    ]


def _predict_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[int, str, int, int]]:
    """Return (text index, kind, start, end) for each run of space-separated tokens with the same PII label."""
    mentions = find_mentions(texts, tagger.vocabulary)
    labels = _decode(
        _index_features(mentions.graph, tagger.vocabulary),
        mentions.texts,
        mentions.stands_out,
        tagger.weights,
    )
    prev_tokens, next_tokens = mentions.graph.ends[:, mentions.graph.kinds == CHAIN]
    is_continuation = np.zeros(len(labels), bool)
    is_continuation[next_tokens] = labels[prev_tokens] == labels[next_tokens]
    is_start = (labels > 0) & ~is_continuation
    is_end = (labels > 0) & ~np.roll(is_continuation, -1)
    kinds = [LABELS[label] for label in labels[is_start]]
    return zip(
        mentions.texts[is_start].tolist(),
        kinds,
        mentions.starts[is_start].tolist(),
        mentions.ends[is_end].tolist(),
    )


def _decode(
    graph: Graph, text_ids: np.ndarray, is_salient: np.ndarray, weights: Weights
) -> np.ndarray:
    """Return each variable's most likely label, keeping only PII labels connected to a token with unary evidence.

    Otherwise, mentions of a frequent word or a long run of capitalised tokens could reinforce each other without any
    evidence. A cue alone is not evidence for a known ordinary word, as in "the secret of".
    """
    words = graph.features[WORD]
    is_ordinary_word = (
        ~is_salient
        & (words >= len(TEMPLATES))
        & (weights.unary.argmax(axis=0)[words] == 0)
    )
    has_evidence = (
        compute_unary_potentials(graph, weights).argmax(axis=0) > 0
    ) & ~is_ordinary_word
    # Texts without unary evidence get no PII labels regardless of their edges, so prune those edges.
    edge_mask = np.isin(text_ids[graph.ends[0]], text_ids[has_evidence])
    graph = Graph(graph.features, graph.ends[:, edge_mask], graph.kinds[edge_mask])
    labels = compute_marginals(graph, weights)[0].argmax(axis=0)
    is_supported = (labels > 0) & has_evidence
    pii_edges = graph.ends[:, (labels[graph.ends] > 0).all(axis=0)]
    for _ in range(N_SWEEPS):
        is_supported[pii_edges[:, is_supported[pii_edges].any(axis=0)]] = True
    return labels * is_supported


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
