"""URL filtering by host and path rules, falling back to the likelihood ratio of two character language models.

One model is trained on accepted URLs and the other on rejected URLs. Both are variable-order Markov models with
Witten-Bell smoothing, which gives more weight to well-observed contexts. Their per-character log-likelihood ratio is
calibrated into a probability on held-out examples.

Counts are never pruned, so the models grow with the training data. The most frequent contexts are sent to every task,
up to a size limit; characters that follow any other context are scored by joining with the full count table.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, chain
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.llm.frames import (
    Arrays,
    flat_map_texts,
    sanitise_text,
    make_text_udf,
    with_struct_fields,
)
from itemsim.llm.kernels.arrays import (
    combine_hashes,
    offsets_to_segment_ids,
    concat_ranges,
)
from itemsim.llm.kernels.logistic import fit_lasso
from itemsim.llm.kernels.texts import FlatTexts, flatten_to_code_points, map_code_points
from itemsim.operators.groups import skew_join
from itemsim.scratch import spill, spill_counting

# Keywords typical of unwanted sites: gambling, pharmacy spam, pornography, piracy and advertising.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "warez",
    "ads",
)

_ALPHABET_SIZE = 96
_CALIBRATION_PENALTY = 0.001


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


class MarkovModel(NamedTuple):
    """Sorted n-gram hashes with their counts, and sorted context hashes with total and distinct successor counts."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    varieties: np.ndarray


class UrlModel(NamedTuple):
    """A classifier whose log odds of rejection are `intercept + slope *` the per-character log-likelihood ratio.

    If the two models hold only the frequent contexts, `stored` has all counts as (is_rejected, context, gram, n).
    """

    order: int
    accepted: MarkovModel
    rejected: MarkovModel
    stored: DataFrame | None = None
    intercept: float = 0.0
    slope: float = 1.0


def with_rule_verdicts(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each `url`'s `host` and `path`, plus the longest matching `rule` and its `verdict` (null if none matches).

    The host follows the first `://`, with ASCII letters lowercased. Host and path are empty if the URL is null or has
    no `://`. Block rules take precedence over allow rules of the same length.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    host, path = (
        F.regexp_extract(sanitise_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    url_parts = F.struct(
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    decision = F.when(
        F.lit(False), F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        outcome = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        decision = decision.when(matches, outcome)
    return with_struct_fields(pages, url_parts).withColumns(
        {name: decision[name] for name in ("rule", "verdict")}
    )


def build_seed_examples(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Build weak labels (url, is_rejected) for unlabelled pages from the rules, or else from spam words in the host."""
    is_spam = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(spam_words)).cast("array<string>")
    )
    is_rejected = F.coalesce(F.col("verdict") == "block", is_spam)
    return (
        with_rule_verdicts(pages.select("url"), rules)
        .select("url", is_rejected.alias("is_rejected"))
        .dropna()
    )


def fit_url_model(
    examples: DataFrame, order: int = 4, broadcast_grams: int = 600_000
) -> UrlModel:
    """Count n-grams on 80% of the examples (url, is_rejected), and calibrate on the rest with balanced class weights.

    An n-gram is up to `order` context characters plus the next character. At most `broadcast_grams` n-grams are sent to
    every task; this limit affects the query plan but not the scores. Rows with nulls are dropped. Unless both classes
    are present, every URL gets probability 0.5.
    """
    examples = examples.select("url", "is_rejected").dropna()
    is_training = F.pmod(F.xxhash64("url"), F.lit(5)) > 0
    counts, ngram_count = spill_counting(
        _count_ngrams(examples.filter(is_training), order)
    )
    if ngram_count <= broadcast_grams:
        model = UrlModel(order, *_build_markov_models(counts))
    else:
        model = UrlModel(
            order,
            *_build_markov_models(_filter_frequent_contexts(counts, broadcast_grams)),
            stored=counts,
        )
    if counts.select("is_rejected").distinct().count() < 2:
        return model._replace(slope=0.0)

    ratios = _with_log_likelihood_ratio(examples.filter(~is_training), model).select(
        F.round("score", 2).alias("ratio"), "is_rejected"
    )
    histogram = np.array(
        sorted(ratios.groupBy("ratio", "is_rejected").count().collect()), float
    ).reshape(-1, 3)
    labels = histogram[:, 1].astype(int)
    class_sizes = np.bincount(labels, histogram[:, 2], 2)
    if not class_sizes.all():
        return model
    sample_weights = histogram[:, 2] / class_sizes[labels]
    intercept, (slope,) = fit_lasso(
        histogram[:, :1], labels, sample_weights, _CALIBRATION_PENALTY
    )
    return model._replace(intercept=intercept, slope=float(slope))


def with_url_verdicts(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.9
) -> DataFrame:
    """Apply `with_rule_verdicts` and add the model's rejection probability as `score`, using only each row's URL.

    If no rule matches, the URL is blocked when its score exceeds `threshold`. A null URL is scored as an empty string.
    """
    score = 1 / (1 + F.exp(-model.intercept - model.slope * F.col("score")))
    scored = _with_log_likelihood_ratio(
        with_rule_verdicts(pages, rules), model
    ).withColumn("score", score)
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the examples' n-grams by class and return (is_rejected, context, gram, n)."""

    def count_batch(batch: pa.RecordBatch) -> Arrays:
        characters = _normalise_urls(batch["text"])
        contexts, ngrams = map(np.concatenate, zip(*_hash_ngrams(characters, order)))
        is_rejected = np.repeat(
            batch["is_rejected"].to_numpy(zero_copy_only=False),
            np.diff(characters.offsets),
        )
        labels = np.tile(is_rejected, order + 1)
        _, first_indices, counts = np.unique(
            combine_hashes(ngrams, labels), return_index=True, return_counts=True
        )
        return (
            labels[first_indices],
            contexts[first_indices],
            ngrams[first_indices],
            counts,
        )

    urls = examples.selectExpr("url AS text", "BOOLEAN(is_rejected) AS is_rejected")
    partial_counts = flat_map_texts(
        urls, count_batch, "is_rejected BOOLEAN, context BIGINT, gram BIGINT, n BIGINT"
    )
    return partial_counts.groupBy("is_rejected", "context", "gram").agg(
        F.sum("n").alias("n")
    )


def _filter_frequent_contexts(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Keep all counts for contexts meeting a power-of-two frequency threshold that leaves at most `max_ngrams` rows.

    A context is never more frequent than its suffixes, so those lower-order contexts are kept too.
    """
    level = F.floor(F.log2(F.sum("n"))).alias("level")
    contexts = spill(
        counts.groupBy("context").agg(level, F.count("*").alias("n_grams"))
    )
    levels, sizes = zip(
        *sorted(contexts.groupBy("level").sum("n_grams").collect(), reverse=True)
    )
    selected_levels = [
        level for level, total in zip(levels, accumulate(sizes)) if total <= max_ngrams
    ]
    return counts.join(
        contexts.filter(F.col("level").isin(selected_levels)), "context", "left_semi"
    )


def _build_markov_models(counts: DataFrame) -> Iterator[MarkovModel]:
    """Collect a size-limited count table and yield the accepted-URL model, then the rejected-URL model."""
    table = counts.toArrow().sort_by("gram")
    for is_rejected in (False, True):
        class_table = table.filter(table["is_rejected"].to_numpy() == is_rejected)
        contexts, context_indices, n_successors = np.unique(
            class_table["context"].to_numpy(), return_inverse=True, return_counts=True
        )
        n = class_table["n"].to_numpy()
        yield MarkovModel(
            class_table["gram"].to_numpy(),
            n,
            contexts,
            np.bincount(context_indices, n),
            n_successors,
        )


def _with_log_likelihood_ratio(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add `score`, the mean per-character log-likelihood ratio of `url` (rejected over accepted), in nats."""

    def score_urls(urls: pa.Array) -> Arrays:
        characters = _normalise_urls(urls)
        ngrams = list(_hash_ngrams(characters, model.order))
        offsets = characters.offsets
        log_ratios = np.log(
            _compute_probabilities(model.rejected, ngrams)
            / _compute_probabilities(model.accepted, ngrams)
        )
        log_ratios *= has_all_contexts or _is_frequent(model, ngrams[-1][0])
        return [np.add.reduceat(log_ratios, offsets[:-1]) / np.diff(offsets)]

    stored_counts, has_all_contexts, model = (
        model.stored,
        model.stored is None,
        model._replace(stored=None),
    )
    udf_result = make_text_udf(score_urls, "score DOUBLE")("url")
    if has_all_contexts:
        return with_struct_fields(pages, udf_result)
    join_key = F.unhex(F.sha2(sanitise_text("url"), 256))
    rare_scores = spill(
        _score_rare_contexts(
            pages.select(
                join_key.alias("key"), sanitise_text("url").alias("text")
            ).distinct(),
            model,
            stored_counts,
        )
    )
    score = udf_result["score"] + F.zeroifnull(rare_scores["share"])
    joined = pages.join(rare_scores, join_key.eqNullSafe(rare_scores["key"]), "left")
    return with_struct_fields(joined, F.struct(score.alias("score"))).drop(
        rare_scores["key"], rare_scores["share"]
    )


def _score_rare_contexts(
    urls: DataFrame, model: UrlModel, counts: DataFrame
) -> DataFrame:
    """For distinct URLs (key, text), compute `share`, the contribution of rare contexts to the log-likelihood ratio."""

    def extract_rare_ngrams(batch: pa.RecordBatch) -> Arrays:
        characters = _normalise_urls(batch["text"])
        ngrams = list(_hash_ngrams(characters, model.order))
        is_rare = ~_is_frequent(model, ngrams[-1][0])
        url_indices = offsets_to_segment_ids(characters.offsets)[is_rare]
        hashes = [values[is_rare] for values in chain(*ngrams)]
        return (
            batch["key"].take(url_indices),
            np.diff(characters.offsets)[url_indices],
            *hashes,
        )

    lengths = range(model.order + 1)
    fields = ", ".join(
        f"context_{length} BIGINT, gram_{length} BIGINT" for length in lengths
    )
    rare_ngrams = flat_map_texts(
        urls, extract_rare_ngrams, f"key BINARY, n_chars BIGINT, {fields}"
    )
    rare_ngrams = rare_ngrams.withColumn("longest", F.col(f"gram_{model.order}"))
    stack_args = ", ".join(
        f"{length}, context_{length}, gram_{length}" for length in lengths
    )
    unique_ngrams = rare_ngrams.drop("key", "n_chars").distinct()
    log_ratios = _compute_log_ratios(
        unique_ngrams.selectExpr(
            "longest", f"stack({len(lengths)}, {stack_args}) AS (length, context, gram)"
        ),
        counts,
    )
    return (
        skew_join(rare_ngrams, log_ratios, "longest")
        .groupBy("key")
        .agg(F.expr("sum(gain / n_chars) AS share"))
    )


def _compute_log_ratios(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (longest, gain), the log ratio of the two models' probabilities as defined by `_compute_probabilities`.

    `ngrams` has one (longest, length, context, gram) row per context length.
    """

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        return (F.zeroifnull(stats.n) + stats.variety * lower_order_prob) / (
            stats.total + stats.variety
        )

    contexts = counts.groupBy("is_rejected", "context").agg(
        F.sum("n").alias("total"), F.count("*").alias("variety")
    )
    matched = skew_join(
        skew_join(ngrams, contexts, "context"),
        counts.drop("context"),
        ["is_rejected", "gram"],
        "left",
    )
    stats_by_length = F.sort_array(
        F.collect_list(F.struct("length", "n", "total", "variety"))
    )
    log_ratio_to_uniform = F.log(
        _ALPHABET_SIZE
        * F.aggregate(stats_by_length, F.lit(1 / _ALPHABET_SIZE), interpolate)
    )
    class_scores = matched.groupBy("longest", "is_rejected").agg(
        log_ratio_to_uniform.alias("gain")
    )
    return class_scores.groupBy("longest").agg(
        F.expr("sum(IF(is_rejected, gain, -gain)) AS gain")
    )


def _is_frequent(model: UrlModel, contexts: np.ndarray) -> np.ndarray:
    """Return a mask of the contexts present in either in-memory model."""
    is_present = np.zeros(len(contexts), bool)
    for model_contexts in filter(
        len, (model.accepted.contexts, model.rejected.contexts)
    ):
        is_present |= (
            model_contexts[np.searchsorted(model_contexts[:-1], contexts)] == contexts
        )
    return is_present


def _normalise_urls(urls: pa.Array) -> FlatTexts:
    """Encode URLs as model input, lowercased and with all digits mapped to 0. The end marker counts as a character."""
    code_points, offsets = flatten_to_code_points(urls)
    normalised = map_code_points(
        code_points,
        lambda character: ord("0" if character.isdigit() else character.lower()[0]) + 1,
    )
    return FlatTexts(normalised, offsets)


def _hash_ngrams(
    characters: FlatTexts, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context and n-gram hashes of every character, for each context length from 0 to `order`."""
    code_points, offsets = characters
    positions = concat_ranges(0, np.diff(offsets))
    contexts = np.zeros(len(code_points), np.uint64)
    for length in range(order + 1):
        yield contexts.view(np.int64), combine_hashes(contexts, code_points).view(
            np.int64
        )
        contexts = combine_hashes(
            contexts, np.roll(code_points, length + 1) * (positions > length)
        )


def _compute_probabilities(
    model: MarkovModel, ngrams: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute each character's probability by Witten-Bell interpolation over observed contexts, shortest first."""
    probabilities = np.full(len(ngrams[0][0]), 1 / _ALPHABET_SIZE)
    for contexts, ngram_hashes in ngrams if len(model.grams) else []:
        context_indices = np.searchsorted(model.contexts[:-1], contexts)
        ngram_indices = np.searchsorted(model.grams[:-1], ngram_hashes)
        count = model.counts[ngram_indices] * (
            model.grams[ngram_indices] == ngram_hashes
        )
        n_successors = model.varieties[context_indices]
        interpolated = (count + n_successors * probabilities) / (
            model.totals[context_indices] + n_successors
        )
        probabilities = np.where(
            model.contexts[context_indices] == contexts, interpolated, probabilities
        )
    return probabilities
