"""Queries that run each corpus operator on a folder of standard tables and return a compact result for comparing runs.

Texts and spans are reported as counts and SHA-256 digests. Where a result, or its model-independent part, can be
expressed in SQL, the query is followed by a DuckDB reference query, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions.columns import select_without_pushdown
from itemsim.llm import (
    chat,
    decontamination,
    language,
    mixing,
    pii,
    quality_filter,
    rule_ensemble,
    substrings,
    urls,
)
from itemsim.llm.frames import WHITE_SPACE, is_held_out
from itemsim.llm.near_duplicates import find_duplicate_clusters
from itemsim.llm.pii_examples import generate_synthetic_examples
from itemsim.llm.pii_patterns import KINDS
from itemsim.llm.tables import load, load_for_scanning

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3

_WORDS_SQL = rf"regexp_extract_all(coalesce(text, ''), '[^{WHITE_SPACE}]+')"


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows, and hash the remaining words."""
    deduplicated = substrings.remove_duplicate_substrings(
        load_for_scanning(spark, folder), window=35
    )
    single_spaced = F.trim(
        F.regexp_replace("text", rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    ), judged AS (
        SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
        FROM (SELECT *, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows)
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to a model trained on URLs labelled by rules and spam words."""
    pages = load(spark, folder, "pages").select("page_id", "url")
    classified = urls.with_url_verdicts(
        pages, URL_RULES, urls.fit_url_model(urls.build_seed_examples(pages, URL_RULES))
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


URL_RULE_VERDICTS_SQL = f"""
    WITH parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages
    ), rules(verdict, domain, prefix) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)})
    SELECT page_id, host, path, domain || prefix AS rule, verdict
    FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, number of matched items and closest match."""
    docs_with_leaks = decontamination.with_leaks(
        load_for_scanning(spark, folder), load(spark, folder, "benchmark")
    )
    closest = F.array_min(
        F.transform("leaks", lambda leak: F.struct(leak.edits, leak.item_id))
    )
    return docs_with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        closest["edits"].alias("edits"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication would drop it."""
    clusters = find_duplicate_clusters(load_for_scanning(spark, folder))
    return clusters.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all spans, including the tagger's."""

    def serialise_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    tagger = pii.fit_tagger(
        generate_synthetic_examples(load(spark, folder, "documents"))
    )
    return pii.with_pii_spans(load_for_scanning(spark, folder), tagger).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ],
        F.sha2(serialise_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        serialise_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality with a rule ensemble fitted on the training labels."""
    ensemble = rule_ensemble.fit_rules(
        load(spark, folder, "documents"), _load_training_labels(spark, folder)
    )
    scored = rule_ensemble.with_quality_score(
        load_for_scanning(spark, folder), ensemble
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts used by the base rules, and whether each document passes those rules and the boosted trees."""
    forest = quality_filter.fit_filter(
        load(spark, folder, "documents"), _load_training_labels(spark, folder)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    classified = quality_filter.with_quality_verdicts(
        load_for_scanning(spark, folder), forest
    )
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "score")


BASE_QUALITY_RULES_SQL = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
               [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^{WHITE_SPACE}]')]
                   AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
        QUALIFY count(*) OVER ahead = 8
    ), repeated AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) AS steps(step)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[{WHITE_SPACE}]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::INT AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN repeated USING (doc_id)"""


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    model = language.fit_languages(
        load(spark, folder, "documents").filter(~is_held_out())
    )
    predictions = language.with_language(load_for_scanning(spark, folder), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse the turns and loss-span text back out, and return their counts and digests.

    A digest can't be computed from partial digests, so this check, unlike formatting, needs one row per conversation.
    """

    def concat_parts(field: str) -> Column:
        return F.array_join(F.col("parts")[field], "")

    parsed = chat.format_conversations(conversations).select(
        "*", select_without_pushdown(turns=chat.parse_turns("text"))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    trained_text = F.array_join(chat.extract_trained_texts("text", "loss_spans"), "")
    part = F.struct(
        "part", F.array_join(lines, "").alias("lines"), trained_text.alias("trained")
    )
    aggregated = parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        F.sha2(concat_parts("lines"), 256).alias("turns_sha256"),
        F.length(concat_parts("trained")).cast("bigint").alias("loss_chars"),
        F.sha2(concat_parts("trained"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    weights = mixing.assign_cyclic_weights(
        load(spark, folder, "documents"), SOURCE_WEIGHTS
    )
    usage = mixing.mix_sources(load_for_scanning(spark, folder), weights).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def _load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "labels").filter(~is_held_out())
