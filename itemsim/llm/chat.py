r"""Format conversations as training texts with a loss mask, and parse them back, using only Spark expressions.

A run of consecutive turns by one role becomes `<turn>role<text>first<more>second</turn>` plus a line feed. Inside a
role or text, these four markers are escaped with a backslash after the `<`, as in `<\/turn>`. Already escaped markers
get an extra backslash. The escaping is reversible and leaves all other text unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.functions.columns import select_without_pushdown
from itemsim.llm.frames import filter_by_ids, sanitise_text
from itemsim.operators.groups import skew_join
from itemsim.operators.ordering import number_in_order
from itemsim.scratch import spill_counting

OPEN = "<turn>"
TEXT = "<text>"
MORE = "<more>"
CLOSE = "</turn>\n"

_TAG_SUFFIX_PATTERN = r"(\\*(?:/?turn|text|more)>)"
_RUNS_SCHEMA = "ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>"
_MASK_SCHEMA = "STRUCT<length: INT, spans: ARRAY<STRUCT<start: INT, end: INT>>>"


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, text, loss_spans).

    Loss spans are (start, end) code point offsets that cover exactly the texts of `trained_roles`. Conversations are
    split into well-formed parts of up to `max_turns` turns, numbered from 0, so none has to fit in a single task.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are kept. A null role or
    text is treated as empty, and rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    fields = (
        F.isnull("turn").alias("is_last"),
        "turn",
        sanitise_text("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    parts = _split_conversations(
        turns.select("conv_id", F.struct(*fields).alias("said")), max_turns
    )
    runs = F.aggregate(F.sort_array("turns"), F.array().cast(_RUNS_SCHEMA), _add_turn)
    segments = F.flatten(
        F.transform(runs, lambda run: _render_segments(run, trained_roles))
    )
    empty_mask = F.struct(F.lit(0), F.array()).cast(_MASK_SCHEMA)
    return parts.select(
        "conv_id", "part", select_without_pushdown(pieces=segments)
    ).select(
        "conv_id",
        "part",
        F.array_join("pieces.text", "").alias("text"),
        F.aggregate("pieces", empty_mask, _add_segment_to_mask)["spans"].alias(
            "loss_spans"
        ),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted conversation back into an array of (role, text) turns."""

    def parse_run(run: Column) -> Column:
        role = _unescape_markup(
            F.substr(F.substring_index(run, TEXT, 1), F.lit(len(OPEN) + 1))
        )
        texts = F.split(F.substring_index(run, TEXT, -1), MORE)
        return F.transform(
            texts,
            lambda message: F.struct(
                role.alias("role"), _unescape_markup(message).alias("text")
            ),
        )

    return F.flatten(F.transform(F.array_remove(F.split(text, CLOSE), ""), parse_run))


def extract_trained_texts(text: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped texts covered by the loss spans of a formatted conversation, in order."""
    return F.transform(
        loss_spans,
        lambda span: _unescape_markup(
            F.substr(text, span.start + 1, span.end - span.start)
        ),
    )


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Group turns into (conv_id, part, turns). Only conversations over `max_turns` need a distributed sort."""
    turns_agg = F.collect_list("said").alias("turns")
    long_ids = spill_counting(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > max_turns)
        .select("conv_id")
    )
    short_conversations = (
        filter_by_ids(turns, *long_ids, "left_anti") if long_ids[1] else turns
    )
    unsplit = short_conversations.groupBy("conv_id").agg(
        F.lit(0).cast("bigint").alias("part"), turns_agg
    )
    if not long_ids[1]:
        return unsplit
    numbered = number_in_order(filter_by_ids(turns, *long_ids), ["conv_id", "said"])
    with_offsets = skew_join(
        numbered,
        numbered.groupBy("conv_id").agg(F.min("position").alias("first")),
        "conv_id",
    )
    return unsplit.union(
        with_offsets.groupBy(
            "conv_id", F.expr(f"(position - first) div {max_turns}")
        ).agg(turns_agg)
    )


def _add_turn(runs: Column, turn: Column) -> Column:
    last_run = F.try_element_at(runs, F.lit(-1))
    extended_run = last_run.withField(
        "texts", F.array_append(last_run.texts, turn.text)
    )
    with_extended_run = F.array_append(F.slice(runs, 1, F.size(runs) - 1), extended_run)
    with_new_run = F.array_append(
        runs, F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
    )
    return F.when(last_run.role == turn.role, with_extended_run).otherwise(with_new_run)


def _render_segments(run: Column, trained_roles: Sequence[str]) -> Column:
    """Render a run's markup and texts as an ordered array of (text, is_trained) segments."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("is_trained"))

    def render_turn(text: Column, index: Column) -> Column:
        prefix = F.when(
            index == 0, F.concat(F.lit(OPEN), _escape_markup(run.role), F.lit(TEXT))
        ).otherwise(MORE)
        return F.array(
            make_segment(prefix),
            make_segment(_escape_markup(text), run.role.isin(list(trained_roles))),
        )

    return F.array_append(
        F.flatten(F.transform(run.texts, render_turn)), make_segment(F.lit(CLOSE))
    )


def _add_segment_to_mask(mask: Column, piece: Column) -> Column:
    end = mask.length + F.length(piece.text)
    span = F.struct(mask.length.alias("start"), end.alias("end"))
    spans = F.when(piece.is_trained, F.array_append(mask.spans, span)).otherwise(
        mask.spans
    )
    return F.struct(end.alias("length"), spans.alias("spans"))


def _escape_markup(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_TAG_SUFFIX_PATTERN}", r"<\\$1")


def _unescape_markup(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_TAG_SUFFIX_PATTERN}", "<$1")
