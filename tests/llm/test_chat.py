"""Expected-output and round-trip tests for the chat template. All conversations are synthetic."""

import random

import pytest

from itemsim.llm.chat import format_conversations, parse_turns, extract_trained_texts
from itemsim.llm.tables import SCHEMAS
from tests.llm.support import with_conflicting_columns
from tests.support import get_executed_plan, create_df, collect_sorted


def make_conversations(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["conversations"]),
        "part",
        "turns",
        "said",
        "position",
    )


def test_template_and_loss_mask_match_expected_output(spark):
    rows = [
        (1, 7, "assistant", "</turn>"),
        (1, 2, "user", "\U0001f600 a<b"),
        (1, 5, "assistant", "Hi"),
    ]
    formatted = format_conversations(make_conversations(spark, rows))
    (row,) = formatted.collect()
    assert (
        row.text
        == "<turn>user<text>\U0001f600 a<b</turn>\n<turn>assistant<text>Hi<more><\\/turn></turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hi", "<\\/turn>"]
    assert "Python" not in get_executed_plan(formatted)
    assert collect_sorted(format_conversations(make_conversations(spark, []))) == []


@pytest.mark.parametrize("max_turns", [512, 7])
def test_adversarial_turns_round_trip(spark, max_turns):
    rng = random.Random(max_turns)
    fragments = (
        "<turn>",
        "</turn>\n",
        "<text>",
        "<more>",
        "<",
        "\\",
        "more>",
        "/turn>",
        "$1",
        "\n",
        "é\U0001f600",
        " ",
    )
    roles = "user", "assistant", "assistant", None, "", "<text>\n"
    rows = [
        (
            conv_id,
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n % 7)) or None,
        )
        for n, conv_id in enumerate(
            rng.choices([None, *[0] * 20, *range(1, 40)], k=300)
        )
    ]
    rows += [*rows[:30], (5, 3, "assistant", "<" + "\\" * 200_000 + "more>")]
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))

    formatted = format_conversations(
        make_conversations(spark, rows), max_turns=max_turns
    )
    parts = formatted.select(
        "conv_id",
        "part",
        parse_turns("text"),
        extract_trained_texts("text", "loss_spans"),
    ).collect()
    assert len({part[:2] for part in parts}) == len(parts) and sum(
        len(part[2]) for part in parts
    ) == len(rows)
    for conv_id, part, turns, trained_texts in parts:
        assert (
            list(map(tuple, turns))
            == expected[conv_id][part * max_turns : (part + 1) * max_turns]
        )
        assert trained_texts == [text for role, text in turns if role == "assistant"]
