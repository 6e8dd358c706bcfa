"""Synthetic training examples for the PII tagger, for corpora without annotations.

Synthetic names, secrets and account numbers are injected into corpus passages, once after a cue phrase and a few more
times without one. Decoys with the same format and repetition but no PII cue act as hard negatives, so the tagger
doesn't rely on format or repetition alone. Some names and secrets are lowercase.
"""

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.frames import (
    Arrays,
    is_sampled,
    sanitise_text,
    make_text_udf,
    with_struct_fields,
)

SPANS_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
PASSAGE_CHARS = 400

# Phrases that precede a person's name, and field names for each kind of PII (None for non-PII fields).
SALUTATIONS = (
    *(
        "Mr. ",
        "Mr ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "Dear ",
        "my name is ",
        "signed by ",
        "Regards, ",
    ),
    *("Herr ", "Frau ", "Monsieur ", "Madame ", "Señor ", "Señora "),
)
FIELDS = {
    "name": ("name", "surname"),
    "secret": (
        "password",
        "passwd",
        "token",
        "secret",
        "api_key",
        "api key",
        "access_key",
        "Passwort",
        "contraseña",
    ),
    "account": ("account number", "customer id", "passport", "IBAN", "SSN", "tax id"),
    None: (
        "title",
        "note",
        "version",
        "commit",
        "order",
        "checksum",
        "city",
        "page number",
        "item id",
        "sort key",
    ),
}
ASSIGNMENTS = (": ", " = ", "=", ' = "', '="', '": "', " = '", " is ", " ")


def generate_synthetic_examples(docs: DataFrame, n_examples: int = 1000) -> DataFrame:
    """Generate `n_examples` rows (text, spans) from hash-sampled passages that show no sign of existing PII.

    If the corpus has too few such passages, the remaining rows contain only synthetic text.
    """
    start = (
        F.pmod(
            F.xxhash64("text"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))
        )
        + 1
    )
    sampled_docs = docs.filter(is_sampled("doc_id", docs.count(), n_examples))
    passages = sampled_docs.select(
        F.substring(
            sanitise_text("text"), start.cast("int"), F.lit(PASSAGE_CHARS)
        ).alias("text")
    )
    clean_passages = passages.filter(~F.col("text").rlike("[0-9@:=]")).withColumn(
        "seed", F.xxhash64("text")
    )
    padding = docs.sparkSession.range(n_examples, numPartitions=1).selectExpr(
        "'' AS text", "id AS seed"
    )
    selected = (
        clean_passages.filter("text <> ''")
        .union(padding)
        .orderBy(F.col("text") == "", "seed")
        .limit(n_examples)
    )
    # Number duplicate passages so that each copy is injected with different values.
    numbered = (
        selected.groupBy("text", "seed")
        .count()
        .selectExpr("text", "seed", "explode(sequence(1, count)) AS copy")
    )
    injected = make_text_udf(_inject_pii_batch, f"text STRING, {SPANS_SCHEMA}")(
        "text", F.xxhash64("seed", "copy")
    )
    return with_struct_fields(numbered, injected).select("text", "spans")


def _inject_pii_batch(passages: pa.Array, seeds: pa.Array) -> Arrays:
    examples = [
        _inject_pii(passage, random.Random(seed))
        for passage, seed in zip(passages.to_pylist(), seeds.to_pylist())
    ]
    return [list(column) for column in zip(*examples)]


def _inject_pii(
    passage: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    segments = [("", word, None) for word in passage.split(" ")]
    for is_decoy in (False, False, True, True):
        kind = rng.choice(("name", "name", "secret", "account"))
        label = None if is_decoy else kind
        value = _generate_value(kind, rng)
        if kind != "account" and rng.random() < 0.2:
            value = (
                value.lower()
                if kind == "name"
                else _generate_word(rng) + rng.choice(("", _generate_word(rng)))
            )
        cue = rng.choice(FIELDS[label]) + rng.choice(
            ASSIGNMENTS[:-1] if label == "name" else ASSIGNMENTS
        )
        if rng.random() < 0.7 and (is_decoy or kind == "name"):
            cue = rng.choice(
                ("", _generate_word(rng) + rng.choice(ASSIGNMENTS))
                if is_decoy
                else SALUTATIONS
            )
        surname = value.split()[-1]
        variants = (
            (
                value,
                value,
                surname,
                surname,
                surname.upper(),
                surname.lower(),
                f"{surname}s",
            )
            if kind == "name"
            else (value,)
        )
        n_repeats = rng.choice((0, 0, 0, 1, 1, 2, 3, 8))
        for phrase, variant in [
            (cue, value),
            *[("", rng.choice(variants)) for _ in range(n_repeats)],
        ]:
            prefix = _generate_word(rng) + rng.choice(("", "", ".", ","))
            segments.insert(
                rng.randint(0, len(segments)), (f"{prefix} {phrase}", variant, label)
            )
    text, spans = "", []
    for cue, value, label in segments:
        text += cue
        if label:
            spans.append((label, len(text), len(text) + len(value)))
        text += value + (cue[-1] if cue.endswith(('"', "'")) else "")
        if cue:
            # Only punctuation or the passage's next word can mark the end of a lowercase value.
            text += (
                rng.choice(("", ",", "."))
                if value.islower()
                else f" {_generate_word(rng)}"
            )
        text += " "
    return text, spans


def _generate_value(kind: str, rng: random.Random) -> str:
    if kind == "name":
        return " ".join(
            _generate_word(rng).title() for _ in range(rng.choice((1, 2, 2, 2, 3)))
        )
    if kind == "secret":
        alphabet = rng.choice(
            (digits + "abcdef", ascii_letters + digits, ascii_lowercase + digits + "_-")
        )
        return rng.choice(digits).join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 20))) for _ in range(2)
        )
    groups = ["".join(rng.choices(digits, k=rng.randint(2, 6))) for _ in range(3)]
    return "".join(
        rng.choices(ascii_uppercase, k=rng.choice((0, 0, 1, 2)))
    ) + rng.choice(("", "-")).join(groups)


def _generate_word(rng: random.Random) -> str:
    syllables = [rng.choice("bdfgjklmnprstvz") + rng.choice("aeiou") for _ in range(6)]
    return "".join(syllables)[: rng.randint(3, 12)]
