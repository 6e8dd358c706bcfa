"""Small test corpora and reference implementations of the operators. All texts in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.llm.tables import SCHEMAS
from tests.support import create_df, collect_sorted

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "du", "gé", "zo")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "\U0001f600 \u00a0 \x00 İ ß",
    "ab " * 40_000,
    "y" * 100_000,
)


def words(n: int, seed: object, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def make_text(n: int, seed: object, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate random sentences with `n` words in total."""
    tokens = words(n, seed, syllables)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n, 9)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, columns that collide with the operators' internal names, and one that needs quoting."""
    internal_names = (
        "row",
        "size",
        "count",
        "rank",
        "key",
        "more",
        "listed",
        "digest",
        "starts",
        "n",
        "a.b`c",
    )
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in dict.fromkeys([*names, *internal_names])
        ],
    )


def by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def edit_distance(
    pattern: Sequence, text: Sequence, match_substring: bool = False
) -> int:
    """Compute Levenshtein distance with the full DP table; with `match_substring`, to the closest substring of `text`."""
    costs = [0 if match_substring else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_token in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_token != text_token),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs) if match_substring else costs[-1]


def run_duckdb_query(query: str, data_dir: Path) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in `data_dir` and return the sorted rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if (path := data_dir / f"{name}.parquet").exists():
                conn.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return collect_sorted(conn.sql(query).to_arrow_table())
