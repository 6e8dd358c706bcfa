"""Small synthetic versions of the standard tables, with deliberately malformed data."""

import random
from math import inf, nan
from pathlib import Path

from tests.support import timestamp_at_hour, make_review, string_hash, write_table

PRODUCTS = [
    "Aa",
    "BB",
    "polygenelubricants",
    "p1",
    "P1",
    "P1 ",
    "a,b",
    "日本",
    "😀x",
    "50%0A",
    *"CDEFGHIJKLMNOPQRSTUV",
]
USERS = [
    "AaAa",
    "BBBB",
    "unknown",
    "unknown7",
    "Unknown",
    *[f"U{i}" for i in range(25)],
]
SCORES = [
    "1.0",
    "2.0",
    "3.0",
    "4.0",
    "5.0",
    "5.0",
    "5",
    "5.0 ",
    "five",
    "4,5",
    "",
    None,
]
LINE_ENDINGS = ["\n", "\n", "\r\n", "\r"]
MALFORMED_FILES = [None, "", "\r", "a\r\r\nb\u2028c\x85\n\n \n"]
MALFORMED_LINES = [
    "",
    "product,user,score",
    "1,2",
    "1,2,",
    "1,2,NaN",
    "2147483648,1,5",
    "1,x,5",
    "\t1,2,3",
    "1,2,3\r",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> Path:
    """Write all ten tables, with nulls, duplicates, hash collisions, hot keys, ties and malformed values."""
    rng = random.Random(seed)
    products, users = (
        [*{string_hash(name) for name in names}] for names in (PRODUCTS, USERS)
    )
    texts = [_make_edge_case_review(rng) for _ in range(200)] + [
        None,
        "",
        "\n\n",
        "review/text: only",
        make_review(product="ONCE"),
    ]
    texts += rng.sample(texts, 20)
    tables = {
        "review_records": [
            (3 * n, rng.choice("abc"), timestamp_at_hour(rng.random() * 5), text)
            for n, text in enumerate(texts)
        ],
        "dump_lines": _make_dump_lines(rng),
        "dump_files": [
            (f"f{n}", text) for n, text in enumerate([*texts[:9], *MALFORMED_FILES])
        ],
        "rating_events": _make_events(rng, products, users),
        "rating_lines": enumerate(
            [
                f" {rng.choice(products)},{rng.choice(users)} ,{rng.choice(SCORES)}"
                for _ in range(200)
            ]
            + MALFORMED_LINES
        ),
        "dictionary_lines": enumerate(
            [f"{string_hash(name)},{name}" for name in PRODUCTS[:-3]]
            + ["7,C", "hash,id", "5,", "", "9,a\nb", "+68 ,D"]
        ),
        "query_items": [
            (5 * n, name)
            for n, name in enumerate([*PRODUCTS, "Aa", "Aa", None, "", "none", "a\nb"])
        ],
        "product_factors": _make_factors(rng, products[2:], 3),
        "wide_factors": _make_factors(rng, [*products[:-2], 1, 2], 16),
        "user_factors": _make_factors(rng, [*users[2:], 99], 3),
    }
    for name, rows in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        write_table(data_dir, name, rows[::2])
        write_table(data_dir, name, rows[1::2])
    return data_dir


def _make_edge_case_review(rng: random.Random) -> str:
    return make_review(
        product=rng.choice([*PRODUCTS, *["Aa"] * 10, "", None]),
        user=rng.choice([*USERS, "", None]),
        score=rng.choice(SCORES),
        title=rng.choice(
            ["Title", "Title", "Title", "review/score: 9", "review/text: early", None]
        ),
        text=rng.choice(
            [
                "Text",
                "review/userId: unknown",
                "a\n\nb\r",
                "é" * 300,
                f"x\n\n{make_review()}",
                "",
                None,
            ]
        ),
        ending=rng.choice(LINE_ENDINGS),
    )


def _make_dump_lines(rng: random.Random) -> list[tuple]:
    sample_lines = ["", "", " ", "line", "line", "line", "é" * 200, "x" + "😀" * 70]
    rows = [
        (f"f{file_index}", n * 700_000, rng.choice(sample_lines))
        for file_index in range(3)
        for n in range(60)
    ]
    return [*rows, ("blank", 0, ""), ("blank", 1, ""), ("single", 0, "x")]


def _make_events(
    rng: random.Random, products: list[int], users: list[int]
) -> list[tuple]:
    rows = [
        (
            rating_id,
            rng.choice([*products, *[products[0]] * 12, None]),
            rng.choice([*users, *[users[0]] * 8, None]),
            rng.choice([1.0, 2.0, 3.0, 4.0, 4.5, 5.0] * 5 + [None, nan, inf, -3.0]),
            rng.choice(
                [
                    None,
                    timestamp_at_hour(0),
                    timestamp_at_hour(24),
                    timestamp_at_hour(rng.randrange(400)),
                ]
            ),
            timestamp_at_hour(rng.choice([168, 192, rng.randrange(400)])),
        )
        for rating_id in range(500)
    ]
    duplicate_product_ratings = [
        (product, user, 4.0) for product in (11, 12, 13) for user in users[:3]
    ]
    chain_ratings = [(20 + n // 2, 40 + (n + 1) // 2, 2.0) for n in range(9)]
    rows += [
        (1000 + n, *rating, timestamp_at_hour(1), timestamp_at_hour(1))
        for n, rating in enumerate(duplicate_product_ratings + chain_ratings)
    ]
    return rows + rng.sample(rows, 30)


def _make_factors(rng: random.Random, ids: list[int], rank: int) -> list[tuple]:
    vectors = [[rng.gauss(0.3, 1) for _ in range(rank)] for _ in ids]
    vectors[:9] = [
        vectors[9],
        vectors[9],
        [2 * value for value in vectors[9]],
        [-value for value in vectors[9]],
        [0.0] * rank,
        [nan] * rank,
        [None] + [1.0] * (rank - 1),
        [1.0] * (rank + 1),
        [],
    ]
    return list(zip(ids, vectors))
