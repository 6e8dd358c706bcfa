"""DuckDB SQL fragments shared across queries, written for readability rather than performance."""


def id_hash_sql(expr: str) -> str:
    """Build the 32-bit id hash expression, splitting characters beyond U+FFFF into UTF-16 surrogate pairs."""
    code_units = f"""flatten(list_transform(regexp_extract_all({expr}, '(?s).'), lambda c:
        CASE WHEN unicode(c) < 65536 THEN [unicode(c)::BIGINT]
             ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + (unicode(c) - 65536) % 1024] END))"""
    unsigned_hash = f"list_reduce({code_units}, lambda h, u: (31 * h + u) % 4294967296)"
    return f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)::INTEGER"


def tag_value_sql(tag: str) -> str:
    """Build an expression that extracts a tag's value from the `head` column."""
    return rf"nullif(regexp_extract(head, '{tag}: ([^\r\n]*)', 1), '')"


def parse_integer_sql(expr: str) -> str:
    """Build an expression that strictly parses a 32-bit integer, returning null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS INTEGER) END"


def parse_decimal_sql(expr: str) -> str:
    """Build an expression that strictly parses a decimal, returning null for invalid input."""
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN try_cast({expr} AS DOUBLE) END"


def reviews_sql(records: str) -> str:
    """Build the CTEs `reviews`, `usable`, `triples` and `entries` (products with at least two reviews)."""
    return rf"""
    heads AS (SELECT *, regexp_replace(record_text, '(?s)(^|[\r\n])review/text: .*', '') AS head FROM {records}),
    reviews AS (
        SELECT *, {tag_value_sql("product/productId")} AS product_id, {tag_value_sql("review/userId")} AS user_id,
               {tag_value_sql("review/score")} AS score_text,
               coalesce(contains(head, 'review/userId: unknown'), false) AS is_anonymous
        FROM heads),
    usable AS (
        SELECT *, {id_hash_sql("product_id")} AS product_hash, {id_hash_sql("user_id")} AS user_hash FROM reviews
        WHERE NOT is_anonymous AND product_id IS NOT NULL AND user_id IS NOT NULL AND score_text IS NOT NULL),
    triples AS (SELECT DISTINCT product_hash, user_hash, score_text FROM usable),
    entries AS (
        SELECT {id_hash_sql("product_id")} AS product_hash, product_id FROM reviews
        WHERE NOT is_anonymous AND product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2)"""


def valid_vectors_sql(table: str, rank: int, key: str = "product_hash") -> str:
    """Build a subquery (id, v) of the vectors that have length `rank` and only finite values."""
    return f"""(SELECT {key} AS id, features::DOUBLE[] AS v FROM {table}
        WHERE len(features) = {rank} AND len(list_filter(features, lambda x: isfinite(x))) = {rank})"""


def dot_product_sql(left: str, right: str, rank: int) -> str:
    """Build an expression for the dot product of two list columns."""
    return (
        "("
        + " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(1, rank + 1))
        + ")"
    )


def top_ten_sql(vectors: str, rank: int, cosine: bool = False) -> str:
    """Build a brute-force top 10 neighbours subquery (product_hash, rank, neighbour_hash, similarity)."""
    similarity = dot_product_sql("a.v", "b.v", rank)
    sort_key = "similarity"
    if cosine:
        similarity += f" / nullif(sqrt{dot_product_sql('a.v', 'a.v', rank)} * sqrt{dot_product_sql('b.v', 'b.v', rank)}, 0)"
        sort_key = "round(similarity, 9)"
    return f"""(
        SELECT product_hash, row_number() OVER list::INTEGER AS rank, neighbour_hash, similarity
        FROM (SELECT a.id AS product_hash, b.id AS neighbour_hash, {similarity} AS similarity
              FROM {vectors} a JOIN {vectors} b ON a.id <> b.id)
        WHERE similarity > 0 WINDOW list AS (PARTITION BY product_hash ORDER BY {sort_key} DESC, neighbour_hash)
        QUALIFY row_number() OVER list <= 10)"""


def ridge_regression_sql(table: str, key: str) -> str:
    """Build a subquery (key, n_ratings, f1, f2, f3) that regresses `rating` on rank-3 vectors `v` by Cramer's rule."""
    return f"""(
        SELECT {key}, n_ratings, (ca * x + cb * y + cc * z) / det AS f1, (cb * x + cd * y + ce * z) / det AS f2,
               (cc * x + ce * y + cf * z) / det AS f3
        FROM (SELECT *, d * f - e * e AS ca, c * e - b * f AS cb, b * e - c * d AS cc, a * f - c * c AS cd,
                     b * c - a * e AS ce, a * d - b * b AS cf, a * ca + b * cb + c * cc AS det
              FROM (SELECT {key}, count(*) AS n_ratings, sum(v[1] * v[1]) + 0.01 * count(*) AS a, sum(v[1] * v[2]) AS b,
                           sum(v[1] * v[3]) AS c, sum(v[2] * v[2]) + 0.01 * count(*) AS d, sum(v[2] * v[3]) AS e,
                           sum(v[3] * v[3]) + 0.01 * count(*) AS f, sum(rating * v[1]) AS x, sum(rating * v[2]) AS y,
                           sum(rating * v[3]) AS z
                    FROM {table} GROUP BY {key})))"""


REVIEWS_CTES = reviews_sql("review_records")

RATING_LINES_CTES = f"""
    rating_fields AS (
        SELECT line_no, line_text, len(f) AS n_fields, {parse_integer_sql("f[1]")} AS product_hash,
               {parse_integer_sql("f[2]")} AS user_hash, {parse_decimal_sql("f[3]")} AS rating
        FROM (SELECT *, string_split(line_text, ',') AS f FROM rating_lines))"""

DICTIONARY_CTES = f"""
    valid_lines AS (
        SELECT line_no, {parse_integer_sql("f[1]")} AS product_hash, f[2] AS product_id
        FROM (SELECT *, string_split(line_text, ',') AS f FROM dictionary_lines)
        WHERE product_hash IS NOT NULL AND product_id <> ''),
    by_id AS (SELECT product_id, arg_max(product_hash, line_no) AS product_hash FROM valid_lines GROUP BY 1),
    by_hash AS (SELECT product_hash, arg_max(product_id, line_no) AS product_id FROM valid_lines GROUP BY 1)"""

EVENTS_CTES = """
    named AS (SELECT DISTINCT * FROM rating_events WHERE product_hash IS NOT NULL AND user_hash IS NOT NULL),
    pairs AS (SELECT DISTINCT product_hash, user_hash FROM named),
    observations AS (SELECT * FROM named WHERE isfinite(rating)),
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY product_hash, user_hash) AS n_versions FROM observations
        QUALIFY row_number() OVER (
            PARTITION BY product_hash, user_hash ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1)"""

PREDICTIONS_CTES = f"""
    predictions AS (
        SELECT o.*, p.id IS NOT NULL AS has_product, u.id IS NOT NULL AS has_user,
               {dot_product_sql("p.v", "u.v", 3)} AS prediction
        FROM observations o
        LEFT JOIN {valid_vectors_sql("product_factors", 3)} p ON p.id = product_hash
        LEFT JOIN {valid_vectors_sql("user_factors", 3, "user_hash")} u ON u.id = user_hash)"""


def similar_products_sql(table: str, rank: int) -> str:
    """Build a query for the neighbours of `query_items`, with their product ids, using the factors in `table`."""
    return f"""
    WITH {DICTIONARY_CTES}
    SELECT query_no, q.product_id AS query_product_id, rank, neighbour_hash AS product_hash,
           by_hash.product_id, similarity
    FROM query_items q
    JOIN by_id ON by_id.product_id = q.product_id
    JOIN {top_ten_sql(valid_vectors_sql(table, rank), rank)} lists ON lists.product_hash = by_id.product_hash
    LEFT JOIN by_hash ON by_hash.product_hash = neighbour_hash"""
