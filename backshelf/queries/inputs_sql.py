"""DuckDB common table expressions (CTEs) shared by multiple queries.

These are deliberately naive reference implementations, including all-pairs joins, so that they validate the
Spark plans independently instead of duplicating their logic.
"""

CATEGORIES_TEXT = """'[' || coalesce(list_aggregate(list_transform(categories, lambda path:
        CASE WHEN path IS NULL THEN 'None'
             ELSE '[' || coalesce(list_aggregate(
                 list_transform(path, lambda label: coalesce('''' || label || '''', 'None')), 'string_agg', ', '
             ), '') || ']' END
    ), 'string_agg', ', '), '') || ']'"""
LABELS = "list_filter(flatten(categories), lambda label: label IS NOT NULL)"
WORDS = r"""list_filter(regexp_extract_all(lower(description), '[\p{L}\p{N}]+'),
    lambda word: NOT list_contains(stop_list, word))"""
STOP_LIST = "(SELECT coalesce(list(word), []) FROM stop_words) AS stop_list"


def tokens(text_expr: str) -> str:
    """Build an expression that tokenizes text on ASCII whitespace."""
    return rf"regexp_extract_all({text_expr}, '[^ \t\n\x0B\f\r]+')"


def filtered_tokens(text_expr: str) -> str:
    """Build an expression that tokenizes text and removes the stop words in the ``stop_list`` column."""
    return f"list_filter({tokens(text_expr)}, lambda token: NOT list_contains(stop_list, token))"


def characters(text_expr: str) -> str:
    """Build an expression that splits text into Unicode code points."""
    return f"regexp_extract_all({text_expr}, '(?s).')"


def profile(head_fraction: float, ratings: str = "ratings") -> str:
    """Build the ``profile`` CTE with the rating count, mean rating and segment of each rated item."""
    return f"""profile AS (
        SELECT item_id, n_ratings, avg_rating,
               CASE WHEN n_ratings > {head_fraction}::DOUBLE * max(n_ratings) OVER () THEN 'HEAD'
                    ELSE 'TAIL' END AS segment,
               max(n_ratings) OVER () AS max_ratings
        FROM (SELECT item_id, count(*) AS n_ratings, avg(rating) FILTER (isfinite(rating)) AS avg_rating
              FROM {ratings} WHERE item_id IS NOT NULL GROUP BY item_id))"""


def items(
    head_fraction: float, ratings: str = "ratings", products: str = "products"
) -> str:
    """Build the ``profile``, ``listed`` (deduplicated products with shelf) and ``items`` (rated products) CTEs."""
    return f"""{profile(head_fraction, ratings)},
    listed AS (
        SELECT DISTINCT item_id, categories, description, categories[1][2] AS shelf
        FROM {products} WHERE item_id IS NOT NULL),
    items AS (SELECT * FROM listed JOIN profile USING (item_id))"""


def weights(cte_name: str, documents: str, terms_expr: str) -> str:
    """Build a CTE of TF-IDF weights for the term list ``terms_expr`` over the ``documents`` table."""
    return f"""{cte_name} AS (
        SELECT *, CASE WHEN df >= 2 THEN plain_weight ELSE 0 END AS weight
        FROM (SELECT *, tf * ln(((SELECT count(*) FROM {documents}) + 1) / (df + 1)) AS plain_weight
              FROM (SELECT item_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
                    FROM (SELECT item_id, unnest({terms_expr}) AS term FROM {documents})
                    GROUP BY item_id, term)))"""


def text_weights(terms_expr: str = WORDS, source: str = "items") -> str:
    """Build the ``documents`` (``source`` rows with categories and a description) and TF-IDF ``weights`` CTEs."""
    return f"""documents AS (
        SELECT *, {STOP_LIST} FROM {source} WHERE categories IS NOT NULL AND description IS NOT NULL),
    {weights("weights", "documents", terms_expr)}"""


def category_weights(terms_expr: str = LABELS) -> str:
    """Build the ``categorized`` (items with categories) and TF-IDF ``category_weights`` CTEs."""
    return f"""categorized AS (SELECT * FROM items WHERE categories IS NOT NULL),
    {weights("category_weights", "categorized", terms_expr)}"""


# ``newcomers``: unrated products with metadata; ``newcomer_weights``: their TF-IDF, using the IDF from ``weights``.
UNRATED_WEIGHTS_CTES = f"""newcomers AS (
        SELECT *, {STOP_LIST} FROM listed ANTI JOIN profile USING (item_id)
        WHERE categories IS NOT NULL AND description IS NOT NULL),
    newcomer_weights AS (
        SELECT item_id, term, count(*) AS tf,
               count(*) * ln(((SELECT count(*) FROM documents) + 1) / (df + 1)) AS weight
        FROM (SELECT item_id, unnest({WORDS}) AS term FROM newcomers)
        JOIN (SELECT DISTINCT term, df FROM weights WHERE df >= 2) USING (term)
        GROUP BY item_id, term, df)"""
