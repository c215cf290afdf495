"""DuckDB reference SQL for the feature queries."""

from backshelf.queries.inputs_sql import (
    CATEGORIES_TEXT,
    UNRATED_WEIGHTS_CTES,
    STOP_LIST,
    category_weights,
    characters,
    items,
    filtered_tokens,
    text_weights,
    tokens,
)

REMOVE_STOP_WORDS = f"""
WITH described AS (
    SELECT DISTINCT item_id, description, {STOP_LIST}
    FROM products WHERE item_id IS NOT NULL AND description IS NOT NULL)
SELECT item_id, coalesce(list_aggregate(kept, 'string_agg', ' '), '') AS cleaned, len(kept)::INT AS n_kept,
       (len({tokens("description")}) - len(kept))::INT AS n_removed
FROM (SELECT *, {filtered_tokens("description")} AS kept FROM described)"""

DESCRIPTION_TFIDF = f"WITH {items(0.5)}, {text_weights()} SELECT * FROM weights"

CATEGORY_LABEL_TFIDF = f"""
WITH {items(0.5)}, {category_weights()}
SELECT item_id, term, tf, df, weight FROM category_weights"""

CATEGORY_CHAR_TFIDF = f"""
WITH {items(0.5)}, {category_weights(characters(CATEGORIES_TEXT))}
SELECT item_id, term, tf, df, weight FROM category_weights"""

DESCRIPTION_VECTORS = f"""
WITH {items(0.5)}, {text_weights()},
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY df DESC, term) - 1)::INT AS position
    FROM (SELECT DISTINCT term, df FROM weights WHERE df >= 2)),
vectors AS (
    SELECT item_id, list(position ORDER BY position) AS positions, list(weight ORDER BY position) AS entries,
           sqrt(sum(weight * weight)) AS length
    FROM weights JOIN vocabulary USING (term) WHERE weight > 0 GROUP BY item_id)
SELECT item_id, (SELECT count(*) FROM vocabulary)::INT AS vocab_size, coalesce(positions, []) AS indices,
       coalesce(entries, []) AS weights, coalesce(length, 0) AS norm
FROM documents LEFT JOIN vectors USING (item_id)"""

DESCRIPTION_IDF_MODEL = f"""
WITH {items(0.5)}, {text_weights()}
SELECT term, df, sum(tf)::BIGINT AS occurrences, (SELECT count(*) FROM documents) AS n_docs,
       max(weight / tf) AS idf
FROM weights GROUP BY term, df"""

UNRATED_ITEMS_TFIDF = f"WITH {items(0.5)}, {text_weights()}, {UNRATED_WEIGHTS_CTES} SELECT * FROM newcomer_weights"
