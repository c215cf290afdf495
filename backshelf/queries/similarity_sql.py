"""DuckDB SQL for the similarity queries."""

from backshelf.queries.inputs_sql import items, text_weights

SIMILAR_ITEM_PAIRS = f"""
WITH {items(0.05)}, {text_weights()},
units AS (
    SELECT item_id, term, (segment = 'TAIL')::INT AS is_tail,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY item_id)) AS unit
    FROM weights JOIN profile USING (item_id) WHERE weight > 0)
SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.unit * b.unit) AS score, a.is_tail + b.is_tail AS n_tail
FROM units a JOIN units b ON a.term = b.term AND a.item_id < b.item_id
GROUP BY ALL HAVING round(score, 9) >= 0.8"""

# ``centered``: each row's mean-centered vector as ``deviations``, or null if the vector is invalid or constant.
_CENTERED_CTE = """centered AS (
    SELECT vec_id, label, len(vector) AS length,
           CASE WHEN len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
                 AND list_min(vector) < list_max(vector)
                THEN list_transform(vector, lambda x: x - list_avg(vector)) END AS deviations
    FROM (SELECT *, embedding::DOUBLE[] AS vector FROM embeddings))"""

ROW_CORRELATION = f"""
WITH {_CENTERED_CTE}
SELECT vec_a, vec_b, label, CASE WHEN abs(pearson) <= 1e-9 THEN 0 ELSE pearson END AS correlation
FROM (SELECT a.vec_id AS vec_a, b.vec_id AS vec_b, label,
             CASE WHEN a.length = b.length THEN list_cosine_similarity(a.deviations, b.deviations) END AS pearson
      FROM centered a JOIN centered b USING (label))"""

MOST_CORRELATED_ROWS = f"""
WITH {_CENTERED_CTE},
pairs AS (
    SELECT a.vec_id, b.vec_id AS other_id, list_cosine_similarity(a.deviations, b.deviations) AS correlation
    FROM centered a JOIN centered b ON a.length = b.length AND a.vec_id <> b.vec_id
    WHERE a.deviations IS NOT NULL AND b.deviations IS NOT NULL)
SELECT vec_id,
       (row_number() OVER (PARTITION BY vec_id ORDER BY round(correlation, 9) DESC, other_id))::INT AS place,
       other_id, correlation
FROM pairs QUALIFY place <= 3"""
