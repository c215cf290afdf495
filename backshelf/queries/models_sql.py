"""DuckDB SQL for the queries that use predefined cluster centers."""

from backshelf.queries.inputs_sql import category_weights, items


def nearest(documents: str, weights: str) -> str:
    """Build the ``nearest`` CTE, which assigns each row of ``documents`` to its nearest center in ``start_centers``."""
    return f"""nearest AS (
        WITH signed AS (
            SELECT item_id, cluster_id, term, weight
            FROM {weights}, (SELECT DISTINCT cluster_id FROM start_centers)
            UNION ALL
            SELECT item_id, cluster_id, term, -weight FROM {documents}, start_centers),
        distances AS (
            SELECT item_id, cluster_id, sum(difference * difference) AS distance
            FROM (SELECT item_id, cluster_id, term, sum(weight) AS difference FROM signed GROUP BY ALL)
            GROUP BY ALL)
        SELECT item_id, min(cluster_id) AS cluster_id, arg_min(distance, cluster_id) AS distance
        FROM (SELECT * FROM distances QUALIFY distance <= min(distance) OVER (PARTITION BY item_id) * (1 + 1e-9))
        GROUP BY item_id)"""


_ASSIGNMENT_CTES = (
    f"{items(0.5)}, {category_weights()}, {nearest('categorized', 'category_weights')}"
)

NEAREST_CENTER = f"WITH {_ASSIGNMENT_CTES} SELECT * FROM nearest"

CLUSTER_COST = f"""
WITH {_ASSIGNMENT_CTES}
SELECT *, sum(cost) OVER () AS total_cost
FROM (SELECT cluster_id, count(item_id) AS n_items, count(*) FILTER (segment = 'HEAD') AS n_head,
             coalesce(sum(distance), 0) AS cost
      FROM (SELECT DISTINCT cluster_id FROM start_centers)
      LEFT JOIN nearest USING (cluster_id) LEFT JOIN profile USING (item_id) GROUP BY cluster_id)"""
