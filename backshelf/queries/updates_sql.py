"""DuckDB reference SQL for the incremental and streaming queries, computed over the full input in one batch."""

from backshelf.queries.inputs_sql import LABELS, category_weights, items, profile
from backshelf.queries.models_sql import nearest
from backshelf.queries.popularity_sql import ITEM_PROFILE
from backshelf.queries.recommendations_sql import (
    SELECT_RECOMMENDED,
    TOP_TAIL_PER_HEAD,
    shelf_recommendation_ctes,
)

_DEDUPLICATED_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"
_ALL_RATINGS = f"(SELECT item_id, rating FROM ratings UNION ALL SELECT item_id, rating FROM {_DEDUPLICATED_EVENTS})"
_LATEST_CHANGES_CTE = """current_changes AS (
    SELECT * FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_ts DESC, change_id DESC) = 1)"""

RECOMMEND_RESUME_AFTER_STOP = f"""
WITH {shelf_recommendation_ctes(0.05)}
SELECT shelf, head_id, item_id, segment, score, threshold FROM judged WHERE recommended"""

PROFILE_INCREMENTAL_MERGE = f"""
WITH old AS ({ITEM_PROFILE}), {profile(0.05, _ALL_RATINGS)}
SELECT item_id, profile.n_ratings, profile.avg_rating, profile.segment, old.segment AS old_segment
FROM profile LEFT JOIN old USING (item_id)"""

PRODUCTS_UPSERT = f"""
WITH {_LATEST_CHANGES_CTE}
SELECT item_id, categories, description, change_id FROM current_changes WHERE NOT is_removed
UNION ALL
SELECT DISTINCT item_id, categories, description, NULL
FROM products ANTI JOIN current_changes USING (item_id) WHERE item_id IS NOT NULL"""

RECOMMENDATIONS_REFRESH = f"""
WITH old AS (WITH {shelf_recommendation_ctes(0.05)} {SELECT_RECOMMENDED}),
new AS (WITH {shelf_recommendation_ctes(0.05, ratings=_ALL_RATINGS, products=f"({PRODUCTS_UPSERT})")} {SELECT_RECOMMENDED})
SELECT head_id, item_id, 'added' AS change_kind, segment, score FROM new ANTI JOIN old USING (head_id, item_id)
UNION ALL
SELECT head_id, item_id, 'dropped', segment, score FROM old ANTI JOIN new USING (head_id, item_id)"""

STREAM_ITEM_PROFILE = f"WITH {profile(0.05, _DEDUPLICATED_EVENTS)} SELECT item_id, n_ratings, avg_rating, segment FROM profile"

STREAM_RATING_HISTOGRAM = f"""
SELECT DATE '1970-01-01' + floor(ts / 86400)::INT AS rated_on, rating, count(*) AS n_ratings
FROM {_DEDUPLICATED_EVENTS} WHERE abs(ts::HUGEINT - received_ts) <= 604800 AND isfinite(rating) GROUP BY ALL"""

STREAM_HEAD_PROMOTIONS = f"""
WITH {profile(0.05)},
running AS (
    SELECT item_id, event_id, received_ts, coalesce(profile.n_ratings, 0) AS old_ratings,
           row_number() OVER (PARTITION BY item_id ORDER BY received_ts, event_id) AS n_so_far,
           count(*) OVER (PARTITION BY item_id) AS n_new,
           (SELECT 0.05::DOUBLE * coalesce(max(n_ratings), 0) FROM profile) AS cutoff
    FROM {_DEDUPLICATED_EVENTS} LEFT JOIN profile USING (item_id) WHERE item_id IS NOT NULL)
SELECT item_id, old_ratings, old_ratings + n_new AS n_ratings, event_id, received_ts
FROM running WHERE old_ratings + n_so_far > cutoff AND old_ratings + n_so_far - 1 <= cutoff"""

STREAM_TAIL_SUGGESTIONS = f"""
SELECT event_id, place, user_id, head_id, lists.item_id, score
FROM {_DEDUPLICATED_EVENTS} feed JOIN ({TOP_TAIL_PER_HEAD}) lists ON feed.item_id = lists.head_id
WHERE user_id IS NOT NULL AND place <= 3"""

STREAM_CLUSTER_ASSIGNMENT = f"""
WITH {items(0.5)}, {category_weights()}, {_LATEST_CHANGES_CTE},
changed AS (SELECT * FROM current_changes WHERE NOT is_removed AND categories IS NOT NULL),
changed_weights AS (
    SELECT item_id, term, sum(factor) AS weight
    FROM (SELECT item_id, unnest({LABELS}) AS term FROM changed)
    JOIN (SELECT term, max(weight / tf) AS factor FROM category_weights GROUP BY term) USING (term)
    GROUP BY ALL),
{nearest("changed", "changed_weights")}
SELECT item_id, change_id, cluster_id, distance FROM changed JOIN nearest USING (item_id)"""
