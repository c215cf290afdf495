"""DuckDB reference SQL for the catalog queries."""

from backshelf.queries.inputs_sql import CATEGORIES_TEXT, items, profile

CATEGORIZED_ITEMS = f"""
SELECT item_id, categories, {CATEGORIES_TEXT} AS categories_text
FROM products WHERE item_id IS NOT NULL AND categories IS NOT NULL"""

PROFILE_CATEGORIES = f"""
WITH {profile(0.05)}
SELECT item_id, n_ratings, avg_rating, segment, categories
FROM profile JOIN products USING (item_id) WHERE categories IS NOT NULL"""

PROFILE_DESCRIPTIONS = f"""
WITH {items(0.5)}
SELECT item_id, n_ratings, avg_rating, segment, categories, description
FROM items WHERE categories IS NOT NULL AND description IS NOT NULL"""

CATALOG_OUTER_MERGE = f"""
WITH {items(0.05)}
SELECT item_id, n_ratings, segment, categories,
       CASE WHEN segment IS NULL THEN 'products' WHEN categories IS NULL THEN 'ratings' ELSE 'both' END AS found_in
FROM profile FULL JOIN (SELECT * FROM listed WHERE categories IS NOT NULL) USING (item_id)"""

POPULATION_COUNTS = f"""
WITH {items(0.5)},
known AS (
    SELECT coalesce(segment, 'UNRATED') AS segment, n_ratings, categories, description,
           listed.item_id IS NOT NULL AS is_listed
    FROM profile FULL JOIN listed ON profile.item_id = listed.item_id)
SELECT segment, count(is_listed) AS n_items, coalesce(sum(n_ratings), 0)::BIGINT AS n_ratings,
       count(*) FILTER (is_listed) AS n_listed, count(categories) AS n_categorized,
       count(description) FILTER (categories IS NOT NULL) AS n_described
FROM (SELECT unnest(['HEAD', 'TAIL', 'UNRATED']) AS segment) LEFT JOIN known USING (segment) GROUP BY segment"""

CATEGORY_TAIL_PROFILE = f"""
WITH {items(0.05)},
paths AS (SELECT item_id, segment, n_ratings, unnest(categories) AS path FROM items),
nodes AS (
    SELECT DISTINCT item_id, segment, n_ratings, path[1:depth] AS node
    FROM (SELECT *, unnest(range(1, len(path) + 1)) AS depth FROM paths))
SELECT node, count(*) AS n_items, count(*) FILTER (segment = 'HEAD') AS n_head,
       sum(n_ratings)::BIGINT AS n_ratings,
       coalesce(sum(n_ratings) FILTER (segment = 'TAIL'), 0) / sum(n_ratings) AS tail_rating_share
FROM nodes WHERE list_count(node) = len(node) GROUP BY node"""

HEAD_SHELF_MEMBERS = f"""
WITH {items(0.5)}
SELECT head.item_id AS head_id, member.item_id, shelf, member.n_ratings, member.avg_rating, member.segment
FROM items head JOIN items member USING (shelf) WHERE head.segment = 'HEAD'"""
