"""DuckDB SQL for the popularity queries."""

from backshelf.queries.inputs_sql import profile

ITEM_PROFILE = f"WITH {profile(0.05)} SELECT * FROM profile"

TAIL_ITEMS = f"WITH {profile(0.05)} SELECT item_id, avg_rating, n_ratings FROM profile WHERE segment = 'TAIL'"

TAIL_RATING_DISTRIBUTION = f"""
SELECT n_ratings, count(*) AS n_items,
       avg(avg_rating) AS mean_avg, min(avg_rating) AS min_avg, max(avg_rating) AS max_avg
FROM ({TAIL_ITEMS}) GROUP BY n_ratings"""

ITEM_RATER_LISTS = """
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_ratings,
           row_number() OVER (PARTITION BY item_id ORDER BY user_id NULLS FIRST, rating NULLS FIRST) - 1 AS pos
    FROM ratings WHERE item_id IS NOT NULL)
SELECT item_id, (pos // 1000)::INT AS page_no, n_ratings,
       list(user_id ORDER BY pos) AS user_ids, list(rating ORDER BY pos) AS rating_values
FROM numbered GROUP BY ALL"""

RATING_HISTOGRAM = """
SELECT rating, (row_number() OVER (ORDER BY rating) - 1)::INT AS pos, count(*) AS n_ratings,
       count(*) / sum(count(*)) OVER () AS rating_share
FROM ratings WHERE isfinite(rating) GROUP BY rating"""

POPULARITY_CURVE = f"""
WITH {profile(0.05)}
SELECT row_number() OVER falling - 1 AS pos, item_id, n_ratings,
       sum(n_ratings) OVER falling / sum(n_ratings) OVER () AS running_share
FROM profile WINDOW falling AS (ORDER BY n_ratings DESC, item_id)"""

TOP_ITEMS = f"""
SELECT (pos + 1)::INT AS place, item_id, n_ratings, n_ratings / sum(n_ratings) OVER () AS rating_share
FROM ({POPULARITY_CURVE}) QUALIFY pos < 100"""

_REGRESSION_AGGREGATES = """count(*) AS n_points,
       CASE WHEN count(*) > 1 THEN regr_slope(n_ratings, pos) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(n_ratings, pos) END AS intercept"""

RATING_TREND = f"SELECT {_REGRESSION_AGGREGATES} FROM ({RATING_HISTOGRAM})"

POPULARITY_TREND = f"SELECT {_REGRESSION_AGGREGATES} FROM ({POPULARITY_CURVE})"

HEAD_FRACTION_SWEEP = f"""
WITH {profile(0.05)},
tried AS (SELECT *, unnest([0.001, 0.01, 0.05, 0.1, 0.5]::DOUBLE[]) AS head_fraction FROM profile)
SELECT head_fraction, cutoff,
       count(*) FILTER (n_ratings > cutoff) AS n_head, count(*) FILTER (n_ratings <= cutoff) AS n_tail,
       coalesce(sum(n_ratings) FILTER (n_ratings <= cutoff), 0) / sum(n_ratings) AS tail_rating_share
FROM (SELECT *, head_fraction * max_ratings AS cutoff FROM tried) GROUP BY ALL"""

YEARLY_HEAD_TAIL = """
WITH counts AS (
    SELECT year(DATE '1970-01-01' + (ts // 86400)::INT)::INT AS rating_year, item_id, count(*) AS n
    FROM ratings WHERE item_id IS NOT NULL AND ts BETWEEN 1 AND 4102444799 GROUP BY ALL),
labelled AS (SELECT *, n > 0.05::DOUBLE * max(n) OVER (PARTITION BY rating_year) AS is_head FROM counts)
SELECT this.rating_year, sum(this.n)::BIGINT AS n_ratings, count(*) AS n_items, max(this.n) AS max_ratings,
       count(*) FILTER (this.is_head) AS n_head,
       count(*) FILTER (this.is_head AND prior.is_head IS NOT TRUE) AS n_new_heads,
       coalesce(sum(this.n) FILTER (NOT this.is_head), 0) / sum(this.n) AS tail_rating_share
FROM labelled this
LEFT JOIN labelled prior ON prior.item_id = this.item_id AND prior.rating_year = this.rating_year - 1
GROUP BY ALL"""
