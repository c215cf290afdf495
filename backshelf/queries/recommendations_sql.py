"""DuckDB SQL for the recommendation queries."""

from backshelf.queries.inputs_sql import (
    CATEGORIES_TEXT,
    UNRATED_WEIGHTS_CTES,
    WORDS,
    characters,
    items,
    filtered_tokens,
    profile,
    text_weights,
)

CATEGORY_CHARACTERS = characters(
    f"list_aggregate({filtered_tokens(CATEGORIES_TEXT)}, 'string_agg', ' ')"
)


def scores(
    group_col: str,
    cte_name: str = "scores",
    candidates: str = "documents",
    candidate_weights: str = "weights",
) -> str:
    """Build a CTE that scores each HEAD document against the other ``candidates`` in its group, keeping zero scores."""
    return f"""{cte_name} AS (
        WITH pairs AS (
            SELECT head.item_id AS head_id, member.* FROM documents head JOIN {candidates} member
            ON head.{group_col} = member.{group_col} AND head.item_id <> member.item_id AND head.segment = 'HEAD'),
        dots AS (
            SELECT head.item_id AS head_id, member.item_id, sum(head.weight * member.weight) AS dot
            FROM weights head JOIN {candidate_weights} member USING (term)
            WHERE head.item_id IN (SELECT head_id FROM pairs) GROUP BY ALL),
        head_norms AS (SELECT item_id AS head_id, sum(weight * weight) AS head_norm FROM weights GROUP BY ALL),
        norms AS (SELECT item_id, sum(weight * weight) AS norm FROM {candidate_weights} GROUP BY ALL)
        SELECT pairs.*, coalesce(dot / nullif(sqrt(head_norm * norm), 0), 0) AS cosine,
               coalesce(dot / nullif(head_norm * norm, 0), 0) AS squared_score
        FROM pairs LEFT JOIN dots USING (head_id, item_id)
        LEFT JOIN head_norms USING (head_id) LEFT JOIN norms USING (item_id))"""


def judged(metric: str = "cosine", cte_name: str = "judged") -> str:
    """Build a CTE that adds each HEAD item's threshold to ``scores`` and flags the rows that exceed it."""
    return f"""{cte_name} AS (
        SELECT *, score > threshold * (1 + 1e-9) AS recommended
        FROM (SELECT *, mean_score + 0.3 * std_score AS threshold
              FROM (SELECT *, {metric} AS score, avg({metric}) OVER (PARTITION BY head_id) AS mean_score,
                           stddev_pop({metric}) OVER (PARTITION BY head_id) AS std_score
                    FROM scores)))"""


def shelf_recommendation_ctes(
    head_fraction: float,
    terms_expr: str = WORDS,
    metric: str = "cosine",
    ratings: str = "ratings",
    products: str = "products",
) -> str:
    """Build the CTEs from ``profile`` through ``judged`` for recommendations within shelves."""
    return f"{items(head_fraction, ratings, products)}, {text_weights(terms_expr)}, {scores('shelf')}, {judged(metric)}"


SELECT_RECOMMENDED = (
    "SELECT head_id, item_id, segment, score, threshold FROM judged WHERE recommended"
)

CANDIDATE_SCORES = f"WITH {shelf_recommendation_ctes(0.5)} SELECT head_id, item_id, segment, cosine, squared_score FROM scores"

SCORE_THRESHOLDS = f"""
WITH {shelf_recommendation_ctes(0.5)}
SELECT *, mean_score + 0.3 * std_score AS threshold
FROM (SELECT head_id, count(*) AS n_candidates, count(*) FILTER (cosine > 0) AS n_positive,
             avg(cosine) AS mean_score,
             CASE WHEN stddev_pop(cosine) < 1e-7 THEN 0 ELSE stddev_pop(cosine) END AS std_score
      FROM scores GROUP BY head_id)"""

SHELF_RECOMMENDATIONS = f"WITH {shelf_recommendation_ctes(0.5)} {SELECT_RECOMMENDED}"

SHELF_RECOMMENDATIONS_BY_CHARACTERS = f"WITH {shelf_recommendation_ctes(0.5, CATEGORY_CHARACTERS, 'squared_score')} {SELECT_RECOMMENDED}"

TOP_TAIL_PER_HEAD = f"""
WITH {shelf_recommendation_ctes(0.05)}
SELECT head_id, (row_number() OVER (PARTITION BY head_id ORDER BY round(score, 9) DESC, item_id))::INT AS place,
       item_id, score, n_ratings
FROM judged WHERE recommended AND segment = 'TAIL' QUALIFY place <= 10"""

USER_RECOMMENDATIONS = f"""
WITH lists AS ({TOP_TAIL_PER_HEAD}),
rated AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL),
options AS (
    SELECT user_id, lists.item_id, max(score) AS score, count(*)::INT AS n_heads
    FROM rated JOIN lists ON rated.item_id = lists.head_id GROUP BY ALL)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INT AS place,
       item_id, score, n_heads
FROM options ANTI JOIN rated USING (user_id, item_id) QUALIFY place <= 3"""

UNRATED_ITEM_PLACEMENT = f"""
WITH {shelf_recommendation_ctes(0.05)}, {UNRATED_WEIGHTS_CTES},
{scores("shelf", "newcomer_scores", "newcomers", "newcomer_weights")}
SELECT item_id, head_id, cosine AS score, threshold
FROM newcomer_scores JOIN (SELECT head_id, max(threshold) AS threshold FROM judged GROUP BY ALL) USING (head_id)
WHERE cosine > threshold * (1 + 1e-9)"""

TAIL_SHARE_PER_HEAD = "\nUNION ALL\n".join(
    f"""(WITH {shelf_recommendation_ctes(head_fraction)}
SELECT *, n_tail / nullif(n_recs, 0) AS tail_share
FROM (SELECT {head_fraction}::DOUBLE AS head_fraction, head.item_id AS head_id,
             count(*) FILTER (recommended) AS n_recs,
             count(*) FILTER (recommended AND judged.segment = 'TAIL') AS n_tail
      FROM items head LEFT JOIN judged ON judged.head_id = head.item_id
      WHERE head.segment = 'HEAD' AND head.categories IS NOT NULL GROUP BY head.item_id))"""
    for head_fraction in (0.5, 0.05)
)

TAIL_COVERAGE = f"""
WITH {shelf_recommendation_ctes(0.05)},
reached AS (SELECT item_id, count(*) AS n FROM judged WHERE recommended AND segment = 'TAIL' GROUP BY ALL)
SELECT *, n_reached / nullif(n_tail, 0) AS coverage
FROM (SELECT shelf, count(*) FILTER (segment = 'HEAD') AS n_head, count(*) FILTER (segment = 'TAIL') AS n_tail,
             coalesce(sum(n), 0)::BIGINT AS n_tail_recs, count(n) AS n_reached
      FROM items LEFT JOIN reached USING (item_id) GROUP BY shelf)"""

EXPOSURE_CONCENTRATION = f"""
WITH {shelf_recommendation_ctes(0.05)},
shown AS (
    SELECT judged.item_id, sum(head.n_ratings) AS n_shown
    FROM judged JOIN profile head ON head.item_id = judged.head_id WHERE recommended GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY attention) AS place
    FROM (SELECT segment, unnest(['ratings', 'recommendations']) AS source,
                 unnest([n_ratings, coalesce(n_shown, 0)]) AS attention
          FROM profile LEFT JOIN shown USING (item_id)))
SELECT source, count(*) AS n_items, count(*) FILTER (attention > 0) AS n_seen,
       sum(attention * (segment = 'TAIL')::INT) / nullif(sum(attention), 0) AS tail_share,
       (2 * sum(place * attention) / nullif(sum(attention), 0) - n_items - 1) / n_items AS gini
FROM ranked GROUP BY source"""

THRESHOLD_ALPHA_SWEEP = f"""
WITH {shelf_recommendation_ctes(0.5)}
SELECT alpha, count(item_id) AS n_recs, count(DISTINCT head_id) AS n_heads,
       count(DISTINCT item_id) FILTER (segment = 'TAIL') AS n_tail_items,
       avg((segment = 'TAIL')::INT) AS tail_share, avg(score) AS mean_score
FROM (SELECT unnest([0, 0.3, 1, 2, 3]::DOUBLE[]) AS alpha)
LEFT JOIN judged ON score > (mean_score + alpha * std_score) * (1 + 1e-9) GROUP BY alpha"""

METRIC_COMPARISON = f"""
WITH {shelf_recommendation_ctes(0.5)}, {judged("squared_score", "squared")}
SELECT head_id, count(*) FILTER (judged.recommended) AS n_cosine,
       count(*) FILTER (squared.recommended) AS n_squared,
       count(*) FILTER (judged.recommended AND squared.recommended) AS n_both,
       n_both / nullif(count(*) FILTER (judged.recommended OR squared.recommended), 0) AS jaccard
FROM judged JOIN squared USING (head_id, item_id) GROUP BY head_id"""

HOLDOUT_HIT_RATE = f"""
WITH earlier AS (SELECT * FROM ratings WHERE ts < 1372636800),
{shelf_recommendation_ctes(0.05, ratings="earlier")},
user_heads AS (
    SELECT DISTINCT user_id, item_id AS head_id FROM earlier JOIN profile USING (item_id) WHERE segment = 'HEAD'),
tests AS (
    SELECT DISTINCT user_id, item_id
    FROM ratings SEMI JOIN user_heads USING (user_id) ANTI JOIN earlier USING (user_id, item_id)
    WHERE ratings.ts >= 1372636800 AND item_id IS NOT NULL),
hits AS (
    SELECT DISTINCT user_id, item_id, true AS is_hit
    FROM tests JOIN user_heads USING (user_id)
    SEMI JOIN (SELECT * FROM judged WHERE recommended) USING (head_id, item_id)),
outcomes AS (
    SELECT item_id, is_hit, coalesce(segment, 'NEW') AS segment
    FROM tests LEFT JOIN hits USING (user_id, item_id) LEFT JOIN profile USING (item_id))
SELECT segment, count(item_id) AS n_pairs, count(is_hit) AS n_hits, n_hits / nullif(n_pairs, 0) AS hit_rate
FROM (SELECT unnest(['HEAD', 'TAIL', 'NEW']) AS segment) LEFT JOIN outcomes USING (segment) GROUP BY segment"""

CO_RATED_RECOMMENDATIONS = f"""
WITH {profile(0.5)},
audiences AS (
    SELECT item_id, segment, coalesce(list(DISTINCT user_id) FILTER (user_id IS NOT NULL), []) AS raters
    FROM profile JOIN ratings USING (item_id) GROUP BY item_id, segment),
pairs AS (
    SELECT head.item_id AS head_id, other.item_id, other.segment,
           len(list_intersect(head.raters, other.raters)) AS n_shared,
           CASE WHEN n_shared > 0 THEN n_shared / sqrt(len(head.raters) * len(other.raters)) ELSE 0 END AS score
    FROM audiences head JOIN audiences other ON head.segment = 'HEAD' AND head.item_id <> other.item_id)
SELECT *, avg(score) OVER own + 0.3 * stddev_pop(score) OVER own AS threshold
FROM pairs WINDOW own AS (PARTITION BY head_id) QUALIFY score > threshold * (1 + 1e-9)"""
