"""DuckDB SQL for the queries that parse raw input lines."""

from backshelf.queries.inputs_sql import CATEGORIES_TEXT, profile, weights

# ``rating_fields``: each ratings line with its validation status; ``csv_ratings``: the accepted lines as typed rows.
_RATINGS_CSV_CTES = r"""rating_fields AS (
    SELECT line_id, fields,
           CASE WHEN len(fields) < 4 THEN 'short'
                WHEN fields[2] = '' THEN 'no_item'
                WHEN NOT regexp_full_match(trim(fields[3], ' '), '-?[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
                ELSE 'accepted' END AS status
    FROM (SELECT line_id, string_split(line, ',') AS fields FROM rating_lines)),
csv_ratings AS (
    SELECT nullif(fields[1], '') AS user_id, fields[2] AS item_id, try_cast(fields[3] AS DOUBLE) AS rating,
           CASE WHEN regexp_full_match(fields[4], '-?[0-9]{1,18}') THEN try_cast(fields[4] AS BIGINT) END AS ts
    FROM rating_fields WHERE status = 'accepted')"""

# DuckDB only parses standard JSON, so tokenize each line and rewrite its string literals with double quotes.
_NORMALIZED_QUOTES_EXPR = r"""list_aggregate(list_transform(
    regexp_extract_all(line, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|.$$),
    lambda piece: CASE WHEN len(piece) > 1 AND piece[1] IN ('"', $$'$$) THEN
        '"' || coalesce(list_aggregate(list_transform(
            regexp_extract_all(piece[2:-2], $$(?s)\\.|"|[^"\\]+$$),
            lambda part: CASE part WHEN $$\'$$ THEN $$'$$ WHEN '"' THEN '\"' ELSE part END
        ), 'string_agg', ''), '') || '"'
    ELSE piece END), 'string_agg', '')"""

# ``objects``: each metadata line with its parsed JSON object, or null; ``records``: the parsed lines as typed rows.
_METADATA_JSON_CTES = f"""objects AS MATERIALIZED (
    SELECT line_id, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text::JSON END AS object
    FROM (SELECT line_id, {_NORMALIZED_QUOTES_EXPR} AS text FROM metadata_lines)),
records AS (
    SELECT line_id, object ->> 'asin' AS item_id,
           CASE WHEN json_type(object, '$.categories') IS DISTINCT FROM 'ARRAY' THEN NULL
                WHEN list_has_all(['ARRAY', 'NULL'], kinds)
                    THEN from_json(object -> 'categories', '[["VARCHAR"]]')
                WHEN NOT list_has_any(['ARRAY', 'OBJECT'], kinds)
                    THEN [from_json(object -> 'categories', '["VARCHAR"]')] END AS categories,
           object ->> 'description' AS description
    FROM (SELECT *, json_type(object, '$.categories[*]') AS kinds FROM objects WHERE object IS NOT NULL))"""

RATINGS_CSV_SCAN = f"WITH {_RATINGS_CSV_CTES} SELECT * FROM csv_ratings"

METADATA_JSON_SCAN = (
    f"WITH {_METADATA_JSON_CTES} SELECT item_id, categories, description FROM records"
)

PRODUCTS_JSON_LOAD = f"""
SELECT * FROM (SELECT *, count(*) AS n_records FROM ({METADATA_JSON_SCAN}) WHERE item_id IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY item_id) = 1"""

PROFILE_FROM_FILE = f"""
WITH {_RATINGS_CSV_CTES}, {profile(0.05, "csv_ratings")}
SELECT item_id, avg_rating, n_ratings, segment FROM profile"""

ATTRIBUTE_TFIDF_FROM_FILES = f"""
WITH {_RATINGS_CSV_CTES}, {_METADATA_JSON_CTES}, {profile(0.05, "csv_ratings")},
merged AS (
    SELECT item_id, list(term) AS terms
    FROM (SELECT item_id, unnest(['segment=' || segment, 'count=' || n_ratings]) AS term FROM profile
          UNION ALL
          SELECT item_id, 'categories=' || {CATEGORIES_TEXT}
          FROM records WHERE item_id IS NOT NULL AND categories IS NOT NULL)
    GROUP BY item_id),
{weights("weights", "merged", "terms")}
SELECT item_id, term, tf, plain_weight, weight FROM weights"""

INPUT_VALIDATION_REPORT = f"""
WITH {_RATINGS_CSV_CTES}, {_METADATA_JSON_CTES},
lines AS (
    SELECT 'ratings' AS input_name, status, line_id FROM rating_fields
    UNION ALL
    SELECT 'metadata',
           CASE WHEN object IS NULL THEN 'corrupt' WHEN item_id IS NULL THEN 'no_item'
                WHEN n_records IS NULL THEN 'conflict' ELSE 'accepted' END, line_id
    FROM objects LEFT JOIN records USING (line_id) LEFT JOIN ({PRODUCTS_JSON_LOAD}) USING (item_id)),
statuses AS (
    SELECT 'ratings' AS input_name, unnest(['short', 'no_item', 'bad_rating', 'accepted']) AS status
    UNION ALL
    SELECT 'metadata', unnest(['corrupt', 'no_item', 'conflict', 'accepted']))
SELECT input_name, status, count(line_id) AS n_lines,
       n_lines / nullif(sum(n_lines) OVER (PARTITION BY input_name), 0) AS line_share,
       min(line_id) AS first_line_id
FROM statuses LEFT JOIN lines USING (input_name, status) GROUP BY input_name, status"""

METADATA_SCHEMA_DISCOVERY = f"""
WITH {_METADATA_JSON_CTES},
fields AS (
    SELECT key AS field_name,
           CASE type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_kind
    FROM objects, json_each(object)
    QUALIFY id = max(id) OVER (PARTITION BY line_id, key))
SELECT field_name, CASE WHEN count(DISTINCT value_kind) = 1 THEN max(value_kind) ELSE 'string' END AS kind,
       count(value_kind) AS n_values, count(value_kind) / (SELECT count(*) FROM records) AS filled_share
FROM fields GROUP BY field_name"""

RAW_LINE_CORPUS = """
SELECT row_number() OVER (ORDER BY line_id) - 1 AS doc_index, line_id,
       string_split(line, ':')[-1] AS last_field, len(string_split(line, ':'))::INT AS n_fields
FROM metadata_lines"""

LAST_FIELD_GROUPS = """
SELECT fields[-1] AS last_field, count(*) AS n_lines, list(fields[1] ORDER BY fields[1]) AS first_fields
FROM (SELECT string_split(line, ':') AS fields FROM metadata_lines) GROUP BY ALL"""

LAST_FIELD_PAGES = f"""
SELECT last_field, (start // 1000)::INT AS page_no, n_lines, first_fields[start + 1:start + 1000] AS first_fields
FROM (SELECT *, unnest(range(0, n_lines, 1000)) AS start FROM ({LAST_FIELD_GROUPS}))"""

PROFILE_EXPORT = f"""
WITH {profile(0.05)}
SELECT unnest(['parquet', 'json', 'csv']) AS file_format, item_id, n_ratings, avg_rating, segment FROM profile"""
