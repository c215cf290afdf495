"""Read product metadata from JSON lines with the fields ``asin``, ``categories`` and ``description``.

A valid record is a line with exactly one JSON object, whose keys and strings may be single-quoted. Spark's
JSON reader skips blank lines and ignores trailing content after an object, so lines are read as text and parsed
with ``from_json``. This ensures that no line is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.operators.joins import skew_aware_join
from backshelf.scratch import materialize, materialize_with
from backshelf.sources.lines import ACCEPTED, read_lines
from backshelf.sources.outputs import OutputFolder

METADATA_STATUSES = ("corrupt", "no_item", "conflict", ACCEPTED)
# Parse every value fully as a string. A struct schema would skip or null a malformed field and accept the line.
RECORD_SCHEMA = "map<string, string>"
CATEGORIES_SCHEMA = "array<array<string>>"
PRODUCT_FIELDS = ("item_id", "categories", "description")
# Captures the opening quote and the remainder of a double- or single-quoted string.
QUOTED_STRING_PATTERN = r"""(")((?:[^"\\]++|\\.)*+")|(')((?:[^'\\]++|\\.)*+')"""


def parse_metadata_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status`` and product fields, without checking for conflicts between lines.

    A flat list of labels is treated as one category path. Categories with an unsupported shape become null.
    """
    fields_df = _with_parsed_record(lines_df).selectExpr(
        *lines_df.columns,
        "record IS NULL AS is_corrupt",
        f"{_last_value_sql('asin')} AS item_id",
        f"{_last_value_sql('categories')} AS listed",
        f"{_last_value_sql('description')} AS description",
    )
    # As text, a string that starts with a bracket looks like an array. Reparse only ambiguous lines as a variant,
    # which preserves value types but would reformat numbers.
    variant_sql = "from_json(line, 'categories variant').categories"
    is_string = rf"""line RLIKE r'[\x22\x27]\s*[\[\\]' AND left(to_json({variant_sql}), 1) = '"'"""
    is_flat = f"""forall(try_cast({variant_sql} AS array<variant>),
        label -> label IS NULL OR left(to_json(label), 1) NOT IN ('[', '{{'))"""
    return fields_df.selectExpr(
        *lines_df.columns,
        f"CASE WHEN is_corrupt THEN 'corrupt' WHEN item_id IS NULL THEN 'no_item' ELSE '{ACCEPTED}' END AS status",
        "item_id",
        f"""if(listed IS NULL OR {is_string}, NULL, coalesce(
                from_json(listed, '{CATEGORIES_SCHEMA}'),
                if({is_flat}, array(from_json(listed, 'array<string>')), NULL))) AS categories""",
        "description",
    )


def records_are_consistent() -> Column:
    """Return a null-safe aggregate that checks whether all records have the same categories and description."""
    content_hash = F.expr("xxhash64(to_json(struct(categories, description)))")
    return F.min(content_hash) == F.max(content_hash)


def read_records(
    spark: SparkSession, path: str, quarantine: OutputFolder | None = None
) -> DataFrame:
    """Read one row per record, including duplicates and records without an ID.

    Corrupt lines are written to ``rejected_metadata`` in ``quarantine``.
    """
    parsed_df = _read_parsed(spark, path)
    if quarantine:
        quarantine.write(
            "rejected_metadata",
            _select_rejected_lines(parsed_df.filter("status = 'corrupt'")),
        )
    return parsed_df.filter("status != 'corrupt'").select(*PRODUCT_FIELDS)


def read_products(
    spark: SparkSession, path: str, quarantine: OutputFolder | None = None
) -> DataFrame:
    """Read one deduplicated row per item with consistent records, with the record count in ``n_records``.

    Corrupt lines, records without an ID and all records of items with conflicts are written to
    ``rejected_metadata`` in ``quarantine``, each with its ``reason``.
    """
    parsed_df = _read_parsed(spark, path)
    accepted_df = parsed_df.filter(F.col("status") == ACCEPTED)
    # Shuffle only IDs and hashes to find the few items that have multiple records.
    duplicates_df = materialize(
        accepted_df.groupBy("item_id")
        .agg(
            F.expr("min(serial) AS first_serial"),
            F.expr("count(*) AS n_records"),
            records_are_consistent().alias("is_agreed"),
        )
        .filter("n_records > 1")
    )
    joined_df = skew_aware_join(
        accepted_df,
        duplicates_df,
        "item_id",
        "left",
        spread_by="serial",
        counted_in="n_records",
    )
    if quarantine:
        conflicts_df = joined_df.filter("NOT is_agreed").withColumn(
            "status", F.lit("conflict")
        )
        invalid_df = parsed_df.filter(F.col("status") != ACCEPTED)
        quarantine.write(
            "rejected_metadata",
            _select_rejected_lines(invalid_df).union(
                _select_rejected_lines(conflicts_df)
            ),
        )
    return joined_df.filter(
        "n_records IS NULL OR (is_agreed AND serial = first_serial)"
    ).selectExpr(*PRODUCT_FIELDS, "coalesce(n_records, 1) AS n_records")


def infer_top_level_schema(lines_df: DataFrame) -> DataFrame:
    """Infer the top-level schema from all records: ``field_name``, ``kind``, ``n_values``, ``filled_share``.

    Fields with mixed types or only null values are inferred as strings.
    """
    # In a map of strings, "12" and 12 are indistinguishable. Prefix every string, including keys, with "s" before
    # parsing so that a value's first character identifies its type.
    prefixed_df = lines_df.select(
        F.regexp_replace("line", QUOTED_STRING_PATTERN, "$1$3s$2$4").alias("line")
    )
    type_sql = """CASE left(coalesce(value, 'null'), 1)
        WHEN 'n' THEN NULL WHEN 's' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    # If a record has duplicate keys, keep the last value.
    entries_sql = """if(size(array_distinct(map_keys(record))) = size(record), map_entries(record),
        filter(map_entries(record), (entry, i) ->
            NOT array_contains(slice(map_keys(record), i + 2, size(record)), entry.key)))"""
    # Append a null sentinel entry to each record to count the records in the same pass.
    counts_df, totals = materialize_with(
        _with_parsed_record(prefixed_df)
        .filter("record IS NOT NULL")
        .selectExpr(f"inline(array_append({entries_sql}, NULL))")
        .selectExpr("substring(key, 2) AS field_name", f"{type_sql} AS kind")
        .groupBy("field_name", "kind")
        .agg(F.expr("count(*) AS n")),
        n_records="coalesce(sum(if(field_name IS NULL, n, 0)), 0)",
    )
    return (
        counts_df.filter("field_name IS NOT NULL")
        .groupBy("field_name")
        .agg(
            F.expr("if(count(kind) = 1, max(kind), 'string') AS kind"),
            F.expr("sum(if(kind IS NULL, 0, n)) AS n_values"),
        )
        .withColumn("filled_share", F.col("n_values") / totals["n_records"])
    )


def _with_parsed_record(lines_df: DataFrame) -> DataFrame:
    """Add ``record``, a string map of the line's fields, or null if the line is not exactly one JSON object."""
    # The parser stops after the first value. To detect trailing content, parse the line as the first element of
    # an array that must end with a sentinel derived from the line's hash.
    sentinel_sql = "string(xxhash64(line))"
    array_sql = f"""'[' || line || ', {{"asin": "' || {sentinel_sql} || '"}}]'"""
    parsed_sql = f"from_json({array_sql}, 'array<{RECORD_SCHEMA}>', map('allowNonNumericNumbers', 'false'))"
    is_single_object = (
        f"size(elements) = 2 AND get(elements, 1)['asin'] = {sentinel_sql}"
    )
    # explode() prevents the optimizer from inlining from_json into every filter and column that uses the result.
    return lines_df.selectExpr(
        "*", f"explode(array({parsed_sql})) AS elements"
    ).selectExpr(
        *lines_df.columns, f"if({is_single_object}, get(elements, 0), NULL) AS record"
    )


def _last_value_sql(field_name: str) -> str:
    """Return SQL that extracts a field from ``record``, using the last value if the key is duplicated."""
    return f"get(reverse(map_values(record)), int(array_position(reverse(map_keys(record)), '{field_name}')) - 1)"


def _read_parsed(spark: SparkSession, path: str) -> DataFrame:
    """Parse the files once, keeping the raw text because any line may later be rejected as a conflict."""
    parsed_df = parse_metadata_lines(read_lines(spark, path))
    # A unique row ID distinguishes duplicate records, so that a skewed key can be spread across tasks.
    return materialize(parsed_df.withColumn("serial", F.monotonically_increasing_id()))


def _select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Select the original ``line``, so it can be fixed and reloaded, with its ``reason`` and ``item_id``."""
    return parsed_df.selectExpr("line", "status AS reason", "item_id")
