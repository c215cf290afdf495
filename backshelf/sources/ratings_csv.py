"""Ratings as ``user,item,rating,time`` lines without a header or quoting.

The lines are split here rather than by Spark's CSV reader, which skips blank lines and cannot tell a short line
from one with empty fields. This way every line is either accepted or rejected with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backshelf.functions.numeric import finite_or_null
from backshelf.scratch import materialize
from backshelf.sources.lines import ACCEPTED, read_lines
from backshelf.sources.outputs import OutputFolder
from backshelf.sources.tables import SCHEMAS

RATING_STATUSES = ("short", "no_item", "bad_rating", ACCEPTED)
RATING_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
TIME_PATTERN = r"\A-?[0-9]{1,18}\z"


class MalformedInputError(ValueError):
    """Raised when a reader in strict mode encounters an invalid line."""


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status`` and typed fields. Empty user IDs and unparseable timestamps become null."""
    # explode() prevents the optimizer from inlining the split into every condition that uses a field.
    return lines_df.selectExpr(
        "*", "explode(array(split(line, ',', 5))) AS fields"
    ).selectExpr(
        *lines_df.columns,
        f"""CASE WHEN size(fields) < 4 THEN 'short'
                 WHEN get(fields, 1) = '' THEN 'no_item'
                 WHEN get(fields, 2) NOT RLIKE r'{RATING_PATTERN}' THEN 'bad_rating'
                 ELSE '{ACCEPTED}' END AS status""",
        "nullif(get(fields, 0), '') AS user_id",
        "get(fields, 1) AS item_id",
        "try_cast(get(fields, 2) AS double) AS rating",
        f"try_cast(if(get(fields, 3) RLIKE r'{TIME_PATTERN}', get(fields, 3), NULL) AS bigint) AS ts",
    )


def read_ratings(
    spark: SparkSession,
    path: str,
    quarantine: OutputFolder | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the accepted lines as typed ratings, including duplicates.

    Rejected lines are written to ``rejected_ratings`` in ``quarantine`` with their ``reason``. In ``strict`` mode,
    any rejected line raises `MalformedInputError`.
    """
    parsed_df = parse_rating_lines(read_lines(spark, path))
    _quarantine_rejected(
        parsed_df.filter(F.col("status") != ACCEPTED), quarantine, strict
    )
    return parsed_df.filter(F.col("status") == ACCEPTED).to(
        StructType.fromDDL(SCHEMAS["ratings"])
    )


def read_item_means(
    spark: SparkSession,
    path: str,
    quarantine: OutputFolder | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return ``n_ratings`` and ``avg_rating`` per ``item_id`` over the rows that `read_ratings` accepts.

    Use this for jobs that need only these aggregates. Ratings are by far the largest input, so a single pass both
    aggregates them and finds the rejected lines.
    """
    # Count identical rejected lines per source partition to bound the work of writing them out again.
    rejected_key_sql = "struct(line, spark_partition_id() AS source)"
    aggregated_df = materialize(
        parse_rating_lines(read_lines(spark, path))
        .groupBy(
            "item_id",
            "status",
            F.expr(f"if(status = '{ACCEPTED}', NULL, {rejected_key_sql}) AS rejected"),
        )
        .agg(
            F.expr("count(*) AS n_lines"),
            F.avg(finite_or_null("rating")).alias("avg_rating"),
        )
    )
    rejected_df = aggregated_df.filter(F.col("status") != ACCEPTED)
    _quarantine_rejected(
        rejected_df.selectExpr(
            "rejected.line", "status", "explode(sequence(1, n_lines))"
        ),
        quarantine,
        strict,
    )
    return aggregated_df.filter(F.col("status") == ACCEPTED).selectExpr(
        "item_id", "n_lines AS n_ratings", "avg_rating"
    )


def _quarantine_rejected(
    rejected_df: DataFrame, quarantine: OutputFolder | None, strict: bool
) -> None:
    rejected_df = rejected_df.selectExpr("line", "status AS reason")
    if quarantine:
        rejected_df = quarantine.write("rejected_ratings", rejected_df)
    if strict and (first_rejected := rejected_df.first()):
        raise MalformedInputError(
            f"rejected ratings line ({first_rejected.reason}): {first_rejected.line!r}"
        )
