"""Euclidean k-means on sparse vectors indexed by term.

``points`` has one row per distinct vector: ``point_id``, its number of occurrences (``copies``), and the
arrays ``terms`` and ``weights``. ``centers`` has one row per ``cluster_id`` and ``term`` with its ``weight``;
an all-zero center has a single row with a null term.

``pyspark.ml`` does not accept initial centers, lets floating-point error decide ties and keeps dense centers over
the whole vocabulary in memory. Here the centers are stored as a table. They are broadcast if their measured size
allows, and otherwise joined to the points on ``term``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.functions.numeric import RELATIVE_TOLERANCE, sum_of_squares
from backshelf.operators.center_matrix import DISTANCE_TOLERANCE, CenterMatrix
from backshelf.operators.joins import fits_broadcast, skew_aware_join
from backshelf.operators.partial_sums import estimate_batch_count, collect_sums
from backshelf.operators.seeding import initialize_centers
from backshelf.operators.sparse_rows import SparseRows
from backshelf.scratch import (
    literal_table,
    materialize,
    materialize_with_cleanup,
    materialize_with,
    get_table_size,
)

CENTERS_SCHEMA = "cluster_id bigint, term string, weight double"
LEARNED_CENTERS_SCHEMA = "cluster_id int, term string, weight double"
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-4
SEED = 42


@dataclass(frozen=True)
class KMeansFit:
    """A k-means result: the ``points``, final ``centers``, `assign_nearest_center` output and total cost."""

    points: DataFrame
    centers: DataFrame
    assigned: DataFrame
    used_ids: set[int]
    cost: float
    n_iterations: int

    def clusters(self) -> DataFrame:
        """Return ``cluster_id``, ``n_items`` and ``cost`` for each non-empty cluster."""
        return self.assigned.groupBy("cluster_id").agg(
            F.expr("sum(copies) AS n_items"), F.expr("sum(copies * distance) AS cost")
        )


def compute_center_distances(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return ``point_id``, ``copies``, ``cluster_id`` and the squared ``distance`` for every point-center pair."""
    # |x - c|^2 = |x|^2 - 2 dot(x, c) + |c|^2. Each point and center gets a sentinel row with an empty term, which
    # carries its squared norm and ensures that the join includes pairs with no terms in common.
    center_terms = centers.selectExpr("cluster_id", "term", "weight AS center_weight")
    center_sentinels = centers.groupBy("cluster_id").agg(
        F.expr("'' AS term"), F.expr("sum(weight * weight) AS center_sq_norm")
    )
    point_entries = points.withColumn("sq_norm", sum_of_squares("weights")).selectExpr(
        "point_id",
        "copies",
        "sq_norm",
        "inline(arrays_zip(array_append(terms, ''), weights)) AS (term, weight)",
    )
    center_entries = center_terms.unionByName(
        center_sentinels, allowMissingColumns=True
    )
    distance_sql = "max(sq_norm) - 2 * coalesce(sum(weight * center_weight), 0) + max(center_sq_norm)"
    return (
        skew_aware_join(
            point_entries,
            center_entries,
            "term",
            spread_by="point_id",
            bounded_by=centers,
        )
        .groupBy("point_id", "copies", "cluster_id")
        .agg(
            F.expr(
                f"if({distance_sql} < {DISTANCE_TOLERANCE}, 0, {distance_sql}) AS distance"
            )
        )
    )


def select_nearest_cluster(distances: DataFrame, *key: str) -> DataFrame:
    """Return the nearest ``cluster_id`` and its ``distance`` for each key. The lowest id wins ties."""
    is_tied = f"option.distance <= least_distance * {1 + RELATIVE_TOLERANCE}D"
    return (
        distances.groupBy(*key)
        .agg(
            F.expr("collect_list(struct(cluster_id, distance)) AS options"),
            F.expr("min(distance) AS least_distance"),
        )
        .selectExpr(
            *key, f"inline(array(array_min(filter(options, option -> {is_tied}))))"
        )
    )


def assign_nearest_center(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return ``point_id``, ``copies``, the nearest ``cluster_id`` (lowest on ties) and its squared ``distance``."""
    return select_nearest_cluster(
        compute_center_distances(points, centers), "point_id", "copies"
    )


def compute_cluster_means(points: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the mean of each non-empty cluster as a table of centers."""
    members = points.join(assignments.select("point_id", "cluster_id"), "point_id")
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.expr("sum(copies) AS n_items")
    )
    return (
        members.selectExpr(
            "cluster_id",
            "copies",
            "inline_outer(arrays_zip(terms, weights)) AS (term, weight)",
        )
        .groupBy("cluster_id", "term")
        .agg(F.expr("coalesce(sum(copies * weight), 0) AS total"))
        .join(F.broadcast(cluster_sizes), "cluster_id")
        .selectExpr("cluster_id", "term", "total / n_items AS weight")
    )


def refine_centers(
    points: DataFrame,
    initial_centers: DataFrame,
    vocabulary: DataFrame,
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansFit:
    """Run Lloyd's algorithm from ``initial_centers`` until no center moves more than `CONVERGENCE_TOLERANCE`.

    Empty clusters keep their centers. ``vocabulary`` must include every term in ``points``; its size times the
    cluster count bounds the size of the centers. If ``max_iterations`` is 0, the points are only assigned.
    """
    centers, n_iterations = initial_centers, 0
    if (
        max_iterations
        and get_table_size(points).n_rows
        and get_table_size(initial_centers).n_rows
    ):
        matrix = (
            CenterMatrix.from_rows(initial_centers.toArrow())
            if fits_broadcast(initial_centers)
            else None
        )
        if matrix and fits_broadcast(vocabulary, copies=matrix.k):
            can_collect_partials = fits_broadcast(
                vocabulary, copies=matrix.k * estimate_batch_count(points)
            )
            matrix, n_iterations = _iterate_with_broadcast_centers(
                points, matrix, max_iterations, can_collect_partials
            )
            schema = initial_centers.select(
                "cluster_id", "term", "weight"
            ).schema.toDDL()
            centers = literal_table(points.sparkSession, matrix.to_rows(), schema)
        else:
            centers, n_iterations = _iterate_with_joined_centers(
                points, initial_centers, max_iterations
            )
    assignments, metrics = materialize_with(
        assign_nearest_center(points, centers),
        used_ids="collect_set(cluster_id)",
        cost="coalesce(sum(copies * distance), 0)",
    )
    return KMeansFit(
        points,
        centers,
        assignments,
        set(metrics["used_ids"]),
        metrics["cost"],
        n_iterations,
    )


def fit_kmeans(
    points: DataFrame,
    k: int,
    vocabulary: DataFrame,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansFit:
    """Fit clusters with ids 0 to ``k - 1``. None is empty unless there are fewer than ``k`` distinct vectors."""
    if k < 1:
        raise ValueError("k must be at least 1")
    fit = refine_centers(
        points, _seed_centers(points, k, seed), vocabulary, max_iterations
    )
    for _ in range(k):
        empty_cluster_ids = set(range(k)) - fit.used_ids
        if not empty_cluster_ids or fit.cost == 0:
            break
        fit = refine_centers(
            points,
            _reseed_empty_cluster(points, fit, min(empty_cluster_ids)),
            vocabulary,
            max_iterations,
        )
    return fit


def _iterate_with_joined_centers(
    points: DataFrame, centers: DataFrame, max_iterations: int
) -> tuple[DataFrame, int]:
    def update_centers(current_centers: DataFrame) -> DataFrame:
        assignments = materialize(assign_nearest_center(points, current_centers))
        unused_centers = current_centers.join(
            F.broadcast(assignments.select("cluster_id").distinct()),
            "cluster_id",
            "left_anti",
        )
        return compute_cluster_means(points, assignments).unionByName(unused_centers)

    for iteration in range(1, max_iterations + 1):
        new_centers = materialize_with_cleanup(
            points.sparkSession, partial(update_centers, centers)
        )
        unconverged = (
            new_centers.unionByName(centers.withColumn("weight", -F.col("weight")))
            .groupBy("cluster_id", "term")
            .agg(F.expr("sum(weight) AS step"))
            .groupBy("cluster_id")
            .agg(F.expr("sqrt(sum(step * step)) AS shift"))
            .filter(F.col("shift") > CONVERGENCE_TOLERANCE)
        )
        centers = new_centers
        if unconverged.isEmpty():
            return centers, iteration
    return centers, max_iterations


def _iterate_with_broadcast_centers(
    points: DataFrame,
    centers: CenterMatrix,
    max_iterations: int,
    can_collect_partials: bool,
) -> tuple[CenterMatrix, int]:
    vectors = points.select("copies", "terms", "weights")
    for iteration in range(1, max_iterations + 1):
        batch_totals = vectors.mapInArrow(
            partial(_compute_batch_totals, centers=centers), CENTERS_SCHEMA
        )
        centers, shift = centers.moved(
            collect_sums(batch_totals, ["cluster_id", "term"], can_collect_partials)
        )
        if shift <= CONVERGENCE_TOLERANCE:
            return centers, iteration
    return centers, max_iterations


def _compute_batch_totals(
    batches: Iterator[pa.RecordBatch], centers: CenterMatrix
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from centers.totals(
            SparseRows(pa.table(batch)), batch["copies"].to_numpy()
        ).to_batches()


def _seed_centers(points: DataFrame, k: int, seed: int) -> DataFrame:
    rows = (
        initialize_centers(points, k, seed).to_rows()
        if get_table_size(points).n_rows
        else []
    )
    return literal_table(points.sparkSession, rows, LEARNED_CENTERS_SCHEMA)


def _reseed_empty_cluster(
    points: DataFrame, fit: KMeansFit, cluster_id: int
) -> DataFrame:
    """Return the fitted centers with the empty ``cluster_id`` reseeded at the point farthest from its own center."""
    farthest_point_id = fit.assigned.orderBy(F.desc("distance"), "point_id").first()[
        "point_id"
    ]
    new_center = points.filter(F.col("point_id") == farthest_point_id).selectExpr(
        f"{cluster_id} AS cluster_id",
        "inline_outer(arrays_zip(terms, weights)) AS (term, weight)",
    )
    return materialize(
        fit.centers.filter(f"cluster_id != {cluster_id}").unionByName(
            new_center.fillna(0.0)
        )
    )
