"""Brute-force NumPy reference implementations of the models, using dense matrices of weights computed in SQL."""

import numpy as np
import pandas as pd

from backshelf.queries import inputs_sql
from tests.support import run_sql


def weight_matrix(
    data_dir: str, ctes: str, documents_table: str, weights_table: str
) -> pd.DataFrame:
    """Build a dense document-term matrix with a row per document and a column per term with a positive weight."""
    ids = run_sql(
        data_dir, f"WITH {ctes} SELECT item_id FROM {documents_table} ORDER BY ALL"
    )["item_id"]
    entries = run_sql(
        data_dir, f"WITH {ctes} SELECT * FROM {weights_table} WHERE weight > 0"
    ).to_pandas()
    return (
        entries.pivot(index="item_id", columns="term", values="weight")
        .reindex(ids.to_pylist())
        .fillna(0.0)
    )


def category_matrix(
    data_dir: str,
    terms_sql: str = inputs_sql.LABELS,
    items_sql: str = inputs_sql.items(0.5),
):
    return weight_matrix(
        data_dir,
        f"{items_sql}, {inputs_sql.category_weights(terms_sql)}",
        "categorized",
        "category_weights",
    )


def text_matrix(
    data_dir: str,
    terms_sql: str = inputs_sql.WORDS,
    items_sql: str = inputs_sql.items(0.5),
):
    return weight_matrix(
        data_dir,
        f"{items_sql}, {inputs_sql.text_weights(terms_sql)}",
        "documents",
        "weights",
    )


def segments(data_dir: str, items_sql: str = inputs_sql.items(0.5)) -> pd.Series:
    return (
        run_sql(data_dir, f"WITH {items_sql} SELECT * FROM profile")
        .to_pandas()
        .set_index("item_id")["segment"]
    )


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.stack([((points - center) ** 2).sum(1) for center in centers], axis=1)


def run_kmeans(points: pd.DataFrame, initial_centers: pd.DataFrame) -> pd.DataFrame:
    """Run k-means from long-format ``initial_centers`` and return each point's ``cluster_id`` and ``distance``."""
    center_matrix = initial_centers.pivot(
        index="cluster_id", columns="term", values="weight"
    )
    vectors, centers = (
        df.fillna(0.0).to_numpy() for df in points.align(center_matrix, axis=1)
    )

    def assign_clusters(centers):
        distances = squared_distances(vectors, centers)
        return (distances <= distances.min(1, keepdims=True) * (1 + 1e-9)).argmax(1)

    for _ in range(100):
        labels, prev_centers = assign_clusters(centers), centers
        centers = np.stack(
            [
                vectors[labels == i].mean(0) if i in labels else c
                for i, c in enumerate(prev_centers)
            ]
        )
        if np.linalg.norm(centers - prev_centers, axis=1).max() <= 1e-4:
            break
    labels = assign_clusters(centers)
    distance = ((vectors - centers[labels]) ** 2).sum(1)
    return pd.DataFrame(
        {"cluster_id": center_matrix.index[labels], "distance": distance},
        index=points.index,
    )


def pairwise_similarities(
    vectors: pd.DataFrame, metric: str = "cosine"
) -> pd.DataFrame:
    """Compute the similarity matrix for all pairs of rows."""
    sq_norms = (vectors**2).sum(axis=1)
    scaled = vectors.div(
        np.sqrt(sq_norms) if metric == "cosine" else sq_norms, axis=0
    ).fillna(0.0)
    return scaled @ scaled.T


def evaluate_candidates(
    scores: pd.DataFrame,
    groups: pd.Series,
    item_segments: pd.Series,
    alpha: float = 0.3,
) -> list[tuple]:
    """Return (head, item, group, segment, score, threshold, is_recommended) for each head item's candidates."""
    rows = []
    groups = groups.reindex(scores.index).dropna()
    for head, group in groups[item_segments[groups.index] == "HEAD"].items():
        candidate_scores = scores.loc[head, groups.index[groups == group].drop(head)]
        threshold = candidate_scores.mean() + alpha * candidate_scores.std(ddof=0)
        for item, score in candidate_scores.items():
            is_recommended = bool(score > threshold * (1 + 1e-9))
            rows.append(
                (
                    head,
                    item,
                    int(group),
                    item_segments[item],
                    score,
                    float(threshold),
                    is_recommended,
                )
            )
    return rows


def topic_log_likelihood_gain(weights: pd.DataFrame, topics: pd.DataFrame) -> float:
    """Return the log-likelihood gain of fitted topic mixtures over a unigram baseline, in nats per unit of weight."""
    probabilities = topics.pivot(index="topic", columns="term", values="probability")[
        weights.columns
    ].to_numpy()
    matrix = weights.to_numpy()[weights.sum(axis=1) > 0]
    mixtures = np.ones((len(matrix), len(probabilities)))
    for _ in range(30):
        mixtures *= (matrix / (mixtures @ probabilities)) @ probabilities.T
        mixtures /= mixtures.sum(1, keepdims=True)
    return (
        matrix * np.log(mixtures @ probabilities / (matrix.sum(0) / matrix.sum()))
    ).sum() / matrix.sum()


def assert_clusters_converged(
    points: pd.DataFrame, assignments: pd.DataFrame, k: int
) -> None:
    """Assert that ``assignments`` is a k-means fixed point on ``points`` that uses as many clusters as possible."""
    assert sorted(assignments.index) == sorted(points.index)
    labels = assignments["cluster_id"][points.index]
    centers = points.groupby(labels).mean()
    assert list(centers.index) == list(range(min(k, len(points.drop_duplicates()))))
    distances = squared_distances(points.to_numpy(), centers.to_numpy())
    assigned_distances = distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(
        assigned_distances, distances.min(1), rtol=1e-3, atol=1e-3
    )
    np.testing.assert_allclose(
        assignments["distance"][points.index], assigned_distances, rtol=1e-3, atol=1e-3
    )


def assert_neighbor_recall(actual: pd.DataFrame, exact: pd.DataFrame) -> None:
    """Assert that neighbor lists are full, sorted, and reach 90% of the close pairs and total correlation in ``exact``."""
    assert (
        actual["vec_id"].value_counts().to_dict()
        == exact["vec_id"].value_counts().to_dict()
    )
    assert (
        not actual.duplicated(["vec_id", "other_id"]).any()
        and (actual["vec_id"] != actual["other_id"]).all()
    )
    ordered = actual.assign(rank=-actual["correlation"].round(9)).sort_values(
        ["rank", "other_id"]
    )
    assert (ordered.groupby("vec_id").cumcount() + 1 == ordered["place"]).all()
    matched = actual.merge(exact, on=["vec_id", "other_id"])
    np.testing.assert_allclose(
        matched["correlation_x"], matched["correlation_y"], atol=1e-9
    )
    thresholds = np.maximum(
        exact.groupby("vec_id")["correlation"].min()[actual["vec_id"]].to_numpy()
        - 1e-9,
        0.8,
    )
    assert (actual["correlation"] >= thresholds).sum() >= 0.9 * (
        exact["correlation"] >= 0.8
    ).sum()
    assert actual["correlation"].sum() >= 0.9 * exact["correlation"].sum()
