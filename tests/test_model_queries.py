"""Test model-fitting queries against brute force where the result is unique, and against invariants otherwise."""

import numpy as np
import pandas as pd
import pytest

from backshelf.queries import (
    features,
    features_sql,
    files,
    files_sql,
    inputs_sql,
    models,
    recommendations,
    recommendations_sql,
)
from tests import brute_force
from tests.support import assert_same_rows, run_sql, runs

RAW_ITEMS_SQL = inputs_sql.items(
    0.5, f"({files_sql.RATINGS_CSV_SCAN})", f"({files_sql.PRODUCTS_JSON_LOAD})"
)
CATEGORY_CHARACTERS_SQL = inputs_sql.characters(inputs_sql.CATEGORIES_TEXT)


def index_by_item(result) -> pd.DataFrame:
    return result.to_pandas().set_index("item_id")


def compute_reference_clusters(shop: str) -> pd.DataFrame:
    return brute_force.run_kmeans(
        brute_force.category_matrix(shop),
        run_sql(shop, "FROM start_centers").to_pandas(),
    )


@runs(models.kmeans_from_start_centers, "sample", "odd", "huge")
def test_kmeans_from_start_centers(result, shop):
    assert_same_rows(result, list(compute_reference_clusters(shop).itertuples()))


def assert_valid_recommendations(result, shop: str, clusters: pd.DataFrame):
    scores = brute_force.pairwise_similarities(brute_force.text_matrix(shop))
    candidates = brute_force.evaluate_candidates(
        scores, clusters["cluster_id"], brute_force.segments(shop)
    )
    assert result.num_rows > 0
    assert_same_rows(result, [row[:-1] for row in candidates if row[-1]])


@runs(recommendations.recommend_from_start_centers, "sample", "odd")
def test_recommend_from_start_centers(result, shop):
    assert_valid_recommendations(result, shop, compute_reference_clusters(shop))


@runs(recommendations.cluster_recommendations, "sample", "odd")
def test_cluster_recommendations_use_reproducible_clusters(spark, result, shop):
    assert_valid_recommendations(
        result, shop, index_by_item(models.category_kmeans(spark, shop).toArrow())
    )


@runs(models.category_kmeans, "sample", "odd")
def test_category_kmeans(result, shop):
    assignments = index_by_item(result)
    brute_force.assert_clusters_converged(
        brute_force.category_matrix(shop), assignments, k=5
    )


@runs(models.category_kmeans_centers, "sample", "odd", "huge")
def test_category_kmeans_centers_equal_means_of_nearest_items(result, shop):
    points = brute_force.category_matrix(shop)
    center_terms = result.to_pandas()
    centers = center_terms.pivot(
        index="cluster_id", columns="term", values="weight"
    ).reindex(columns=points.columns)
    distances = brute_force.squared_distances(
        points.to_numpy(), centers.fillna(0.0).to_numpy()
    )
    labels = distances.argmin(1)
    totals = center_terms.groupby("cluster_id").first()
    assert list(centers.index) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        centers.fillna(0.0), points.groupby(labels).mean(), atol=1e-3
    )
    np.testing.assert_array_equal(totals["n_items"], np.bincount(labels))
    np.testing.assert_allclose(
        totals["cost"], np.bincount(labels, distances.min(1)), atol=1e-6
    )


@runs(models.hashed_feature_clusters, "sample", "odd", "huge")
def test_hashed_feature_clusters_match_exact_weights_without_collisions(result, shop):
    items = index_by_item(result)
    expected = brute_force.category_matrix(shop)
    assert all(list(terms) == sorted(set(terms)) for terms in items["terms"])
    entries = (
        items.explode(["terms", "slots", "weights"]).dropna().astype({"weights": float})
    )
    assert (
        entries["slots"].between(0, 2**20 - 1).all()
        and entries["slots"].nunique() == entries["terms"].nunique()
    )
    actual = entries[entries["weights"] > 0].pivot(columns="terms", values="weights")
    np.testing.assert_allclose(actual.reindex(expected.index).fillna(0.0), expected)
    brute_force.assert_clusters_converged(expected, items, k=5)


@runs(models.cluster_silhouette, "sample", "odd", "huge")
def test_cluster_silhouette_matches_pairwise_computation(result, shop):
    points = brute_force.category_matrix(shop)
    labels = compute_reference_clusters(shop)["cluster_id"]
    distances = pd.DataFrame(
        brute_force.squared_distances(points.to_numpy(), points.to_numpy()),
        points.index,
    )
    distance_sums = distances.groupby(labels).sum()
    sizes = labels.value_counts()
    expected = []
    for i, (item, label) in enumerate(labels.items()):
        inter_cluster_distances = (distance_sums[i] / sizes).drop(label)
        a = distance_sums[i][label] / max(sizes[label] - 1, 1)
        b = inter_cluster_distances.min()
        neighbor_label = inter_cluster_distances.index[
            inter_cluster_distances <= b * (1 + 1e-9)
        ].min()
        expected.append(
            (
                item,
                label,
                int(neighbor_label),
                float((b - a) / max(a, b)) if sizes[label] > 1 else 0.0,
            )
        )
    assert_same_rows(result, expected)


@runs(models.kmeans_cost_by_k, "sample", "odd")
def test_kmeans_cost_by_k_preserves_item_count_and_sum_of_squares(result, shop):
    points = brute_force.category_matrix(shop)
    clusters = result.to_pandas()
    clusters["sq_total"] = (
        clusters["cost"] + clusters["n_items"] * clusters["mean_norm"] ** 2
    )
    totals = clusters.groupby("k").sum()
    assert clusters.groupby("k").size().to_dict() == {1: 1, 5: 5, 10: 10, 20: 20}
    assert (totals["n_items"] == len(points)).all()
    np.testing.assert_allclose(totals["sq_total"], (points.to_numpy() ** 2).sum())
    assert totals["cost"][1] > totals["cost"][5] > totals["cost"][20]


@runs(models.profile_kmeans, "sample", "odd", "huge")
def test_profile_kmeans(result, shop):
    profile = (
        run_sql(shop, f"WITH {inputs_sql.profile(0.5)} FROM profile")
        .to_pandas()
        .set_index("item_id")
    )
    points = profile[["avg_rating", "n_ratings"]].dropna()
    assignments = index_by_item(result)
    brute_force.assert_clusters_converged(points, assignments, k=10)
    means = assignments.groupby("cluster_id")[["avg_rating", "n_ratings"]].transform(
        "mean"
    )
    np.testing.assert_allclose(
        assignments[["center_rating", "center_count"]], means, atol=1e-3
    )


@runs(files.cluster_categories_from_files, "sample", "odd")
def test_cluster_categories_from_files(result, shop):
    points = brute_force.category_matrix(shop, CATEGORY_CHARACTERS_SQL, RAW_ITEMS_SQL)
    assignments = index_by_item(result)
    brute_force.assert_clusters_converged(points, assignments, k=5)
    profile = (
        run_sql(shop, files_sql.PROFILE_FROM_FILE).to_pandas().set_index("item_id")
    )
    pd.testing.assert_frame_equal(
        assignments[profile.columns], profile.loc[assignments.index]
    )


@pytest.mark.parametrize(
    ("job", "clustered", "compared", "metric"),
    [
        (files.recommend_from_files, inputs_sql.LABELS, inputs_sql.WORDS, "cosine"),
        (
            files.recommend_from_files_by_characters,
            CATEGORY_CHARACTERS_SQL,
            recommendations_sql.CATEGORY_CHARACTERS,
            "squared_score",
        ),
    ],
    ids=["words", "characters"],
)
@pytest.mark.parametrize("case", ["sample", "odd"])
def test_recommend_from_files_scores_all_members_of_output_clusters(
    cases, case, shop, monkeypatch, job, clustered, compared, metric
):
    output_tables = {}
    run_recommender = files.run_recommender

    def run_recommender_spy(*args, **kwargs):
        run = run_recommender(*args, **kwargs)
        output_tables.update(run.tables)
        return run

    monkeypatch.setattr(files, "run_recommender", run_recommender_spy)
    candidates = job(*cases[case]).collect()
    clusters = index_by_item(output_tables["clusters"].toArrow())
    points = brute_force.category_matrix(shop, clustered, RAW_ITEMS_SQL)
    brute_force.assert_clusters_converged(points, clusters, k=5)
    assert (
        clusters["cluster_id"].groupby(points.apply(tuple, axis=1)).nunique().max() == 1
    )

    scores = brute_force.pairwise_similarities(
        brute_force.text_matrix(shop, compared, RAW_ITEMS_SQL), metric
    )
    expected = brute_force.evaluate_candidates(
        scores, clusters["cluster_id"], brute_force.segments(shop, RAW_ITEMS_SQL)
    )
    assert any(row.recommended for row in candidates)
    assert_same_rows(candidates, expected)


@runs(files.tail_share_from_files, "sample", "odd")
def test_tail_share_from_files_reports_every_categorized_head_item(result, shop):
    report = result.to_pandas()
    heads_sql = f"WITH {RAW_ITEMS_SQL} SELECT item_id, n_ratings FROM items WHERE segment = 'HEAD' AND categories IS NOT NULL"
    assert_same_rows(
        list(zip(report["head_id"], report["n_ratings"])), run_sql(shop, heads_sql)
    )
    assert report.eval("n_tail <= n_recs <= n_candidates < cluster_size").all()
    np.testing.assert_allclose(
        report["tail_share"], report["n_tail"] / report["n_recs"]
    )


def assert_valid_topics(topics: pd.DataFrame, weights: pd.DataFrame, least_gain: float):
    assert len(topics) == 3 * weights.shape[1]
    assert (topics["probability"] > 0).all()
    np.testing.assert_allclose(topics.groupby("topic")["probability"].sum(), [1, 1, 1])
    np.testing.assert_allclose(topics["term_weight"], weights.sum()[topics["term"]])
    assert brute_force.topic_log_likelihood_gain(weights, topics) >= least_gain


@runs(models.description_topics, "sample", "odd")
def test_description_topics(result, shop):
    assert_valid_topics(
        result.to_pandas(), brute_force.text_matrix(shop), least_gain=0.2
    )


def compute_line_weights(shop: str) -> pd.DataFrame:
    terms_sql = inputs_sql.characters("string_split(line, ':')[-1]")
    lines_sql = "(SELECT line_id AS item_id, line FROM metadata_lines)"
    return brute_force.weight_matrix(
        shop, inputs_sql.weights("weights", lines_sql, terms_sql), lines_sql, "weights"
    )


@runs(files.topics_from_raw_lines, "sample", "odd")
def test_topics_from_raw_lines(result, shop):
    assert_valid_topics(result.to_pandas(), compute_line_weights(shop), least_gain=0.1)


@runs(files.raw_line_topic_mix, "sample", "odd")
def test_raw_line_topic_mix_indexes_all_lines_and_groups_by_character_distribution(
    result, shop
):
    def log_likelihood(counts: np.ndarray) -> float:
        return (
            counts
            * np.log(np.where(counts > 0, counts, 1) / counts.sum(1, keepdims=True))
        ).sum() / counts.sum()

    weights = compute_line_weights(shop)
    mixes = result.to_pandas().set_index("line_id").sort_index()
    assert mixes.index.tolist() == weights.index.tolist() and mixes[
        "doc_index"
    ].tolist() == list(range(len(mixes)))
    np.testing.assert_allclose(mixes["total_weight"], weights.sum(axis=1))
    assert (mixes["top_topic"].isna() == (mixes["total_weight"] == 0)).all()
    proportions = np.stack(mixes["topic_shares"].dropna())
    np.testing.assert_allclose(proportions.sum(1), 1)
    np.testing.assert_array_equal(proportions.argmax(1), mixes["top_topic"].dropna())
    by_topic = weights.groupby(mixes["top_topic"]).sum().to_numpy()
    assert (
        len(by_topic) == 3
        and log_likelihood(by_topic)
        >= log_likelihood(by_topic.sum(0, keepdims=True)) + 0.2
    )


@runs(models.item_topic_mix, "sample", "odd")
def test_item_topic_mix_groups_similar_descriptions(result, shop):
    weights = brute_force.text_matrix(shop)
    mixes = index_by_item(result).sort_index()
    pd.testing.assert_series_equal(
        mixes["total_weight"], weights.sum(axis=1), check_names=False
    )
    assert (mixes["topic_shares"].isna() == (mixes["total_weight"] == 0)).all()
    assert (mixes["top_topic"].isna() == (mixes["total_weight"] == 0)).all()

    mixes = mixes.dropna()
    proportions = np.stack(mixes["topic_shares"])
    labels = mixes["top_topic"].to_numpy()
    np.testing.assert_allclose(proportions.sum(1), 1)
    np.testing.assert_array_equal(proportions.argmax(1), labels)
    assert set(labels) == {0, 1, 2}
    scores = brute_force.pairwise_similarities(weights.loc[mixes.index]).to_numpy()
    same_topic = labels[:, None] == labels
    assert (
        scores[same_topic & ~np.eye(len(labels), dtype=bool)].mean()
        >= 1.2 * scores[~same_topic].mean()
    )


@runs(recommendations.topic_recommendations, "sample", "odd", "huge")
def test_topic_recommendations_score_all_members_of_each_topic(
    result, cases, case, shop
):
    rows = result.to_pylist()
    topics = index_by_item(models.item_topic_mix(*cases[case]).toArrow())["top_topic"]
    scores = brute_force.pairwise_similarities(brute_force.text_matrix(shop))
    assert any(row["recommended"] for row in rows)
    assert_same_rows(
        result,
        brute_force.evaluate_candidates(scores, topics, brute_force.segments(shop)),
    )


@runs(models.gaussian_mixture, "sample", "odd", "huge")
def test_gaussian_mixture_matches_sample_moments_and_separates_components(result, shop):
    ctes = f"{inputs_sql.items(0.5)}, {inputs_sql.text_weights()}"
    top_terms_sql = (
        "SELECT DISTINCT df, term FROM weights ORDER BY df DESC, term LIMIT 32"
    )
    terms = sorted(run_sql(shop, f"WITH {ctes} {top_terms_sql}")["term"].to_pylist())
    points = brute_force.weight_matrix(
        shop, ctes, "documents", f"weights SEMI JOIN ({top_terms_sql}) USING (term)"
    )
    points = points.reindex(columns=terms, fill_value=0.0).to_numpy()

    mixture = result.to_pandas().sort_values(["component", "term_a", "term_b"])
    assert sorted(set(mixture["term_a"])) == terms
    shape = (2, len(terms), len(terms))
    weights, means, covariances = (
        mixture[name].to_numpy().reshape(shape) for name in mixture.columns[3:]
    )
    np.testing.assert_allclose(weights.sum(0), 1)
    np.testing.assert_allclose(
        (weights * means).sum(0)[:, 0], points.mean(0), atol=1e-6
    )
    second_moments = (weights * (covariances + means * means.transpose(0, 2, 1))).sum(0)
    np.testing.assert_allclose(
        second_moments, points.T @ points / len(points), atol=1e-6
    )
    assert weights.min() > 0 and np.linalg.eigvalsh(covariances).min() > -1e-9
    assert (np.abs(means[0, :, 0] - means[1, :, 0]) > 0.15 * points.std(0)).any()


@runs(features.hashed_tfidf, "sample", "odd", "huge")
def test_hashed_tfidf_matches_exact_tfidf_except_for_rare_collisions(result, shop):
    hashed = result.to_pandas().explode("terms").rename(columns={"terms": "term"})
    exact = run_sql(shop, features_sql.DESCRIPTION_TFIDF).to_pandas()
    merged = hashed.merge(exact, on=["item_id", "term"], validate="one_to_one")
    assert len(merged) == len(hashed) == len(exact)
    assert (
        merged["slot"].between(0, 2**20 - 1).all()
        and merged.groupby("term")["slot"].nunique().max() == 1
    )
    collision_free = merged[merged.groupby("slot")["term"].transform("nunique") == 1]
    n_terms = merged["term"].nunique()
    assert collision_free["term"].nunique() > 0.99 * n_terms * np.exp(-n_terms / 2**20)
    np.testing.assert_allclose(
        collision_free[["tf_x", "weight_x"]], collision_free[["tf_y", "weight_y"]]
    )


@runs(recommendations.recommender_tuning, "sample", "odd", "huge")
def test_tuning_ranks_full_grid_and_higher_alpha_never_adds_recommendations_or_hits(
    result,
):
    grid = result.to_pandas().sort_values("alpha")
    assert sorted(grid["place"]) == list(range(1, 37))
    assert (
        grid.sort_values("place")["merit"].is_monotonic_decreasing
        and grid["merit"].max() > 0
    )
    assert (
        grid.groupby(["k", "head_fraction"])[["n_recs", "n_hits"]].diff().dropna() <= 0
    ).all(axis=None)
