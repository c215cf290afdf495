"""Tests for the model operators on synthetic data with known structure."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from backshelf.operators import kmeans, tfidf, topics
from backshelf.operators.clustering import fit_clusters, refine_clusters
from backshelf.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from backshelf.operators.mixture import fit_mixture
from backshelf.operators.tfidf import (
    Corpus,
    hashed_tfidf,
    build_indexed_vocabulary,
    build_sparse_vectors,
    with_ml_features,
)
from backshelf.plans.clustering import CategoryModel, save_clustering
from backshelf.plans.features import build_category_corpus
from backshelf.queries.inputs import load_catalog_inputs
from backshelf.scratch import literal_table
from backshelf.sources.outputs import OutputFolder
from tests.support import (
    assert_same_rows,
    build_corpus,
    create_documents,
    get_physical_plan,
    session_settings,
    collect_task_metrics,
)

TEXTS = ["a a b c", "a b d", "a e e e", "a b c c", "a"]


@pytest.mark.parametrize("min_doc_freq", [1, 2, 3])
def test_tfidf_weights_match_spark_ml(spark, min_doc_freq):
    documents = create_documents(spark, [*TEXTS, ""])
    vectorizer = CountVectorizer(inputCol="words", outputCol="counts").fit(documents)
    tf_df = vectorizer.transform(documents)
    tfidf_df = (
        IDF(minDocFreq=min_doc_freq, inputCol="counts", outputCol="weights")
        .fit(tf_df)
        .transform(tf_df)
    )
    expected = [
        (row.item_id, vectorizer.vocabulary[index], float(row.weights[int(index)]))
        for row in tfidf_df.collect()
        for index in row.counts.indices
    ]
    corpus = Corpus.fit(documents, F.col("words"), min_doc_freq=min_doc_freq)
    assert_same_rows(corpus.weights().select("item_id", "term", "weight"), expected)


def test_tfidf_weights_are_unchanged_when_only_common_terms_are_broadcast(
    spark, monkeypatch
):
    corpus = build_corpus(
        spark, [f"everywhere {'often ' * (i % 3)} rare{i // 2}" for i in range(61)]
    )
    expected = [df.collect() for df in (corpus.weights(), corpus.vectors())]
    monkeypatch.setattr(tfidf, "MAX_COMMON_TERMS", 10)
    with session_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        for df, expected_rows in zip((corpus.weights(), corpus.vectors()), expected):
            assert "LeftAnti" in get_physical_plan(
                df
            ) and "SortMergeJoin" in get_physical_plan(df)
            assert_same_rows(df, expected_rows)


def test_colliding_terms_share_hash_bucket_counts(spark):
    hashed_df = hashed_tfidf(
        create_documents(spark, ["b a a", "c", ""]), F.col("words"), n_slots=1
    )
    assert_same_rows(
        hashed_df,
        [("0", 0, ["a", "b"], 3, 3 * np.log(4 / 3)), ("1", 0, ["c"], 1, np.log(4 / 3))],
    )


def test_sparse_vectors_convert_to_spark_ml_features(spark):
    corpus = build_corpus(spark, TEXTS)
    rows = (
        with_ml_features(
            build_sparse_vectors(corpus, build_indexed_vocabulary(corpus.idf))
        )
        .orderBy("item_id")
        .collect()
    )
    idf_b, idf_c = np.log(6 / 4), np.log(6 / 3)
    expected = [
        [0, idf_b, idf_c],
        [0, idf_b, 0],
        [0, 0, 0],
        [0, idf_b, 2 * idf_c],
        [0, 0, 0],
    ]
    np.testing.assert_allclose([row.features.toArray() for row in rows], expected)


def get_cluster_members(clustering) -> set[frozenset]:
    assignments = clustering.assignments().toPandas()
    return set(assignments.groupby("cluster_id")["item_id"].agg(frozenset))


def test_kmeans_recovers_known_clusters(spark):
    corpus = build_corpus(
        spark, [f"{f'{term} ' * 9}{noise}" for term in "abc" for noise in "xyz"]
    )
    assert get_cluster_members(fit_clusters(corpus, k=3)) == {
        frozenset("012"),
        frozenset("345"),
        frozenset("678"),
    }


def test_kmeans_finds_small_cluster_in_imbalanced_data(spark):
    rng = np.random.default_rng(0)
    sizes = [3000, 3000, 8]
    means = [[30, 0, 0], [0, 30, 0], [0, 0, 30]]
    vectors = np.repeat(means, sizes, axis=0) + rng.normal(size=(sum(sizes), 3))
    rows = [
        (point_id, 1, ["x", "y", "z"], vector)
        for point_id, vector in enumerate(vectors.tolist())
    ]
    points = literal_table(
        spark,
        rows,
        "point_id int, copies bigint, terms array<string>, weights array<double>",
    )
    fit = kmeans.fit_kmeans(
        points, 3, literal_table(spark, ["x", "y", "z"], "term string")
    )
    assert sorted(row.n_items for row in fit.clusters().collect()) == sorted(sizes)


def test_fewer_distinct_vectors_than_k_yields_one_cluster_per_vector(spark):
    clustering = fit_clusters(build_corpus(spark, ["a b", "b a once", "", "rare"]), k=5)
    assert (
        get_cluster_members(clustering) == {frozenset("01"), frozenset("23")}
        and clustering.fit.cost == 0
    )
    centers_df = clustering.described_centers().select("term", "n_items", "cost")
    assert_same_rows(centers_df, [("a", 2, 0.0), ("b", 2, 0.0), (None, 2, 0.0)])


def test_zero_weight_documents_form_one_cluster_and_have_no_topic(spark):
    corpus = build_corpus(spark, ["", "once", ""])
    assert_same_rows(fit_clusters(corpus).described_centers(), [(0, None, 0.0, 3, 0.0)])
    model = topics.fit_topics(corpus, n_iterations=2)
    assert model.topic_terms().count() == 0
    assert_same_rows(
        model.document_topics(), [(item, 0.0, None, None) for item in "012"]
    )


def test_kmeans_reinitializes_empty_clusters(spark, monkeypatch):
    bad_initial_centers = literal_table(
        spark, [(0, "a", 1.0), (1, "nowhere", 99.0)], kmeans.CENTERS_SCHEMA
    )
    monkeypatch.setattr(kmeans, "_seed_centers", lambda *_: bad_initial_centers)
    clustering = fit_clusters(build_corpus(spark, ["a", "a", "b", "b", "", ""]), k=3)
    assert get_cluster_members(clustering) == {
        frozenset("01"),
        frozenset("23"),
        frozenset("45"),
    }


def test_refine_clusters_breaks_ties_by_lowest_id_and_keeps_unused_centers(spark):
    weight = np.log(4 / 3)
    centers = [(7, "a", weight), (4, "a", weight), (9, None, 0.0)]
    clustering = refine_clusters(
        build_corpus(spark, ["a", "a", ""]),
        literal_table(spark, centers, kmeans.CENTERS_SCHEMA),
    )
    assert_same_rows(
        clustering.assignments(), [("0", 4, 0.0), ("1", 4, 0.0), ("2", 9, 0.0)]
    )
    assert_same_rows(clustering.fit.centers, centers)
    assert clustering.fit.n_iterations == 1


def test_saved_model_reproduces_training_assignments(spark, odd_shop, tmp_path):
    ratings, products = load_catalog_inputs(spark, odd_shop)
    clustering = fit_clusters(build_category_corpus(ratings, products))
    save_clustering(clustering, OutputFolder(spark, str(tmp_path)))
    expected = clustering.assignments()
    actual = CategoryModel.load(spark, str(tmp_path)).assign(
        products.distinct().join(expected, "item_id", "semi")
    )
    assert_same_rows(actual, expected)


def test_recovers_known_topics_with_broadcast_or_shuffled_counts(spark):
    rng = np.random.default_rng(1)
    topic_vocabs = [[f"{prefix}{i}" for i in range(8)] for prefix in "abc"]
    corpus = build_corpus(
        spark,
        [" ".join(rng.choice(vocab, 12)) for vocab in topic_vocabs for _ in range(20)],
    )
    broadcast_model = topics.fit_topics(corpus)
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        shuffle_model = topics.fit_topics(corpus)
    assert type(broadcast_model.counts) is not type(shuffle_model.counts)
    assert_same_rows(shuffle_model.topic_terms(), broadcast_model.topic_terms())
    assert_same_rows(shuffle_model.document_topics(), broadcast_model.document_topics())
    doc_topics = broadcast_model.document_topics().toPandas()
    assert set(
        pd.crosstab(
            doc_topics["item_id"].astype(int) // 20, doc_topics["top_topic"]
        ).stack()
    ) == {0, 20}
    assert doc_topics["top_topic"].nunique() == 3


def large_vocabulary_corpus(spark) -> Corpus:
    """Build a corpus of about 20,000 distinct terms, whose topic counts take up about 1 MB."""
    rng = np.random.default_rng(1)
    return build_corpus(
        spark,
        [
            " ".join(f"w{term_id}" for term_id in rng.choice(20_000, 500))
            for _ in range(200)
        ],
    )


def test_topic_model_driver_result_size_across_iterations_stays_under_broadcast_limit(
    spark,
):
    corpus = large_vocabulary_corpus(spark)
    max_bytes = 8_000_000
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(max_bytes)}):
        assert (
            0
            < collect_task_metrics(
                spark, lambda: topics.fit_topics(corpus).topic_terms().count()
            )["returned"]
            < max_bytes
        )


def test_document_topics_driver_result_size_stays_under_broadcast_limit_for_large_vocabulary(
    spark,
):
    corpus = large_vocabulary_corpus(spark)
    max_bytes = 8_000_000
    mixes = []
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(max_bytes)}):
        metrics = collect_task_metrics(
            spark,
            lambda: mixes.extend(topics.fit_topics(corpus).document_topics().collect()),
        )
    assert 0 < metrics["returned"] < max_bytes
    np.testing.assert_allclose([sum(row.topic_shares) for row in mixes], np.ones(200))


def test_document_topics_does_not_collect_topic_mixes_to_driver(spark):
    rng = np.random.default_rng(1)
    n_documents = 30_000
    corpus = build_corpus(
        spark, [f"w{a} w{b} w{c}" for a, b, c in rng.choice(200, (n_documents, 3))]
    )
    model = topics.fit_topics(corpus, n_iterations=1)
    counts = []
    metrics = collect_task_metrics(
        spark,
        lambda: counts.extend(
            model.document_topics().agg(F.count("top_topic")).first()
        ),
    )
    topic_mix_bytes = n_documents * topics.N_TOPICS * 8
    assert counts == [n_documents] and 0 < metrics["returned"] < topic_mix_bytes


def test_document_topics_salts_duplicate_documents_without_changing_results(spark):
    model = topics.fit_topics(
        build_corpus(spark, [*["a b"] * 50, "b c", "c d d", "a d", ""]), n_iterations=1
    )
    unsalted_rows = model.document_topics().collect()
    with session_settings(spark, {ROWS_PER_SALT_SETTING: "10"}):
        salted_df = model.document_topics()
    assert "_salt" in get_physical_plan(salted_df) and len(unsalted_rows) == 54
    assert_same_rows(salted_df, unsalted_rows)


def test_gaussian_mixture_recovers_known_components(spark):
    rng = np.random.default_rng(1)
    low = rng.integers(0, 4, (60, 2))
    high = rng.integers(20, 30, (20, 2))
    corpus = build_corpus(spark, ["a " * a + "b " * b for a, b in [*low, *high]])
    idf = corpus.idf.where("term = 'a'").first().idf
    mixture = (
        fit_mixture(corpus)
        .where("term_a = 'a' AND term_b = 'a'")
        .select("weight", "mean_a", "covariance")
    )
    expected = [
        (len(counts) / 80, idf * counts[:, 0].mean(), idf**2 * counts[:, 0].var())
        for counts in (low, high)
    ]
    assert_same_rows(mixture, expected, tolerance=1e-6)


def test_gaussian_mixture_of_identical_points_has_zero_covariance(spark):
    mixture = fit_mixture(build_corpus(spark, ["a b"] * 3)).toPandas()
    assert (
        len(mixture) == 8
        and (mixture["weight"] > 0).all()
        and (mixture["covariance"] == 0).all()
    )
