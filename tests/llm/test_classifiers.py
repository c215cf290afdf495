"""Tests for the toxicity, grading and likelihood-ratio models, evaluated on held-out synthetic texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from backshelf.llm import linear
from backshelf.llm.grading import fit_grade_model, maximise_ordinal_likelihood
from backshelf.llm.labels import IS_HELD_OUT, train_toxicity_model
from backshelf.llm.likelihood_ratio import fit_ratio_model
from backshelf.llm.linear import Features, sigmoid
from backshelf.llm.queries_sql import TEXT_STATISTICS_SQL
from backshelf.llm.text_statistics import with_text_statistics
from backshelf.llm.toxicity import fit_toxicity_model, minimise_non_negative_risk
from backshelf.scratch import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_sql,
    with_extra_columns,
)
from tests.support import assert_same_rows

# Synthetic placeholders for insults.
TOXIC_WORDS = ["grobnak", "snivlet", "wurzgug", "plonkard"]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 5000),
    (None, prose(1)),
    *[(6000, prose(2))] * 2,
    (6001, prose(3, 50_000)),
]


def toxic(seed, n_words=80):
    return " ".join(
        [
            prose(seed, n_words),
            *random.Random(seed).choices(TOXIC_WORDS, k=n_words // 30),
        ]
    )


def junk(seed):
    return " ".join(
        f"{word.upper()}!!" if seed % 2 else f"{word} |" for word in prose(seed).split()
    )


def test_toxicity_model_learns_from_positive_and_unlabeled_data(spark):
    rows = [(i, toxic(i) if i % 10 == 0 else prose(i)) for i in range(1000)]
    docs = with_extra_columns(
        documents(spark, [*rows, *EDGE_CASE_ROWS, (7000, toxic(4, 20_000))]),
        "score",
        "label",
    )
    positives = documents(
        spark, [*rows[:300:10], rows[0], (None, None), (-1, "unknown")]
    )
    scored = fit_toxicity_model(docs, positives, prior=0.1).score(docs).collect()
    assert len(scored) == 1001 + len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in scored if row.predicted} == {
        *range(0, 1000, 10),
        7000,
    }
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.3)
        and row.label == "extra"
        for row in scored
    )
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }


def test_clean_class_risk_stays_non_negative_with_memorizable_positives():
    is_positive = np.arange(440) < 40
    positive_features = Features(
        440, np.arange(40), np.arange(40) // 4, np.full(40, 0.1)
    )
    shared_features = Features(440, np.arange(440), np.full(440, 99), np.full(440, 0.1))
    features = Features(
        440,
        *(np.append(*pair) for pair in zip(positive_features[1:], shared_features[1:])),
    )
    model = minimise_non_negative_risk(features, is_positive, prior=0.3)
    scores = sigmoid(model.weights.apply(features) + model.bias)
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.01


def test_learns_repeated_toxic_word_from_two_examples():
    def extract_features(texts):
        return linear.word_features(pa.array(texts, pa.large_string()))

    def make_rare_toxic_text(seed):
        return f"{prose(seed)} {'quazzik ' * 5}"

    positives = [
        *map(toxic, range(30)),
        make_rare_toxic_text(30),
        make_rare_toxic_text(31),
    ]
    unlabeled = [
        (make_rare_toxic_text if i % 100 == 0 else toxic if i % 10 == 0 else prose)(i)
        for i in range(1000, 2000)
    ]
    model = minimise_non_negative_risk(
        extract_features(positives + unlabeled), np.arange(1032) < 32, prior=0.1
    )
    held_out_features = extract_features(
        [make_rare_toxic_text(3000), toxic(3001), prose(3002)]
    )
    assert (
        sigmoid(model.weights.apply(held_out_features) + model.bias) >= 0.3
    ).tolist() == [True, True, False]


def test_feature_selection_is_independent_of_chunk_size(monkeypatch):
    texts = pa.array(
        [toxic(i) if i % 4 == 0 else prose(i) for i in range(80)], pa.large_string()
    )
    features = linear.word_features(texts)
    labels = np.arange(80) % 4 == 0
    slots, lift = linear.select_informative_slots(
        features, labels, 2, 6.0, linear.recover_damped_counts(features)
    )
    monkeypatch.setattr(linear, "ENTRIES_PER_STEP", 97)
    chunked_slots, chunked_lift = linear.select_informative_slots(
        features, labels, 2, 6.0, linear.recover_damped_counts(features)
    )
    assert (
        len(slots)
        and np.array_equal(slots, chunked_slots)
        and np.allclose(lift, chunked_lift)
    )


def test_toxicity_model_is_independent_of_held_out_labels_and_partitioning(spark):
    docs = documents(
        spark, [(i, toxic(i) if i % 5 == 0 else prose(i)) for i in range(200)]
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    flipped_labels = labels.selectExpr(
        "doc_id", f"if({IS_HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    baseline = train_toxicity_model(docs, labels)
    retrained = train_toxicity_model(docs.repartition(5), flipped_labels)
    assert baseline.bias == retrained.bias and np.array_equal(
        baseline.weights.values, retrained.weights.values
    )


def test_training_sample_respects_max_rows(spark):
    docs = documents(spark, [(i // 2, prose(i)) for i in range(400)])
    sample = linear.sample_labels(
        docs.selectExpr("doc_id", "0 AS label"), max_rows=30, seed=1
    )
    features, _ = linear.collect_features(docs, sample, linear.word_features)
    assert 15 <= features.n_rows <= 30


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 1.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    row_indices, feature_indices = np.nonzero(rng.random((20_000, 3)) < 0.4)
    features = Features(20_000, row_indices, feature_indices, np.ones(len(row_indices)))
    grades = np.searchsorted(
        thresholds, features.times(weights) + rng.logistic(size=20_000)
    )
    model = maximise_ordinal_likelihood(features, grades, n_grades=4)
    assert model.weights.values == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_grade_model_predicts_held_out_grades(spark):
    rows = [(i, (junk, toxic, prose)[i % 3](i)) for i in range(600)]
    docs = with_extra_columns(documents(spark, rows + EDGE_CASE_ROWS), "kept", "grade")
    labels = [
        *((i, i % 3) for i in range(300)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (-1, 2),
    ]
    model = fit_grade_model(
        docs, literal_table(spark, labels, "doc_id bigint, grade int"), n_grades=3
    )
    scored = model.score(docs, min_grade=2).collect()
    held_out = [row for row in scored if row.doc_id in range(300, 600)]
    assert (
        np.mean([round(row.expected_grade) == row.doc_id % 3 for row in held_out])
        > 0.97
    )
    assert np.mean([row.kept == (row.doc_id % 3 == 2) for row in held_out]) > 0.97
    assert len(scored) == len(rows + EDGE_CASE_ROWS)
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2 for row in scored
    )
    assert {
        (row.expected_grade, row.kept) for row in scored if not (row.text or "").strip()
    } == {(0, False)}


def test_likelihood_ratio_approximates_unhashed_reference_and_rejects_junk(spark):
    def extract_ngrams(text):
        words = text.split()
        return [
            *zip(words),
            *zip(words, words[1:]),
            *(text[i : i + 3] for i in range(len(text) - 2)),
        ]

    rows = [(i, junk(i) if i % 5 == 0 else prose(i)) for i in range(100)]
    target_rows = [row for row in rows[:60] if row[0] % 5]
    model = fit_ratio_model(documents(spark, rows), documents(spark, target_rows))
    scored = model.judge(
        with_extra_columns(documents(spark, rows + EDGE_CASE_ROWS), "kept", "n_words")
    ).collect()
    assert len(scored) == len(rows + EDGE_CASE_ROWS)
    assert {row.doc_id for row in scored if row.kept} == {
        i for i in range(100) if i % 5
    } | {None, 6000, 6001}

    raw_counts, target_counts = (
        Counter(ngram for _, text in corpus for ngram in extract_ngrams(text))
        for corpus in (rows, target_rows)
    )
    scale = target_counts.total() / raw_counts.total()
    for row in scored:
        if row.doc_id in range(100):
            expected = np.mean(
                [
                    np.log((target_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
                    for ngram in extract_ngrams(row.text)
                ]
            )
            assert row.log_ratio == pytest.approx(expected, rel=0.2, abs=0.02)
    boundary_row = next(row for row in scored if row.doc_id == 1)
    assert model.judge(documents(spark, rows[1:2]), boundary_row.log_ratio).first().kept


def test_text_statistics_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é#", "|", "<😀>", " ", " ", " ", "\n", "\n", "\r", " "]
    texts = [*EDGE_CASE_TEXTS, "a b " * 40_000, prose(1, 49), prose(1, 50)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    stats_df = with_text_statistics(documents(spark, enumerate(texts))).drop("text")
    assert_same_rows(stats_df, run_sql(str(tmp_path), TEXT_STATISTICS_SQL))


def test_models_fit_on_empty_input_return_neutral_scores(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, prose(1))])
    toxicity_model = fit_toxicity_model(empty_df, empty_df, prior=0.1)
    grade_model = fit_grade_model(
        empty_df, empty_df.selectExpr("doc_id", "0 AS grade"), n_grades=3
    )
    ratio_model = fit_ratio_model(empty_df, empty_df)
    assert ratio_model.judge(
        grade_model.score(toxicity_model.score(empty_df))
    ).isEmpty()
    row = ratio_model.judge(
        grade_model.score(toxicity_model.score(single_doc_df))
    ).first()
    assert (row.predicted, row.log_ratio, row.kept) == (0, 0, True)
    assert row.expected_grade == pytest.approx(1)
