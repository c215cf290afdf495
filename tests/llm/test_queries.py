"""Tests for the training-data queries on the sample tables."""

import json
import re
from html import unescape
from zlib import crc32

import pandas as pd
import pytest

from backshelf.llm import queries, queries_sql
from backshelf.llm.__main__ import main
from tests.llm.support import run_sql
from tests.support import assert_same_rows, runs


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def held_out_labels(data_dir):
    labels = table(data_dir, "labels")
    return labels[[crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id]]


@pytest.mark.parametrize("case", ["sample"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_lines, queries_sql.LINE_DEDUP_SQL),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.quality_verdicts, queries_sql.TEXT_STATISTICS_SQL),
    ],
    ids=["lines", "components", "statistics"],
)
def test_query_matches_reference_sql(result, shop, sql):
    expected = run_sql(shop, sql)
    assert_same_rows(result.select(range(len(expected[0]))), expected)


@runs(queries.benchmark_contamination, "sample")
def test_contamination_flags_match_benchmark_ngram_overlap(result, shop):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(*map(extract_ngrams, table(shop, "benchmark").text))
    expected = [
        (row.doc_id, bool(extract_ngrams(row.text) & benchmark_ngrams))
        for row in table(shop, "documents").itertuples()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(result.select(["doc_id", "contaminated"]), expected)


@runs(queries.shuffled_shards, "sample")
def test_shards_are_balanced_and_contain_all_documents(result, shop):
    texts = {
        row.doc_id: row.text.encode() for row in table(shop, "documents").itertuples()
    }
    assert_same_rows(
        result.select(range(3)),
        [(doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts.items()],
    )
    assert_same_rows(
        result.select(["shard", "slot"]), [(i % 16, i // 16) for i in range(len(texts))]
    )


@runs(queries.toxicity_scores, "sample")
def test_toxicity_on_held_out_labels(result, shop):
    eval_df = result.to_pandas().merge(held_out_labels(shop))
    assert eval_df.held_out.all()
    assert (
        eval_df.predicted[eval_df.toxic == 1].mean() > 0.6
        and eval_df.predicted[eval_df.toxic == 0].mean() < 0.02
    )


@runs(queries.quality_grades, "sample")
def test_quality_grades_on_held_out_labels(result, shop):
    eval_df = result.to_pandas().merge(held_out_labels(shop))
    assert (eval_df.kept == (eval_df.quality == 1)).mean() > 0.95


@runs(queries.quality_verdicts, "sample")
def test_quality_rules_on_held_out_labels(result, shop):
    eval_df = result.to_pandas().merge(held_out_labels(shop))
    assert (
        eval_df.kept.tolist()
        == ((eval_df.quality == 1) & ~eval_df.base_failed).tolist()
    )


@runs(queries.rendered_pages, "sample")
def test_rendered_pages_preserve_visible_characters_in_order(result, shop):
    for page in result.to_pandas().merge(table(shop, "pages")).itertuples():
        body = page.html.partition("<body>")[2].replace("<li>", "-")
        assert "".join(page.text.split()) == "".join(
            unescape(re.sub(r"<[^>]*>?", " ", body)).split()
        )


@runs(queries.packed_pieces, "sample")
def test_all_documents_are_packed_with_minimal_padding(result, shop):
    chunks_df = result.to_pandas().sort_values(["sequence_id", "offset"])
    assert set(chunks_df.doc_id) == set(table(shop, "documents").doc_id)
    end_offsets = chunks_df.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == chunks_df.offset + chunks_df.length
    ).all() and end_offsets.max() == 2048
    assert chunks_df.sequence_id.nunique() <= chunks_df.length.sum() / 2048 * 1.01


def test_cli_writes_query_result(cases, tmp_path, capsys):
    _, data_dir = cases["sample"]
    main(["rendered_pages", data_dir, str(tmp_path)])
    n_pages = len(table(data_dir, "pages"))
    assert json.loads(capsys.readouterr().out) == {"n_rows": n_pages}
    assert len(pd.read_parquet(tmp_path / "rendered_pages")) == n_pages
