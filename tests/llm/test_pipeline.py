"""Tests that the corpus pipeline removes injected bad data and preserves the rest. All texts are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from backshelf.llm.tables import SCHEMAS, load_table
from backshelf.scratch import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_extra_columns
from tests.llm.test_classifiers import toxic
from tests.llm.test_packing import tokenizer
from tests.support import assert_same_rows

FOOTER = "All rights reserved by nobody"
CLEAN_DOCUMENTS = {doc_id: prose(doc_id) for doc_id in range(200)}
INJECTED_DOCUMENTS = {
    **{doc_id: toxic(doc_id) for doc_id in range(200, 240)},
    300: f"{prose(300)}\n{FOOTER}",
    301: f"{FOOTER}\n{prose(301)}",
    302: f"{CLEAN_DOCUMENTS[7]} with a new ending",
    303: f"{prose(303)} {prose('item', 30)}",
    304: None,
    305: CLEAN_DOCUMENTS[8],
}


def make_documents_df(spark, rows):
    records = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    return literal_table(spark, records, SCHEMAS["documents"])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents_df(
            spark, (CLEAN_DOCUMENTS | INJECTED_DOCUMENTS).items()
        ),
        "labels": literal_table(
            spark, [(i, 1, int(i >= 200)) for i in range(0, 240, 2)], SCHEMAS["labels"]
        ),
        "benchmark": literal_table(
            spark, [(0, prose("item", 30))], SCHEMAS["benchmark"]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_packed_tokens_decode_to_cleaned_texts(spark, folder):
    chunks = corpus_pipeline.run(spark, folder).collect()
    texts = {
        row.doc_id: tokenizer().decode(
            np.frombuffer(row.token_ids, "<u4")[:-1].tolist()
        )
        for row in chunks
    }
    assert texts == CLEAN_DOCUMENTS | {
        300: INJECTED_DOCUMENTS[300],
        301: prose(301),
        304: "",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_edge_case_rows_and_extra_columns(
    spark, folder, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, prose("no id")),
        (2000, prose("long", 50_000)),
    ]
    conflicting_cols = (
        "score",
        "predicted",
        "n_lines",
        "component_id",
        "contaminated",
        "text_hash",
        "_finding0",
        "a.b",
    )
    docs_df = with_extra_columns(make_documents_df(spark, rows), *conflicting_cols)
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df, docs_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, folder, name, stage):
    assert stage(
        spark, load_table(spark, folder, "documents").limit(0), folder
    ).isEmpty()
