"""Tests that line deduplication is reversible and matches a full recomputation after inserts and deletes."""

import random
import string

import numpy as np
import pytest

from backshelf.llm.cuckoo import CuckooFilter
from backshelf.llm.line_dedup import LineIndex, dedup_lines, restore_lines
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_extra_columns
from tests.support import assert_same_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_TABLE)

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            min_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or min_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


def random_documents(doc_ids, n_distinct_lines):
    rng = random.Random(doc_ids[0])
    return [
        (i, "\n".join(prose(rng.randrange(n_distinct_lines), 4) for _ in range(6)))
        for i in doc_ids
    ]


def test_cuckoo_filter_preserves_membership_across_inserts_and_deletes():
    retained, removed, added, absent = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, (4, 19_000)
    )
    cuckoo_filter = CuckooFilter.of(np.concatenate([retained, removed, retained[:50]]))
    cuckoo_filter.remove(np.append(removed, retained[:50]))
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert cuckoo_filter.add(added)
    assert (
        cuckoo_filter.contains(retained).all() and cuckoo_filter.contains(added).all()
    )
    assert (
        cuckoo_filter.contains(removed).mean() < 1e-3
        and cuckoo_filter.contains(absent).mean() < 1e-3
    )
    assert not CuckooFilter.of(retained[:10]).add(added[:100])


@pytest.mark.parametrize("session", ["spark", "huge_spark"])
def test_edge_case_documents_match_brute_force_and_round_trip(request, session):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "A shared line\nA shared line\nnine char\nÉcole normale\n"),
        (11, " \ta SHARED line\r\nnine char\nécole normale\nten  chars"),
        (12, "ten  chars"),
        *[(13, "only in a repeated row")] * 2,
        (14, "same id, first text\na shared line"),
        (14, "a shared line\nsame id, second text"),
        (None, "a shared line"),
        (15, "\n".join(["a shared line", "kept"] * 30_000)),
        *[
            (doc_id, f"a shared line\n{text}")
            for doc_id, text in random_documents(range(20, 120), 300)
        ],
    ]
    docs_df = with_extra_columns(
        documents(request.getfixturevalue(session), rows),
        "n_lines",
        "_lines0",
        "line_key",
    )
    deduped_df = dedup_lines(docs_df)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"),
        list(brute_force_line_dedup(rows)),
    )
    assert_same_rows(
        restore_lines(deduped_df), [(*row, "extra", "extra") for row in rows]
    )


def test_empty_input_returns_empty_output(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_index_updates_recover_from_filter_overflow_and_write_failure(
    spark, tmp_path, monkeypatch
):
    def open_index():
        return LineIndex(spark, str(tmp_path), n_shards=2)

    def assert_matches_brute_force(rows):
        assert_same_rows(
            open_index().clean(documents(spark, rows)).drop("dropped_lines"),
            list(brute_force_line_dedup(rows)),
        )

    def raise_os_error(*args):
        raise OSError("lost the file system")

    small_batch = random_documents(range(500, 505), 20)
    large_batch = random_documents(range(100), 400)
    open_index().insert(documents(spark, small_batch), "few")
    failing_index = open_index()
    monkeypatch.setattr(failing_index.filters, "merge", raise_os_error)
    with pytest.raises(OSError):
        failing_index.insert(documents(spark, large_batch + small_batch), "many")
    open_index().insert(documents(spark, large_batch + small_batch), "many")
    assert_matches_brute_force(small_batch + large_batch)

    open_index().delete(documents(spark, [*large_batch[:70], (999, "unknown")]), "most")
    assert_matches_brute_force(small_batch + large_batch[70:])

    index = open_index()
    index.delete(documents(spark, small_batch + large_batch), "rest")
    assert index.counts.read().isEmpty() and index.references.read().isEmpty()
    assert not any(any(row.slots) for row in index.filters.read().collect())
    with pytest.raises(ValueError, match="n_shards=2"):
        LineIndex(spark, str(tmp_path), n_shards=3)
