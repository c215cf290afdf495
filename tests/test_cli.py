"""Test that each CLI command runs its job on raw files and writes the expected outputs."""

import json
from pathlib import Path

import pytest

from backshelf.cli import main
from backshelf.scratch import CHECKPOINT_SETTING
from tests.small_shop import write_raw_files
from tests.support import get_file_mtimes

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path, capsys):
    """Provide a function that runs a CLI command and returns the printed report and output table names."""
    ratings, metadata = write_raw_files(tmp_path)
    output = tmp_path / "output"

    def run_command(command: str):
        main(
            [
                arg.format(ratings=ratings, metadata=metadata, output=output)
                for arg in command.split()
            ]
        )
        report = json.loads(capsys.readouterr().out)
        assert report == json.loads((output / "report.json").read_text())
        return report, {path.name for path in output.iterdir() if path.is_dir()}

    return run_command


def test_profile(run, spark, tmp_path):
    report, tables = run("profile {ratings} {output} --head-fraction 0.5")
    assert report == {"max_ratings": 4, "n_items": 8, "n_tail_items": 6}
    assert tables == {"rejected_ratings", "profile", "tail_items"}
    in_file_order = spark.read.parquet(str(tmp_path / "output/profile")).orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    assert "".join(row.item_id for row in in_file_order.collect()) == "ABCDEFGI"


def test_recommend_writes_outputs_without_leaking_checkpoint_files(run, spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    mtimes_before = get_file_mtimes(checkpoint_dir)
    report, tables = run(
        "recommend {ratings} {metadata} {output} --k 2 --alpha 0 --write-candidates"
    )
    assert (
        report["n_clustered_items"],
        report["n_clustered_heads"],
        report["n_recommendations"],
    ) == (6, 2, 3)
    assert tables >= {"clusters", "candidates", "recommendations", "tail_share"}
    assert get_file_mtimes(checkpoint_dir) == mtimes_before


def test_cluster(run):
    report, tables = run("cluster {ratings} {metadata} {output} --k 3")
    assert report["total_cost"] == 0
    assert tables == {
        "rejected_ratings",
        "rejected_metadata",
        "items",
        "assignments",
        "centers",
        "term_weights",
    }


def test_topics(run):
    report, tables = run("topics {metadata} {output} --n-iterations 2")
    assert (
        report["n_documents"] == 9
        and report["vocab_size"] > 10
        and tables == {"topics"}
    )


def test_topics_with_feature_hashing_writes_topic_mix_per_line(run, spark, tmp_path):
    report, tables = run(
        "topics {metadata} {output} --n-iterations 2 --n-slots 8 --write-lines"
    )
    assert 0 < report["vocab_size"] <= 8 and tables == {
        "topics",
        "corpus",
        "topic_mixes",
    }
    mixes = (
        spark.read.parquet(str(tmp_path / "output/topic_mixes"))
        .orderBy("doc_index")
        .collect()
    )
    assert [row.doc_index for row in mixes] == list(range(9)) and mixes[
        3
    ].last_field == ' "farm puzzle"}'


def test_attributes(run):
    report, tables = run("attributes {ratings} {metadata} {output}")
    # Eight terms: one segment (every item is HEAD at the default fraction), four counts and three category lists.
    assert report == {"n_items": 9, "n_terms": 8}
    assert tables == {"rejected_ratings", "rejected_metadata", "attributes", "weights"}


def test_query(run, odd_shop):
    assert run(f"query population_counts {odd_shop} {{output}}") == (
        {"n_rows": 3},
        {"population_counts"},
    )
