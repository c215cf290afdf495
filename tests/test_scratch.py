"""Intermediate tables are stored in the shared checkpoint directory and deleted only by the scope that created them."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from backshelf.scratch import (
    CHECKPOINT_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    materialize_with_cleanup,
    materialize_with,
    scratch_path,
    scratch_scope,
    get_table_size,
)
from backshelf.sources.filesystem import FileSystem


def get_first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_materializes_to_configured_checkpoint_dir(spark):
    df, metrics = materialize_with(spark.range(5), largest="max(id)")
    assert get_first_input_file(df).is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert (get_table_size(df).n_rows, metrics) == (5, {"largest": 4})
    assert get_table_size(df) == get_table_size(spark.range(5))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 1


def test_cleanup_keeps_result_and_deletes_intermediate_tables(spark):
    intermediates = []
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_SETTING)

    def compute():
        intermediates.append(materialize(spark.range(6)))
        return intermediates[0].groupBy().sum()

    assert materialize_with_cleanup(spark, compute).first()[0] == 15
    assert (
        not get_first_input_file(intermediates[0]).exists()
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_conf
    )


def test_make_temporary_folder_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).make_temporary_folder(str(tmp_path))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        applicationId="on-a-cluster", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}))
