"""Tests for the session settings that limit off-heap memory usage."""

import pytest

from backshelf.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    VECTORED_READS_SETTING,
    prepare_text_column,
)


def test_limits_batch_size_and_disables_vectored_reads(spark):
    session = spark.newSession()
    prepare_text_column(session.range(1), "id")
    assert session.conf.get(BATCH_BYTES_SETTING) == str(BATCH_BYTES)
    assert (
        session._jsparkSession.sessionState()
        .newHadoopConf()
        .get(VECTORED_READS_SETTING)
        == "false"
    )


@pytest.mark.parametrize("prefix", ["", "spark.hadoop."])
def test_preserves_explicit_session_settings(spark, prefix):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1000")
    session.conf.set(prefix + VECTORED_READS_SETTING, "true")
    prepare_text_column(session.range(1), "id")
    assert session.conf.get(BATCH_BYTES_SETTING) == "1000"
    assert session.conf.get(VECTORED_READS_SETTING, "true") == "true"
