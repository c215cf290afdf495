"""Topic modeling job: fit character-level topics on the last field of each raw metadata line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.functions.text import characters
from backshelf.operators.texts import build_line_corpus
from backshelf.operators.tfidf import Corpus, hash_terms
from backshelf.operators.topics import (
    N_ITERATIONS,
    N_TOPICS,
    SEED,
    TopicModel,
    fit_topics,
)
from backshelf.scratch import releases_scratch, get_table_size
from backshelf.sources.lines import read_lines
from backshelf.sources.outputs import JobResult, OutputFolder


def save_topics(model: TopicModel, output: OutputFolder) -> JobResult:
    """Write ``topics``, with one row per topic and term, and report the corpus and vocabulary sizes."""
    topics = output.write("topics", model.topic_terms())
    metrics = output.report(
        n_documents=get_table_size(model.corpus.documents).n_rows,
        vocab_size=model.vocab_size,
    )
    return JobResult({"topics": topics}, metrics)


def save_line_topics(model: TopicModel, output: OutputFolder) -> JobResult:
    """Write the `save_topics` outputs, the indexed ``corpus`` with its weights, and each line's ``topic_mixes``."""
    corpus = model.corpus
    topics_result = save_topics(model, output)
    tables = {
        "corpus": output.write("corpus", corpus.vectors(*corpus.attributes)),
        "topic_mixes": output.write(
            "topic_mixes", model.document_topics(*corpus.attributes)
        ),
    }
    return JobResult(topics_result.tables | tables, topics_result.figures)


def build_character_corpus(
    indexed_lines: DataFrame, *keep_cols: str, n_slots: int = 0
) -> Corpus:
    """Build a character corpus from the last fields of `build_line_corpus`, hashed into ``n_slots`` buckets if set."""
    terms = characters("last_field")
    return Corpus.fit(
        indexed_lines,
        hash_terms(terms, n_slots) if n_slots else terms,
        *keep_cols,
        key="doc_index",
    )


@releases_scratch
def run_line_topics(
    spark: SparkSession,
    metadata_path: str,
    output_path: str,
    k: int = N_TOPICS,
    n_iterations: int = N_ITERATIONS,
    seed: int = SEED,
    n_slots: int = 0,
    write_lines: bool = False,
) -> JobResult:
    """Fit character-level topics, treating the unparsed text after each line's last colon as a document.

    Writes ``topics`` and a report. Set ``n_slots`` (e.g. 1048576) to use feature hashing instead of a
    vocabulary. Set ``write_lines`` to also write each indexed last field with its weights and topic distribution.
    """
    keep_cols, save_fn = (
        (["last_field"], save_line_topics) if write_lines else ([], save_topics)
    )
    corpus = build_character_corpus(
        build_line_corpus(read_lines(spark, metadata_path)), *keep_cols, n_slots=n_slots
    )
    return save_fn(
        fit_topics(corpus, k, n_iterations, seed), OutputFolder(spark, output_path)
    )
