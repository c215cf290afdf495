"""Latent Dirichlet allocation on term weights, using batch variational Bayes (Blei, Ng and Jordan, 2003).

The model consists of the expected topic-term counts. In each iteration, every task allocates its documents' term
weights across the topics, and a shuffle by term sums these partial counts into the updated counts. Identical
documents are first deduplicated into a single point with a ``copies`` count.

``pyspark.ml`` always collects these counts on the driver, which limits the vocabulary size. Here they are collected
and sent to the tasks only if the counts for all iterations combined fit the broadcast budget. Otherwise they stay in
a DataFrame, and each block of documents receives only the counts for its own terms.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from backshelf.operators.joins import fits_broadcast, salted_join
from backshelf.operators.partial_sums import estimate_batch_count, collect_sums
from backshelf.operators.sparse_rows import SparseRows
from backshelf.operators.tfidf import Corpus
from backshelf.scratch import (
    literal_table,
    materialize,
    materialize_with,
    get_table_size,
)

N_TOPICS = 3
N_ITERATIONS = 20
SEED = 42
# Number of document-topic distribution updates per training iteration, and for the final inference pass.
N_DOC_TOPIC_UPDATES = 5
N_FINAL_DOC_TOPIC_UPDATES = 25
MAX_BLOCK_ENTRIES = 2_000_000
# Iterations between checkpoints form a single query plan, so they reuse one shuffle of the documents.
ITERATIONS_PER_CHECKPOINT = 5

# A function that takes a batch of documents and topic-term counts covering at least their terms.
_Task = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class TopicModel:
    """An LDA model fitted on a corpus. ``vocabulary`` holds the positive-weight terms and their ``term_weight``."""

    corpus: Corpus
    vocabulary: DataFrame
    inference: _Inference
    counts: _BroadcastCounts | _ShuffledCounts

    @property
    def vocab_size(self) -> int:
        """The number of terms in each topic."""
        return self.inference.vocab_size

    def topic_terms(self) -> DataFrame:
        """Return ``topic``, ``term``, the term's total ``term_weight`` and its ``probability`` within the topic."""
        columns = self.inference.count_columns
        prior = self.inference.prior
        counts, totals = materialize_with(
            self.counts.table().join(self.vocabulary, "term"),
            **{name: f"sum({name} + {prior}D)" for name in columns},
        )
        probabilities = F.array(
            [(F.col(name) + prior) / totals[name] for name in columns]
        )
        by_topic = counts.select(
            "term",
            "term_weight",
            F.posexplode(probabilities).alias("topic", "probability"),
        )
        return by_topic.select("topic", "term", "term_weight", "probability")

    def document_topics(self, *keep_cols: str) -> DataFrame:
        """Return each document's key, ``keep_cols``, ``total_weight``, ``topic_shares`` and ``top_topic``.

        The last two are null for a document whose weights are all 0.
        """
        key = self.corpus.key
        schema = "point_id binary, _copies bigint, total_weight double, topic_shares array<double>"
        distributions = materialize(
            self.counts.map_documents(self.inference.mixes, schema)
        )
        top_topic_sql = "int(array_position(topic_shares, array_max(topic_shares)) - 1) AS top_topic"
        # There is roughly one distribution per document, and a broadcast join would collect them all on the driver.
        documents = salted_join(
            self.corpus.with_point_ids(),
            distributions.hint("merge"),
            "point_id",
            "inner",
            key,
            counted_in="_copies",
        )
        return documents.selectExpr(
            key, *keep_cols, "total_weight", "topic_shares", top_topic_sql
        )


def fit_topics(
    corpus: Corpus,
    k: int = N_TOPICS,
    n_iterations: int = N_ITERATIONS,
    seed: int = SEED,
) -> TopicModel:
    """Fit an LDA model with ``k`` topics on all term weights in the corpus."""
    if k < 1 or n_iterations < 1:
        raise ValueError("k and n_iterations must be at least 1")
    vocabulary = materialize(
        corpus.idf.where("idf > 0").selectExpr(
            "term", "occurrences * idf AS term_weight"
        )
    )
    vectors, totals = materialize_with(
        corpus.points(), n_entries="coalesce(sum(size(terms) + 1), 1)"
    )
    inference = _Inference(k, get_table_size(vocabulary).n_rows, seed)
    n_vocab_copies = k * n_iterations
    if fits_broadcast(vocabulary, copies=n_vocab_copies):
        counts = _BroadcastCounts(
            vectors,
            inference,
            fits_broadcast(
                vocabulary, copies=n_vocab_copies * estimate_batch_count(vectors)
            ),
        )
    else:
        counts = _ShuffledCounts(
            vectors, inference, math.ceil(totals["n_entries"] / MAX_BLOCK_ENTRIES)
        )
    for _ in range(n_iterations):
        counts.iterate()
    return TopicModel(corpus, vocabulary, inference, counts)


class _BroadcastCounts:
    """Topic-term counts sent in full to every task, which avoids shuffling the documents."""

    def __init__(
        self, vectors: DataFrame, inference: _Inference, partials_fit_driver: bool
    ):
        self._vectors = vectors
        self._has_few_shares = partials_fit_driver
        self._inference = inference
        self._counts = pa.table({})

    def map_documents(self, task: _Task, schema: str) -> DataFrame:
        counts = self._counts

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from task(pa.table(batch), counts).to_batches()

        return self._vectors.mapInArrow(process_batches, schema)

    def iterate(self) -> None:
        partial_counts = self.map_documents(
            self._inference.shares, self._inference.counts_schema
        )
        self._counts = collect_sums(partial_counts, ["term"], self._has_few_shares)

    def table(self) -> DataFrame:
        return self._vectors.sparkSession.createDataFrame(self._counts)


class _ShuffledCounts:
    """Topic-term counts as a DataFrame with one row per document block and term, holding the sums over all blocks."""

    def __init__(self, vectors: DataFrame, inference: _Inference, min_blocks: int):
        spark = vectors.sparkSession
        self._n_blocks = max(min_blocks, spark.sparkContext.defaultParallelism)
        self._vectors = vectors.withColumn(
            "block", F.pmod(F.xxhash64("point_id"), self._n_blocks).cast("int")
        )
        self._inference = inference
        self._schema = f"{inference.counts_schema}, block int"
        self._counts = literal_table(spark, [], self._schema)
        self._n_iterations = 0

    def map_documents(self, task: _Task, schema: str) -> DataFrame:
        return (
            self._by_block(self._vectors)
            .cogroup(self._by_block(self._counts))
            .applyInArrow(lambda documents, counts: task(documents, counts), schema)
        )

    def iterate(self) -> None:
        inference = self._inference

        def compute_block_counts(documents: pa.Table, counts: pa.Table) -> pa.Table:
            partial_counts = inference.shares(documents, counts)
            return partial_counts.append_column(
                "block", pa.repeat(documents["block"][0], partial_counts.num_rows)
            )

        sum_exprs = [
            f"sum({name}) OVER (PARTITION BY term) AS {name}"
            for name in inference.count_columns
        ]
        self._counts = self.map_documents(
            compute_block_counts, self._schema
        ).selectExpr("term", *sum_exprs, "block")
        self._n_iterations += 1
        if self._n_iterations % ITERATIONS_PER_CHECKPOINT == 0:
            self._counts = materialize(self._counts)

    def table(self) -> DataFrame:
        return self._counts.drop("block").dropDuplicates(["term"])

    def _by_block(self, df: DataFrame) -> GroupedData:
        """Group by block, one per task. Hash partitioning would leave some tasks idle and give others several."""
        return df.repartitionById(self._n_blocks, "block").groupBy("block")


@dataclass(frozen=True)
class _Inference:
    """Variational inference within a task. In a counts table, the null-term row holds the totals over all terms."""

    k: int
    vocab_size: int
    seed: int

    @property
    def prior(self) -> float:
        """The concentration of both Dirichlet priors."""
        return 1 / self.k

    @property
    def count_columns(self) -> list[str]:
        return [f"count_{topic}" for topic in range(self.k)]

    @property
    def counts_schema(self) -> str:
        return ", ".join(
            ["term string", *(f"{name} double" for name in self.count_columns)]
        )

    def shares(self, documents: pa.Table, counts: pa.Table) -> pa.Table:
        """Compute these documents' partial topic-term counts for the next iteration."""
        vectors = SparseRows(documents)
        _, entry_topics = self._split_weights(vectors, counts, N_DOC_TOPIC_UPDATES)
        entry_topics *= documents["copies"].to_numpy()[vectors.rows]
        partial_counts = [
            np.append(vectors.sum_by_term(topic), topic.sum()) for topic in entry_topics
        ]
        return pa.table(
            [vectors.terms_and_null(), *partial_counts], ["term", *self.count_columns]
        )

    def mixes(self, documents: pa.Table, counts: pa.Table) -> pa.Table:
        """Infer topic distributions, returning ``point_id``, ``_copies``, ``total_weight`` and ``topic_shares``."""
        vectors = SparseRows(documents)
        gamma, _ = self._split_weights(vectors, counts, N_FINAL_DOC_TOPIC_UPDATES)
        total_weight = vectors.sum_by_row(vectors.weights)
        offsets = np.arange(vectors.n_rows + 1) * self.k
        topic_shares = pa.ListArray.from_arrays(
            offsets, (gamma / gamma.sum(0)).T.ravel(), mask=pa.array(total_weight == 0)
        )
        columns = [
            documents["point_id"],
            documents["copies"],
            total_weight,
            topic_shares,
        ]
        return pa.table(
            columns, ["point_id", "_copies", "total_weight", "topic_shares"]
        )

    def _split_weights(
        self, vectors: SparseRows, counts: pa.Table, n_updates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step and return the topic weights per document (gamma) and per vector entry."""
        exp_elog_beta = self._affinity(vectors, counts).take(vectors.columns, axis=1)
        gamma = np.ones((self.k, vectors.n_rows))
        for _ in range(n_updates):
            entry_topics = (
                _exp_digamma(gamma).take(vectors.rows, axis=1) * exp_elog_beta
            )
            entry_topics *= vectors.weights / entry_topics.sum(0)
            gamma = (
                np.stack([vectors.sum_by_row(topic) for topic in entry_topics])
                + self.prior
            )
        return gamma, entry_topics

    def _affinity(self, vectors: SparseRows, counts: pa.Table) -> np.ndarray:
        """Return exp(E[log p(term | topic)]), with one row per topic and one column per term in the documents."""
        if not counts.num_rows:
            # Initialize the first iteration from seeded term hashes, so all tasks get the same pseudorandom values.
            terms = vectors.terms.to_numpy(zero_copy_only=False)
            hash_keys = np.random.default_rng(self.seed).integers(2**63, size=self.k)
            return np.stack(
                [
                    2 + pd.util.hash_array(terms, hash_key=f"{key:016x}") / 2**64
                    for key in hash_keys
                ]
            )
        count_matrix = np.stack(
            [counts[name].to_numpy() for name in self.count_columns]
        )
        term_counts = count_matrix[
            :, pc.index_in(vectors.terms, counts["term"]).to_numpy()
        ]
        totals = count_matrix[:, counts["term"].is_null().to_numpy()]
        return _exp_digamma(term_counts + self.prior) / _exp_digamma(
            totals + self.prior * max(self.vocab_size, 1)
        )


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Compute exp(psi(x)) to about four digits: three steps of psi(x) = psi(x + 1) - 1/x, then the asymptotic series."""
    shifted = values + 2.5
    correction = 1 / values + 1 / (values + 1) + 1 / (values + 2)
    return np.maximum((shifted + 1 / (24 * shifted)) * np.exp(-correction), 1e-100)
