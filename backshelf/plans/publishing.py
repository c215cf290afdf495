"""Publish recommendations in batches of shelves. A run can be interrupted and resumed at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.functions.text import StopWords
from backshelf.operators.joins import skew_aware_join
from backshelf.operators.ordering import with_position
from backshelf.operators.popularity import item_segments
from backshelf.operators.scoring import CandidateScores
from backshelf.operators.tfidf import IDF_SCHEMA, Corpus, TermLookup
from backshelf.plans.recommender import (
    BROAD_HEAD_SETTINGS,
    Settings,
    build_shelf_corpus,
)
from backshelf.scratch import scratch_scope
from backshelf.sources.committed import AppendTable
from backshelf.sources.filesystem import child

N_PUBLISH_BATCHES = 8
_PREPARED = "prepared"
_PUBLISHED_SCHEMA = "shelf string, head_id string, item_id string, segment string, score double, threshold double"
_DOCUMENTS_SCHEMA = (
    "item_id string, segment string, n_ratings bigint, shelf string, "
    "terms array<struct<term: string, tf: bigint>>"
)
# Shelf labels may be empty, very long or differ only in case, so partition by a sanitized prefix plus a hash.
_SHELF_FOLDER_SQL = (
    "left(regexp_replace(shelf, '[^A-Za-z0-9]+', '_'), 40) || '-' || md5(shelf)"
)


class ShelfPublication:
    """One version of the published recommendations, stored under ``path``.

    `prepare` computes the labels and weights from the full input and assigns shelves to batches (waves).
    `publish` scores the batches sequentially, all shelves of a batch together, and commits each atomically.
    The commits act as checkpoints, so a restarted run skips completed batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = BROAD_HEAD_SETTINGS
    ):
        self.spark = spark
        self.settings = settings
        self._documents = AppendTable(
            spark, child(path, "documents"), _DOCUMENTS_SCHEMA
        )
        self._idf = AppendTable(spark, child(path, "term_weights"), IDF_SCHEMA)
        self._waves = AppendTable(
            spark, child(path, "waves"), "shelf string, wave string"
        )
        self._published = AppendTable(
            spark, child(path, "recommendations"), _PUBLISHED_SCHEMA
        )

    def prepare(
        self,
        ratings: DataFrame,
        products: DataFrame,
        stop_words: StopWords,
        n_waves: int = N_PUBLISH_BATCHES,
    ) -> None:
        """Write the corpus and the batch assignments, skipping whatever a previous run already committed."""
        if _PREPARED in self._waves.labels():
            return
        with scratch_scope(self.spark):
            if _PREPARED in self._documents.labels():
                corpus = Corpus.fit_counted(
                    self._documents.read(), min_doc_freq=self.settings.min_doc_freq
                )
            else:
                profile = item_segments(ratings, self.settings.head_fraction)
                corpus = build_shelf_corpus(
                    profile, products, stop_words, self.settings
                )
                self._documents.append(corpus.documents, _PREPARED)
            self._idf.append(corpus.idf, _PREPARED)
            # A head needs two candidates for one to exceed the mean. Round-robin by size roughly balances the batches.
            shelves = (
                corpus.documents.filter("shelf IS NOT NULL")
                .groupBy("shelf")
                .agg(F.expr("count_if(segment = 'HEAD') * (count(*) - 2) AS work"))
                .filter("work > 0")
            )
            ranked_shelves = with_position(shelves, [F.desc("work"), "shelf"])
            self._waves.append(
                ranked_shelves.selectExpr(
                    "shelf", f"'wave-' || pmod(pos, {n_waves}) AS wave"
                ),
                _PREPARED,
            )

    def pending_waves(self) -> list[str]:
        """Return the IDs of the planned batches that have not been published yet."""
        planned = {
            row.wave for row in self._waves.read().select("wave").distinct().collect()
        }
        return sorted(planned - set(self._published.labels()))

    def publish(self, max_waves: int | None = None) -> list[str]:
        """Publish up to ``max_waves`` pending batches (all by default) and return their IDs."""
        documents = self._documents.read()
        idf = self._idf.read()
        batch_ids = self.pending_waves()[:max_waves]
        for batch_id in batch_ids:
            with scratch_scope(self.spark):
                shelves = self._waves.read().filter(F.col("wave") == batch_id)
                batch_docs = skew_aware_join(
                    documents, shelves, "shelf", "left_semi", spread_by="item_id"
                )
                candidates = CandidateScores.within(
                    Corpus(batch_docs, TermLookup(idf)), "shelf"
                )
                pairs = candidates.recommended(
                    self.settings.metric, self.settings.alpha
                )
                output_df = pairs.withColumn(
                    "shelf_folder", F.expr(_SHELF_FOLDER_SQL)
                ).hint("rebalance", "shelf_folder")
                self._published.append(output_df, batch_id, folders_by="shelf_folder")
        return batch_ids

    def finished_shelves(self) -> DataFrame:
        """Return each published ``shelf`` with its batch ID (``wave``)."""
        return self._waves.read().filter(F.col("wave").isin(self._published.labels()))

    def read(self) -> DataFrame:
        """Read the recommendations of all published shelves."""
        return self._published.read()
