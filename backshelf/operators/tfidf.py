"""TF-IDF over exact terms. The vocabulary is stored as a DataFrame so it can scale to any size.

A term's weight is ``tf * ln((N + 1) / (df + 1))``, with term frequency ``tf``, document frequency ``df`` and
document count ``N``. Terms in fewer than ``min_doc_freq`` documents get weight 0. No length normalization is applied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from backshelf.functions.numeric import hash_columns, sum_of_squares
from backshelf.operators.joins import fits_broadcast, salted_join
from backshelf.operators.ordering import with_position
from backshelf.operators.partial_sums import choose_partition_count
from backshelf.scratch import materialize, get_table_size

MIN_DOC_FREQ = 2
N_HASH_BUCKETS = 2**20
# A term is common if it accounts for over a millionth of all rows, which bounds the number of common terms.
MAX_COMMON_TERMS = 1_000_000
IDF_SCHEMA = "term string, df bigint, occurrences bigint, n_docs bigint, idf double"

# A tokenizer: either an array expression or a function that adds a ``terms`` array column to the documents.
Terms = Column | Callable[[DataFrame], DataFrame]

# Run-length encodes the sorted ``terms`` array within each row, so counting terms needs no shuffle.
# transform(array(x), name -> ...)[0] binds x to a name; otherwise Spark would recompute it for every element.
_TERM_COUNTS_SQL = """
    transform(array(sort_array(terms)), ordered ->
        transform(
            array(array_remove(transform(ordered, (term, i) -> if(term = get(ordered, i + 1), 0, i + 1)), 0)),
            ends -> transform(ends, (run_end, i) -> named_struct(
                'term', ordered[run_end - 1],
                'tf', bigint(run_end - coalesce(get(ends, i - 1), 0))))
        )[0]
    )[0]
"""


def hash_terms(terms: Column, n_slots: int = N_HASH_BUCKETS) -> Column:
    """Map each term to its hash bucket index, as a string. This caps the vocabulary size at ``n_slots``."""
    return F.transform(
        terms, lambda term: F.pmod(F.xxhash64(term), F.lit(n_slots)).cast("string")
    )


def count_terms(documents: DataFrame, terms: Terms, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and ``terms``, a sorted array of each document's distinct terms with their ``tf``."""
    tokenized = (
        documents.withColumn("terms", terms)
        if isinstance(terms, Column)
        else terms(documents)
    )
    return tokenized.selectExpr(*keep_cols, f"{_TERM_COUNTS_SQL} AS terms")


def fit_idf(
    term_counts: DataFrame, n_docs: int, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Compute the IDF table (`IDF_SCHEMA`) from ``tf`` counts with one row per document and ``term``."""
    return materialize(
        term_counts.groupBy("term")
        .agg(F.expr("count(*) AS df"), F.expr("sum(tf) AS occurrences"))
        .selectExpr(
            "*",
            f"{n_docs}L AS n_docs",
            f"if(df >= {min_doc_freq}, ln({n_docs + 1} / (df + 1)), 0D) AS idf",
        )
    )


def load_idf(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved IDF table from Parquet."""
    return spark.read.schema(IDF_SCHEMA).parquet(path)


class TermLookup:
    """Joins rows to a model table that has one row per ``term`` with its ``df``.

    A vocabulary may be too large to broadcast, but a few common terms account for most rows. In that case the common
    terms are materialized once and broadcast, and only the remaining rows are shuffled. ``df`` identifies skewed keys.
    """

    def __init__(self, model: DataFrame):
        self.model = model

    def join(
        self, term_counts: DataFrame, how: str, key: str, where: str = "true"
    ) -> DataFrame:
        """Join (``inner`` or ``left``) to the model rows matching ``where``. ``key`` is the document ID column."""
        filtered_model = self.model.filter(where)
        if fits_broadcast(self.model):
            return term_counts.join(F.broadcast(filtered_model), "term", how)
        if not fits_broadcast(self._common):
            return salted_join(
                term_counts, filtered_model, "term", how, key, counted_in="df"
            )
        common = F.broadcast(self._common.filter(where))
        rare = salted_join(
            term_counts.join(common, "term", "left_anti"),
            filtered_model,
            "term",
            how,
            key,
            counted_in="df",
        )
        return term_counts.join(common, "term").unionByName(rare)

    @cached_property
    def _common(self) -> DataFrame:
        (n_rows,) = self.model.selectExpr("coalesce(sum(df), 0)").first()
        return materialize(self.model.filter(F.col("df") > n_rows // MAX_COMMON_TERMS))


def apply_idf(
    term_counts: DataFrame, idf_lookup: TermLookup, key: str = "item_id"
) -> DataFrame:
    """Add ``df``, ``weight`` and ``plain_weight`` (which ignores ``min_doc_freq``). Drop out-of-vocabulary terms."""
    return idf_lookup.join(term_counts, "inner", key).selectExpr(
        *term_counts.columns,
        "df",
        "tf * ln((n_docs + 1) / (df + 1)) AS plain_weight",
        "tf * idf AS weight",
    )


@dataclass(frozen=True)
class Corpus:
    """Documents and the IDF model used to weight their terms.

    ``documents`` has one row per ``key``, with term counts in ``terms`` and any passthrough columns. The model
    may have been fitted on different documents.
    """

    documents: DataFrame
    lookup: TermLookup
    key: str = "item_id"

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        terms: Terms,
        *keep_cols: str,
        key: str = "item_id",
        min_doc_freq: int = MIN_DOC_FREQ,
    ) -> Corpus:
        """Tokenize each document once with ``terms`` and fit the IDF model. Empty documents count toward ``N``."""
        return cls.fit_counted(
            materialize(count_terms(documents, terms, key, *keep_cols)),
            key,
            min_doc_freq,
        )

    @classmethod
    def fit_counted(
        cls,
        doc_terms: DataFrame,
        key: str = "item_id",
        min_doc_freq: int = MIN_DOC_FREQ,
    ) -> Corpus:
        """Fit the IDF model on the materialized output of `count_terms`."""
        idf = fit_idf(
            doc_terms.selectExpr("inline(terms)"),
            get_table_size(doc_terms).n_rows,
            min_doc_freq,
        )
        return cls(doc_terms, TermLookup(idf), key)

    def apply_to(self, documents: DataFrame, terms: Terms, *keep_cols: str) -> Corpus:
        """Apply this corpus's model to new documents without refitting."""
        return self.with_documents(
            materialize(count_terms(documents, terms, self.key, *keep_cols))
        )

    def with_documents(self, documents: DataFrame) -> Corpus:
        """Return a corpus with the same model and the given documents, such as a filtered or enriched table."""
        return replace(self, documents=documents)

    def with_attributes(self, attributes: DataFrame) -> Corpus:
        """Inner join the documents to ``attributes`` on the key and materialize the result."""
        return self.with_documents(
            materialize(self.documents.join(attributes, self.key))
        )

    @property
    def idf(self) -> DataFrame:
        """The IDF table."""
        return self.lookup.model

    @property
    def attributes(self) -> list[str]:
        """The document column names, excluding the key and ``terms``."""
        return [
            name for name in self.documents.columns if name not in (self.key, "terms")
        ]

    def term_counts(self, *keep_cols: str) -> DataFrame:
        """Return one row per document and distinct term, with the key, ``keep_cols``, ``term`` and ``tf``."""
        return self.documents.selectExpr(self.key, *keep_cols, "inline(terms)")

    def weights(self) -> DataFrame:
        """Return the term counts with the columns added by `apply_idf`, including zero-weight rows."""
        return apply_idf(self.term_counts(), self.lookup, self.key)

    def positive_weights(self, *keep_cols: str) -> DataFrame:
        """Return the non-zero vector entries: key, ``keep_cols``, ``term``, ``df``, ``idf`` and ``weight``."""
        joined = self._with_factors(self.term_counts(*keep_cols), "inner")
        return joined.selectExpr(
            self.key, *keep_cols, "term", "df", "idf", "tf * idf AS weight"
        )

    def squared_norms(self, *keep_cols: str) -> DataFrame:
        """Return the key, ``keep_cols`` and ``sq_norm`` for each document with a non-zero vector."""
        weights = self.positive_weights(*keep_cols)
        return weights.groupBy(self.key, *keep_cols).agg(
            F.expr("sum(weight * weight) AS sq_norm")
        )

    def vectors(self, *keep_cols: str) -> DataFrame:
        """Return each document's key, ``keep_cols``, sorted ``terms`` and ``weights``, including zero vectors."""
        term_counts = self.documents.selectExpr(
            self.key, *keep_cols, "inline_outer(terms)"
        )
        entry_sql = "if(idf > 0, named_struct('term', term, 'weight', tf * idf), NULL)"
        return (
            self._with_factors(term_counts, "left")
            .groupBy(self.key, *keep_cols)
            .agg(F.expr(f"sort_array(collect_list({entry_sql})) AS entries"))
            .selectExpr(
                self.key,
                *keep_cols,
                "entries.term AS terms",
                "entries.weight AS weights",
            )
        )

    def with_point_ids(self) -> DataFrame:
        """Return each document's key, attributes and ``point_id``, the join key to `points`."""
        return self.documents.select(
            self.key, *self.attributes, hash_columns("terms").alias("point_id")
        )

    def points(self) -> DataFrame:
        """Return `vectors` per distinct bag of terms, with ``point_id`` and ``copies``, partitioned across all cores."""
        bags = self.documents.groupBy("terms").agg(F.expr("count(*) AS copies"))
        repartitioned = bags.withColumn("point_id", hash_columns("terms")).repartition(
            choose_partition_count(self.documents), "point_id"
        )
        return Corpus(repartitioned, self.lookup, "point_id").vectors("copies")

    def _with_factors(self, term_counts: DataFrame, how: str) -> DataFrame:
        return self.lookup.join(term_counts, how, self.key, where="idf > 0")


def build_indexed_vocabulary(
    idf: DataFrame, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Assign a zero-based ``index`` to terms that meet ``min_doc_freq``, by descending ``df``, then by code point."""
    terms = idf.filter(f"df >= {min_doc_freq}").select("term", "df", "idf")
    indexed_terms = with_position(terms, [F.desc("df"), "term"])
    return indexed_terms.selectExpr("int(pos) AS index", "term", "df", "idf")


def build_sparse_vectors(corpus: Corpus, vocabulary: DataFrame) -> DataFrame:
    """Return one row per document with ``vocab_size``, ascending ``indices``, their ``weights`` and the ``norm``."""
    term_counts = corpus.documents.selectExpr(corpus.key, "inline_outer(terms)")
    entry_sql = "named_struct('index', index, 'weight', tf * idf)"
    return (
        TermLookup(vocabulary)
        .join(term_counts, "left", corpus.key)
        .groupBy(corpus.key)
        .agg(
            F.expr(
                f"sort_array(collect_list(if(idf > 0, {entry_sql}, NULL))) AS entries"
            )
        )
        .selectExpr(
            corpus.key,
            f"int({get_table_size(vocabulary).n_rows}) AS vocab_size",
            "entries.index AS indices",
            "entries.weight AS weights",
        )
        .withColumn("norm", F.sqrt(sum_of_squares("weights")))
    )


def build_hashed_vectors(corpus: Corpus, n_slots: int = N_HASH_BUCKETS) -> DataFrame:
    """Return each document of a `hash_terms` corpus with ``vocab_size``, ascending ``indices`` and ``weights``."""
    entries = F.expr("sort_array(arrays_zip(CAST(terms AS array<int>), weights))")
    return (
        corpus.vectors(*corpus.attributes)
        .withColumn("entries", entries.cast("array<struct<slot: int, weight: double>>"))
        .selectExpr(
            corpus.key,
            *corpus.attributes,
            f"{n_slots} AS vocab_size",
            "entries.slot AS indices",
            "entries.weight AS weights",
        )
    )


def with_ml_features(vectors: DataFrame) -> DataFrame:
    """Add a ``pyspark.ml`` vector column, ``features``, to `build_sparse_vectors` or `build_hashed_vectors` output."""
    # Spark cannot cast to VectorUDT, but its JSON parser can build one without a Python UDF.
    vector_struct = F.expr(
        "named_struct('type', 0, 'size', vocab_size, 'indices', indices, 'values', weights)"
    )
    parsed = F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))
    return vectors.withColumn("features", parsed[0])


def hashed_tfidf(
    documents: DataFrame,
    terms: Terms,
    key: str = "item_id",
    n_slots: int = N_HASH_BUCKETS,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Compute TF-IDF with feature hashing, capping the IDF table at ``n_slots`` rows for any vocabulary size.

    Returns one row per document and hash bucket (``slot``), with the ``terms`` in that bucket, ``tf`` and ``weight``.
    """
    buckets = hash_terms(F.col("terms.term"), n_slots).cast("array<int>")
    doc_terms = materialize(
        count_terms(documents, terms, key).withColumn("slots", buckets)
    )
    entries = (
        key,
        "inline(arrays_zip(slots, terms.term, terms.tf)) AS (term, text, tf)",
    )
    # Hash collisions within a document are rare, and only those documents need a shuffle to merge their terms.
    has_collision = F.expr("size(array_distinct(slots)) < size(slots)")
    merged = (
        doc_terms.filter(has_collision)
        .selectExpr(*entries)
        .groupBy(key, "term")
        .agg(F.expr("sort_array(collect_list(text)) AS terms"), F.expr("sum(tf) AS tf"))
    )
    collision_free = (
        doc_terms.filter(~has_collision)
        .selectExpr(*entries)
        .selectExpr(key, "term", "array(text) AS terms", "tf")
    )
    bucket_counts = collision_free.unionByName(merged)
    idf = fit_idf(bucket_counts, get_table_size(doc_terms).n_rows, min_doc_freq)
    return apply_idf(bucket_counts, TermLookup(idf), key).selectExpr(
        key, "term AS slot", "terms", "tf", "weight"
    )
