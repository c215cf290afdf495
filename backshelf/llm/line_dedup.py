r"""Incremental, reversible line deduplication across documents.

Texts are split on ``\n``. A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased; keys are
compared by a 128-bit hash. If a key of at least ``min_chars`` code points occurs in several documents, it is kept
only in its *owner*, the document with the smallest ``doc_id``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.llm.batches import map_texts
from backshelf.llm.cuckoo import CuckooFilter
from backshelf.llm.tables import (
    select_keyed_texts,
    unique_column_name,
    join_document_results,
)
from backshelf.llm.words import positions_in_group, group_indices
from backshelf.operators.joins import broadcast_if_small, skew_aware_join
from backshelf.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with,
    scratch_path,
    scratch_scope,
    get_table_size,
)
from backshelf.sources.committed import AppendTable, KeyedTable
from backshelf.sources.filesystem import FileSystem, child

MIN_CHARS = 10
MIN_SHARDS = 256
LINES_PER_SHARD = 1_000_000
# Each shard has two filters. A filter's level is the minimum reference count of the keys it contains.
SEEN, REPEATED = 1, 2


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Deduplicate lines across documents using a temporary `LineIndex`; see `LineIndex.clean`."""
    return _remove_lines(docs, _find_duplicate_lines(docs, min_chars))


def filter_duplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Like `dedup_lines`, but change only ``text`` and drop documents that become blank as a result."""
    had_words_col = unique_column_name(docs, "had_words")
    flagged = docs.withColumn(had_words_col, F.col("text").rlike(r"\S"))
    cleaned = _remove_lines(
        flagged, _find_duplicate_lines(docs, min_chars), with_record=False
    )
    return cleaned.filter(
        F.col("text").rlike(r"\S").eqNullSafe(F.col(had_words_col))
    ).drop(had_words_col)


def restore_lines(cleaned: DataFrame) -> DataFrame:
    """Reconstruct the exact original texts by reinserting the ``dropped_lines`` of cleaned documents."""
    retained_numbers = (
        "array_except(sequence(0, int(n_lines) - 1), dropped_lines.line_no)"
    )
    retained_lines = r"slice(split(text, '\n'), 1, int(n_lines - n_dropped))"
    retained_structs = f"zip_with({retained_numbers}, {retained_lines}, (n, l) -> named_struct('line_no', n, 'line', l))"
    text = F.expr(
        rf"array_join(sort_array(concat({retained_structs}, dropped_lines)).line, '\n')"
    )
    return cleaned.withColumn("text", text).drop(
        "n_lines", "n_dropped", "dropped_lines"
    )


class LineIndex:
    """An incrementally updated index of document lines, stored as tables under ``path``.

    ``counts`` stores each key's exact document count and owner, and ``references`` maps keys to the documents that
    contain them. Sharded cuckoo filters pre-filter lookups: inserts look up only keys that may have been seen, and
    cleaning only keys that may be duplicated. The counts are used to eliminate false positives, decide when to remove
    a key from a filter, and rebuild shards that overflow. Use about one shard per million expected lines.

    Every change has a ``label`` and is written to a journal first. If a change fails, retry it with the same label
    before making another. Retries are idempotent: a completed change is never applied twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_chars: int = MIN_CHARS,
        n_shards: int = MIN_SHARDS,
    ):
        self.spark = spark
        self.min_chars = min_chars
        self.n_shards = n_shards
        _check_or_save_settings(
            spark, child(path, "settings"), f"min_chars={min_chars},n_shards={n_shards}"
        )
        count_schema = "line_key binary, n_docs bigint, owner bigint"
        reference_schema = "line_key binary, doc_id bigint"
        filter_schema = "level int, shard int, slots binary"
        self.counts = KeyedTable(
            spark, child(path, "counts"), count_schema, ["line_key"]
        )
        self.references = KeyedTable(
            spark, child(path, "references"), reference_schema, ["line_key", "doc_id"]
        )
        self.filters = KeyedTable(
            spark, child(path, "filters"), filter_schema, ["level", "shard"]
        )
        self._journal = AppendTable(
            spark, child(path, "journal"), f"{count_schema}, n_before bigint"
        )

    def insert(self, docs: DataFrame, label: str) -> None:
        """Add documents to the index. For a document that is already indexed, only new lines are added."""
        with scratch_scope(self.spark):
            self._insert_lines(_materialize_line_keys(docs, self.min_chars), label)

    def delete(self, docs: DataFrame, label: str) -> None:
        """Delete documents by ``doc_id``, ignoring unknown IDs. Lines they owned pass to the next-smallest ID."""
        with scratch_scope(self.spark):
            ids = broadcast_if_small(materialize(docs.select("doc_id").distinct()))
            references = self.references.read()
            deleted_refs = materialize(references.join(ids, "doc_id", "left_semi"))
            keys = broadcast_if_small(
                materialize(deleted_refs.select("line_key").distinct())
            )
            affected_refs = references.join(keys, "line_key").join(
                ids.withColumn("goes", F.lit(True)), "doc_id", "left"
            )
            changes = affected_refs.groupBy("line_key").agg(
                F.expr("count(*) AS n_before"),
                F.expr("count_if(goes IS NULL) AS n_docs"),
                F.expr("min(doc_id) FILTER (WHERE goes IS NULL) AS owner"),
            )
            self._commit(changes, label)
            self.references.merge(deleted_refs, label, delete_where="true")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines owned by other documents. ``docs`` must be indexed and have their original texts.

        Replaces ``text`` and adds ``n_lines`` (the original count), ``n_dropped`` and ``dropped_lines`` (``line_no``
        and ``line``). No rows are dropped, even if all their lines are removed. A null or empty text counts as one
        empty line and is left unchanged, and long texts are never truncated. Rows that share a ``doc_id`` are treated
        as one document, so duplicate rows do not make their lines duplicates. Rows with a null ID are neither indexed
        nor changed. Empty input produces an empty result.
        """
        duplicates = materialize_with_cleanup(
            self.spark,
            lambda: self._foreign_lines(_materialize_line_keys(docs, self.min_chars)),
        )
        return _remove_lines(docs, duplicates)

    def _insert_lines(self, lines: DataFrame, label: str) -> None:
        new_refs = lines.select("line_key", "doc_id").distinct()
        if self.references.labels():
            ids = broadcast_if_small(materialize(lines.select("doc_id").distinct()))
            new_refs = new_refs.join(
                self.references.read().join(ids, "doc_id"),
                ["line_key", "doc_id"],
                "left_anti",
            )
        new_refs = materialize(new_refs)
        deltas = new_refs.groupBy("line_key").agg(
            F.count("*").alias("n_added"), F.min("doc_id").alias("first_added")
        )
        changes = deltas.join(
            self._look_up(deltas.select("line_key"), SEEN), "line_key", "left"
        ).selectExpr(
            "line_key",
            "coalesce(n_docs, 0) AS n_before",
            "coalesce(n_docs, 0) + n_added AS n_docs",
            "least(owner, first_added) AS owner",
        )
        self._commit(changes, label)
        self.references.merge(new_refs, label)

    def _foreign_lines(self, lines: DataFrame) -> DataFrame:
        """Return the ``line_numbers`` of lines owned by another document, for each text that has any."""
        owners = materialize(
            self._look_up(lines.select("line_key").distinct(), REPEATED)
        )
        return (
            skew_aware_join(
                lines, owners, "line_key", spread_by="doc_id", counted_in="n_docs"
            )
            .filter("doc_id != owner")
            .groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_set("line_no")).alias("line_numbers"))
        )

    def _look_up(self, keys: DataFrame, level: int) -> DataFrame:
        """Return counts for the distinct ``keys`` found in at least ``level`` documents, joining only filter hits."""
        filters = self.filters.read().filter(f"level = {level}")
        shards = self._sharded(keys).groupBy("shard").cogroup(filters.groupBy("shard"))
        hits = shards.applyInArrow(_probe_shard, "line_key binary")
        return (
            self.counts.read()
            .filter(f"n_docs >= {level}")
            .join(hits, "line_key", "left_semi")
        )

    def _commit(self, changes: DataFrame, label: str) -> None:
        """Journal the changes, merge them into ``counts``, and update the filters whose level a count crosses."""
        self._journal.append(changes, label)
        changes = self._journal.read(label)
        self.counts.merge(changes, label, delete_where="n_docs = 0")
        if label in self.filters.labels():
            return
        updated_filters, totals = materialize_with(
            _update_filters(self._edits(changes), self.filters.read()),
            n_full="count_if(slots IS NULL)",
        )
        if totals["n_full"]:
            full_shards = broadcast_if_small(
                updated_filters.filter("slots IS NULL").select("level", "shard")
            )
            inserts = self._edits(self.counts.read().withColumn("n_before", F.lit(0)))
            rebuilt = _update_filters(
                inserts.join(full_shards, ["level", "shard"], "left_semi"),
                self.filters.read().limit(0),
            )
            updated_filters = updated_filters.filter("slots IS NOT NULL").unionByName(
                rebuilt
            )
        self.filters.merge(updated_filters, label)

    def _edits(self, changes: DataFrame) -> DataFrame:
        return (
            self._sharded(changes)
            .withColumn("level", F.explode(F.lit([SEEN, REPEATED])))
            .filter("(n_before >= level) != (n_docs >= level)")
            .selectExpr("level", "shard", "key_hash", "n_docs >= level AS enters")
        )

    def _sharded(self, keys: DataFrame) -> DataFrame:
        key_hash = F.xxhash64("line_key")
        return keys.withColumns(
            {
                "key_hash": key_hash,
                "shard": F.pmod(key_hash, F.lit(self.n_shards)).cast("int"),
            }
        )


def _find_duplicate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    spark = docs.sparkSession

    def find_duplicates() -> DataFrame:
        lines = _materialize_line_keys(docs, min_chars)
        n_shards = max(MIN_SHARDS, get_table_size(lines).n_rows // LINES_PER_SHARD)
        index = LineIndex(spark, scratch_path(spark, "line-index"), min_chars, n_shards)
        index._insert_lines(lines, "all")
        return index._foreign_lines(lines)

    return materialize_with_cleanup(spark, find_duplicates)


def _check_or_save_settings(
    spark: SparkSession, settings_dir: str, settings: str
) -> None:
    fs = FileSystem(spark, settings_dir)
    saved_settings = fs.names(settings_dir)
    if not saved_settings:
        fs.write_text(child(settings_dir, settings), "")
    elif saved_settings != [settings]:
        raise ValueError(
            f"the index was built with {saved_settings[0]}, not {settings}"
        )


def _materialize_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Materialize one narrow row per line whose key has at least ``min_chars`` code points."""
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    schema = "doc_id bigint, text_hash bigint, line_no int, line_key binary"
    return materialize(
        map_texts(texts, partial(_compute_line_keys, min_chars=min_chars), schema)
    )


def _compute_line_keys(
    texts: pa.Array, doc_id: pa.Array, text_hash: pa.Array, min_chars: int
) -> tuple:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    keys = pc.ascii_trim_whitespace(lines.flatten())
    is_eligible = pc.utf8_length(keys).to_numpy() >= min_chars
    row_idx = group_indices(n_lines)[is_eligible]
    digests = [
        xxhash.xxh3_128_digest(key)
        for key in keys.filter(is_eligible).cast(pa.large_binary()).to_pylist()
    ]
    return (
        doc_id.take(row_idx),
        text_hash.take(row_idx),
        positions_in_group(n_lines)[is_eligible],
        digests,
    )


def _probe_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
    is_hit = np.zeros(keys.num_rows, bool)
    if stored.num_rows:
        is_hit = CuckooFilter(stored["slots"][0].as_py()).contains(
            keys["key_hash"].to_numpy()
        )
    return keys.select(["line_key"]).filter(is_hit)


def _update_filters(edits: DataFrame, filters: DataFrame) -> DataFrame:
    """Apply the edits and return only the affected filters. A filter that overflows has null ``slots``."""
    shards = edits.groupBy("level", "shard").cogroup(filters.groupBy("level", "shard"))
    return shards.applyInArrow(_update_shard, "level int, shard int, slots binary")


def _update_shard(edits: pa.Table, stored: pa.Table) -> pa.Table:
    hashes = edits["key_hash"].to_numpy()
    is_insert = edits["enters"].to_numpy().astype(bool)
    if stored.num_rows:
        cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
        cuckoo_filter.remove(hashes[~is_insert])
        slots = (
            cuckoo_filter.to_bytes() if cuckoo_filter.add(hashes[is_insert]) else None
        )
    else:
        slots = CuckooFilter.of(hashes[is_insert]).to_bytes()
    shard_key = edits.select(["level", "shard"]).slice(0, 1)
    return shard_key.append_column(
        "slots", pa.array([slots] * shard_key.num_rows, pa.binary())
    )


def _remove_lines(
    docs: DataFrame, duplicates: DataFrame, with_record: bool = True
) -> DataFrame:
    dropped_col = unique_column_name(docs, "numbers")
    lines_col = unique_column_name(docs, "lines")
    dropped_numbers = F.col(dropped_col)
    lines = F.col(lines_col)

    def to_line_struct(line_no: Column) -> Column:
        return F.struct(line_no.alias("line_no"), lines[line_no].alias("line"))

    joined = join_document_results(
        docs,
        duplicates,
        lambda results: {dropped_col: F.coalesce(results["line_numbers"], F.array())},
    )
    # Wrap the split in a generator (explode) so Spark evaluates it once rather than on every line lookup.
    split_docs = joined.withColumn(
        lines_col, F.expr(r"explode(array(split(coalesce(text, ''), '\n')))")
    )
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped_numbers),
        lambda n: lines[n],
    )
    text = F.when(
        F.size(dropped_numbers) > 0, F.array_join(retained_lines, "\n")
    ).otherwise(F.col("text"))
    audit_columns = {
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.size(dropped_numbers).cast("bigint"),
        "dropped_lines": F.transform(dropped_numbers, to_line_struct),
    }
    return split_docs.withColumns(
        {"text": text, **(audit_columns if with_record else {})}
    ).drop(dropped_col, lines_col)
