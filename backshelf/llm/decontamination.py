"""Detect benchmark contamination in documents, either verbatim or with substituted numbers, names and units.

Documents and benchmark items are split into token windows using the literal and template tokenizations from
`backshelf.llm.templates`, then joined on the window hash. A size-bounded Bloom filter drops nearly all document
windows during the scan, so only candidate matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backshelf.llm.batches import lists, map_texts
from backshelf.llm.tables import (
    select_keyed_texts,
    unique_column_name,
    join_document_results,
)
from backshelf.llm.templates import WORD, Tokens, tokenize_literal_and_template
from backshelf.llm.words import hash_windows
from backshelf.operators.joins import skew_aware_join
from backshelf.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with,
    get_table_size,
)

FILTER_BITS_PER_WINDOW = 256
# Cap the broadcast at 32 MiB. A higher false positive rate only sends more windows to the exact join.
MAX_FILTER_BITS = 2**28
# A passage made up almost entirely of template slots, such as a row of numbers, matches any text with that structure.
MIN_LITERAL_WORDS = 3
WINDOW_COLUMNS = "key bigint, is_template boolean, place int, n_tokens int, start int, end int, values array<bigint>"


@dataclass(frozen=True)
class Decontaminator:
    """Detect leaked benchmark items using seed-and-extend matching on token windows.

    An item has leaked into a document if matching windows of ``window`` tokens cover at least ``min_tokens`` of its
    tokens, or the entire item.

    Windows with the same offset between item and document form an alignment, whose template slots must be
    *consistent*: values repeated in the item must repeat in the document, and distinct values must stay distinct. An
    alignment is accepted if at least ``min_consistency`` of its distinct value pairs are one-to-one and it contains
    at least `MIN_LITERAL_WORDS` literal words.

    An alignment starts from *seeds*: windows with at least that many literal words or, if the item has none, the
    windows with the most. It is then extended over the item's remaining windows, regardless of their slot count. If
    the extension makes it inconsistent, the seeds still count on their own. Items with fewer literal words in total
    are only matched verbatim.

    Items shorter than a window are matched in full. Items shorter than ``min_item_tokens`` never match, nor do null
    or empty texts on either side. Texts are never truncated. Duplicate rows count once, rows that share an id are
    each evaluated on their own text, and null ids are allowed. If the benchmark is empty, every document is clean.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_consistency: float = 0.8

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` and leaked ``item_id``.

        ``coverage`` is the fraction of the item matched between the document's code point offsets ``start`` and
        ``end``. ``is_reparameterised`` is true if any matched slot value differs from the item's.
        """
        return materialize_with_cleanup(
            docs.sparkSession, lambda: self._leaks(docs, benchmark).drop("text_hash")
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``n_leaked_items``, ``n_reparameterised`` and maximum ``coverage`` to every row."""

        def build_flag_columns(result: Column) -> dict[str, Column]:
            metrics = ("n_leaked_items", "n_reparameterised", "coverage")
            return {
                "contaminated": result.isNotNull(),
                **{name: F.coalesce(result[name], F.lit(0)) for name in metrics},
            }

        return join_document_results(
            docs, self._contaminated(docs, benchmark), build_flag_columns
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows unchanged."""
        is_clean_col = unique_column_name(docs, "is_clean")
        flagged = join_document_results(
            docs,
            self._contaminated(docs, benchmark),
            lambda result: {is_clean_col: result.isNull()},
        )
        return flagged.filter(is_clean_col).drop(is_clean_col)

    def _contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        agg_exprs = (
            F.count("*").alias("n_leaked_items"),
            F.count_if("is_reparameterised").alias("n_reparameterised"),
            F.max("coverage").alias("coverage"),
        )
        return materialize_with_cleanup(
            docs.sparkSession,
            lambda: self._leaks(docs, benchmark)
            .groupBy("doc_id", "text_hash")
            .agg(*agg_exprs),
        )

    def _leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        pair_keys = ["doc_id", "text_hash", "item_id", "item_hash"]
        match_keys = [*pair_keys, "is_template", "n_tokens"]
        tokens = self._matching_windows(docs, benchmark).selectExpr(
            *match_keys,
            "is_extended",
            "place - item_place AS shift",
            "start",
            "end",
            "inline(arrays_zip(sequence(item_place, item_place + size(kinds) - 1), kinds, item_values, values)) "
            "AS (position, kind, item_value, value)",
        )

        def count_distinct_in_slots(sql_expr: str) -> Column:
            return F.expr(f"size(collect_set(if(kind != {WORD}, {sql_expr}, NULL)))")

        alignments = tokens.groupBy(*match_keys, "shift", "is_extended").agg(
            F.collect_set("position").alias("positions"),
            count_distinct_in_slots("position").alias("n_slots"),
            F.least(
                count_distinct_in_slots("item_value"), count_distinct_in_slots("value")
            ).alias("n_one_to_one"),
            count_distinct_in_slots("xxhash64(item_value, value)").alias("n_bindings"),
            F.expr("bool_or(item_value != value) AS differs"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        matches = (
            alignments.filter(
                F.col("n_one_to_one") >= self.min_consistency * F.col("n_bindings")
            )
            .filter(f"size(positions) - n_slots >= {MIN_LITERAL_WORDS}")
            .groupBy(*match_keys)
            .agg(
                F.expr(
                    "size(array_distinct(flatten(collect_list(positions)))) AS n_covered"
                ),
                F.bool_or("differs").alias("is_reparameterised"),
                F.min("start").alias("start"),
                F.max("end").alias("end"),
            )
            .filter(f"n_covered >= least({self.min_tokens}, n_tokens)")
        )
        best_match_expr = "max(struct(n_covered / n_tokens AS coverage, is_template, is_reparameterised, start, end)) AS best"
        return (
            matches.groupBy(*pair_keys)
            .agg(F.expr(best_match_expr))
            .select(*pair_keys, "best.*")
            .drop("item_hash", "is_template")
        )

    def _matching_windows(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = benchmark.selectExpr(
            "item_id", "xxhash64(text) AS item_hash", "string(text) AS text"
        ).distinct()
        item_schema = f"item_id {items.dtypes[0][1]}, item_hash bigint, {WINDOW_COLUMNS}, kinds array<tinyint>"
        item_window_fn = partial(
            _extract_item_windows, window=self.window, min_tokens=self.min_item_tokens
        )
        item_windows, metrics = materialize_with(
            map_texts(items, item_window_fn, f"{item_schema}, is_seed boolean")
            .withColumnsRenamed({"place": "item_place", "values": "item_values"})
            .drop("start", "end"),
            widths="array_join(collect_set(size(kinds)), ' ')",
            n_slot_heavy="count_if(NOT is_seed)",
        )
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_windows)
        )
        widths = [int(width) for width in metrics["widths"].split()] or [self.window]
        doc_window_fn = partial(_extract_document_windows, widths=widths, bloom=bloom)
        candidates = map_texts(
            select_keyed_texts(docs),
            doc_window_fn,
            f"doc_id bigint, text_hash bigint, {WINDOW_COLUMNS}",
        )
        candidates = materialize(candidates.drop("is_template", "n_tokens"))
        seeds = skew_aware_join(
            candidates,
            item_windows.filter("is_seed"),
            "key",
            spread_by="doc_id",
            bounded_by=item_windows,
        )
        matches = seeds.withColumn("is_extended", F.lit(False))
        if not metrics["n_slot_heavy"]:
            return matches
        return matches.unionByName(
            _extend_seed_matches(seeds, candidates, item_windows).withColumn(
                "is_extended", F.lit(True)
            )
        )


def _extend_seed_matches(
    seeds: DataFrame, candidates: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """For items with slot-heavy windows, return the seed matches plus the slot-heavy matches aligned with them.

    Each slot-heavy window is looked up only at the position implied by a seed, so rows of numbers are never joined
    on structure alone.
    """
    slot_heavy_windows = materialize(
        item_windows.filter("NOT is_seed").drop("item_id").distinct()
    )
    seeds = skew_aware_join(
        seeds.filter("is_template"),
        slot_heavy_windows,
        "item_hash",
        "left_semi",
        spread_by="doc_id",
    )
    offsets = seeds.selectExpr(
        "doc_id", "text_hash", "item_id", "item_hash", "place - item_place AS shift"
    ).distinct()
    # Wrap the id in a struct to make the join null-safe.
    expected_windows = skew_aware_join(
        offsets, slot_heavy_windows, "item_hash", spread_by="doc_id"
    ).withColumns({"doc": F.struct("doc_id"), "place": F.expr("item_place + shift")})
    doc_windows = candidates.withColumn("doc", F.struct("doc_id")).drop("doc_id")
    return seeds.unionByName(
        expected_windows.join(doc_windows, ["doc", "text_hash", "place", "key"]).drop(
            "doc", "shift"
        )
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets one bit per 32-bit half of each key. Non-seed keys are bitwise inverted first."""
    n_bits = min(
        MAX_FILTER_BITS,
        FILTER_BITS_PER_WINDOW << get_table_size(windows).n_rows.bit_length(),
    )
    keys = windows.selectExpr("if(is_seed, key, ~key) AS key")
    bit_indices = keys.selectExpr(
        f"explode(array(key & {n_bits - 1}, shiftright(key, 32) & {n_bits - 1})) AS bit"
    )
    bitset_words = bit_indices.groupBy(F.expr("bit DIV 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    bitset_words = bitset_words.toArrow()
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    return bloom.view(np.uint8)


def _is_bit_set(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_indices = hashes.view(np.int64) & (8 * len(bloom) - 1)
    return (bloom[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1).view(
        bool
    )


def _probe_bloom_filter(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that the Bloom filter might contain."""
    indices = np.flatnonzero(_is_bit_set(bloom, keys))
    return indices[_is_bit_set(bloom, keys[indices] >> 32)]


def _extract_item_windows(
    texts: pa.Array,
    item_id: pa.Array,
    item_hash: pa.Array,
    window: int,
    min_tokens: int,
) -> tuple:
    parts = []
    for is_template, tokens in enumerate(tokenize_literal_and_template(texts)):
        n_tokens = np.bincount(tokens.row)[tokens.row]
        n_item_words = np.bincount(tokens.row, tokens.kind == WORD)[tokens.row]
        is_eligible = (n_tokens >= min_tokens) & (n_item_words >= MIN_LITERAL_WORDS)
        for width in range(min(min_tokens, window), window + 1):
            keys, is_full = hash_windows(
                tokens.canonical + is_template, tokens.row, width
            )
            window_starts = np.flatnonzero(
                is_full & (np.minimum(n_tokens, window) == width) & is_eligible
            )
            kinds = tokens.kind[window_starts[:, None] + np.arange(width)]
            n_words = (kinds == WORD).sum(axis=1)
            max_words = np.zeros(len(texts), int)
            np.maximum.at(max_words, tokens.row[window_starts], n_words)
            is_seed = n_words >= np.minimum(
                max_words[tokens.row[window_starts]], MIN_LITERAL_WORDS
            )
            parts.append(
                (
                    *_build_window_columns(
                        tokens, keys, window_starts, width, is_template
                    ),
                    _matrix_to_list_array(kinds),
                    is_seed,
                )
            )
    row_indices, *columns = map(_concat_arrays, zip(*parts))
    return item_id.take(row_indices), item_hash.take(row_indices), *columns


def _extract_document_windows(
    texts: pa.Array,
    doc_id: pa.Array,
    text_hash: pa.Array,
    widths: Sequence[int],
    bloom: Broadcast,
) -> tuple:
    parts = []
    for is_template, tokens in enumerate(tokenize_literal_and_template(texts)):
        for width in widths:
            keys, is_full = hash_windows(
                tokens.canonical + is_template, tokens.row, width
            )
            window_starts = _probe_bloom_filter(bloom.value, keys)
            if is_template:
                seeded_token_indices = np.flatnonzero(
                    np.isin(tokens.row, tokens.row[window_starts])
                )
                window_starts = np.union1d(
                    window_starts,
                    seeded_token_indices[
                        _probe_bloom_filter(bloom.value, ~keys[seeded_token_indices])
                    ],
                )
            parts.append(
                _build_window_columns(
                    tokens,
                    keys,
                    window_starts[is_full[window_starts]],
                    width,
                    is_template,
                )
            )
    row_indices, *columns = map(_concat_arrays, zip(*parts))
    return doc_id.take(row_indices), text_hash.take(row_indices), *columns


def _build_window_columns(
    tokens: Tokens,
    keys: np.ndarray,
    window_starts: np.ndarray,
    width: int,
    is_template: int,
) -> tuple:
    """Return the source row indices and ``WINDOW_COLUMNS`` for the windows at token indices ``window_starts``."""
    row_indices = tokens.row[window_starts]
    text_start = np.searchsorted(tokens.row, row_indices)
    text_end = np.searchsorted(tokens.row, row_indices, "right")
    return (
        row_indices,
        keys[window_starts].view(np.int64),
        np.full(len(window_starts), bool(is_template)),
        window_starts - text_start,
        text_end - text_start,
        tokens.start[window_starts],
        tokens.end[window_starts + width - 1],
        _matrix_to_list_array(
            tokens.value[window_starts[:, None] + np.arange(width)].view(np.int64)
        ),
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _concat_arrays(parts: Sequence) -> pa.Array:
    return pa.concat_arrays([pa.array(part) for part in parts])
