"""Compute word shingles of documents and their corpus-wide frequencies.

Texts are split on ASCII whitespace, with A-Z lowercased. A text's *shingle set* contains its distinct n-grams of
``width`` words, or all its words as one shingle if it has fewer. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.llm.batches import (
    BATCH_BYTES,
    lists,
    map_texts,
    iter_text_slices,
    with_text_columns,
)
from backshelf.llm.words import (
    mix64,
    split_on_whitespace,
    mark_run_starts,
    utf8_bytes,
    hash_windows,
)
from backshelf.operators.joins import skew_aware_join
from backshelf.scratch import materialize, materialize_with

# A token is a shingle hash truncated to this many bits, prefixed with its frequency class. Smaller tokens are rarer.
HASH_BITS = 57
MIN_RANGES = 64
SHINGLES_PER_RANGE = 2_000_000
POSTINGS_PER_RANGE = 20_000
# Sentinel owner id for a shingle that occurs in more than one set.
MULTIPLE_OWNERS = 0
# A shingle is common if it occurs in at least `COMMON_SHINGLE_HITS` sets of a 1-in-`PROBE_STEP` sample.
PROBE_STEP = 64
COMMON_SHINGLE_HITS = 8


class _ShingleSets(NamedTuple):
    set_id: np.ndarray
    size: np.ndarray
    shingles: np.ndarray


def with_set_ids(docs: DataFrame, width: int) -> DataFrame:
    """Add ``set_id`` and ``n_shingles`` columns. Texts with identical shingle sets get the same ``set_id``."""
    return with_text_columns(
        docs,
        lambda texts: _build_shingle_sets(texts, width)[:2],
        "set_id bigint, n_shingles bigint",
    )


def count_exclusive_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``n_private`` for each ``set_id``: a tight lower bound on the number of shingles exclusive to that set.

    This is the only step that shuffles every shingle, so they are packed into arrays of 32-bit fingerprints and
    partitioned into hash ranges of bounded size. Fingerprint collisions only lower the bound. Shingles are
    deduplicated within each batch of texts, so frequent ones do not cause skew.
    """
    n_ranges = max(MIN_RANGES, total_shingles // SHINGLES_PER_RANGE)
    partition_fn = partial(_partition_shingles, width=width, n_ranges=n_ranges)
    packed = map_texts(
        docs.select("text"),
        partition_fn,
        "hash_range bigint, marks binary, holders binary",
        BATCH_BYTES,
    )
    counts = packed.groupBy("hash_range").applyInArrow(
        _count_exclusive_in_range, "set_id bigint, n_private bigint"
    )
    return counts.groupBy("set_id").agg(F.sum("n_private").alias("n_private"))


def find_shared_tokens(docs: DataFrame, width: int) -> DataFrame:
    """Return ``set_id``, ``n_shingles`` and ``tokens`` (shared shingles, rarest first) for texts with distinct sets.

    Frequencies are counted within each hash bucket, which avoids joining back a full frequency table. Common shingles
    would skew their bucket, so they are ranked by estimated frequency instead. Any ordering finds the same matches.
    """

    def build_set_columns(texts: pa.Array) -> tuple:
        sets = _build_shingle_sets(texts, width)
        return sets.set_id, sets.size, lists(sets.shingles.view(np.int64), sets.size)

    sets = map_texts(
        docs.select("text"),
        build_set_columns,
        "set_id bigint, n_shingles bigint, shingles array<bigint>",
    )
    sets, metrics = materialize_with(sets, n_holdings="coalesce(sum(n_shingles), 0)")
    postings = sets.selectExpr("set_id", "n_shingles", "explode(shingles) AS shingle")
    hits = (
        postings.filter(f"set_id % {PROBE_STEP} = 0")
        .groupBy("shingle")
        .count()
        .filter(f"count >= {COMMON_SHINGLE_HITS}")
    )
    estimates = materialize(
        hits.selectExpr("shingle", f"count * {PROBE_STEP} AS n_sets")
    )
    common, rare = (
        skew_aware_join(
            postings, estimates, "shingle", how, spread_by="set_id", counted_in="n_sets"
        )
        for how in ("inner", "left_anti")
    )
    token_sql = f"shiftleft(floor(log2(n_sets)), {HASH_BITS}) | shiftrightunsigned(shingle, {64 - HASH_BITS})"
    return (
        rare.groupBy(
            F.pmod("shingle", F.lit(metrics["n_holdings"] // POSTINGS_PER_RANGE + 1))
        )
        .applyInArrow(
            _count_sets_per_shingle,
            "set_id bigint, n_shingles bigint, shingle bigint, n_sets bigint",
        )
        .unionByName(common)
        .groupBy("set_id", "n_shingles")
        .agg(F.expr(f"sort_array(collect_list({token_sql})) AS tokens"))
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> _ShingleSets:
    text = utf8_bytes(pc.ascii_lower(texts))
    words = split_on_whitespace(text)
    windows, is_full = hash_windows(
        text.hashes(words.start, words.end), words.row, width
    )
    is_shingle = is_full | mark_run_starts(words.row)
    row = words.row[is_shingle]
    shingles = windows[is_shingle]
    for text_shingles in np.split(shingles, np.flatnonzero(mark_run_starts(row))):
        text_shingles.sort()
    is_first = mark_run_starts(row, shingles)
    shingles = shingles[is_first]
    size = np.bincount(row[is_first], minlength=len(texts))
    set_id = np.zeros(len(texts), np.uint64)
    set_id[size > 0] = np.add.reduceat(
        mix64(shingles), (np.cumsum(size) - size)[size > 0]
    )
    return _ShingleSets(set_id.view(np.int64), size, shingles)


def _find_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles, each with the id of the only set that contains it or ``MULTIPLE_OWNERS``."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    run_starts = np.flatnonzero(mark_run_starts(shingles))
    owner_run_ids = np.cumsum(mark_run_starts(owners))
    is_exclusive = (
        owner_run_ids[run_starts]
        == owner_run_ids[np.append(run_starts, len(shingles))[1:] - 1]
    )
    return shingles[run_starts], np.where(
        is_exclusive, owners[run_starts], MULTIPLE_OWNERS
    )


def _partition_shingles(texts: pa.Array, width: int, n_ranges: int) -> tuple:
    set_id, size, shingles = map(
        np.concatenate,
        zip(
            *(_build_shingle_sets(chunk, width) for _, chunk in iter_text_slices(texts))
        ),
    )
    shingles, owners = _find_shingle_owners(shingles, np.repeat(set_id, size))
    hash_range = (shingles >> 32) % n_ranges
    # Sort by owner within each range so that repeated owner ids compress well in the shuffle.
    order = np.argsort(hash_range << 32 | owners.view(np.uint64) >> 32)
    hash_range, fingerprints, owners = (
        hash_range[order],
        shingles[order].astype(np.uint32),
        owners[order],
    )
    range_starts = np.flatnonzero(mark_run_starts(hash_range))
    packed = (
        [chunk.tobytes() for chunk in np.split(values, range_starts)[1:]]
        for values in (fingerprints, owners)
    )
    return hash_range[range_starts], *packed


def _count_exclusive_in_range(parcels: pa.Table) -> pa.Table:
    fingerprints = np.frombuffer(b"".join(parcels["marks"].to_pylist()), np.uint32)
    _, owners = _find_shingle_owners(
        fingerprints, np.frombuffer(b"".join(parcels["holders"].to_pylist()), np.int64)
    )
    set_id, n_exclusive = np.unique(
        owners[owners != MULTIPLE_OWNERS], return_counts=True
    )
    return pa.table({"set_id": set_id, "n_private": n_exclusive})


def _count_sets_per_shingle(holdings: pa.Table) -> pa.Table:
    """Return the postings of shared shingles with ``n_sets``. A per-shingle window would use too much executor heap."""
    _, shingle_idx, n_sets = np.unique(
        holdings["shingle"].to_numpy(), return_inverse=True, return_counts=True
    )
    return holdings.append_column("n_sets", pa.array(n_sets[shingle_idx])).filter(
        n_sets[shingle_idx] > 1
    )
