"""Pack tokenized documents into as few fixed-size training sequences as possible, splitting only oversized ones.

Spark tokenizes the documents and aggregates chunk lengths into a histogram of at most ``capacity`` bins. Solving the
configuration program on that histogram (see `backshelf.llm.configurations`) yields a plan whose size depends only on
the capacity. Each chunk is then assigned a position in the plan by its rank among chunks of the same length.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from backshelf.llm.batches import BATCH_BYTES, map_texts
from backshelf.llm.configurations import Configuration, plan_packing
from backshelf.llm.token_ids import WordCachingEncoder, get_token_byte_lengths
from backshelf.llm.words import positions_in_group, group_indices
from backshelf.operators.joins import broadcast_if_small
from backshelf.scratch import literal_table, materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize, chunk and pack documents, returning one row per chunk.

    Each document is encoded as its token IDs followed by ``end_id``. Only documents longer than ``capacity`` are
    split, and all chunks but the first are full. Each row has ``doc_id``, the chunk index ``piece``, its ``start`` in
    the document, its ``length``, its ``token_ids`` as little-endian 32-bit integers, its ``sequence_id`` and its
    ``offset`` in that sequence. ``tokenizer_path`` is a local ``tokenizers`` file; the default is loaded from the
    directory in the ``TOKENIZER_DIR`` environment variable.

    A null or empty text is encoded as ``end_id`` alone. Every row is packed as a separate document, including
    duplicates and rows with a null ID. Chunks of equal length are interchangeable. Other columns are ignored, and
    empty input produces an empty result.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse their copy of a broadcast variable, so the cache of encoded words persists across tasks.
    encoder_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, get_token_byte_lengths(tokenizer), [])
    )
    chunks = map_texts(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        partial(
            _tokenize_and_chunk, shared=encoder_state, capacity=capacity, end_id=end_id
        ),
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
        BATCH_BYTES,
    )
    return assign_chunks_to_sequences(chunks, capacity)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset``. Every ``length`` must be between 1 and ``capacity``."""
    indexed_chunks = materialize(
        chunks.sortWithinPartitions("length").selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    # A run is the chunks of one length in one partition. Deriving ranks from runs avoids shuffling chunks by length.
    runs = materialize(
        indexed_chunks.groupBy("_part", "length").agg(
            F.expr("min(_serial) AS first"), F.expr("count(*) AS n")
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
    for length, n_chunks in runs.groupBy(valid_length).sum("n").collect():
        histogram[length] = n_chunks
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    placements = _build_placement_table(chunks.sparkSession, plan_packing(histogram))
    run_placements = materialize(
        runs.withColumn(
            "n_before", F.expr("sum(n) OVER (PARTITION BY length ORDER BY _part) - n")
        )
        .join(broadcast_if_small(placements), "length")
        .filter("first_rank < n_before + n AND n_before < first_rank + _n_seats")
        .withColumn("_first_serial", F.expr("first - n_before + first_rank"))
        .drop("first", "n", "n_before", "first_rank")
    )
    return (
        indexed_chunks.join(broadcast_if_small(run_placements), ["_part", "length"])
        .withColumn("_seat", F.expr("_serial - _first_serial"))
        .filter("_seat >= 0 AND _seat < _n_seats")
        .select(
            *chunks.columns,
            F.expr("_first_sequence + _seat DIV _copies AS sequence_id"),
            F.expr("_first_offset + _seat % _copies * length AS offset"),
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and the ``doc_ids`` and start ``offsets`` of its chunks."""
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_chunk(
    texts: pa.Array, doc_id: pa.Array, shared: Broadcast, capacity: int, end_id: int
) -> tuple:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids, n_tokens = WordCachingEncoder(*shared.value).encode(texts)
    ids = np.insert(ids, np.cumsum(n_tokens), end_id)
    n_chunks = n_tokens // capacity + 1
    first_chunk_length = n_tokens % capacity + 1
    row_idx = group_indices(n_chunks)
    chunk_idx = positions_in_group(n_chunks)
    length = np.where(chunk_idx == 0, first_chunk_length[row_idx], capacity)
    start = first_chunk_length[row_idx] + chunk_idx * capacity - length
    byte_offsets = (4 * np.append(0, np.cumsum(length))).astype(np.int32)
    token_ids = pa.Array.from_buffers(
        pa.binary(), len(row_idx), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    return doc_id.take(row_idx), chunk_idx, start, length, token_ids


def _build_placement_table(
    spark: SparkSession, plan: Counter[Configuration]
) -> DataFrame:
    """Return the range of chunk ranks, first sequence and first offset for each length in each configuration."""
    rows = []
    n_assigned = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, group in groupby(configuration):
            n_per_sequence = len(list(group))
            rows.append(
                (
                    length,
                    n_assigned[length],
                    n_per_sequence * n_sequences,
                    n_per_sequence,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] += n_per_sequence * n_sequences
            offset += n_per_sequence * length
        first_sequence += n_sequences
    columns = (
        "length",
        "first_rank",
        "_n_seats",
        "_copies",
        "_first_sequence",
        "_first_offset",
    )
    return literal_table(spark, rows, ", ".join(f"{name} bigint" for name in columns))
