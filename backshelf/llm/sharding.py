"""Uniform random shuffle into exactly sized shards, using only DataFrame functions.

Under a random permutation of all rows, the row counts sent from each input partition to each output block follow a
hypergeometric distribution. This *communication matrix* is sampled first. Each partition then permutes its own rows
and distributes them according to its row of the matrix, and each block permutes the rows it receives (Gustedt,
"Efficient sampling of random permutations", 2008). No global sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backshelf.operators.joins import broadcast_if_small
from backshelf.scratch import materialize, materialize_with, get_table_size

# The matrix is sampled by recursively bisecting the source partitions, and repartitioned after this many levels.
BISECTIONS_PER_STAGE = 4


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 42) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous ``slot`` within it, with all permutations equally likely.

    Shard sizes differ by at most one, and the larger shards come first. Each shard is built from blocks no larger
    than an average input partition, so even a single shard is built in parallel. The same seed and input partitions
    give the same result. Ranks are materialized before the shuffle, so task retries cannot drop or duplicate rows.

    Assignment ignores row values: nulls, empty or long texts and duplicates are treated like any other row. Existing
    ``shard`` or ``slot`` columns are replaced. Empty input gives empty output, and if there are fewer rows than
    shards, the last shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    payload_cols = [f"value{i}" for i in range(len(df.columns))]
    ranked, metrics = materialize_with(
        df.toDF(*payload_cols)
        .withColumn("lot", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .sortWithinPartitions("lot")
        .selectExpr(
            *payload_cols,
            "spark_partition_id() AS source",
            f"monotonically_increasing_id() % {2**33} AS rank",
        ),
        n_sources="coalesce(max(source), 0) + 1",
    )
    n_rows = get_table_size(ranked).n_rows
    n_sources = metrics["n_sources"]
    blocks_per_shard = -(-n_sources // n_shards)
    n_blocks = n_shards * blocks_per_shard

    def slot_offset_sql(block_idx: str) -> str:
        shard_size = (
            f"({n_rows + n_shards - 1}L - block DIV {blocks_per_shard}) DIV {n_shards}"
        )
        return f"({shard_size}) * ({block_idx}) DIV {blocks_per_shard}"

    block_idx = f"block % {blocks_per_shard}"
    blocks = df.sparkSession.range(n_blocks).toDF("block")
    matrix = sample_communication_matrix(
        ranked.groupBy("source").agg(F.count("*").alias("n")),
        blocks.selectExpr(
            "block",
            f"{slot_offset_sql(f'{block_idx} + 1')} - {slot_offset_sql(block_idx)} AS n",
        ),
        n_sources,
        seed,
    )

    # Bucket ranks into pages of roughly one matrix cell each, so rows can be matched to cells with an equi-join.
    page_size = max(n_rows // (n_sources * n_blocks), 1)
    pages_sql = f"explode(sequence(first_rank DIV {page_size}, (first_rank + n - 1) DIV {page_size})) AS page"
    routing_table = materialize(matrix.selectExpr("*", pages_sql))
    routed = (
        ranked.withColumn("page", F.expr(f"rank DIV {page_size}"))
        .join(broadcast_if_small(routing_table), ["source", "page"])
        .filter("rank BETWEEN first_rank AND first_rank + n - 1")
    )
    block_window = Window.partitionBy("block").orderBy(
        F.xxhash64(F.lit(seed), "source", "rank"), "source", "rank"
    )
    shard = F.expr(f"int(block DIV {blocks_per_shard})")
    slot = F.expr(slot_offset_sql(block_idx)) + F.row_number().over(block_window) - 1
    return routed.select(*payload_cols, shard, slot).toDF(*df.columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new Parquet directory ``shard=<number>``, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    sources: DataFrame, blocks: DataFrame, n_sources: int, seed: int
) -> DataFrame:
    """Sample the number of rows each source sends to each block, given both marginal totals.

    ``sources`` has ``source`` (below ``n_sources``) and ``n``; ``blocks`` has ``block`` and ``n``. Each non-empty cell
    becomes a row of ``source``, ``block``, ``n`` and ``first_rank``, the row count its source sends to earlier blocks.

    The sources are bisected recursively: the first half samples from the blocks without replacement and the second
    half gets the remainder. A task holds only the marginals of some sources, never the full matrix.
    """
    marginals = sources.selectExpr("struct(source, n) AS sender").unionByName(
        blocks.filter("n > 0").selectExpr("struct(block, n) AS cell"),
        allowMissingColumns=True,
    )
    groups = marginals.selectExpr(
        "sort_array(collect_list(sender)) AS senders",
        "sort_array(collect_list(cell)) AS cells",
    ).filter("size(senders) > 0")

    def subgroup_sql(senders: str, n: str) -> str:
        cells = f"zip_with(cells, drawn, (cell, x) -> named_struct('block', cell.block, 'n', {n}))"
        return f"named_struct('senders', {senders}, 'cells', filter({cells}, cell -> cell.n > 0))"

    midpoint = "int(size(senders) DIV 2)"
    left = f"slice(senders, 1, {midpoint})"
    right = f"slice(senders, {midpoint} + 1, size(senders))"
    for level in range(1, (n_sources - 1).bit_length() + 1):
        sample = _multivariate_hypergeometric_sql(
            "urn", _array_sum_sql(f"{left}.n"), f"{seed}L, {level}, senders[0].source"
        )
        groups = (
            groups.selectExpr("*", "explode(array(cells.n)) AS urn")
            .selectExpr("senders", "cells", f"explode(array({sample})) AS drawn")
            .selectExpr(
                f"inline(array({subgroup_sql(left, 'x')}, {subgroup_sql(right, 'cell.n - x')}))"
            )
            .filter("size(senders) > 0")
        )
        if level % BISECTIONS_PER_STAGE == 0:
            groups = groups.repartition(F.expr("senders[0].source"))
    cells = groups.selectExpr("senders[0].source AS source", "inline(cells)")
    return cells.selectExpr(
        "*", "sum(n) OVER (PARTITION BY source ORDER BY block) - n AS first_rank"
    )


def _multivariate_hypergeometric_sql(counts: str, n_draws: str, seed: str) -> str:
    """Build SQL that samples how many of ``n_draws`` items fall in each category of ``counts``, by bisection."""
    depth = f"int(ceil(log2(size({counts}))))"
    left, right = (
        _array_sum_sql(f"slice({counts}, (2 * part + {side}) * width + 1, width)")
        for side in (0, 1)
    )
    left_draws = _hypergeometric_sql(left, right, "n_drawn", f"{seed}, width, part")
    halves = _let_binding_sql(
        "from_left", left_draws, "array(from_left, n_drawn - from_left)"
    )
    widths = f"transform(sequence({depth}, 0), power -> shiftleft(1, power))"
    split_fn = (
        f"(parts, width) -> flatten(transform(parts, (n_drawn, part) -> {halves}))"
    )
    return (
        f"slice(aggregate({widths}, array({n_draws}), {split_fn}), 1, size({counts}))"
    )


def _hypergeometric_sql(n_good: str, n_bad: str, n_draws: str, seed: str) -> str:
    """Build SQL that samples the number of successes in ``n_draws`` draws without replacement.

    Each outcome's log-probability is computed from the previous one, and the Gumbel-max trick gives an exact sample.
    Outcomes more than 10 standard deviations plus 20 from the mean are skipped: their total probability is below
    the resolution of a random double.
    """
    p_success = "(balls.good / greatest(balls.good + balls.bad, 1))"
    population_correction = f"(1 - {n_draws} / (balls.good + balls.bad + 1))"
    max_deviation = f"(10 * sqrt({n_draws} * {p_success} * (1 - {p_success}) * {population_correction}) + 20)"
    lower_bound = f"greatest(0, {n_draws} - balls.bad, floor({n_draws} * {p_success} - {max_deviation}))"
    upper_bound = (
        f"least({n_draws}, balls.good, ceil({n_draws} * {p_success} + {max_deviation}))"
    )
    log_ratio = f"ln((balls.good - k) / (k + 1) * ({n_draws} - k) / (balls.bad - {n_draws} + k + 1))"
    gumbel_noise = (
        f"-ln(-ln((shiftrightunsigned(xxhash64({seed}, k), 12) + 0.5D) / {2**52}))"
    )
    initial_state = "named_struct('log_p', 0D, 'best', named_struct('score', double('-inf'), 'k', 0L))"
    best = f"greatest(state.best, named_struct('score', state.log_p + {gumbel_noise}, 'k', k))"
    merge_fn = f"(state, k) -> named_struct('log_p', state.log_p + {log_ratio}, 'best', {best})"
    sample = f"aggregate(sequence({lower_bound}, {upper_bound}), {initial_state}, {merge_fn}).best.k"
    return _let_binding_sql(
        "balls", f"named_struct('good', {n_good}, 'bad', {n_bad})", sample
    )


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0L, (total, number) -> total + number)"


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
