"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so exact duplicates add no comparisons.
2. Prune sets whose prefix, under any ordering, contains only shingles that no other set has, as they cannot match.
   This eliminates most sets.
3. Index the remaining sets by their prefix tokens in the first global ordering. Tokens with the same minimum set ID
   form one *neighbourhood*, so near-duplicates are compared a few times rather than once per token.
4. Split neighbourhoods into bounded *tiles*. Each tile intersects the prefix filters of all orderings and verifies
   the remaining pairs; see `backshelf.llm.prefix_filter`. Candidate pairs are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.llm.components import connected_components, replace_with_roots
from backshelf.llm.prefix_filter import Tile
from backshelf.llm.shingles import (
    count_exclusive_shingles,
    find_shared_tokens,
    with_set_ids,
)
from backshelf.llm.tables import (
    select_keyed_texts,
    unique_column_name,
    join_document_results,
)
from backshelf.operators.joins import broadcast_if_small, skew_aware_join
from backshelf.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with,
    get_table_size,
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity >= ``threshold``.

    ``n_orders`` is the number of global token orderings. A tile contains two blocks, each limited to roughly
    ``block_sets`` sets or ``block_tokens`` tokens. These three settings affect performance only, not the result.

    The threshold is inclusive and texts are never truncated. Null texts, texts without words and rows with a null
    ``doc_id`` never match. Rows that share an ID are each compared using their own text.
    Empty input produces an empty result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    block_sets: int = 400
    block_tokens: int = 250_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_orders, self.block_sets) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the other settings must be positive"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected ID) for each input row."""
        return materialize_with_cleanup(
            docs.sparkSession, lambda: self._components(docs).drop("text_hash")
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate by keeping one copy of the lowest-ID document in each component, with all its columns."""

        def find_duplicates() -> DataFrame:
            return (
                _filter_joinable_docs(self._components(docs))
                .groupBy("doc_id", "text_hash")
                .agg(
                    F.expr("bool_or(doc_id = component_id) AS is_first"),
                    F.count("*").alias("n_rows"),
                )
                .filter("NOT is_first OR n_rows > 1")
            )

        duplicates = materialize_with_cleanup(docs.sparkSession, find_duplicates)
        is_first_col = unique_column_name(docs, "is_first")
        flagged = join_document_results(
            docs, duplicates, lambda results: {is_first_col: results["is_first"]}
        )
        deduplicated = flagged.filter(F.col(is_first_col).isNull())
        if not duplicates.filter("is_first").isEmpty():
            deduplicated = deduplicated.union(
                flagged.filter(is_first_col).dropDuplicates(["doc_id", "text"])
            )
        return deduplicated.drop(is_first_col)

    def links(self, docs: DataFrame) -> DataFrame:
        """Return the matching pairs as ``doc_a`` < ``doc_b``, with their ``jaccard`` similarity.

        Documents with identical sets are represented by their smallest ID, and the others are paired only with it.
        A cluster of mutual near-duplicates produces a row for every pair, so prefer `components` for deduplication.
        """
        threshold = self._fraction
        n_orders = self.n_orders

        def find_tile_pairs(rows: pa.Table) -> pa.Table:
            return Tile(rows, threshold, n_orders).every_link()

        def find_pairs() -> DataFrame:
            rows, sets, tokens = self._prepare(docs)
            members = self._neighbourhoods(tokens).selectExpr(
                "*", "n_blocks AS n_open", "false AS is_settled"
            )
            tiles = self._with_tokens(
                _replicate_to_block_pairs(members), tokens
            ).groupBy("pivot", "tile")
            set_pairs = materialize(
                tiles.applyInArrow(
                    find_tile_pairs, "a bigint, b bigint, jaccard double"
                )
            )
            set_to_doc = sets.selectExpr("set_id AS node", "doc_id AS root")
            exact_pairs = replace_with_roots(
                _filter_joinable_docs(rows).selectExpr(
                    "set_id AS a", "doc_id AS b", "1D AS jaccard"
                ),
                set_to_doc,
                "a",
            )
            doc_pairs = (
                replace_with_roots(
                    replace_with_roots(set_pairs, set_to_doc, "a"), set_to_doc, "b"
                )
                .unionByName(exact_pairs)
                .filter("a != b")
            )
            return doc_pairs.selectExpr(
                "least(a, b) AS doc_a", "greatest(a, b) AS doc_b", "jaccard"
            ).distinct()

        return materialize_with_cleanup(docs.sparkSession, find_pairs)

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _components(self, docs: DataFrame) -> DataFrame:
        rows, sets, tokens = self._prepare(docs)
        roots = self._connect(self._neighbourhoods(tokens), tokens)
        set_roots = replace_with_roots(
            sets.selectExpr("set_id", "doc_id", "n_rows", "set_id AS root"),
            roots,
            "root",
        )
        component_stats = materialize(
            set_roots.groupBy("root")
            .agg(F.min("doc_id").alias("first_id"), F.sum("n_rows").alias("n_members"))
            .filter("n_members > 1")
        )
        set_components = skew_aware_join(
            set_roots,
            component_stats,
            "root",
            spread_by="set_id",
            counted_in="n_members",
        )
        set_components = materialize(
            set_components.select("set_id", "first_id", "n_rows")
        )
        joined = skew_aware_join(
            _filter_joinable_docs(rows),
            set_components,
            "set_id",
            "left",
            spread_by="doc_id",
            counted_in="n_rows",
        )
        unjoinable = rows.filter("n_shingles = 0 OR doc_id IS NULL")
        return joined.unionByName(unjoinable, allowMissingColumns=True).selectExpr(
            "doc_id",
            "text_hash",
            "n_shingles",
            "coalesce(first_id, doc_id) AS component_id",
        )

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows with their set IDs, the distinct sets with their first row, and the candidates' tokens."""
        texts = select_keyed_texts(docs)
        rows, totals = materialize_with(
            with_set_ids(texts, self.shingle_words).drop("text"),
            n_shingles="coalesce(sum(n_shingles), 0)",
        )
        agg_exprs = (
            "min(doc_id) AS doc_id",
            "min_by(text_hash, doc_id) AS text_hash",
            "count(*) AS n_rows",
        )
        distinct_sets = (
            _filter_joinable_docs(rows)
            .groupBy("set_id", "n_shingles")
            .agg(*map(F.expr, agg_exprs))
        )
        exclusive_counts = count_exclusive_shingles(
            texts, self.shingle_words, totals["n_shingles"]
        )
        sets = materialize(
            distinct_sets.join(exclusive_counts, "set_id", "left").fillna(
                0, "n_private"
            )
        )

        numerator, denominator = self._fraction.as_integer_ratio()
        min_overlap = (
            f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        candidates = sets.filter(f"n_shingles - n_private >= {min_overlap}").select(
            "doc_id", "text_hash"
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidates), ["doc_id", "text_hash"], "left_semi"
        )

        def rank_tokens() -> DataFrame:
            tokens = find_shared_tokens(candidate_texts.distinct(), self.shingle_words)
            prefix_length = F.expr(f"int(size(tokens) - {min_overlap} + 1)")
            return tokens.withColumn("prefix_length", prefix_length).filter(
                "prefix_length > 0"
            )

        return rows, sets, materialize_with_cleanup(docs.sparkSession, rank_tokens)

    def _neighbourhoods(self, tokens: DataFrame) -> DataFrame:
        """Return each ``pivot`` with its members' ``set_id`` and ``load`` (in blocks) and its total ``n_blocks``."""
        load_expr = f"least(1D, greatest(1 / {self.block_sets}, n_shingles / {self.block_tokens})) AS load"
        postings = tokens.selectExpr(
            "set_id", load_expr, "explode(slice(tokens, 1, prefix_length)) AS token"
        )
        pivots = materialize(
            postings.groupBy("token")
            .agg(F.expr("min(set_id) AS pivot"), F.expr("count(*) AS n"))
            .filter("n > 1")
        )
        pivot_postings = skew_aware_join(
            postings, pivots, "token", spread_by="set_id", counted_in="n"
        )
        members = materialize(
            pivot_postings.select("pivot", "set_id", "load").distinct()
        )
        sizes = members.groupBy("pivot").agg(
            F.expr("ceil(sum(load)) AS n_blocks"), F.expr("count(*) AS n")
        )
        return skew_aware_join(
            members, materialize(sizes), "pivot", spread_by="set_id", counted_in="n"
        ).drop("n")

    def _connect(self, members: DataFrame, tokens: DataFrame) -> DataFrame:
        """Find the component root of every matched set, without comparing sets that are already connected.

        The first pass hashes each member to up to two tiles of its neighbourhood. This takes linear time, resolves
        single-block neighbourhoods, and connects most of a large near-duplicate cluster. The second pass compares
        the members outside their neighbourhood's largest component with all the others, so no match is missed.
        """
        tiles_expr = "array_distinct(transform(array(1, 2), draw -> pmod(xxhash64(pivot, set_id, draw), n_blocks)))"
        tile_members = members.selectExpr(
            "pivot", "set_id", "set_id AS component", f"explode({tiles_expr}) AS tile"
        )
        roots = connected_components(self._merges(tile_members, tokens))

        multi_block_members = members.filter("n_blocks > 1").selectExpr(
            "pivot", "set_id", "load", "set_id AS component"
        )
        multi_block_members = replace_with_roots(
            multi_block_members, roots, "component"
        )
        unresolved_pivots = materialize(
            multi_block_members.groupBy("pivot", "component")
            .agg(F.sum("load").alias("load"))
            .groupBy("pivot")
            .agg(
                F.expr("max_by(component, load) AS largest"),
                F.expr("ceil(sum(load) - max(load)) AS n_open"),
                F.expr("ceil(sum(load) - max(load)) + ceil(max(load)) AS n_blocks"),
            )
            .filter("n_open > 0")
        )
        if not get_table_size(unresolved_pivots).n_rows:
            return roots
        remaining = skew_aware_join(
            multi_block_members, unresolved_pivots, "pivot", spread_by="set_id"
        )
        edges = self._merges(
            _replicate_to_block_pairs(
                remaining.withColumn("is_settled", F.expr("component = largest"))
            ),
            tokens,
        )
        second_pass_roots = connected_components(edges)
        return materialize(
            replace_with_roots(roots, second_pass_roots, "root").unionByName(
                second_pass_roots
            )
        )

    def _merges(self, tile_members: DataFrame, tokens: DataFrame) -> DataFrame:
        threshold = self._fraction
        n_orders = self.n_orders

        def find_merge_edges(rows: pa.Table) -> pa.Table:
            return Tile(rows, threshold, n_orders).merges(rows["component"].to_numpy())

        tiles = self._with_tokens(
            tile_members.select("pivot", "tile", "set_id", "component"), tokens
        )
        return materialize(
            tiles.groupBy("pivot", "tile").applyInArrow(
                find_merge_edges, "a bigint, b bigint"
            )
        )

    @staticmethod
    def _with_tokens(tile_members: DataFrame, tokens: DataFrame) -> DataFrame:
        return tokens.join(broadcast_if_small(materialize(tile_members)), "set_id")


def _filter_joinable_docs(rows: DataFrame) -> DataFrame:
    return rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")


def _replicate_to_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate members to one ``tile`` per block pair, skipping pairs in which both blocks are resolved.

    Members with ``is_settled`` are hashed to blocks in ``[n_open, n_blocks)``, and the rest to ``[0, n_open)``.
    """
    hash_expr = "xxhash64(pivot, set_id)"
    block_expr = f"if(is_settled, n_open + pmod({hash_expr}, n_blocks - n_open), pmod({hash_expr}, n_open)) AS block"
    partner_expr = (
        "explode(sequence(0, if(is_settled, n_open, n_blocks) - 1)) AS partner"
    )
    tile_id = F.expr("least(block, partner) * n_blocks + greatest(block, partner)")
    return members.selectExpr("*", block_expr, partner_expr).withColumn("tile", tile_id)
