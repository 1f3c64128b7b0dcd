"""Exact Jaccard similarity self-join on word shingles, and the near-duplicate clusters it produces.

Texts are split on ASCII whitespace, with A-Z lowercased. A text's set is its distinct shingles, or its whole word
sequence if that is shorter than one shingle. A null or wordless text has an empty set and matches nothing, and neither
does a row with a null id. Rows with the same id form one document, which can match through any of their texts. Shingles
are compared by 64-bit hash, so the collision probability for a pair of 10,000-word texts is below 1 in 10^10.

Candidates come from ``segment_index`` and are all verified against the full sets. Identical texts are deduplicated
before matching. Sets that probe only short posting lists are paired directly. The rest are grouped into *families*
around a common subset, and families that share a posting list are compared block by block, so a long posting list is
never exploded into pairs. If that would take more than linear work, ``crowds`` first prefix-filters the sets using a
second partition of their tokens.

Each text is loaded whole regardless of length and uses tens of times its size in Python worker memory. An empty table
yields no rows. Other columns are ignored or passed through, whatever their names.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    unhex,
)

from jobmart.llm.batches import to_list_array, from_lists, apply_text_udf, sanitize_text
from jobmart.llm.bounded import broadcast_if_small, anti_join_keys
from jobmart.llm.crowds import prefix_filter
from jobmart.llm.segment_index import compute_band_stats, build_probe_plans
from jobmart.llm.segments import (
    SizeBands,
    compute_intersection_sizes,
    compute_shingle_sets,
)
from jobmart.operators.components import contract_to_stars, connected_components
from jobmart.sources.workspace import stage

# Approximate tokens per family block. Each set has a minimum weight, which also bounds the number of sets per block.
BLOCK_TOKENS, _LEAST_SET_TOKENS = 1 << 18, 512
# Apply prefix filtering first if the average set would be replicated to more than this many tiles.
MAX_TILES_PER_SET = 4


class JaccardJoin:
    """Links documents whose shingle sets have ``100 * intersection >= percent * union``. The index is built on init."""

    def __init__(
        self,
        docs: DataFrame,
        percent: int = 80,
        shingle_words: int = 5,
        block_tokens: int = BLOCK_TOKENS,
    ):
        self._percent = percent
        self._block_tokens = block_tokens
        bands = SizeBands(percent)
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        self._documents = stage(compute_band_stats(texts, bands, shingle_words))

        mask_cols = ["open_bands", "crowded_bands"]
        digest = unhex(sha2("text", 256))
        candidate_docs = broadcast_if_small(
            self._documents.where("open_bands != 0").select("doc_id", *mask_cols)
        )
        self._unsettled = stage(
            texts.select("doc_id", digest.alias("digest")).join(
                candidate_docs, "doc_id"
            )
        )
        agg_exprs = [
            F.min("doc_id").alias("doc_id"),
            *(bit_or(mask).alias(mask) for mask in mask_cols),
        ]
        self._originals = stage(self._unsettled.groupBy("digest").agg(*agg_exprs))

        tokens = apply_text_udf(
            partial(_hash_shingles, length=shingle_words), "array<bigint>", "text"
        ).alias("tokens")
        sets = texts.join(broadcast_if_small(self._originals), "doc_id").where(
            digest == col("digest")
        )
        self._sets = stage(
            sets.select("doc_id", *mask_cols, tokens).withColumn(
                "set_no", monotonically_increasing_id()
            )
        )
        self._plans = stage(build_probe_plans(self._sets, bands))

        anchored = self._plans.where("anchor IS NOT NULL")
        pivots = anchored.groupBy("anchor").agg(
            max_by("set_no", "typicality").alias("family")
        )
        self._members = stage(anchored.join(stage(pivots), "anchor"))
        self._neighbours = stage(
            _join_posting_lists(self._members, self._members, "family")
        )

    def copies(self) -> DataFrame:
        """Return each exact duplicate's ``doc_id`` and its ``original_id``, the smallest id with the same text."""
        originals = self._originals.select("digest", col("doc_id").alias("original_id"))
        duplicates = self._unsettled.join(broadcast_if_small(originals), "digest")
        return duplicates.where("doc_id != original_id").select("doc_id", "original_id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of originals as ``doc_id``, a larger ``other_id`` and their ``similarity``.

        The number of pairs is quadratic in the near duplicates of a text; ``components`` avoids enumerating them.
        """
        members = self._members.select(
            "set_no", "size", "family", lit(False).alias("core")
        )
        tiles, prefix_candidates = self._crowd_work(
            members, self._neighbours.withColumn("united", lit(False))
        )
        schema = "doc_id bigint, other_id bigint, similarity double"
        edges = tiles.applyInArrow(
            _make_tile_verifier(self._percent, spanning=False), schema
        )
        edges = edges.unionByName(
            self._verified(self._rare_candidates().union(prefix_candidates)).select(
                edges.columns
            )
        )
        pair_cols = [
            least("doc_id", "other_id").alias("doc_id"),
            greatest("doc_id", "other_id").alias("other_id"),
        ]
        return (
            edges.where("doc_id != other_id")
            .groupBy(*pair_cols)
            .agg(F.max("similarity").alias("similarity"))
        )

    def components(self) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` (the smallest connected id) and ``n_rows`` per distinct ``doc_id``.

        A family's pivot is its most typical set, and the members that match the pivot form its *core*. Cores with the
        same or matching pivots are already connected and are not compared, so true near duplicates take linear work.
        """
        pivot_pairs = self._members.select(*_ordered_pair("set_no", "family"))
        edges = stage(
            self._verified(
                self._rare_candidates()
                .union(pivot_pairs)
                .union(self._neighbours)
                .distinct()
            )
        )
        linked_pairs = broadcast_if_small(
            edges.select("one", "other", lit(True).alias("linked"))
        )
        join_keys = ["one", "other"]
        is_connected = expr("one = other OR linked IS NOT NULL")
        members = self._members.select(
            "set_no", "size", "family", *_ordered_pair("set_no", "family")
        )
        members = members.join(linked_pairs, join_keys, "left").select(
            "set_no", "size", "family", is_connected.alias("core")
        )
        neighbours = self._neighbours.join(linked_pairs, join_keys, "left").withColumn(
            "united", is_connected
        )
        tiles, prefix_candidates = self._crowd_work(members, neighbours)
        spanning_edges = tiles.applyInArrow(
            _make_tile_verifier(self._percent, spanning=True),
            "node bigint, root bigint",
        )
        edges = edges.union(self._verified(prefix_candidates)).select(
            "doc_id", "other_id"
        )
        roots = connected_components(spanning_edges.union(edges).union(self.copies()))
        docs_with_roots = self._documents.join(
            roots, col("doc_id") == col("node"), "left"
        )
        return docs_with_roots.select(
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
            "n_rows",
        )

    def _rare_candidates(self) -> DataFrame:
        return _join_posting_lists(
            self._plans.where("anchor IS NULL"), self._plans, "set_no"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate set pairs that meet the threshold, with their document ids and similarity."""
        left = self._sets.selectExpr("set_no AS one", "doc_id", "tokens")
        right = self._sets.selectExpr(
            "set_no AS other", "doc_id AS other_id", "tokens AS other_tokens"
        )
        pairs = candidates.where("one != other").join(left, "one").join(right, "other")
        # A generator stops Spark from recomputing the intersection in the filter and in every column that uses it.
        pairs = pairs.select(
            "*",
            expr(
                "explode(array(bigint(size(array_intersect(tokens, other_tokens))))) shared"
            ),
        )
        union_size = size("tokens") - col("shared") + size("other_tokens")
        matches = pairs.where(100 * col("shared") >= self._percent * union_size)
        return matches.select(
            "one",
            "other",
            "doc_id",
            "other_id",
            (col("shared") / union_size).alias("similarity"),
        )

    def _crowd_work(
        self, members: DataFrame, neighbours: DataFrame
    ) -> tuple[GroupedData, DataFrame]:
        """Return the tiles and candidate pairs that together cover every match still needed between members."""
        weight = greatest("size", lit(_LEAST_SET_TOKENS))
        members = self._within_reach(members).distinct()
        members = stage(
            members.withColumns(
                {"part": expr("2 * family + int(core)"), "weight": weight}
            )
        )
        roles = self._roles(members, neighbours)
        candidates = self._neighbours.limit(0)
        replicated_weights = roles.selectExpr(
            "weight * if(hosts, columns, rows) AS excess"
        )
        excess = (
            replicated_weights.union(members.select(-MAX_TILES_PER_SET * col("weight")))
            .agg(F.sum("excess"))
            .first()[0]
        )
        if (excess or 0) > 0:
            candidates, unresolved_sets = prefix_filter(self._with_needs(members))
            members = stage(members.join(unresolved_sets, "set_no", "left_semi"))
            roles = self._roles(members, neighbours)
        return self._tiles(members, roles), candidates

    def _with_needs(self, members: DataFrame) -> DataFrame:
        """Return each member's set with its ``crowd`` size and the overlap ``needed`` to match the smallest set there."""
        percent = self._percent
        min_overlap = f"greatest(({percent} * (size + smallest) - 1) div {100 + percent}, ({percent} * size - 1) div 100) + 1"
        thresholds = members.groupBy("set_no").agg(
            F.min(expr(min_overlap)).alias("needed"), F.max("crowd").alias("crowd")
        )
        return self._sets.select("set_no", "tokens").join(
            broadcast_if_small(stage(thresholds)), "set_no"
        )

    def _within_reach(self, members: DataFrame) -> DataFrame:
        """Drop members whose similarity upper bound against the sets in neighbouring families is below the threshold.

        Adds ``crowd``, the number of those sets, and ``smallest``, their minimum size. Tokens unique to one member
        count towards every union and no intersection. This prunes most texts generated from a shared template and most
        heavily edited copies, each of which would otherwise be compared with every neighbouring set.
        """
        sets = self._sets.join(
            broadcast_if_small(self._members.select("set_no")), "set_no", "left_semi"
        )
        tokens = sets.select("set_no", explode("tokens").alias("token"))
        token_counts = tokens.groupBy("token").agg(
            count("*").alias("n"), F.max("set_no").alias("set_no")
        )
        unique_counts = (
            token_counts.where("n = 1").groupBy("set_no").agg(count("*").alias("own"))
        )
        families = self._members.groupBy(col("family").alias("other"))
        family_stats = families.agg(
            F.min("size").alias("size"), count("*").alias("sets")
        )
        adjacency = self._neighbours.selectExpr(
            "stack(2, one, other, other, one) AS (family, other)"
        ).distinct()
        adjacency = adjacency.join(family_stats, "other").groupBy("family")
        neighbour_stats = stage(
            adjacency.agg(F.min("size").alias("smallest"), F.sum("sets").alias("crowd"))
        )
        members_with_stats = (
            members.join(neighbour_stats, "family")
            .join(unique_counts, "set_no", "left")
            .fillna(0, ["own"])
        )
        return members_with_stats.where(
            f"100 * (size - own) >= {self._percent} * (smallest + own)"
        ).drop("own")

    def _roles(self, members: DataFrame, neighbours: DataFrame) -> DataFrame:
        """Assign each family ``part`` to its comparison grids, each a ``grid`` of ``rows`` by ``columns`` blocks.

        A family has up to two parts: its core and its remaining members. When two parts must be compared, the one with
        the larger weight is the host (``hosts`` is true) and the other is the guest. All guests of a host share blocks.
        """
        parts = members.groupBy("family", "part", "core").agg(
            F.sum("weight").alias("weight")
        )
        parts = parts.select("family", struct("weight", "part", "core"))
        part_pairs = neighbours.join(parts.toDF("one", "a"), "one").join(
            parts.toDF("other", "b"), "other"
        )
        part_pairs = part_pairs.where(
            "NOT (united AND a.core AND b.core) AND (one != other OR a <= b)"
        )
        part_pairs = stage(
            part_pairs.selectExpr("greatest(a, b) AS host", "least(a, b) AS guest")
        )

        def count_blocks(weight: Column) -> Column:
            return ceil(weight / self._block_tokens)

        grids = part_pairs.groupBy("host").agg(
            count_blocks(F.sum("guest.weight")).alias("columns")
        )
        grids = grids.withColumn("rows", count_blocks(col("host.weight")))
        grid_cols = ["host.part AS grid", "rows", "columns"]
        host_roles = grids.selectExpr(
            "host.part", "host.weight", "true AS hosts", *grid_cols
        )
        return host_roles.union(
            part_pairs.join(grids, "host").selectExpr(
                "guest.part", "guest.weight", "false", *grid_cols
            )
        )

    def _tiles(self, members: DataFrame, roles: DataFrame) -> GroupedData:
        """Group the sets still to be compared into tiles, each with one host block and one guest block."""
        assignments = stage(
            members.select("set_no", "part").join(roles.drop("weight"), "part")
        )
        assignments = self._sets.join(
            broadcast_if_small(assignments), "set_no"
        ).selectExpr(
            "*",
            "pmod(xxhash64(set_no), if(hosts, rows, columns)) AS own",
            "explode(sequence(0, if(hosts, columns, rows) - 1)) AS each",
        )
        tile_keys = [
            "grid",
            "if(hosts, own, each) AS row",
            "if(hosts, each, own) AS column",
        ]
        return assignments.selectExpr(*tile_keys, "hosts", "doc_id", "tokens").groupBy(
            "grid", "row", "column"
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per connected component: the one with the smallest id, breaking ties by the greatest text.

    Wordless texts and rows with a null id belong to no component and are all kept. The schema is unchanged.
    """
    components = JaccardJoin(docs, percent, shingle_words).components()
    components = stage(components.where("component_id < doc_id OR n_rows > 1"))
    unique_docs = anti_join_keys(docs, col("doc_id"), components.select("doc_id"))
    duplicate_ids = components.where("component_id = doc_id").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = docs.select("doc_id", "text", struct("*").alias("row")).join(
        broadcast_if_small(duplicate_ids), "doc_id"
    )
    return unique_docs.union(
        duplicate_rows.groupBy("doc_id")
        .agg(max_by("row", sanitize_text()).alias("row"))
        .select("row.*")
    )


def _hash_shingles(texts: pa.Array, length: int) -> pa.Array:
    tokens, sizes = compute_shingle_sets(texts, length)
    return to_list_array(tokens.view(np.int64), sizes)


def _ordered_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("one"),
        greatest(left_col, right_col).alias("other"),
    ]


def _join_posting_lists(
    probe_df: DataFrame, index_df: DataFrame, id_col: str
) -> DataFrame:
    """Return pairs of sets or families (``one <= other``) where either probes a posting list containing the other."""
    probes = probe_df.select(
        col(id_col).alias("prober"), explode("probes").alias("list")
    )
    postings = index_df.select(
        col(id_col).alias("listed"), explode("postings").alias("list")
    )
    if id_col == "family":
        probes = probes.distinct()
        postings = postings.distinct()
    # Force a sort-merge join: Spark underestimates the size of exploded output and must not broadcast it.
    return (
        probes.join(postings.hint("merge"), "list")
        .select(*_ordered_pair("prober", "listed"))
        .distinct()
    )


def _make_tile_verifier(percent: int, spanning: bool):
    """Return a function that finds all of a tile's edges or, if ``spanning``, just enough to preserve connectivity."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        host_sets = tile.filter(tile["hosts"])
        guest_sets = tile.filter(pc.invert(tile["hosts"]))
        left = from_lists(host_sets["tokens"])
        right = from_lists(guest_sets["tokens"])
        intersection_sizes = compute_intersection_sizes(left, right)
        union_sizes = left[1][:, None] + right[1] - intersection_sizes
        rows, columns = match_indices = np.nonzero(
            100 * intersection_sizes >= percent * union_sizes
        )
        edges = {
            "doc_id": host_sets["doc_id"].take(rows),
            "other_id": guest_sets["doc_id"].take(columns),
        }
        if spanning:
            return pa.table(contract_to_stars(pa.table(edges)))
        return pa.table(
            edges
            | {
                "similarity": intersection_sizes[match_indices]
                / union_sizes[match_indices]
            }
        )

    return verify_tile
