"""Prefix filtering for dense clusters of sets, such as pages generated from one template, without pairwise comparison.

Every segment of such a page is frequent, and only its combination of template values is rare. So the cluster's token
universe is partitioned again, into *bundles* of tokens that occur in exactly the same sets, and each set orders its
bundles by ascending frequency. Only a limited number of a set's tokens can be missing from a matching set. By the
pigeonhole principle, their first shared bundle is then among the first few of each, the second among the next few, and
so on.

A *posting list* holds the sets that could have the same first shared bundles. Lists are split on one more bundle for as
long as that halves them. Every matching pair stays together in some list, while most other pairs are pruned early.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from jobmart.llm.batches import concat_ranges, slice_by_size, start_offsets
from jobmart.llm.bounded import broadcast_if_small
from jobmart.llm.segment_index import MAX_RARE_COUNT
from jobmart.operators.frames import union_all
from jobmart.sources.workspace import stage

# Maximum posting lists a set may join per token. Lists that would need more are left unsplit and compared in full.
MAX_LISTS_PER_TOKEN = 4

_TOKENS_PER_SLICE = 1 << 17
_ENTRY_SCHEMA = "set_no long, key long, next long, matched long, parent long, complete boolean, spent boolean"
_LIST_ACTION_SQL = f"""CASE
    WHEN 2 * length > parent OR complete THEN if(length <= {MAX_RARE_COUNT}, 'pair', 'tangle')
    WHEN spent THEN 'tangle'
    ELSE 'split' END"""


class PrefixFilterResult(NamedTuple):
    """Candidate pairs and unresolved sets.

    Every matching pair is in ``candidates`` (``one`` < ``other``) or has both its sets in ``tangled`` (``set_no``).
    """

    candidates: DataFrame
    tangled: DataFrame


def prefix_filter(sets_df: DataFrame) -> PrefixFilterResult:
    """Generate candidate pairs by iterative prefix filtering.

    Each input row has a unique ``set_no``, its ``tokens``, the minimum overlap for a match (``needed``) and the number
    of sets in its cluster (``crowd``). Each iteration takes linear work, and there are at most log2(crowd) iterations.
    """
    bundled_df = stage(_bundle_shared_tokens(sets_df))
    pending_df = bundled_df.selectExpr(
        "set_no", "0L AS key", "0L AS next", "0L AS matched", "crowd AS length"
    )
    finalized = []
    while True:
        postings_df = pending_df.groupBy("set_no").agg(
            expr("collect_list(struct(key, next, matched, length)) AS places")
        )
        entries_df = stage(
            bundled_df.join(postings_df, "set_no").mapInArrow(
                _split_posting_lists, _ENTRY_SCHEMA
            )
        )
        agg_exprs = (
            F.max(name).alias(name) for name in ("parent", "complete", "spent")
        )
        lists_df = (
            entries_df.groupBy("key")
            .agg(count("*").alias("length"), *agg_exprs)
            .where("length > 1")
        )
        # Stage first: Spark splits skewed join keys only if neither side comes directly from an aggregate.
        lists_df = stage(
            lists_df.select("key", "length", expr(_LIST_ACTION_SQL).alias("fate"))
        )
        finalized.append(
            entries_df.select("set_no", "key").join(
                lists_df.where("fate != 'split'"), "key"
            )
        )
        if (to_split_df := lists_df.where("fate = 'split'")).isEmpty():
            break
        pending_df = entries_df.join(to_split_df, "key")
    finalized = stage(union_all(finalized))
    left_df, right_df = (
        finalized.where("fate = 'pair'").selectExpr("key", f"set_no AS {side}")
        for side in ("one", "other")
    )
    candidates_df = (
        left_df.join(right_df, "key")
        .where("one < other")
        .select("one", "other")
        .distinct()
    )
    return PrefixFilterResult(
        candidates_df, finalized.where("fate = 'tangle'").select("set_no").distinct()
    )


def _bundle_shared_tokens(sets_df: DataFrame) -> DataFrame:
    """Return each set with its ``size`` and its shared ``bundles``, rarest first and identified by minimum token."""
    tokens_df = sets_df.select("set_no", explode("tokens").alias("token"))
    token_stats_df = tokens_df.groupBy("token").agg(
        count("*").alias("holders"), bit_xor(xxhash64("set_no")).alias("which")
    )
    bundles = token_stats_df.where("holders > 1").groupBy("holders", "which")
    bundles = stage(
        bundles.agg(F.min("token").alias("token"), count("*").alias("weight"))
    )
    sorted_bundles = sort_array(
        collect_list(struct("holders", "token", "weight"))
    ).alias("bundles")
    set_bundles_df = (
        tokens_df.join(broadcast_if_small(bundles), "token")
        .groupBy("set_no")
        .agg(sorted_bundles)
    )
    return sets_df.selectExpr(
        "set_no", "bigint(size(tokens)) AS size", "needed", "crowd"
    ).join(set_bundles_df, "set_no")


def _split_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy(), _TOKENS_PER_SLICE):
            yield _expand_prefix_entries(batch[row_slice])


def _expand_prefix_entries(sets: pa.RecordBatch) -> pa.RecordBatch:
    """Expand each of a set's postings into one entry per bundle that could be the next shared one.

    An entry is ``complete`` if the minimum overlap is already reached, and ``spent`` if expanding its set again would
    exceed ``MAX_LISTS_PER_TOKEN``.
    """
    _, tokens, weights = (
        field.to_numpy() for field in sets["bundles"].flatten().flatten()
    )
    keys, next_positions, matched, list_lengths = (
        field.to_numpy() for field in sets["places"].flatten().flatten()
    )
    counts = sets["bundles"].value_lengths().to_numpy()
    min_overlap = sets["needed"].to_numpy()
    offsets = start_offsets(counts)
    cum_weights = np.append(0, np.cumsum(weights))

    def count_prefix_bundles(
        set_idx: np.ndarray, start: np.ndarray, matched: np.ndarray
    ) -> np.ndarray:
        """Count the bundles from ``start`` on whose suffix still has enough tokens to reach the minimum overlap."""
        missing = np.maximum(min_overlap[set_idx] - matched, 1)
        return np.maximum(
            np.searchsorted(
                cum_weights, cum_weights[offsets + counts][set_idx] - missing, "right"
            )
            - start,
            0,
        )

    set_idx = np.repeat(np.arange(len(sets)), sets["places"].value_lengths().to_numpy())
    fanout = count_prefix_bundles(set_idx, offsets[set_idx] + next_positions, matched)
    bundle_idx = concat_ranges(offsets[set_idx] + next_positions, fanout)
    posting_idx = np.repeat(np.arange(len(set_idx)), fanout)
    set_idx, matched = set_idx[posting_idx], matched[posting_idx] + weights[bundle_idx]
    next_fanout = np.bincount(
        set_idx, count_prefix_bundles(set_idx, bundle_idx + 1, matched), len(sets)
    )
    return pa.record_batch(
        {
            "set_no": sets["set_no"].to_numpy()[set_idx],
            "key": keys[posting_idx] + tokens[bundle_idx],
            "next": bundle_idx + 1 - offsets[set_idx],
            "matched": matched,
            "parent": list_lengths[posting_idx],
            "complete": matched >= min_overlap[set_idx],
            "spent": (next_fanout > MAX_LISTS_PER_TOKEN * sets["size"].to_numpy())[
                set_idx
            ],
        }
    )
