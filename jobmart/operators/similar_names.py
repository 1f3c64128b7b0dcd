"""Name similarity joins, implemented as equi-joins on signatures to avoid an all-pairs comparison.

Two names meet a threshold only if nearly all their characters match in order, leaving few unmatched in each.
The exact join uses that bound in three steps, none of which produces false negatives:

1. Segment filter, based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2012). The longer name is split into one more
   segment than the maximum number of unmatched characters in the pair. Some segment i then matches exactly and is
   preceded by exactly i unmatched characters: x in the longer name and y = i - x in the shorter, where it is therefore
   shifted by y - x positions. The shorter name probes one substring per candidate length and per possible x and y.
   For the first such i, the previous segment has at most one unmatched character, so either its tail also matches or
   its head does, shifted by one position. Including that half in the signature greatly reduces the candidate count.
   ``segment_borders`` chooses the boundaries of segments and halves from sampled substring counts.
2. Letter bitmask filter, evaluated in the join condition: surplus occurrences of a letter in one name cannot match.
3. Verification: the similarity score is computed only for the remaining distinct pairs.

The first two steps run in ``name_tiles``, which shuffles names instead of their signatures and emits only pairs with a
long enough common subsequence. Signatures are shuffled only for lengths that would need too many tiles.

Every join takes DataFrames of distinct, non-empty ``name`` values and returns each pair once, as ``name_a``,
``name_b``, ``score_ab`` and ``score_ba``. A pair is returned if its score meets the threshold in either direction.
Searches over a growing set of names can share a cut cache (``kept``), which avoids retuning without changing results.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    inline,
    length,
)

from jobmart.functions.literals import collection_literal
from jobmart.functions.similarity import minhash_bands, bidirectional_similarity
from jobmart.operators.frames import repartition_across_cores, union_all
from jobmart.operators.joins import TILE_ROWS, tiled_join
from jobmart.operators.name_tiles import TILE_NAMES, find_tiled_candidates
from jobmart.operators.segment_borders import EPSILON, Cut, CutCache, measured_cuts
from jobmart.sources.workspace import checkpoint

DEFAULT_THRESHOLD = 0.85

# Above this many rows of tiles for a length, a name would be replicated more times than it has probes for that length.
MOST_TILE_ROWS = 32

# Broadcast a side's signatures up to this count, so that the other side shuffles only rows with a matching signature.
MOST_BROADCAST_SIGNATURES = 2_000_000

# Approximate search limits: the false negative rate for pairs with the fewest shared bigrams, and the LSH band count.
WORST_MISS_RATE, MOST_BANDS = 0.05, 160


def similar_names(
    names: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    tile_rows: int = TILE_NAMES,
    kept: CutCache | None = None,
) -> DataFrame:
    """Return all pairs of distinct names with a similarity of at least ``threshold``."""
    candidates_df = _segment_join(
        names.selectExpr("name", "0 AS side", "0 AS sought"), threshold, tile_rows, kept
    )
    return _score_candidates(candidates_df.select("short_name", "long_name"), threshold)


def find_similar_names_between(
    first: DataFrame, second: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all similar, non-identical pairs with ``name_a`` from ``first`` and ``name_b`` from ``second``."""
    combined_df = first.selectExpr("name", "0 AS side", "1 AS sought").union(
        second.selectExpr("name", "1", "0")
    )
    candidates_df = _segment_join(combined_df, threshold, TILE_NAMES)
    pairs_df = candidates_df.selectExpr(
        "if(side = 0, long_name, short_name)", "if(side = 0, short_name, long_name)"
    )
    return _score_candidates(pairs_df, threshold)


def find_similar_to_new_names(
    existing_df: DataFrame,
    new_df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    kept: CutCache | None = None,
) -> DataFrame:
    """Return the similar pairs with at least one new name. Existing names are never compared with each other."""
    # New names are indexed once, on side 1, and probe both sides.
    combined_df = new_df.selectExpr(
        "name", "stack(2, 1, 1, 2, 0) AS (side, sought)"
    ).union(existing_df.selectExpr("name", "0", "1"))
    return _score_candidates(
        _segment_join(combined_df, threshold, TILE_NAMES, kept).select(
            "short_name", "long_name"
        ),
        threshold,
    )


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the most selective MinHash band count and band size that satisfy WORST_MISS_RATE.

    In the worst case, such as an adjacent transposition, each unmatched letter changes three bigrams. Names whose
    bigrams have Jaccard similarity J are missed with probability (1 - J^size)^bands.
    """
    shared_fraction = min(max(1 - 3 * (1 - threshold), 0.1), 0.99)
    jaccard = shared_fraction / (2 - shared_fraction)
    configs = (
        (math.ceil(math.log(WORST_MISS_RATE) / math.log1p(-(jaccard**size))), size)
        for size in range(8, 0, -1)
    )
    return next(config for config in configs if config[0] <= MOST_BANDS)


def likely_similar_names(
    names: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Approximate ``similar_names`` with MinHash LSH on bigrams. Scores far fewer candidates but may miss some pairs."""
    _validate_threshold(threshold)
    num_bands, band_size = choose_lsh_bands(threshold)
    names = checkpoint(
        _with_letter_masks(names).withColumn(
            "bands", minhash_bands("name", num_bands, band_size)
        )
    )
    signature = explode("bands").alias("signature")
    long_df, short_df = (
        names.select(*_prefixed_name_columns(prefix), signature)
        for prefix in ("long", "short")
    )
    join_condition = _can_match(_min_matching_chars_expr(threshold))
    candidates_df = tiled_join(
        long_df, short_df, "signature", join_condition, most_rows_per_key=names.count()
    )
    return _score_candidates(candidates_df.select("short_name", "long_name"), threshold)


def _validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )


def _segment_join(
    names: DataFrame, threshold: float, tile_rows: int, kept: CutCache | None = None
) -> DataFrame:
    """Generate candidate pairs in which the shorter name's ``sought`` equals the longer name's ``side``."""
    _validate_threshold(threshold)
    names = checkpoint(names.withColumn("size", length("name")))
    group_counts = names.groupBy("size", "side", "sought").count().collect()
    names_by_size = Counter()
    for size, _, _, count in group_counts:
        names_by_size[size] += count
    cuts = (kept.cuts_for if kept else measured_cuts)(names, names_by_size, threshold)
    skewed_cuts = [
        cut for cut in cuts if names_by_size[cut.long_size] > MOST_TILE_ROWS * tile_rows
    ]
    candidates_df = find_tiled_candidates(
        names,
        group_counts,
        [cut for cut in cuts if cut not in skewed_cuts],
        threshold,
        tile_rows,
    )
    if not skewed_cuts:
        return candidates_df
    joined_df = _signature_join(
        names, group_counts, skewed_cuts, threshold, min(tile_rows, TILE_ROWS)
    )
    return candidates_df.union(joined_df.select(candidates_df.columns))


def _signature_join(
    names: DataFrame,
    group_counts: Sequence[Row],
    cuts: Sequence[Cut],
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Generate candidate pairs whose longer name is covered by ``cuts``, shuffling a fixed number of rows per name."""
    names = checkpoint(_with_letter_masks(names.drop("size")))
    max_index_signatures, max_probe_signatures = _max_signatures_per_name(
        cuts, threshold
    )

    def build_join_inputs(side: int) -> tuple[DataFrame, DataFrame]:
        index_df = build_index_signatures(names.where(col("side") == side), cuts)
        probe_df = build_probe_signatures(
            names.where(col("sought") == side), cuts, threshold
        )
        index_count = sum(
            max_index_signatures[row.size] * row["count"]
            for row in group_counts
            if row.side == side
        )
        probe_count = sum(
            max_probe_signatures[row.size] * row["count"]
            for row in group_counts
            if row.sought == side
        )
        if min(index_count, probe_count) > MOST_BROADCAST_SIGNATURES:
            return index_df, probe_df
        return (
            (index_df, _prefilter_by_signature(probe_df, index_df))
            if index_count <= probe_count
            else (_prefilter_by_signature(index_df, probe_df), probe_df)
        )

    index_df, probe_df = map(
        union_all, zip(*map(build_join_inputs, {row.sought for row in group_counts}))
    )
    name_count = sum(row["count"] for row in group_counts)
    return tiled_join(
        index_df,
        probe_df,
        "signature",
        _can_match(col("matching")),
        name_count,
        tile_rows,
    )


def build_index_signatures(names: DataFrame, cuts: Sequence[Cut]) -> DataFrame:
    """Build the signatures that index each name as the longer name of a pair."""
    return (
        names.select(
            "*",
            inline(
                F.filter(
                    _cuts_to_column(cuts), lambda cut: cut.long_size == col("size")
                )
            ),
        )
        .selectExpr(
            "*",
            "explode(sequence(0, greatest(parts - 1, 0))) AS part",
            "0 AS shift",
            "0 AS slip",
        )
        .selectExpr(
            "*", "explode(if(part = 0, array(false), array(false, true))) AS with_head"
        )
        .select(*_prefixed_name_columns("long"), "side", _segment_signature("side"))
    )


def build_probe_signatures(
    names: DataFrame, cuts: Sequence[Cut], threshold: float
) -> DataFrame:
    """Build the signatures that each name probes as the shorter name of a pair."""
    max_long_size = col("size") * ((2 - threshold) / threshold) + 1
    candidate_cuts = F.filter(
        _cuts_to_column(cuts),
        lambda cut: cut.long_size.between(col("size"), max_long_size),
    )
    return (
        names.select("*", inline(candidate_cuts))
        .withColumn("short_size", col("size"))
        .withColumn("matching", _min_matching_chars_expr(threshold))
        .where("matching <= size")
        .selectExpr(
            "*", "explode(sequence(0, least(parts, 1) * (long_size - matching))) AS x"
        )
        .selectExpr(
            "*", "explode(sequence(0, least(parts, 1) * (size - matching))) AS y"
        )
        .selectExpr("*", "explode(sequence(-least(y, 1), least(x, 1))) AS slip")
        .selectExpr("*", "x + y AS part", "y - x AS shift", "slip != 0 AS with_head")
        .select(
            *_prefixed_name_columns("short"), "matching", _segment_signature("sought")
        )
    )


def _max_signatures_per_name(
    cuts: Sequence[Cut], threshold: float
) -> tuple[Counter, Counter]:
    """Return upper bounds on the number of index and probe signatures per name, keyed by name length."""
    index_counts, probe_counts = Counter(), Counter()
    for cut in cuts:
        index_counts[cut.long_size] = max(2 * cut.parts - 1, 1)
        for size, max_long_unmatched, max_short_unmatched in cut.partners(threshold):
            probe_counts[size] += (
                3 * (max_long_unmatched + 1) * (max_short_unmatched + 1)
                if cut.parts
                else 1
            )
    return index_counts, probe_counts


def _prefilter_by_signature(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
    return large_df.join(
        broadcast(small_df.select("signature")), "signature", "left_semi"
    )


def _cuts_to_column(cuts: Sequence[Cut]) -> Column:
    """Convert cuts to an array literal, padding the borders with an empty segment at each end.

    The leading one gives the first segment a predecessor, and the trailing one handles cuts with no segments.
    """
    padded = [
        {
            "long_size": cut.long_size,
            "parts": cut.parts,
            "borders": [0, 0, *cut.borders, 0, 0],
        }
        for cut in cuts
    ]
    return collection_literal(
        padded, "array<struct<long_size: bigint, parts: bigint, borders: array<int>>>"
    )


def _min_matching_chars_expr(threshold: float) -> Column:
    return ceil(expr("short_size + long_size") * (threshold / 2) - EPSILON)


def _segment_signature(side: str) -> Column:
    """Hash the substrings of ``name`` at segment ``part`` of a longer name and at one half of the previous segment.

    Both are offset by ``shift``. The half is the tail or, if ``with_head``, the head offset by a further ``slip``.
    """
    head, tail, start, end = (
        f"borders[int(2 * part + {offset})]" for offset in (0, 1, 2, 4)
    )

    def substring_sql(lower: str, upper: str, shift: str = "shift") -> str:
        return f"substring(name, {lower} + {shift} + 1, {upper} - {lower})"

    previous_half = f"if(with_head, {substring_sql(head, tail, 'shift + slip')}, {substring_sql(tail, start)})"
    return expr(
        f"xxhash64({side}, long_size, part, with_head, {previous_half}, {substring_sql(start, end)}) AS signature"
    )


def _with_letter_masks(names: DataFrame) -> DataFrame:
    """Add each name's ``size`` and a 128-bit letter bitmask, stored as two 64-bit columns.

    Characters map to 32 buckets, with no collisions among a to z. Each bucket has four bits, one for each of its first
    four occurrences in the name.
    """
    letters_df = repartition_across_cores(names, "name").selectExpr(
        "*", "explode(split(name, '')) AS letter"
    )
    counts_df = letters_df.groupBy(
        *names.columns, expr("ascii(letter) % 32 AS class")
    ).count()
    bits_sql = "shiftleft(shiftleft(1L, int(least(count, 4))) - 1, class % 16 * 4)"
    masks = (
        expr(f"bit_or(if(class div 16 = {half}, {bits_sql}, 0)) AS mask{half}")
        for half in (0, 1)
    )
    return counts_df.groupBy(names.columns).agg(length("name").alias("size"), *masks)


def _prefixed_name_columns(prefix: str) -> list[Column]:
    return [
        col(column).alias(f"{prefix}_{column}")
        for column in ("name", "size", "mask0", "mask1")
    ]


def _can_match(min_matching: Column) -> Column:
    """Build the join condition: the names share enough letters and are in canonical order (by length, then name)."""

    def max_matching_chars(prefix: str, other_prefix: str) -> Column:
        surplus_sql = " + ".join(
            f"bit_count({prefix}_mask{half} & ~{other_prefix}_mask{half})"
            for half in (0, 1)
        )
        return expr(f"{prefix}_size - ({surplus_sql})")

    is_ordered = expr(
        "short_size < long_size OR short_size = long_size AND short_name < long_name"
    )
    return (
        (max_matching_chars("long", "short") >= min_matching)
        & (max_matching_chars("short", "long") >= min_matching)
        & is_ordered
    )


def _score_candidates(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Deduplicate and score candidate pairs, keeping those that meet the threshold.

    The ``inline`` generator prevents Spark from re-evaluating the scorer inside the filter.
    """
    scores = bidirectional_similarity("name_a", "name_b", threshold)
    pairs_df = repartition_across_cores(
        candidates_df.toDF("name_a", "name_b"), "name_a", "name_b"
    ).distinct()
    scored_df = pairs_df.select("*", inline(array(scores)))
    return scored_df.where(greatest("score_ab", "score_ba") >= threshold)
