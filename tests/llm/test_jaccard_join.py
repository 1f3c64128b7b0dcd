import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from jobmart.llm.crowds import prefix_filter
from jobmart.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from jobmart.llm.queries import near_duplicate_groups, reference_sql
from jobmart.llm.segment_index import compute_band_stats
from jobmart.llm.segments import SizeBands, allocate_probe_depths
from jobmart.operators.frames import create_small_df
from tests.llm.corpus import (
    TextGenerator,
    documents,
    run_reference_sql,
    get_sample_folder,
)
from tests.support import assert_rows_equal


def build_shingles(text, length):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold_percent):
    for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= threshold_percent * (
            union := len(a) + len(b) - overlap
        ):
            yield left_id, right_id, overlap / union


def find_connected_components(num_nodes, edges):
    roots = list(range(num_nodes))
    for src, dst, _ in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def generate_adversarial_texts():
    """Generate near-threshold pairs of all sizes, a near-duplicate cluster, edit chains, templates and edge cases."""
    generator = TextGenerator(3)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "a",
        "A",
        "a b",
        "a\x0bB ",
        "É a",
        "é a",
        "a\xa0b",
        "z " * 50,
    ]
    for size in [*range(1, 40), 90, 300, 1000, 20_000]:
        words = generator.words(size + size // 4 + 2)
        texts += [
            " ".join(words[:end])
            for end in (size, size + size // 4 - 1, size + size // 4)
        ]
        texts.append(generator.edited(texts[-1], size // 45))
    base = generator.prose(120)
    template = generator.prose(90)
    texts += [base] * 40 + [
        generator.edited(base, generator.randint(1, 5)) for _ in range(150)
    ]
    texts += [
        f"{template} {generator.prose(generator.randint(1, 45))}" for _ in range(150)
    ]
    for _ in range(40):
        texts.append(generator.edited(texts[-1], 1))
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "length"), [(80, 5), (50, 2)])
def test_pairs_and_components_match_brute_force(spark, percent, length):
    texts = generate_adversarial_texts()
    sets = [build_shingles(text, length) for text in texts]
    edges = list(find_similar_pairs(sets, percent))
    first_ids = [texts.index(text) for text in texts]
    join = JaccardJoin(documents(spark, texts), percent, length, block_tokens=20_000)
    roots = find_connected_components(len(texts), edges)
    assert_rows_equal(
        join.components(),
        [(doc_id, len(sets[doc_id]), root, 1) for doc_id, root in enumerate(roots)],
    )
    assert_rows_equal(
        join.pairs(),
        [
            edge
            for edge in edges
            if (first_ids[edge[0]], first_ids[edge[1]]) == edge[:2]
        ],
    )
    assert_rows_equal(
        join.copies(),
        [
            (n, first_id)
            for n, first_id in enumerate(first_ids)
            if n != first_id and sets[n]
        ],
    )


def test_sample_groups_match_reference_sql(spark):
    expected = run_reference_sql(
        reference_sql("near_duplicate_groups"), get_sample_folder()
    )
    assert_rows_equal(near_duplicate_groups(spark, get_sample_folder()), expected)


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_any_probe_allocation_finds_pair_at_max_allowed_difference(percent):
    rng = np.random.default_rng(percent)
    bands = SizeBands(percent)
    for overlap in range(1, 300):
        union = rng.integers(0, 2**64, overlap * 100 // percent, np.uint64)
        num_left_only = rng.integers(len(union) - overlap + 1)
        tokens = np.append(union[: overlap + num_left_only], union[num_left_only:])
        sizes = np.array([overlap + num_left_only, len(union) - num_left_only])
        set_ids, band_ids = bands.placements(sizes)
        band = band_ids[set_ids == sizes.argmin()].max()
        assert band in band_ids[set_ids == sizes.argmax()]
        segments = bands.cut(tokens, sizes, np.arange(2), np.full(2, band))
        num_segments = bands.segments(band)
        depth = allocate_probe_depths(
            rng.random(num_segments),
            rng.random(num_segments) / 9,
            bands.differences(sizes[0], band),
        )
        left_keys, right_keys = segments.key.reshape(2, -1)
        left_deletions, right_deletions = np.split(segments.deletion_keys(), sizes[:1])
        differs_by_one = np.isin(left_keys, right_deletions) | np.isin(
            right_keys, left_deletions
        )
        assert (
            (depth > 0) & (left_keys == right_keys) | (depth == 2) & differs_by_one
        ).any()


def test_allocation_prefers_deeper_probes_over_long_posting_lists():
    assert allocate_probe_depths(
        np.array([0, 900, 1, 0]), np.array([2, 0, 500, 700]), differences=3
    ).tolist() == [2, 0, 1, 1]


def test_shared_boilerplate_generates_no_candidates(spark):
    generator = TextGenerator(5)
    boilerplate = generator.prose(30)
    docs_df = documents(
        spark,
        [f"{boilerplate} {generator.prose(300)}" for _ in range(200)],
        clashing=False,
    )
    assert (
        compute_band_stats(docs_df, SizeBands(80), 5).where("open_bands != 0").isEmpty()
    )


def test_near_duplicates_and_templated_texts_avoid_pairwise_comparison(
    spark, monkeypatch
):
    generator = TextGenerator(7)
    tile_sizes = []
    original_tiles = JaccardJoin._tiles
    template = generator.prose(124)
    texts = [
        template + "".join(f" {doc_id}.{word}" for word in range(6 + doc_id % 2 * 20))
        for doc_id in range(3000)
    ]

    def record_tile_sizes(*args):
        grouped = original_tiles(*args)
        tile_sizes.extend(tile["count"] for tile in grouped.count().collect())
        return grouped

    monkeypatch.setattr(JaccardJoin, "_tiles", record_tile_sizes)
    components_df = (
        JaccardJoin(documents(spark, texts))
        .components()
        .select("doc_id", "component_id")
    )
    assert_rows_equal(
        components_df, [(doc_id, doc_id % 2 * doc_id) for doc_id in range(3000)]
    )
    assert sum(tile_sizes) < 100


def test_templated_pages_are_pruned_without_losing_edges(spark, monkeypatch):
    generator = TextGenerator(8)
    rng = np.random.default_rng(8)
    tile_sizes = []
    original_tiles = JaccardJoin._tiles
    parts = [generator.prose(10) for _ in range(18)]
    slot_values = rng.integers(30, size=(2000, 17))
    # Some page pairs differ in only a few slots, on both sides of the threshold. Forty pages are near-duplicates of one.
    for page in range(100):
        slot_values[page, page % 8 :] = slot_values[page + 100, page % 8 :]
    slot_values[200:240, 2:] = slot_values[240, 2:]
    texts = [
        " ".join(f"{part} v{value}" for part, value in zip(parts, row))
        + f" {parts[-1]}"
        for row in slot_values
    ]
    sets = [build_shingles(text, 5) for text in texts]
    candidates = np.argwhere(
        np.triu((slot_values[:, None] == slot_values).sum(axis=2) > 6, 1)
    ).tolist()
    edges = [
        (a, b, 0)
        for a, b in candidates
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]

    def record_tile_sizes(*args):
        grouped = original_tiles(*args)
        tile_sizes.extend(tile["count"] for tile in grouped.count().collect())
        return grouped

    monkeypatch.setattr(JaccardJoin, "_tiles", record_tile_sizes)
    components_df = (
        JaccardJoin(documents(spark, texts), block_tokens=1 << 16)
        .components()
        .select("doc_id", "component_id")
    )
    assert_rows_equal(
        components_df, list(enumerate(find_connected_components(len(texts), edges)))
    )
    assert len(edges) > 800 and sum(tile_sizes) < 300


def test_prefix_filter_retains_all_pairs_with_min_overlap(spark):
    rng, min_overlap = np.random.default_rng(9), 18
    token_groups = [
        rng.integers(-(2**63), 2**63, rng.integers(1, 5)).tolist() for _ in range(90)
    ]
    selections = [
        rng.choice(90, rng.integers(6, 12), replace=False) for _ in range(300)
    ]
    selections += [
        np.append(group_ids[rng.integers(4) :], rng.integers(90))
        for group_ids in selections
    ]
    selections += [rng.choice(90, 25, replace=False)]
    sets = [
        {token for group_id in group_ids for token in token_groups[group_id]}
        for group_ids in selections
    ]
    rows = [
        (set_id, list(tokens), min_overlap, len(sets))
        for set_id, tokens in enumerate(sets)
    ]
    result = prefix_filter(
        create_small_df(
            spark,
            rows,
            "set_no bigint, tokens array<bigint>, needed bigint, crowd bigint",
        )
    )
    candidates = set(map(tuple, result.candidates.collect()))
    unresolved_ids = {row.set_no for row in result.tangled.collect()}
    expected = {
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= min_overlap
    }
    assert len(expected & candidates) > 50 and len(candidates) < 10 * len(sets)
    assert all(unresolved_ids.issuperset(pair) for pair in expected - candidates)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    a, b, c = (TextGenerator(seed).prose(100) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (9, f"{a} more"),
        (None, a),
        (None, a),
        (2, b),
        (2, c),
        (7, c),
        (8, b),
    ]
    rows += [(3, None), (4, None)]
    docs_df = documents(spark, rows).withColumn("n_rows", lit(0))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(5, a), (None, a), (None, a), (2, max(b, c)), (3, None), (4, None)],
    )
