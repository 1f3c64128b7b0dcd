import numpy as np
import pytest

from jobmart.llm.bit_codes import Quantizer
from jobmart.llm.neighbours import VectorIndex
from jobmart.llm.queries import nearest_embeddings
from jobmart.operators.frames import create_small_df
from tests.llm.corpus import SCHEMAS, add_conflicting_columns, write_corpus
from tests.support import assert_rows_equal


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        create_small_df(spark, rows, SCHEMAS["embeddings"]).repartition(2)
    )


def test_estimates_are_unbiased_with_valid_and_selective_error_bounds():
    rng = np.random.default_rng(0)
    vectors = rng.normal(1, size=(5000, 48)) * rng.uniform(0.5, 2, (5000, 1))
    queries = rng.normal(size=(50, 48))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    quantizer = Quantizer.fit(vectors, min_bits=256, seed=1)
    codes = quantizer.encode(vectors)
    estimates = queries @ quantizer.centres[codes.cell].T + quantizer.offset_estimates(
        queries, codes
    )
    errors = codes.error
    exact_scores = queries @ vectors.T
    assert (
        codes.code.shape == (5000, 32)
        and abs(((estimates - exact_scores) / errors).mean()) < 0.02
    )
    assert np.mean(exact_scores <= estimates + 2.5 * errors) > 0.99
    assert np.mean(estimates + 2.5 * errors >= np.sort(exact_scores)[:, [-20]]) < 0.05


def test_recall_and_exact_scores_with_varying_vector_norms(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(9000, 40)) * rng.lognormal(0, 0.3, (9000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    actual = nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
    ).collect()
    dot_products = vectors[::20] @ vectors.T
    dot_products[np.arange(450), np.arange(450) * 20] = -np.inf
    expected = {
        (query_idx * 20, vec_id)
        for query_idx, row in enumerate(dot_products)
        for vec_id in np.argsort(-row)[:20]
    }
    assert len(actual) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.99 * len(expected)
    assert all(
        row.score
        == pytest.approx(dot_products[row.query_id // 20, row.vec_id], rel=1e-12)
        for row in actual
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row.query_id, -row.score))


def test_ties_between_duplicates_break_by_smallest_id_across_blocks(spark):
    embeddings_df = make_embeddings_df(
        spark, [(n, [3.0, 4.0] if n % 3 == 0 else [1.0, n / 1000]) for n in range(900)]
    )
    index = VectorIndex.build(embeddings_df)
    neighbours_df = index.search(
        embeddings_df.where("vec_id IN (0, 3, 300)"), count=2, block_bytes=70
    )
    assert_rows_equal(
        neighbours_df.drop("score"),
        [(0, 1, 3), (0, 2, 6), (3, 1, 0), (3, 2, 6), (300, 1, 0), (300, 2, 3)],
    )
    assert index.recall(embeddings_df.where("vec_id % 50 = 0")) == 1


def test_large_query_set_uses_tiled_cogroup_and_finds_exact_neighbours(spark):
    vectors = np.random.default_rng(2).integers(-9, 10, (600, 12)).astype(float)
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(vectors.tolist()), *[(5, vectors[5].tolist())] * 300]
    )
    neighbours_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id % 5 = 0"), count=4, confidence=5, block_bytes=8000
    )
    dot_products = vectors @ vectors.T - np.diag(np.full(600, np.inf))
    nearest = {
        query_id: np.argsort(-dot_products[query_id], kind="stable")[:4].tolist()
        for query_id in range(0, 600, 5)
    }
    expected = [
        (query_id, rank, vec_id, dot_products[query_id, vec_id])
        for query_id in nearest
        for rank, vec_id in enumerate(nearest[query_id], 1)
    ]
    assert (
        "FlatMapCoGroupsInArrow"
        in neighbours_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert sorted(neighbours_df.collect()) == expected


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_handles_invalid_and_edge_case_vectors(spark, block_bytes):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-2.0]), (3, [2.0**100, 0.0])]
    embeddings = [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0]), *valid_rows]
    embeddings = make_embeddings_df(spark, embeddings)
    neighbours_df = VectorIndex.build(embeddings).search(
        embeddings.where("vec_id != 3"), block_bytes=block_bytes
    )
    assert_rows_equal(
        neighbours_df,
        [(1, 1, 3, 2.0**100), (1, 2, 2, -2.0), (2, 1, 1, -2.0), (2, 2, 3, -(2.0**101))],
    )


def count_reranked_pairs(shortlist):
    return shortlist.listed.selectExpr("sum(size(askers))").first()[0]


@pytest.mark.parametrize("block_bytes", [60_000, 1 << 20])
def test_clustered_vectors_are_shortlisted_without_scanning_embeddings(
    spark, block_bytes
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(12, 32))[rng.integers(12, size=6000)] + rng.normal(
        0, 0.01, (6000, 32)
    )
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(embeddings_df)
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    codes_only_index = index._replace(entries=index.entries.drop("embedding"))
    assert (
        count_reranked_pairs(
            codes_only_index.shortlist(queries_df, block_bytes=block_bytes)
        )
        < 120 * 500 / 3
    )
    plan = (
        index.shortlist(queries_df, block_bytes=block_bytes)
        .listed._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    scans = [
        line for line in plan.splitlines() if "Relation" in line and "code#" in line
    ]
    assert scans and not any("embedding" in scan for scan in scans)
    assert ("FlatMapCoGroupsInArrow" in plan) == (block_bytes == 60_000)

    dot_products = vectors[::50] @ vectors.T
    dot_products[np.arange(120), np.arange(120) * 50] = -np.inf
    expected = {
        (query_idx * 50, vec_id)
        for query_idx, row in enumerate(dot_products)
        for vec_id in np.argsort(-row)[:20]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries_df, block_bytes=block_bytes).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.99 * len(
        expected
    )


def test_duplicate_vectors_do_not_grow_shortlist(spark):
    embeddings_df = make_embeddings_df(spark, [(n, [3.0, 4.0]) for n in range(3000)])
    assert (
        count_reranked_pairs(
            VectorIndex.build(embeddings_df).shortlist(
                embeddings_df.where("vec_id % 50 = 0"), count=5
            )
        )
        == 60 * 6
    )


def test_index_fitted_on_empty_sample_contains_all_vectors(spark):
    embeddings_df = make_embeddings_df(
        spark, [(n, [float(n), 1.0]) for n in range(1, 200)]
    )
    neighbours_df = VectorIndex.build(embeddings_df, sample_bytes=0).search(
        embeddings_df.where("vec_id = 199"), count=2
    )
    assert_rows_equal(neighbours_df.drop("score"), [(199, 1, 198), (199, 2, 197)])


def test_empty_index_or_queries_return_no_rows(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [1.0, 2.0]), (2, [2.0, 1.0])])
    empty_df = make_embeddings_df(spark, [(1, None)]).limit(0)
    assert (
        VectorIndex.build(empty_df).search(embeddings_df).isEmpty()
        and VectorIndex.build(embeddings_df).search(empty_df).isEmpty()
    )
