"""Approximate nearest neighbour search by inner product, using the one-bit quantization in ``bit_codes``.

A search has three stages, and only the last reads the original indexed vectors:

1. Thresholding. Each query estimates scores for the codes in its closest cells. For k neighbours, the k-th largest
   lower bound becomes its score threshold (``floor``), which the k-th neighbour is expected to reach.
2. Candidate generation. A vector is shortlisted for each query whose threshold its upper bound reaches. A query skips
   cells in which no vector could reach the threshold, given its distance from the centroid.
3. Reranking. The candidate vectors are fetched and scored exactly.

Input rows have a ``vec_id`` and an ``embedding``. Rows are dropped if the id is null or the vector is null, empty, all
zeros or has a null or non-finite component. Shorter vectors are zero-padded. Empty input produces no rows, and extra
columns are ignored regardless of their names.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, lit, pmod, size, xxhash64

from jobmart.llm.batches import from_lists, concat_ranges, to_python_strings
from jobmart.llm.bit_codes import Codes, Quantizer
from jobmart.llm.bounded import share
from jobmart.llm.query_blocks import KEY_COLUMNS, QueryBlocks, count_blocks
from jobmart.operators.frames import repartition_small_scan
from jobmart.operators.numbering import top_per_group
from jobmart.sources.workspace import stage

# Approximate bytes of queries held per task, and of index data per tile.
BLOCK_BYTES = 32 << 20
# Approximate size of the hash-based sample used to fit the centroids. All vectors are indexed afterwards.
SAMPLE_BYTES = 32 << 20
# Fraction of cells probed to set a query's threshold. Probing fewer lowers the threshold and yields more candidates.
PROBE_FRACTION = 1 / 8

# Per-task chunk sizes: scores estimated at a time, and vector components multiplied at a time when reranking.
_STEP_ESTIMATES = 1 << 20
_RERANKED_COMPONENTS = 1 << 18

_CODE_TYPE = (
    "struct<cell: bigint, code: binary, scale: double, error: double, radius: double>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SHORTLIST_SCHEMA = pa.schema(
    dict.fromkeys([*KEY_COLUMNS, "query_block"], pa.int64())
    | {"askers": pa.list_(pa.int32())}
)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of valid rows, with a hash of the embedding as ``digest``."""
    is_valid = "forall(embedding, x -> nvl(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    valid_df = df.select(col("vec_id").cast("bigint"), "embedding").where(
        f"vec_id IS NOT NULL AND {is_valid}"
    )
    return valid_df.withColumn("digest", xxhash64("embedding"))


class Shortlist(NamedTuple):
    """``listed`` holds the candidates to rerank, each with a ``query_block`` and query indices in it (``askers``)."""

    queries: QueryBlocks
    listed: DataFrame


class VectorIndex(NamedTuple):
    """``entries`` is a materialised table of the deduplicated ``filter_valid_vectors`` rows and their ``Codes``."""

    quantizer: Quantizer
    entries: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        min_bits: int = 256,
        seed: int = 0,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> "VectorIndex":
        """Build an index with one bit per dimension, but at least ``min_bits``. Error scales as 1 / sqrt(bits)."""
        vectors_df = stage(filter_valid_vectors(df).distinct())
        num_vectors, dimensions = vectors_df.selectExpr(
            "count(*)", "nvl(max(size(embedding)), 1)"
        ).first()
        is_sampled = pmod(
            xxhash64(*KEY_COLUMNS), lit(max(num_vectors, 1))
        ) < sample_bytes // (8 * dimensions)
        sample = (
            vectors_df.where(is_sampled)
            .toArrow()
            .sort_by([(name, "ascending") for name in KEY_COLUMNS])
        )
        quantizer = Quantizer.fit(
            _to_matrix(sample["embedding"], dimensions), min_bits, seed
        )
        shared_quantizer = share(df.sparkSession, quantizer)

        def encode(embeddings: pa.Array) -> pa.Array:
            codes = shared_quantizer.value.encode(_to_matrix(embeddings, dimensions))
            return pa.StructArray.from_arrays(
                codes._replace(code=list(map(bytes, codes.code))), codes._fields
            )

        encoded_df = vectors_df.withColumn(
            "coded", arrow_udf(encode, _CODE_TYPE)("embedding")
        )
        return cls(quantizer, stage(encoded_df.select(*vectors_df.columns, "coded.*")))

    def search(
        self,
        queries: DataFrame,
        count: int = 20,
        confidence: float = 2.5,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return each query's top ``count`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Vectors with the query's own id are excluded. Ties go to the smaller id, and duplicate ids keep only their
        best score. Bounds are ``confidence`` standard errors wide; infinity makes the search exhaustive.
        """
        blocks, candidates_df = self.shortlist(queries, count, confidence, block_bytes)
        fetched_df = repartition_small_scan(
            self.entries.select(*KEY_COLUMNS, "embedding")
        ).join(stage(candidates_df), KEY_COLUMNS)
        row_bytes = 8 * self.quantizer.dimensions + 4 * size("askers")
        scored_df = blocks.meet(
            fetched_df,
            row_bytes,
            partial(_rerank_candidates, self.quantizer.dimensions, count),
            _RESULT_SCHEMA,
        )
        return _top_k_per_query(scored_df, count).select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def shortlist(
        self,
        queries: DataFrame,
        count: int = 20,
        confidence: float = 2.5,
        block_bytes: int = BLOCK_BYTES,
    ) -> Shortlist:
        """Select the candidates for ``search`` to rerank, using only the quantized codes."""
        dimensions = self.quantizer.dimensions
        # Truncate queries to the index dimensions, since extra components would only be multiplied by zero.
        queries = stage(
            filter_valid_vectors(queries)
            .withColumn("embedding", F.slice("embedding", 1, dimensions))
            .distinct()
        )
        num_blocks = count_blocks(
            queries.count() * (8 * dimensions + 24 * count), block_bytes
        )
        # Duplicate vectors tie, so only the smallest ids can be neighbours. Keep one extra in case of a self-match.
        codes_df = top_per_group(
            self.entries.drop("embedding"), ["digest"], ["vec_id"], count + 1
        ).drop("position")
        codes_df = repartition_small_scan(stage(codes_df)).sortWithinPartitions("cell")
        code_bytes = lit(self.quantizer.bits // 8 + 8 * (len(codes_df.columns) - 1))

        probe = partial(_compute_lower_bounds, self.quantizer, count, confidence)
        bounds_df = _top_k_per_query(
            QueryBlocks(queries, num_blocks, block_bytes).meet(
                codes_df, code_bytes, probe, _RESULT_SCHEMA
            ),
            count,
        )
        thresholds_df = bounds_df.where(col("position") == count).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        query_blocks = QueryBlocks(
            stage(queries.join(thresholds_df, "vec_id", "left")),
            num_blocks,
            block_bytes,
        )
        select_candidates = partial(_shortlist_candidates, self.quantizer, confidence)
        return Shortlist(
            query_blocks,
            query_blocks.meet(
                codes_df, code_bytes, select_candidates, _SHORTLIST_SCHEMA
            ),
        )

    def recall(
        self, queries: DataFrame, count: int = 20, confidence: float = 2.5
    ) -> float:
        """Return the fraction of true neighbours that ``search`` finds, using exhaustive search as ground truth."""
        retrieved_df = self.search(queries, count, confidence).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        ground_truth_df = self.search(queries, count, np.inf).join(
            retrieved_df, ["query_id", "vec_id"], "left"
        )
        return ground_truth_df.agg(expr("nvl(avg(nvl(found, 0)), 1)")).first()[0]


def _top_k_per_query(scored_df: DataFrame, count: int) -> DataFrame:
    deduplicated_df = scored_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_per_group(
        deduplicated_df, ["query_id"], [desc("score"), "vec_id"], count
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, lengths = from_lists(vectors)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix


def _pieces(rows: np.ndarray, max_rows: int) -> list[np.ndarray]:
    return np.array_split(rows, count_blocks(len(rows), max(max_rows, 1)))


class _TopKAccumulator:
    """Running top-k results for a query block, as parallel arrays sorted by query and then by descending score."""

    def __init__(self, ids: np.ndarray, count: int):
        self.ids = ids
        self.count = count
        self.worst = np.full(len(ids), -np.inf)
        self.held = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.waiting = 0

    def offer(
        self, query_indices: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        eligible = (scores >= self.worst[query_indices]) & (
            vec_ids != self.ids[query_indices]
        )
        self.held.append((query_indices[eligible], vec_ids[eligible], scores[eligible]))
        self.waiting += np.count_nonzero(eligible)
        if self.waiting > 2 * self.count * len(self.ids):
            self._merge()

    def batch(self) -> pa.RecordBatch:
        query_indices, vec_ids, scores = self._merge()
        return pa.record_batch(
            [self.ids[query_indices], vec_ids, scores], schema=_RESULT_SCHEMA
        )

    def _merge(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_indices, vec_ids, scores = map(np.concatenate, zip(*self.held))
        order = np.lexsort((-scores, vec_ids, query_indices))
        order = order[
            (np.diff(query_indices[order], prepend=-1) != 0)
            | (np.diff(vec_ids[order], prepend=0) != 0)
        ]
        order = order[np.lexsort((-scores[order], query_indices[order]))]
        ranks = concat_ranges(0, np.bincount(query_indices[order]))
        kth = order[ranks == self.count - 1]
        order = order[ranks < self.count]
        self.worst[query_indices[kth]] = scores[kth]
        self.held, self.waiting = [
            (query_indices[order], vec_ids[order], scores[order])
        ], 0
        return self.held[0]


class _CellEstimates(NamedTuple):
    """Score estimates between a chunk of batch ``rows`` in one cell and the queries that probe it (``askers``)."""

    askers: np.ndarray
    rows: np.ndarray
    codes: Codes
    to_centre: np.ndarray
    to_offsets: np.ndarray


class _SimilarityEstimator:
    """Estimates inner products between a block of unit-normalised queries and quantized codes, one cell at a time."""

    def __init__(self, quantizer: Quantizer, queries: pa.Table):
        vectors = _to_matrix(queries["embedding"], quantizer.dimensions)
        self.quantizer = quantizer
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)
        self.units = vectors / self.lengths[:, None]

    def steps(
        self,
        batch: pa.RecordBatch,
        should_probe: Callable[[np.ndarray, float], np.ndarray],
    ) -> Iterator[_CellEstimates]:
        """Yield estimates per cell. ``should_probe`` selects queries by centroid score and maximum residual score."""
        packed = np.frombuffer(
            b"".join(to_python_strings(batch["code"])), np.uint8
        ).reshape(-1, self.quantizer.bits // 8)
        codes = Codes(
            *(
                packed if name == "code" else batch[name].to_numpy()
                for name in Codes._fields
            )
        )
        for cell in np.unique(codes.cell):
            members = np.flatnonzero(codes.cell == cell)
            centroid_scores = self.units @ self.quantizer.centres[cell]
            query_indices = np.flatnonzero(
                should_probe(
                    centroid_scores,
                    (codes.radius[members] + codes.error[members]).max(),
                )
            )
            if not len(query_indices):
                continue
            unit_queries = self.units[query_indices].astype(np.float32)
            for rows in _pieces(
                members, _STEP_ESTIMATES // max(len(query_indices), self.quantizer.bits)
            ):
                chunk = codes.take(rows)
                yield _CellEstimates(
                    query_indices,
                    rows,
                    chunk,
                    centroid_scores[query_indices],
                    self.quantizer.offset_estimates(unit_queries, chunk),
                )

    def least_probed(self) -> np.ndarray:
        """Return, per query, the minimum centroid score that a cell needs in order to be probed."""
        centroids = self.quantizer.centres
        scores = (
            chunk @ centroids.T
            for chunk in _pieces(self.units, _STEP_ESTIMATES // len(centroids))
        )
        cutoffs = np.concatenate(
            [
                np.quantile(chunk, 1 - PROBE_FRACTION, axis=1, method="lower")
                for chunk in scores
            ]
        )
        return cutoffs - 1e-9 * np.abs(cutoffs)


def _compute_lower_bounds(
    quantizer: Quantizer,
    count: int,
    confidence: float,
    queries: pa.Table,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``count`` score lower bounds among the codes in its probed cells."""
    estimator = _SimilarityEstimator(quantizer, queries)
    top_k = _TopKAccumulator(queries["vec_id"].to_numpy(), count)
    cutoffs = estimator.least_probed()
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        for step in estimator.steps(
            batch, lambda centroid_scores, _: centroid_scores >= cutoffs
        ):
            lower_bounds = np.minimum(
                step.to_offsets - confidence * step.codes.error, step.codes.radius
            )
            k = min(count + 1, len(step.rows))
            columns = np.argpartition(lower_bounds, -k, axis=1)[:, -k:]
            top_bounds = (
                np.take_along_axis(lower_bounds, columns, axis=1)
                + step.to_centre[:, None]
            )
            top_bounds *= estimator.lengths[step.askers, None]
            top_k.offer(
                np.repeat(step.askers, k),
                ids[step.rows[columns.ravel()]],
                top_bounds.ravel(),
            )
    yield top_k.batch()


def _shortlist_candidates(
    quantizer: Quantizer,
    confidence: float,
    queries: pa.Table,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the vectors whose upper bound reaches a query's threshold. A null threshold matches every vector."""
    estimator = _SimilarityEstimator(quantizer, queries)
    thresholds = queries["floor"].fill_null(-np.inf).to_numpy() / estimator.lengths
    for batch in batches:
        for step in estimator.steps(
            batch,
            lambda centroid_scores, max_residual: centroid_scores + max_residual
            >= thresholds,
        ):
            upper_bounds = np.add(
                step.to_offsets, confidence * step.codes.error, out=step.to_offsets
            )
            columns, query_positions = np.nonzero(
                (upper_bounds >= (thresholds[step.askers] - step.to_centre)[:, None]).T
            )
            if len(columns):
                starts = np.flatnonzero(np.diff(columns, prepend=-1))
                offsets = pa.array(np.append(starts, len(columns)), pa.int32())
                query_indices = pa.ListArray.from_arrays(
                    offsets, step.askers[query_positions].astype(np.int32)
                )
                key_arrays = (
                    batch.select(KEY_COLUMNS).take(step.rows[columns[starts]]).columns
                )
                block_ids = pa.repeat(queries["query_block"][0], len(starts))
                yield pa.record_batch(
                    [*key_arrays, block_ids, query_indices], schema=_SHORTLIST_SCHEMA
                )


def _rerank_candidates(
    dimensions: int, count: int, queries: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each query's candidates exactly and yield its top ``count``."""
    query_vectors = _to_matrix(queries["embedding"], dimensions)
    top_k = _TopKAccumulator(queries["vec_id"].to_numpy(), count)
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch["embedding"], dimensions)
        query_indices, lengths = from_lists(batch["askers"])
        row_indices = np.repeat(np.arange(len(ids)), lengths)
        chunk_size = _RERANKED_COMPONENTS // dimensions
        for query_chunk, row_chunk in zip(
            _pieces(query_indices, chunk_size), _pieces(row_indices, chunk_size)
        ):
            products = query_vectors[query_chunk] * vectors[row_chunk]
            # Sum strictly left to right so that identical vectors get identical scores regardless of row position.
            top_k.offer(
                query_chunk,
                ids[row_chunk],
                np.cumsum(products, axis=1, out=products)[:, -1],
            )
    yield top_k.batch()
