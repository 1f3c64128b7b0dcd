"""Exact counts of the frequent phrases in a corpus, computed for all phrase lengths in one shuffle.

Each word starts a suffix, truncated to the maximum phrase length. Suffixes are partitioned by their leading words into
buckets that fit in memory, so all occurrences of a phrase land in the same bucket. A multikey quicksort then counts
them and prunes infrequent prefixes. Duplicate suffixes within a batch of texts are shuffled once, with a weight.

The partition key of a suffix is its first word, unless that word is *hot*: frequent enough to fill much of a bucket.
The key is then extended by a second word, and so on; a suffix that is hot at its full length is salted. Only hot
phrases therefore have partial counts in several buckets, which are summed afterwards. Hot phrases are estimated in a
sampling pass, as Spark does for range partitioning. The estimate only mitigates skew and never affects the counts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobmart.llm.batches import (
    to_list_array,
    from_lists,
    iter_text_slices,
    sanitize_text,
)
from jobmart.llm.bounded import share
from jobmart.llm.multikey_sort import END_KEY, find_frequent_prefixes
from jobmart.llm.words import Words, hash_words, join_words, scrambled
from jobmart.sources.workspace import stage

# Phrases never span punctuation or line breaks.
PHRASE_BOUNDARY = r"[.,;:!?\x0A-\x0D]"
# Target number of suffixes per bucket. Each takes about 200 bytes during the sort.
SUFFIXES_PER_BUCKET = 250_000
# Maximum number of hot phrases to broadcast, at eight bytes each. The hot threshold is raised to stay within it.
MAX_HOT_PHRASES = 4_000_000

_BUCKETS_PER_TASK = 8
_SAMPLES_PER_BUCKET = 64
_BLOCK_SCHEMA = "bucket bigint, group string, suffixes string, sizes array<byte>, crowded array<byte>, weights array<int>"


def count_phrases(
    docs: DataFrame,
    group: Column,
    most_words: int,
    min_count: int,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Count, per ``group``, each ``phrase`` of up to ``most_words`` words that occurs at least ``min_count`` times.

    ``group`` must be a non-null string. Texts are ASCII-lowercased and split into segments at PHRASE_BOUNDARY. A
    phrase is ``size`` consecutive words of a segment, joined by spaces. Occurrences may overlap. Every group with at
    least one word also gets a row for the empty phrase, whose ``count`` is the group's total word count.
    """
    if not (0 < most_words <= np.iinfo(np.int8).max and min_count > 0):
        raise ValueError(
            f"phrases have 1 to 127 words and occur at least once, not {most_words} and {min_count}"
        )
    spark = docs.sparkSession
    texts = docs.select(
        sanitize_text(group).alias("group"), sanitize_text().alias("text")
    )
    num_suffixes, hot_hashes = _sample_hot_phrases(
        texts, most_words, suffixes_per_bucket
    )
    parallelism = spark.sparkContext.defaultParallelism
    hot_broadcast = share(spark, hot_hashes)
    num_buckets = max(num_suffixes // suffixes_per_bucket + 1, 4 * parallelism)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Salt with the partition id so that a retried task gets the same salt regardless of row order.
        salt = TaskContext.get().partitionId()
        for batch in iter_text_slices(batches):
            yield _Suffixes(batch, most_words).blocks(
                hot_broadcast.value, num_buckets, salt
            )

    def count_bucket(blocks: pa.Table) -> pa.Table:
        return _count_bucket(blocks, most_words, min_count)

    bucketed = texts.mapInArrow(assign_buckets, _BLOCK_SCHEMA).repartition(
        max(num_buckets // _BUCKETS_PER_TASK, parallelism), "bucket"
    )
    bucket_counts = bucketed.groupBy("bucket").applyInArrow(
        count_bucket, "group string, phrase string, size int, count bigint"
    )
    totals = bucket_counts.groupBy("group", "phrase", "size").agg(
        F.sum("count").alias("count")
    )
    return totals.where((col("count") >= min_count) | (col("size") == 0))


def _sample_hot_phrases(
    texts: DataFrame, most_words: int, suffixes_per_bucket: int
) -> tuple[int, np.ndarray]:
    """Return the estimated suffix count and the sorted hashes of the hot phrases, from a uniform random sample."""
    sample_rate = min(_SAMPLES_PER_BUCKET / suffixes_per_bucket, 1)

    def sample_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for suffixes in map(
            partial(_Suffixes, most_words=most_words), iter_text_slices(batches)
        ):
            keys = suffixes.keys[:, rng.random(suffixes.keys.shape[1]) < sample_rate]
            for size, hashes in enumerate(suffixes.phrase_hashes(keys), 1):
                hashes = hashes[keys[size] != END_KEY].view(np.int64)
                yield pa.record_batch(
                    {"phrase": hashes, "is_word": np.full(len(hashes), size == 1)}
                )

    sample_counts = stage(
        texts.mapInArrow(sample_phrases, "phrase bigint, is_word boolean")
        .groupBy("phrase", "is_word")
        .count()
    )
    num_samples, total_count = sample_counts.selectExpr(
        "nvl(sum(count * int(is_word)), 0)", "nvl(sum(count), 0)"
    ).first()
    hot_phrases = sample_counts.where(
        col("count")
        > max(sample_rate * suffixes_per_bucket / 4, total_count / MAX_HOT_PHRASES)
    )
    return int(num_samples / sample_rate), np.sort(
        hot_phrases.select("phrase").toArrow()["phrase"].to_numpy().view(np.uint64)
    )


class _Suffixes:
    """The suffixes of a batch of texts. Each column of ``keys`` is one suffix: its group code, then its word codes."""

    def __init__(self, batch: pa.RecordBatch, most_words: int):
        segments = pc.split_pattern_regex(
            pc.ascii_lower(batch["text"]), PHRASE_BOUNDARY
        )
        words = Words.of(segments.flatten())
        groups = batch["group"].dictionary_encode()
        self.groups = groups.dictionary
        self.vocabulary = words.distinct
        self.keys = np.empty((1 + most_words, len(words.codes)), np.int32)
        self.keys[0] = np.repeat(
            groups.indices.take(pc.list_parent_indices(segments)).to_numpy(),
            words.counts,
        )
        remaining = words.remaining()
        for depth in range(most_words):
            self.keys[1 + depth] = np.where(
                remaining > depth, np.roll(words.codes, -depth), END_KEY
            )

    def phrase_hashes(self, keys: np.ndarray) -> list[np.ndarray]:
        """For each length n, hash the group and the first n words of every suffix (all words if it has fewer)."""
        word_hashes = hash_words(self.vocabulary)
        hashes = [hash_words(self.groups)[keys[0]]]
        for codes in keys[1:]:
            hashes.append(
                np.where(
                    codes == END_KEY,
                    hashes[-1],
                    scrambled(scrambled(hashes[-1]) + word_hashes[codes]),
                )
            )
        return hashes[1:]

    def blocks(
        self, hot_hashes: np.ndarray, num_buckets: int, salt: int
    ) -> pa.RecordBatch:
        """Return one row per bucket and group, with the words of its distinct suffixes joined into a single string.

        The list columns hold each suffix's word count, hot prefix length (``crowded``) and number of occurrences.
        """
        hashes = self.phrase_hashes(self.keys)
        partition_keys = hashes[0].copy()
        hot_lengths = np.zeros(len(hashes[0]), np.int8)
        pending = np.arange(len(hashes[0]))
        for prefix_hashes in hashes:
            partition_keys[pending] = prefix_hashes[pending]
            pending = pending[_isin_sorted(partition_keys[pending], hot_hashes)]
            hot_lengths[pending] += 1
        partition_keys[pending] += np.uint64(salt)
        block_ids = (partition_keys % num_buckets).astype(np.int64) * len(
            self.groups
        ) + self.keys[0]

        # Sort so that duplicate suffixes are adjacent. Clustering by first word also reduces the shuffle size.
        order = np.argsort(hashes[0] << 40 | hashes[-1] >> 24)
        run_starts = np.flatnonzero(
            np.diff(self.keys[:, order], prepend=END_KEY).any(axis=0)
        )
        order, weights = order[run_starts], np.diff(
            run_starts, append=len(order)
        ).astype(np.int32)
        block_order = np.argsort(block_ids[order], kind="stable")
        order = order[block_order]
        weights = weights[block_order]

        unique_ids, starts, lengths = np.unique(
            block_ids[order], return_index=True, return_counts=True
        )
        codes = self.keys[1:, order].T
        sizes = (codes != END_KEY).sum(axis=1)
        columns = {
            "bucket": unique_ids // len(self.groups),
            "group": self.groups.take(unique_ids % len(self.groups)),
            "suffixes": join_words(
                self.vocabulary, codes[codes != END_KEY], np.add.reduceat(sizes, starts)
            ),
            "sizes": to_list_array(sizes.astype(np.int8), lengths),
            "crowded": to_list_array(hot_lengths[order], lengths),
            "weights": to_list_array(weights, lengths),
        }
        return pa.record_batch(columns)


def _count_bucket(blocks: pa.Table, most_words: int, min_count: int) -> pa.Table:
    words = (
        pc.split_pattern(blocks["suffixes"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
    )
    groups = blocks["group"].combine_chunks().dictionary_encode()
    (sizes, lengths), (hot_lengths, _), (weights, _) = map(
        from_lists, blocks.select(["sizes", "crowded", "weights"])
    )
    keys = np.full((len(sizes), 1 + most_words), END_KEY, np.int32)
    keys[:, 0] = np.repeat(groups.indices.to_numpy(), lengths)
    keys[:, 1:][np.arange(most_words) < sizes[:, None]] = words.indices.to_numpy()
    prefixes = find_frequent_prefixes(
        keys, weights, 1 + hot_lengths.astype(np.int32), min_count
    )
    keys = keys[prefixes.row]
    sizes = (prefixes.length - 1).astype(np.int32)
    phrases = join_words(
        words.dictionary, keys[:, 1:][np.arange(most_words) < sizes[:, None]], sizes
    )
    group = groups.dictionary.take(keys[:, 0])
    return pa.table(
        {"group": group, "phrase": phrases, "size": sizes, "count": prefixes.count}
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
