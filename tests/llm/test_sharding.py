import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, length, lit, octet_length, xxhash64

from jobmart.llm.queries import shuffled_shards
from jobmart.llm.sharding import fisher_yates_permutation, write_shards
from tests.llm.corpus import documents, write_corpus
from tests.support import assert_rows_equal


def test_permutations_are_uniformly_distributed():
    counts = Counter(
        tuple(fisher_yates_permutation(4, (seed, 0))) for seed in range(12_000)
    )
    assert (
        len(counts) == 24 and 400 < min(counts.values()) <= max(counts.values()) < 600
    )


def test_shards_are_complete_balanced_and_sorted_by_slot(spark, tmp_path, output):
    rows = [
        *enumerate([None, "", "é😀", "long " * 200_000, *map(str, range(300))]),
        (None, None),
        (7, "3"),
        (7, "3"),
    ]
    actual = shuffled_shards(
        spark, write_corpus(tmp_path, documents=rows), output, shards=5
    ).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        [row[:4] for row in actual],
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "rows")
            for doc_id, text in encoded_rows
        ],
    )
    assert Counter(row.shard for row in actual) == {0: 62, 1: 62, 2: 61, 3: 61, 4: 61}
    files = sorted(Path(output, "shard=1").rglob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(62))


def test_order_is_random_and_depends_only_on_rows_and_seed(spark, tmp_path):
    def get_shuffled_ids(name, num_partitions, seed):
        shards_df = write_shards(
            spark.range(3000, numPartitions=num_partitions),
            str(tmp_path / name),
            2,
            lit(8),
            seed,
        )
        return [row.record.id for row in shards_df.orderBy("shard", "slot").collect()]

    baseline_ids = get_shuffled_ids("first", 1, seed=1)
    assert (
        baseline_ids
        == get_shuffled_ids("again", 5, seed=1)
        != get_shuffled_ids("other", 1, seed=-2)
    )
    assert abs(np.corrcoef(baseline_ids, range(3000))[0, 1]) < 0.06


def test_order_matches_reference_hash_bucketing_and_shuffle(spark, output):
    df = spark.range(500)
    seed = 7
    buckets = [[] for _ in range(24)]
    for hash_key, row_id in sorted(
        df.select(xxhash64(lit(seed), "id"), "id").collect()
    ):
        buckets[hash_key % len(buckets)].append(row_id)
    for bucket_id, bucket in enumerate(buckets):
        swap_indices = np.random.default_rng((seed, bucket_id)).integers(
            range(len(bucket)), len(bucket)
        )
        for i, j in enumerate(swap_indices):
            bucket[i], bucket[j] = bucket[j], bucket[i]
    expected = [
        (*divmod(position, 167), row_id)
        for position, row_id in enumerate(sum(buckets, []))
    ]
    assert_rows_equal(
        write_shards(df, output, 3, lit(8), seed).select("shard", "slot", "record.id"),
        expected,
    )


def test_duplicate_rows_do_not_skew_buckets(spark, output):
    docs_df = documents(
        spark,
        [(1, "x" * 72)] * 2500 + [(doc_id, "y" * 72) for doc_id in range(500)],
        clashing=False,
    )
    shards_df = write_shards(
        docs_df, output, 1, octet_length("text"), bucket_bytes=20_000
    )
    assert sorted(row.slot for row in shards_df.collect()) == list(range(3000))
    assert (
        max(pq.read_metadata(file).num_rows for file in Path(output).rglob("*.parquet"))
        < 150
    )


def test_records_preserve_columns_of_any_name_and_type(spark, output):
    extra_columns = {
        "slot": expr("map('a', doc_id)"),
        "seen": lit(datetime(2020, 1, 1, tzinfo=UTC)),
    }
    docs_df = documents(spark, [(1, "a"), (1, "a"), (2, None)]).withColumns(
        extra_columns
    )
    shards_df = write_shards(docs_df, output, 7, length("text"))
    assert_rows_equal(shards_df.select("shard", "slot"), [(0, 0), (1, 0), (2, 0)])
    assert_rows_equal(shards_df.select("record.*"), docs_df)
