"""Queries that run the operators, with their production parameters, on a folder of corpus tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from jobmart.llm.batches import configure_arrow_batch_size
from jobmart.llm.bpe import BytePairCodec, resolve_tokenizer_path
from jobmart.llm.collocations import mine_collocations, top_collocations
from jobmart.llm.decontamination import contamination_report
from jobmart.llm.jaccard_join import JaccardJoin
from jobmart.llm.language import LanguageModel, Pieces
from jobmart.llm.neighbours import VectorIndex
from jobmart.llm.pii import PII_TYPES, personal_data
from jobmart.llm.quality import TextClassifier, score_quality
from jobmart.llm.repetition import repetition_report
from jobmart.llm.sharding import write_shards
from jobmart.llm.toxicity import ToxicityModel
from jobmart.operators.frames import repartition_small_scan
from jobmart.sources import filesystem
from jobmart.sources.workspace import new_run_folder

TOKEN_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table, after configuring the session's Arrow batch size for passing texts to Python."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(filesystem.escape_glob(f"{folder}/{table_name}.parquet"))


def reference_sql(query_name: str) -> str:
    """Load a query's reference implementation in plain DuckDB SQL, which the tests compare with the Spark version."""
    return (resources.files("jobmart.llm") / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )


def document_site() -> Column:
    """Build a synthetic URL, since documents have none, with ``source`` as the host and ``lang`` as the path."""
    return concat(
        *(
            concat(coalesce(col_name, lit("")), lit("/"))
            for col_name in ("source", "lang")
        )
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, along with its closest match."""
    return contamination_report(
        repartition_small_scan(read_table(spark, folder, "documents")),
        read_table(spark, folder, "benchmark"),
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(TOKEN_VOCABULARY, tokenizers))
    tokenized = repartition_small_scan(read_table(spark, folder, "documents")).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return tokenized.select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being good from its text and site, and flag whether to keep it."""
    docs = read_table(spark, folder, "documents")
    return score_quality(
        repartition_small_scan(docs),
        TextClassifier.fit(docs, read_table(spark, folder, "labels")),
        document_site(),
    )


def document_languages(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents. The rest are ``held_out``."""
    docs = repartition_small_scan(read_table(spark, folder, "documents"))
    held_out = _in_fold(2, 4)
    model = LanguageModel.fit(
        docs.where(~held_out),
        Pieces.from_file(resolve_tokenizer_path(PIECE_VOCABULARY, tokenizers)),
    )
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict(spark).alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking texts whose five-word shingles have Jaccard similarity >= 0.8."""
    return (
        JaccardJoin(repartition_small_scan(read_table(spark, folder, "documents")))
        .components()
        .drop("n_rows")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.where(col("vec_id") % 20 == 0), count=20
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of the plain PII spans, plus all spans including obfuscated ones."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter("plain", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detections = repartition_small_scan(read_table(spark, folder, "documents")).select(
        "doc_id", personal_data("text").alias("found")
    )
    return detections.withColumn(
        "plain", F.filter("found", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *map(count_plain_spans, PII_TYPES),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        (size("found") - size("plain")).cast("bigint").alias("n_disguised"),
    )


def shuffled_shards(
    spark: SparkSession, folder: str, output: str | None = None, shards: int = 24
) -> DataFrame:
    """Write the documents as shuffled shards with equal row counts, then read back each document's shard and slot."""
    docs = read_table(spark, folder, "documents")
    output_path = output or new_run_folder(spark, "shards")
    sharded = write_shards(docs, output_path, shards, size=octet_length("text"))
    text_bytes = coalesce(col("record.text"), lit("")).cast("binary")
    return sharded.select(
        "record.doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the labels. The rest are ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    scored = repartition_small_scan(docs).select(
        "doc_id", held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition_report(
        repartition_small_scan(read_table(spark, folder, "documents"))
    ).drop("spans")


def phrase_collocations(
    spark: SparkSession, folder: str, limit: int = 2000
) -> DataFrame:
    """Return each language's top collocations, among its two- to four-word phrases that occur at least 30 times."""
    return top_collocations(
        mine_collocations(
            repartition_small_scan(read_table(spark, folder, "documents"))
        ),
        limit,
    )
