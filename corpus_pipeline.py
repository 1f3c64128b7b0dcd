"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact PII and tokenize crawled documents.

Each stage takes the SparkSession, the previous stage's output and the directory of the corpus tables. All stages but
the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from jobmart.llm.bpe import BytePairCodec, resolve_tokenizer_path
from jobmart.llm.decontamination import decontaminate
from jobmart.llm.jaccard_join import drop_near_duplicates
from jobmart.llm.pii import redact_pii
from jobmart.llm.quality import TextClassifier, filter_by_quality
from jobmart.llm.queries import TOKEN_VOCABULARY, document_site, read_table
from jobmart.operators.frames import repartition_small_scan
from jobmart.sources.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those rejected by a classifier trained on the labelled data in ``sf_dir``."""
    classifier = TextClassifier.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, classifier, document_site())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per group of exact or near duplicates. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. All rows are kept; null text stays null."""
    masked_df = docs.withColumn("text", redact_pii("text"))
    return (
        masked_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids``, ``n_tokens`` and ``decoded`` (the text a model will see) columns.

    Null text produces no tokens.
    """
    codec = BytePairCodec(spark, resolve_tokenizer_path(TOKEN_VOCABULARY))
    encoded = codec.round_trip("text", as_text=True)
    token_columns = {
        "token_ids": encoded["ids"],
        "n_tokens": size(encoded["ids"]).cast("bigint"),
        "decoded": encoded["decoded"],
    }
    return docs.withColumns(token_columns)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared workspace."""
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
