"""Bag-of-words models on Spark ML. Feature hashing covers every word while keeping the model size fixed."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    split,
    when,
)

from jobmart.functions.literals import collection_literal
from jobmart.sources.workspace import checkpoint

HASH_BUCKETS = 1 << 16
# Smoothing weight: the number of pseudo-documents with the mean feature vector added to each class.
SMOOTHING_TEXTS = 20.0
# One in this many labelled rows is held out as a test set to measure model accuracy.
HOLD_OUT_EVERY = 5

_TRAIN_FILTER = "split = 'train'"


def assign_split(id_column: str, label_column: str) -> Column:
    """Assign each row to 'unlabelled', 'test' or 'train'. The split is based on the id, so it is stable across runs."""
    return (
        when(isnull(label_column), "unlabelled")
        .when(col(id_column) % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )


def words_of(*text_columns: str) -> Column:
    """Tokenise the columns into lower-case words. Every row also gets an empty token, so no vector is ever empty."""
    return split(lower(concat_ws(" ", lit(""), *text_columns)), r"[^\p{L}\p{M}]++")


def _vectorise_words(df: DataFrame) -> DataFrame:
    """Replace ``words`` with hashed ``features``. The features are binary so that long texts do not dominate."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    return checkpoint(hashing_tf.transform(df).drop("words"))


def fit_predict_classifier(
    df: DataFrame, label_column: str
) -> tuple[DataFrame, Column]:
    """Return the rows with class probabilities (``chances``) in place of ``words``, and the matching label array.

    Fits naive Bayes on the 'train' split in a single aggregation. Labels must have low cardinality. If there are no
    training rows, ``chances`` is null and the label array is empty.
    """
    features_df = _vectorise_words(df)
    passthrough_columns = df.drop("words").columns
    class_counts = dict(
        features_df.where(_TRAIN_FILTER).groupBy(label_column).count().collect()
    )
    labels = collection_literal(
        sorted(class_counts),
        f"array<{df.schema[label_column].dataType.simpleString()}>",
    )
    if not class_counts:
        return (
            features_df.select(
                *passthrough_columns, lit(None).cast("array<double>").alias("chances")
            ),
            labels,
        )
    train_df = features_df.where(_TRAIN_FILTER).withColumn(
        "label", array_position(labels, col(label_column)) - 1
    )
    # Most buckets are empty, so uniform smoothing would outweigh the observed counts of a small class.
    prior_df = train_df.agg(Summarizer.mean(col("features")).alias("features"))
    prior_df = prior_df.select(
        "features", explode(lit(list(range(len(class_counts))))), lit(SMOOTHING_TEXTS)
    )
    smoothed_df = train_df.select("features", "label", lit(1.0).alias("weight")).union(
        prior_df
    )
    model = NaiveBayes(
        rawPredictionCol="", predictionCol="", weightCol="weight", smoothing=1e-6
    ).fit(smoothed_df)
    return (
        model.transform(features_df).select(
            *passthrough_columns, vector_to_array("probability").alias("chances")
        ),
        labels,
    )


def fit_predict_regressor(
    df: DataFrame, target_column: str, max_iterations: int = 15
) -> DataFrame:
    """Fit ridge regression on the 'train' split and return the rows with ``predicted`` in place of ``words``.

    Predictions are clipped to the range of the training targets, and are null if there are no training targets.
    """
    features_df = _vectorise_words(df)
    passthrough_columns = df.drop("words").columns
    min_target, max_target = (
        features_df.where(_TRAIN_FILTER)
        .agg(F.min(target_column), F.max(target_column))
        .first()
    )
    if min_target == max_target:
        return features_df.select(
            *passthrough_columns, lit(min_target).cast("double").alias("predicted")
        )
    ridge = LinearRegression(
        labelCol=target_column,
        solver="l-bfgs",
        regParam=0.05,
        maxIter=max_iterations,
        tol=1e-4,
    )
    clipped_prediction = greatest(
        lit(min_target), least(lit(max_target), "prediction")
    ).alias("predicted")
    return (
        ridge.fit(features_df.where(_TRAIN_FILTER))
        .transform(features_df)
        .select(*passthrough_columns, clipped_prediction)
    )
