"""Multinomial naive Bayes implemented with DataFrame joins and aggregations.

The model is a ``(word, label, weight)`` table, and a document's score for a label is the sum of
frequency times weight over its words. Two special tokens express the prior and the document length
in the same form. Because the model is count-based, holding out a fold only removes its counts, so
one aggregation gives every document an out-of-fold prediction. For scoring, each word's weights
are pivoted into an array with one entry per label.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    try_divide,
    when,
)

from leafmill.functions.ids import hash_bucket
from leafmill.runtime.balancing import lookup_join
from leafmill.runtime.scratch import materialize, release

MAX_LABELS = 10_000

# Real words never contain angle brackets, so these tokens cannot collide with them.
_PRIOR, _LENGTH = "<prior>", "<length>"


class CrossFitResult(NamedTuple):
    """A model trained on all labelled documents, and the out-of-fold predictions."""

    model: DataFrame
    held_out: DataFrame


def cross_fit(
    documents: DataFrame,
    word_counts: DataFrame,
    id_col: str,
    num_folds: int = 5,
    smoothing: float = 0.05,
) -> CrossFitResult:
    """Train on ``(id_col, label)`` rows and their materialized word counts. Labels may be null.

    ``held_out`` contains the documents with ``prediction`` and ``confidence``, which are null only
    if the other folds have no labels.
    """
    labels = documents.select(id_col, "label")
    features = materialize(
        lookup_join(_build_features(documents, word_counts, id_col), labels, id_col)
    )
    features = features.withColumn("fold", hash_bucket(num_folds, id_col))
    vocab_size = word_counts.agg(count_distinct("word")).scalar()
    models = materialize(_fit_fold_models(features, vocab_size, num_folds, smoothing))

    fold_weights = posexplode(F.slice("weights", 1, num_folds)).alias("fold", "weight")
    held_out = _predict_labels(
        features, models.select("word", "label", fold_weights), id_col, "word", "fold"
    )
    return CrossFitResult(
        models.select("word", "label", col("weights")[num_folds].alias("weight")),
        documents.join(held_out, id_col, "left"),
    )


def classify(
    documents: DataFrame, word_counts: DataFrame, id_col: str, model: DataFrame
) -> DataFrame:
    """Add ``prediction`` and ``confidence`` to new documents using a stored model."""
    predictions = _predict_labels(
        _build_features(documents, word_counts, id_col), model, id_col, "word"
    )
    return documents.join(predictions, id_col, "left")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``labelled`` documents and the ``accuracy`` on them."""
    num_correct = count_if(col("prediction") == col("label"))
    return predictions.agg(
        count("label").alias("labelled"),
        try_divide(num_correct, count("label")).alias("accuracy"),
    )


def _build_features(
    documents: DataFrame, word_counts: DataFrame, id_col: str
) -> DataFrame:
    lengths = word_counts.groupBy(id_col).agg(F.sum("frequency").alias("frequency"))
    priors = documents.select(
        id_col, lit(_PRIOR).alias("word"), lit(1).alias("frequency")
    )
    return word_counts.unionByName(
        lengths.withColumn("word", lit(_LENGTH))
    ).unionByName(priors)


def _fit_fold_models(
    features: DataFrame, vocab_size: Column, num_folds: int, smoothing: float
) -> DataFrame:
    """Return ``(word, label, weights)``: one weight per held-out fold, then one for all the data.

    A weight is null when no training data remains for it.
    """

    def weight_excluding_fold(fold: int) -> Column:
        train_count = F.sum(when(col("fold") != fold, col("frequency")))
        return (
            when(col("word") == _PRIOR, log(train_count))
            .when(
                col("word") == _LENGTH, -log1p(train_count / (smoothing * vocab_size))
            )
            .otherwise(log1p(train_count / smoothing))
        )

    weights = array(*map(weight_excluding_fold, range(num_folds + 1))).alias("weights")
    return features.dropna(subset="label").groupBy("word", "label").agg(weights)


def _predict_labels(
    features: DataFrame, model: DataFrame, id_col: str, *join_keys: str
) -> DataFrame:
    """Return each document's most likely label and its probability."""
    priors = model.filter(col("word") == _PRIOR).select("label").distinct()
    labels = [lit(row.label) for row in priors.limit(MAX_LABELS + 1).collect()]
    if len(labels) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    labels = labels or [lit(None).cast(model.schema["label"].dataType)]
    label_weights = (
        F.max(when(col("label") == label, col("weight"))) for label in labels
    )
    non_null_weights = model.dropna(subset="weight")
    weights = materialize(
        non_null_weights.groupBy(*join_keys).agg(array(*label_weights).alias("weights"))
    )

    def score_label(index: int, label: Column) -> Column:
        score = F.round(F.sum(col("frequency") * col("weights")[index]), 9)
        return struct(score.alias("score"), label.alias("label"))

    softmax_denominator = aggregate(
        array_compact("scores.score"),
        lit(0.0),
        lambda acc, score: acc + exp(score - col("best.score")),
    )
    predictions = materialize(
        lookup_join(
            features.select(id_col, "frequency", *join_keys), weights, join_keys
        )
        .groupBy(id_col)
        .agg(
            array(
                *(score_label(*indexed_label) for indexed_label in enumerate(labels))
            ).alias("scores")
        )
        .withColumn("best", array_max("scores"))
        .select(
            id_col,
            col("best.label").alias("prediction"),
            (1 / softmax_denominator).alias("confidence"),
        )
    )
    release(weights)
    return predictions
