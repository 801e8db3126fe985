"""Train models and save them with their reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from leafmill.operators import classification, themes
from leafmill.runtime.session import run_concurrently
from leafmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def train_classifier(
    warehouse: Warehouse,
    name: str,
    documents: DataFrame,
    word_counts: DataFrame,
    id_col: str,
) -> DataFrame:
    """Train a classifier to predict ``label`` from word counts and return held-out predictions.

    Writes ``<name>_predictions``, ``<name>_accuracy`` and ``<name>_model``. Pass the model to
    ``classification.classify`` to score new documents.
    """
    fit = classification.cross_fit(documents, word_counts, id_col)
    warehouse.overwrite_all(
        **{f"{name}_model": fit.model, f"{name}_predictions": fit.held_out}
    )
    predictions = warehouse.read(f"{name}_predictions")
    report = warehouse.overwrite(
        f"{name}_accuracy", classification.accuracy(predictions)
    )
    log.info("%s on held-out documents: %s", name, report.first().asDict())
    return predictions


def train_topics(
    warehouse: Warehouse,
    word_counts: DataFrame,
    id_col: str,
    k: int = 10,
    features: int = themes.FEATURES,
) -> DataFrame:
    """Fit ``k`` topics to a stored word count table and return each document's topic distribution.

    Saves the MLlib model as ``topic_model`` and the top ten words per topic as ``topic_words``.
    """
    if word_counts.isEmpty():
        return word_counts.select(
            id_col, lit(0).alias("topic"), lit(0.0).alias("weight")
        )
    topics = themes.learn_topics(word_counts, id_col, k, features=features)
    with warehouse.versions("topic_model").new() as model_dir:
        run_concurrently(
            warehouse.spark,
            lambda: topics.model.save(model_dir),
            lambda: warehouse.overwrite(
                "topic_words", themes.top_words_per_topic(word_counts, id_col, topics)
            ),
        )
    return topics.mixtures.select(
        id_col, posexplode("weights").alias("topic", "weight")
    )
