"""Models trained on chapters, incident requests, indexed passages and figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when, xxhash64

from leafmill.encoders import JointModel, TextEncoder, encode_terms
from leafmill.jobs.models import train_classifier, train_topics
from leafmill.operators.embedding import embed_images, vector_weights
from leafmill.operators.figures import train_figure_encoder
from leafmill.operators.latent import encode_with_term_vectors, train_term_vectors
from leafmill.operators.matching import match_passages
from leafmill.operators.search import nearest_to_texts, select_searchable
from leafmill.operators.themes import cluster_documents
from leafmill.operators.tickets import IncidentForm, deduplicate_requests
from leafmill.operators.words import count_terms, count_words
from leafmill.runtime.scratch import materialize
from leafmill.sources.datasets import read_dataset
from leafmill.sources.warehouse import Warehouse


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "corpus_lines")


def _read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stop_words")


def _chapter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = count_words(
        _read_lines(spark, data_dir), _read_stop_words(spark, data_dir), "chapter_id"
    )
    return materialize(counts)


def _requests_with_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests, with subject and symptom concatenated as ``description``."""
    description = concat_ws(" ", "subject", "symptom").alias("description")
    requests = read_dataset(spark, data_dir, "incident_requests")
    return deduplicate_requests(
        requests.select("request_id", "incident_type", description)
    )


def chapter_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group chapters into 10 clusters by term weights, with each one's similarity to its cluster."""
    return cluster_documents(_chapter_counts(spark, data_dir), "chapter_id")


def chapter_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chapter's distribution over 10 topics, and save the model and its top words."""
    return train_topics(
        Warehouse.default(spark), _chapter_counts(spark, data_dir), "chapter_id"
    )


def corpus_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each chapter's corpus from its word counts, with that chapter held out of training."""
    # A chapter id need not be unique across corpora.
    lines = _read_lines(spark, data_dir).withColumn(
        "chapter", xxhash64("corpus", "chapter_id")
    )
    counts = materialize(
        count_words(lines, _read_stop_words(spark, data_dir), "chapter")
    )
    chapters = (
        lines.select("chapter", "chapter_id", col("corpus").alias("label"))
        .distinct()
        .join(counts.select("chapter").distinct(), "chapter")
    )
    predictions = train_classifier(
        Warehouse.default(spark),
        "corpus_attribution",
        materialize(chapters),
        counts,
        "chapter",
    )
    fallback_corpus = predictions.agg(F.min("label")).scalar()
    return predictions.select(
        col("label").alias("corpus"),
        "chapter_id",
        coalesce("prediction", fallback_corpus).alias("predicted_corpus"),
    )


def incident_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's incident type from its free text, training on other requests' labels."""
    form = IncidentForm(read_dataset(spark, data_dir, "field_choices"))
    label = when(form.allows("incident_type"), col("incident_type")).alias("label")
    requests = _requests_with_description(spark, data_dir)
    predictions = train_classifier(
        Warehouse.default(spark),
        "incident_type",
        requests.select("request_id", label),
        materialize(count_terms(requests, "request_id", "description")),
        "request_id",
    )
    fallback_type = lit(min(form.choices["incident_type"], default=None))
    return predictions.select(
        "request_id",
        col("label").alias("given_type"),
        coalesce("prediction", fallback_type).alias("predicted_type"),
        coalesce("confidence", lit(0.0)).alias("confidence"),
    )


def incident_article_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 3 knowledge-base passages most similar to each request's subject and symptom."""
    stop_words = _read_stop_words(spark, data_dir)
    requests = _requests_with_description(spark, data_dir).withColumnRenamed(
        "request_id", "query_id"
    )
    entries = read_dataset(spark, data_dir, "index_entries")
    matches = match_passages(
        count_terms(requests, "query_id", "description", stop_words),
        count_terms(entries, "content_id", "content_text", stop_words),
    )
    return matches.withColumnRenamed("query_id", "request_id")


def text_encoder_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an encoder on the passages and return the non-zero weights of their new embeddings.

    The model is saved as ``text_encoder``, for ``encode_with_term_vectors`` to use on any text.
    """
    entries = read_dataset(spark, data_dir, "index_entries")
    passages = entries.select("content_id", "content_text").dropna()
    term_vectors = train_term_vectors(passages, _read_stop_words(spark, data_dir))
    model = Warehouse.default(spark).overwrite("text_encoder", term_vectors)
    vectors = encode_with_term_vectors(passages, "content_id", "content_text", model)
    return vector_weights(vectors, "content_id")


def figure_search(
    spark: SparkSession, data_dir: str, text_encoder: TextEncoder = encode_terms
) -> DataFrame:
    """Return the top 10 figures per query text by image embedding, including uncaptioned figures.

    The image encoder is trained on the captions and saved as ``figure_encoder``. The table
    ``figure_embeddings`` holds each figure's vector, or the error if embedding failed.
    """
    warehouse = Warehouse.default(spark)
    figures = read_dataset(spark, data_dir, "captioned_figures")
    encoder = train_figure_encoder(figures, text_encoder)
    images = figures.select("figure_id", "image_bytes").dropDuplicates(["figure_id"])
    embeddings = embed_images(images, JointModel(text_encoder, encoder)).drop(
        "image_bytes"
    )
    warehouse.overwrite_all(
        figure_encoder=encoder.to_table(spark), figure_embeddings=embeddings
    )
    key = col("figure_id").alias("content_id")
    vectors = select_searchable(warehouse.read("figure_embeddings"), "vector", key)
    hits = nearest_to_texts(
        vectors, read_dataset(spark, data_dir, "search_queries"), 10, text_encoder
    )
    return hits.withColumnRenamed("content_id", "figure_id")
