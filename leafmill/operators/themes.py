"""Document clustering and topic modelling on a stored frequency table ``(by, word, frequency)``.

Models are trained with feature hashing. No words are dropped, and neither the models nor the
document vectors grow with the vocabulary.
"""

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from leafmill.functions.ids import hash_bucket
from leafmill.operators.lda import Topics, fit_topics
from leafmill.operators.ranking import SCORE_TOLERANCE, order_by_score_desc, top_k
from leafmill.operators.weighting import inverse_document_frequency
from leafmill.runtime.balancing import (
    lookup_join,
    with_known_size,
    repeated_joins,
    spread,
)
from leafmill.runtime.matrices import to_matrix
from leafmill.runtime.scratch import materialize, release

FEATURES = 1 << 15

_SETTLED_WITHIN = 0.001

Join = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


def hashed_vectors(
    rows: DataFrame, by: str, value_col: str, features: int
) -> DataFrame:
    """Hash per-word values into one sparse MLlib vector per document, as ``(by, features)``."""
    # Matches MLlib's internal struct layout for sparse vectors.
    vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(features).alias("size"),
        col("cells.feature").alias("indices"),
        col("cells.value").alias("values"),
    )
    vector_structs = (
        rows.groupBy(by, hash_bucket(features, "word").alias("feature"))
        .agg(F.sum(value_col).cast("double").alias("value"))
        .groupBy(by)
        .agg(sort_array(collect_list(struct("feature", "value"))).alias("cells"))
        .select(by, vector.alias("features"))
    )
    # Spark cannot cast to VectorUDT, so apply the schema through an identity mapInArrow.
    schema = StructType([rows.schema[by]]).add("features", VectorUDT())
    return spread(vector_structs).mapInArrow(lambda batches: batches, schema)


def cluster_documents(
    counts: DataFrame,
    by: str,
    k: int = 10,
    seed: int = 0,
    unsettled_share: float = 0.04,
    max_passes: int = 30,
    features: int = FEATURES,
) -> DataFrame:
    """Run spherical k-means on TF-IDF vectors and return ``(by, cluster, similarity)``.

    Hashed vectors provide a cheap initial assignment. It is then refined over the full vocabulary
    until at most ``unsettled_share`` of the documents are closer to another cluster's centroid.
    A warning is logged if this does not converge within ``max_passes``.
    """
    idf = with_known_size(inverse_document_frequency(counts, by).filter(col("idf") > 0))
    weight = (col("frequency") * col("idf")).alias("weight")
    weights = materialize(lookup_join(counts, idf, "word").select(by, "word", weight))
    norms = weights.groupBy(by).agg(_l2_norm("weight").alias("length"))
    assignments = materialize(
        _initial_clusters(weights, by, k, seed, features).join(norms, by)
    )

    current_similarity = col("similarities")[col("cluster")]
    max_similarity = array_max("similarities")
    nearest_cluster = (array_position("similarities", max_similarity) - 1).cast("int")
    is_misassigned = (max_similarity - current_similarity > _SETTLED_WITHIN).cast(
        "double"
    )
    scored = assignments
    with repeated_joins(weights, by) as join_on_document, repeated_joins(
        weights, "word"
    ) as join_on_word:
        for _ in range(max_passes):
            previous, scored = scored, _with_centroid_similarities(
                join_on_document, join_on_word, assignments, by, k
            )
            release(previous)
            misassigned_share = scored.agg(avg(is_misassigned)).first()[0] or 0
            if misassigned_share <= unsettled_share:
                break
            assignments = scored.select(by, nearest_cluster.alias("cluster"), "length")
        else:
            log.warning(
                "%.1f%% of the documents are nearer to another cluster",
                100 * misassigned_share,
            )
    release(weights, idf)
    return scored.select(by, "cluster", current_similarity.alias("similarity"))


def _l2_norm(column: str) -> Column:
    return sqrt(F.sum(col(column) * col(column)))


def _initial_clusters(
    weights: DataFrame, by: str, k: int, seed: int, features: int
) -> DataFrame:
    vectors = materialize(hashed_vectors(weights, by, "weight", features))
    if vectors.isEmpty():
        return vectors.select(by, lit(0).alias("cluster"))
    kmeans = KMeans(
        k=k, distanceMeasure="cosine", initMode="random", maxIter=8, seed=seed
    )
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .select(by, col("prediction").alias("cluster"))
    )


def _with_centroid_similarities(
    join_on_document: Join, join_on_word: Join, assignments: DataFrame, by: str, k: int
) -> DataFrame:
    """Add cosine ``similarities`` to all centroids, which stay in a DataFrame keyed by word."""
    centroid_cols = [f"mean_{n}" for n in range(k)]
    weight = col("weight")
    document_norm = col("length")
    cluster_sums = (
        F.sum(
            when(col("cluster") == cluster, weight / document_norm).otherwise(0.0)
        ).alias(name)
        for cluster, name in enumerate(centroid_cols)
    )
    centroids = materialize(
        join_on_document(assignments).groupBy("word").agg(*cluster_sums)
    )
    norms = centroids.agg(*map(_l2_norm, centroid_cols)).first()
    dot_products = (
        F.sum(weight * col(name)) / (norm or 1.0)
        for name, norm in zip(centroid_cols, norms)
    )
    scored = materialize(
        join_on_word(centroids)
        .groupBy(by)
        .agg(array(*dot_products).alias("dots"))
        .join(assignments, by)
        .withColumn("similarities", transform("dots", lambda dot: dot / document_norm))
    )
    release(centroids)
    return scored


def learn_topics(
    counts: DataFrame,
    by: str,
    k: int = 10,
    passes: int = 6,
    seed: int = 0,
    features: int = FEATURES,
) -> Topics:
    """Fit a latent Dirichlet allocation model to document word counts; see ``fit_topics``."""
    vectors = materialize(hashed_vectors(counts, by, "frequency", features))
    model, mixtures = fit_topics(vectors, by, k, passes, seed)
    mixtures = materialize(mixtures)
    release(vectors)
    return Topics(model, mixtures)


def top_words_per_topic(
    counts: DataFrame, by: str, topics: Topics, n: int = 10
) -> DataFrame:
    """Return each topic's top ``n`` words as ``(topic, rank, word, occurrences)``.

    Occurrences of each unhashed word are allocated to topics by each document's topic mixture.
    """
    frequency = col("frequency")
    weights = col("weights")
    weighted_counts = array(
        *(F.sum(frequency * weights[topic]) for topic in range(topics.model.getK()))
    )
    joined = lookup_join(counts, topics.mixtures, by)
    totals = _prune_top_word_candidates(
        joined.groupBy("word").agg(weighted_counts.alias("by_topic")), n
    )
    topic_words = totals.select(
        "word", posexplode("by_topic").alias("topic", "occurrences")
    )
    ranked = top_k(
        topic_words, ["topic"], order_by_score_desc("occurrences", "word"), n
    )
    return ranked.select("topic", "rank", "word", "occurrences")


def _prune_top_word_candidates(totals: DataFrame, n: int) -> DataFrame:
    """Reduce the ranking input to words within tolerance of their batch's top ``n`` in any topic."""

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            occurrences = to_matrix(batch["by_topic"])
            thresholds = np.sort(occurrences, axis=0)[-min(n, len(batch))]
            yield batch.filter(
                (occurrences >= thresholds - 2 * SCORE_TOLERANCE).any(axis=1)
            )

    return totals.mapInArrow(prune_batches, totals.schema)
