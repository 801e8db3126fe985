"""Latent Dirichlet allocation by variational Bayes (Hoffman et al., 2010), in blocks of documents.

The E-step, which iterates each document's topic mixture to convergence, dominates the cost. MLlib
runs it one document at a time; here each task vectorizes it over a block of documents, and Spark
sums the sufficient statistics. Random sampling, updates and the convergence criterion match MLlib's
online ``LDA``, so both produce the same model given the same seed and partitioning.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unwrap_udt
from pyspark.sql.types import ArrayType, DoubleType, StructType

from leafmill.runtime.matrices import sum_over_rows, to_vectors

_DOCUMENT_PRIOR = 1.0
_START_SHAPE = 100.0
_SETTLED_WITHIN = 0.001
_VALUES_PER_BLOCK = 1 << 18


class Topics(NamedTuple):
    """A fitted topic model and the per-document topic mixtures as ``(by, weights)`` rows."""

    model: LDAModel
    mixtures: DataFrame


def fit_topics(vectors: DataFrame, by: str, k: int, passes: int, seed: int) -> Topics:
    """Fit ``k`` topics to a stored ``(by, features)`` table of sparse word counts.

    Each pass samples documents with replacement at a rate of 1.0, which allows a high learning
    rate.
    """
    spark = vectors.sparkSession
    lda = LDA(
        k=k,
        maxIter=passes,
        subsamplingRate=1.0,
        learningOffset=0.01,
        docConcentration=[_DOCUMENT_PRIOR],
        optimizeDocConcentration=False,
        seed=seed,
    )
    # With maxIter=0, MLlib reads only the vector size and returns its random initialization.
    topics = lda.fit(vectors.limit(1), {lda.maxIter: 0}).topicsMatrix().toArray().T
    rng = spark._jvm.java.util.Random(seed)
    rng.nextLong()  # Skip the first value, which MLlib used for that initialization.
    num_partitions = vectors.rdd.getNumPartitions()
    iteration = 0
    documents = vectors.select(
        monotonically_increasing_id().alias("document"),
        unwrap_udt("features").alias("cells"),
    )
    for _ in range(passes):
        sampled = documents.sample(True, lda.getSubsamplingRate(), rng.nextLong())
        if sampled.isEmpty():
            continue
        base_seed = rng.nextLong()
        init_gammas = [
            _initial_gamma(spark, k, base_seed + i) for i in range(num_partitions)
        ]
        iteration += 1
        learning_rate = (lda.getLearningOffset() + iteration) ** -lda.getLearningDecay()
        topics = (1 - learning_rate) * topics + learning_rate * (
            _expected_counts(sampled, topics, init_gammas) + 1 / k
        )
    model, start = _to_mllib_model(spark, lda, topics)
    return Topics(model, _infer_topic_mixtures(vectors, by, topics, start))


def _initial_gamma(spark: SparkSession, k: int, seed: int) -> np.ndarray:
    """Return the near-uniform initial gamma that MLlib draws for a document given ``seed``."""
    jvm = spark._jvm
    # Py4J would pass a small seed as a Java int, which seeds the generator differently from a long.
    seed_parts = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_parts[0], seed_parts[1] = struct.unpack(
        ">ii", struct.pack(">Q", seed % (1 << 64))
    )
    rng = jvm.org.apache.commons.math3.random.MersenneTwister(seed_parts)
    distributions = jvm.breeze.stats.distributions
    gamma = distributions.Gamma(
        _START_SHAPE, 1 / _START_SHAPE, distributions.RandBasis(rng)
    )
    return np.array([gamma.draw() for _ in range(k)])


def _to_mllib_model(
    spark: SparkSession, lda: LDA, topics: np.ndarray
) -> tuple[LDAModel, np.ndarray]:
    """Return an MLlib model for ``topics`` and the initial gamma that it uses for inference."""
    (k, vocab_size), package = topics.shape, spark._jvm.org.apache.spark
    fitted = callJavaFunc(
        spark.sparkContext,
        package.mllib.clustering.LocalLDAModel,
        DenseMatrix(vocab_size, k, topics.ravel()),
        DenseVector([_DOCUMENT_PRIOR] * k),
        1 / k,
        _START_SHAPE,
    )
    model = package.ml.clustering.LocalLDAModel(
        lda.uid, vocab_size, fitted, spark._jsparkSession
    )
    return lda._copyValues(LocalLDAModel(model)), _initial_gamma(
        spark, k, fitted.seed()
    )


def _expected_counts(
    sampled: DataFrame, topics: np.ndarray, init_gammas: list[np.ndarray]
) -> np.ndarray:
    """Compute expected topic-word counts (sufficient statistics) for the ``sampled`` documents."""
    beta_broadcast = sampled.sparkSession.sparkContext.broadcast(
        _exp_dirichlet_expectation(topics)
    )

    def compute_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        exp_elog_beta = beta_broadcast.value
        start = init_gammas[TaskContext.get().partitionId()]
        stats = np.zeros(exp_elog_beta.shape)
        for batch in batches:
            doc_ids = batch["document"].to_numpy()
            _, first_idx, sample_counts = np.unique(
                doc_ids, return_index=True, return_counts=True
            )
            for rows, features, counts in _padded_blocks(
                batch["cells"].take(first_idx), len(exp_elog_beta)
            ):
                words = exp_elog_beta.take(features, axis=1).swapaxes(0, 1)
                mixtures = _exp_digamma(_infer_gamma(words, counts, start))
                ratios = _ratios(words, counts, mixtures) * sample_counts[rows, None]
                for topic_stats, weights in zip(stats, mixtures.T):
                    np.add.at(
                        topic_stats,
                        features.ravel(),
                        (ratios * weights[:, None]).ravel(),
                    )
        yield np.arange(len(exp_elog_beta)), stats * exp_elog_beta

    try:
        return sum_over_rows(sampled, compute_stats, topics.shape)
    finally:
        beta_broadcast.destroy()


def _infer_topic_mixtures(
    vectors: DataFrame, by: str, topics: np.ndarray, start: np.ndarray
) -> DataFrame:
    beta_broadcast = vectors.sparkSession.sparkContext.broadcast(
        _exp_dirichlet_expectation(topics)
    )

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exp_elog_beta = beta_broadcast.value
        for batch in batches:
            weights = np.empty((len(batch), len(exp_elog_beta)))
            for rows, features, counts in _padded_blocks(
                batch.column(1), len(exp_elog_beta)
            ):
                weights[rows] = _infer_gamma(
                    exp_elog_beta.take(features, axis=1).swapaxes(0, 1), counts, start
                )
            weights /= weights.sum(axis=1, keepdims=True)
            yield pa.record_batch(
                [batch.column(0), to_vectors(weights)], names=[by, "weights"]
            )

    schema = StructType([vectors.schema[by]]).add("weights", ArrayType(DoubleType()))
    return vectors.select(by, unwrap_udt("features").alias("features")).mapInArrow(
        infer, schema
    )


def _padded_blocks(
    cells: pa.StructArray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket sparse vectors by length and yield each block's row indices, features and counts.

    Rows are padded with zero counts to match the longest row in their block.
    """
    lengths = cells.field("indices").value_lengths().to_numpy().astype(np.int64)
    features, counts = (
        cells.field(name).flatten().to_numpy() for name in ("indices", "values")
    )
    offsets = np.cumsum(lengths) - lengths
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        columns = np.arange(lengths[pending[0]])
        candidates = pending[: 1 + _VALUES_PER_BLOCK // (k * len(columns) + 1)]
        block_size = np.count_nonzero(3 * lengths[candidates] >= 2 * len(columns))
        rows = pending[:block_size]
        pending = pending[block_size:]
        valid_mask = columns < lengths[rows, None]
        flat_idx = (offsets[rows, None] + columns) * valid_mask
        yield rows, features[flat_idx].astype(np.intp), counts[flat_idx] * valid_mask


def _infer_gamma(
    words: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return each document's Dirichlet parameters (gamma) at its first converged iteration.

    ``words`` holds the topic-word weights for ``counts``, indexed by document, topic and word.
    """
    gamma = np.tile(start, (len(counts), 1))
    final_gamma, rows, active = (
        gamma.copy(),
        np.arange(len(counts)),
        np.ones(len(counts), bool),
    )
    while len(rows):
        # A mixture's scale cancels out, so it does not need to be normalized.
        prev_gamma, mixtures = gamma, _exp_digamma(gamma)
        weighted_ratios = words @ _ratios(words, counts, mixtures)[:, :, None]
        gamma = mixtures * weighted_ratios[:, :, 0] + _DOCUMENT_PRIOR
        changed = np.abs(gamma - prev_gamma).sum(axis=1) > _SETTLED_WITHIN * len(start)
        if (converged := active & ~changed).any():
            final_gamma[rows[converged]] = gamma[converged]
            active &= changed
            # Dropping documents copies the block, so wait until a quarter have converged.
            if 4 * np.count_nonzero(active) <= 3 * len(rows):
                words, counts, gamma, rows, active = (
                    values[active] for values in (words, counts, gamma, rows, active)
                )
    return final_gamma


def _ratios(words: np.ndarray, counts: np.ndarray, mixtures: np.ndarray) -> np.ndarray:
    """Divide each word count by the word's weight under its document's topic mixture."""
    return counts / ((mixtures[:, None, :] @ words)[:, 0] + 1e-100)


def _exp_dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute ``exp(E[log p])`` for each row of ``alpha``, where ``p ~ Dirichlet(row)``."""
    return _exp_digamma(alpha) / _exp_digamma(alpha.sum(axis=1, keepdims=True))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` with the asymptotic series at ``x + 6``.

    The six reciprocal terms of the recurrence relation are summed in pairs.
    """
    shifted, pair_product = x + 6, x * (x + 5)
    f = 1 / (shifted * shifted)
    series = 0.5 / shifted + f * (
        1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132)))
    )
    reciprocals = (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    # Match MLlib's digamma, which is up to 3e-9 lower: enough to change a weight's seventh decimal.
    offset = (1 / 60) / np.square(np.square(np.maximum(x, x - np.floor(x) + 49)))
    return shifted / np.exp(series + reciprocals + offset)
