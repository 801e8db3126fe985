"""Train a text encoder on the passage corpus using latent semantic analysis (LSA).

Given the passage-by-term TF-IDF matrix X, terms that co-occur in passages have similar rows in X's
leading right singular vectors (Deerwester et al., 1990), which are computed by subspace iteration
(Halko et al., 2011). The model is a table with one row per term. X is partitioned into blocks of
passages, so a term's vector is shuffled once per block that contains the term rather than once per
passage. Only rank-by-rank matrices are collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    collect_list,
    concat,
    count,
    lit,
    log1p,
    size,
    sqrt,
    struct,
    zip_with,
)

from leafmill.functions.ids import hash_bucket, deterministic_rand
from leafmill.functions.vectors import DIMENSIONS
from leafmill.operators.words import count_terms
from leafmill.runtime.groups import GROUP_COLUMN, CogroupFunction, cogroup_in_batches
from leafmill.runtime.matrices import sum_over_rows, to_matrix, to_vectors
from leafmill.runtime.scratch import materialize, release

_COUNTS_PER_BLOCK = 1 << 20


def train_term_vectors(
    passages: DataFrame,
    stop_words: DataFrame,
    rank: int = 32,
    passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Learn ``(word, idf, vector)`` for every term in the ``(content_id, content_text)`` rows.

    Keep ``rank``, the vector dimension, far below the number of passages; otherwise the model
    only memorises them.
    """

    def compute_gram_product(
        batches: Iterator[pa.RecordBatch], terms: pa.Table
    ) -> Iterator[list]:
        vectors = np.asfortranarray(to_matrix(terms["vector"]))
        acc = np.zeros_like(vectors)
        for batch in batches:
            text_idx, term_idx, weights = _term_weights(batch, terms)
            weights /= np.sqrt(np.bincount(text_idx, weights**2))[text_idx]
            text_vectors = _weighted_sums(
                vectors, term_idx, weights, text_idx, len(batch)
            )
            acc += _weighted_sums(text_vectors, text_idx, weights, term_idx, len(terms))
        yield [
            terms["word"].combine_chunks(),
            terms["idf"].combine_chunks(),
            to_vectors(acc),
        ]

    term_counts = materialize(
        count_terms(passages, "content_id", "content_text", stop_words)
    )
    idf = log1p(passages.count() / count("*")).alias("idf")
    random_vector = array(
        *(deterministic_rand(seed * rank + i, "word") - 0.5 for i in range(rank))
    )
    terms = materialize(
        term_counts.groupBy("word").agg(idf).withColumn("vector", random_vector)
    )
    blocks = _FrequencyBlocks(term_counts.dropna(subset="content_id"), "content_id")
    release(term_counts)

    vector_sum = array(*(F.sum(F.col("vector")[i]) for i in range(rank)))
    for _ in range(passes):
        partials = blocks.meet(
            terms, compute_gram_product, "word string, idf double, vector array<double>"
        )
        product = materialize(
            partials.groupBy("word", "idf").agg(vector_sum.alias("vector"))
        )
        release(terms)
        terms = materialize(_orthonormalize(product, rank))
        release(product)
    release(blocks.texts, blocks.words)
    return terms


def encode_with_term_vectors(
    df: DataFrame, key: str, text_col: str, model: DataFrame
) -> DataFrame:
    """Return ``(key, vector)`` for rows with at least one term in the stored model's vocabulary.

    Each vector is the weighted sum of its term vectors, L2-normalised and zero-padded to the index
    dimension.
    """

    def sum_term_vectors(
        batches: Iterator[pa.RecordBatch], terms: pa.Table
    ) -> Iterator[list]:
        vectors = np.asfortranarray(to_matrix(terms["vector"]))
        for batch in batches:
            text_idx, term_idx, weights = _term_weights(batch, terms)
            text_vectors = _weighted_sums(
                vectors, term_idx, weights, text_idx, len(batch)
            )
            yield [batch["key"], to_vectors(text_vectors)]

    rank = (model.select(size("vector")).first() or [1])[0]
    term_counts = materialize(count_terms(df, key, text_col))
    blocks = _FrequencyBlocks(term_counts, key)
    release(term_counts)
    sums = blocks.meet(
        model,
        sum_term_vectors,
        f"{df.select(key).schema.toDDL()}, vector array<double>",
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    normalized = zip_with(
        "vector", array_repeat(sqrt(squared_norm), rank), lambda x, norm: x / norm
    )
    padded = concat(normalized, array_repeat(lit(0.0), DIMENSIONS - rank)).cast(
        "array<float>"
    )
    return sums.filter(squared_norm > 0).select(key, padded.alias("vector"))


class _FrequencyBlocks:
    """Term frequencies hash-partitioned into blocks by text key.

    ``texts`` has one row per text, and ``words`` holds the distinct words in each block.
    """

    def __init__(self, term_counts: DataFrame, key: str):
        self.count = max(1, math.ceil(term_counts.count() / _COUNTS_PER_BLOCK))
        block_id = hash_bucket(self.count, key).alias(GROUP_COLUMN)
        term_frequencies = collect_list(struct("word", "frequency")).alias("tallies")
        texts = term_counts.groupBy(key).agg(term_frequencies)
        self.texts = materialize(
            texts.select(
                block_id, F.col(key).alias("key"), "tallies.word", "tallies.frequency"
            )
        )
        self.words = materialize(term_counts.select(block_id, "word").distinct())

    def meet(self, model: DataFrame, func: CogroupFunction, schema: str) -> DataFrame:
        """Cogroup each block's texts with the model rows for their words and apply ``func``."""
        return cogroup_in_batches(
            self.texts, self.words.join(model, "word"), func, schema, self.count
        )


def _term_weights(
    texts: pa.RecordBatch, terms: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term indices and TF-IDF weights for in-vocabulary words in ``texts``."""
    term_idx = (
        pc.index_in(texts["word"].flatten(), terms["word"]).fill_null(-1).to_numpy()
    )
    text_idx = texts["word"].value_parent_indices().to_numpy()[term_idx >= 0]
    frequency = texts["frequency"].flatten().to_numpy()[term_idx >= 0]
    term_idx = term_idx[term_idx >= 0].astype(np.int64)
    return text_idx, term_idx, np.sqrt(frequency) * terms["idf"].to_numpy()[term_idx]


def _weighted_sums(
    vectors: np.ndarray,
    source_idx: np.ndarray,
    weights: np.ndarray,
    target_idx: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Scatter-add weighted ``vectors[source_idx]`` at ``target_idx`` into ``num_rows`` rows."""
    return np.array(
        [
            np.bincount(target_idx, weights * col[source_idx], num_rows)
            for col in vectors.T
        ]
    ).T


def _orthonormalize(terms: DataFrame, rank: int) -> DataFrame:
    """Orthonormalise the columns of the term-vector matrix, preserving their span.

    If the matrix is rank-deficient, the surplus columns are set to zero.
    """

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in filter(len, batches):
            vectors = to_matrix(batch["vector"])
            yield np.arange(rank), vectors.T @ vectors

    eigvals, eigvecs = np.linalg.eigh(
        sum_over_rows(terms.select("vector"), compute_gram_matrices, (rank, rank))
    )
    transform = eigvecs / np.sqrt(
        np.where(eigvals > 1e-12 * eigvals.max(), eigvals, np.inf)
    )

    @arrow_udf("array<double>")
    def apply_transform(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_matrix(vectors) @ transform)

    return terms.withColumn("vector", apply_transform("vector"))
