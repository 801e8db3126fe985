"""Pairwise vocabulary similarity between corpora.

With X as the word-by-corpus frequency matrix, the metrics are derived from the Gram matrix
``X.T @ X``. Tasks multiply blocks of X and Spark sums the partial products, which avoids generating
a row per word and corpus pair.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)

from leafmill.functions.ids import hash_bucket

_ROWS_PER_BLOCK = 100_000
_WORD_BATCH_SIZE = 8192
_PRODUCTS_SCHEMA = "corpus_a string, corpus_b string, shared_words long, dot double"


def vocabulary_overlap(counts: DataFrame, corpora_per_band: int = 256) -> DataFrame:
    """Compute shared and exclusive word counts and Jaccard and cosine similarity per corpus pair.

    The ``counts`` frequency table is read several times, so pass a stored or materialized one.
    """
    frequency = col("frequency").cast("double")
    corpus_stats = counts.groupBy("corpus").agg(
        count("*").alias("words"), sqrt(F.sum(frequency * frequency)).alias("length")
    )
    products = (
        _split_into_blocks(counts, corpus_stats, corpora_per_band)
        .groupBy("band_a", "band_b", "shard")
        .applyInPandas(_multiply_block, _PRODUCTS_SCHEMA)
        .groupBy("corpus_a", "corpus_b")
        .agg(F.sum("shared_words").alias("shared_words"), F.sum("dot").alias("dot"))
    )
    shared_words = col("shared_words")
    return (
        products.join(corpus_stats.toDF("corpus_a", "words_a", "length_a"), "corpus_a")
        .join(corpus_stats.toDF("corpus_b", "words_b", "length_b"), "corpus_b")
        .select(
            "corpus_a",
            "corpus_b",
            shared_words,
            (col("words_a") - shared_words).alias("only_a"),
            (col("words_b") - shared_words).alias("only_b"),
            (shared_words / (col("words_a") + col("words_b") - shared_words)).alias(
                "jaccard"
            ),
            (col("dot") / (col("length_a") * col("length_b"))).alias("cosine"),
        )
    )


def _split_into_blocks(
    counts: DataFrame, corpus_stats: DataFrame, corpora_per_band: int
) -> DataFrame:
    """Partition X into blocks of bounded size, each with two corpus bands and one word shard."""
    num_corpora, num_rows = corpus_stats.agg(count("*"), F.sum("words")).first()
    num_bands = max(1, math.ceil(num_corpora / corpora_per_band))
    num_shards = max(1, math.ceil((num_rows or 0) / _ROWS_PER_BLOCK))
    # An empty sentinel word puts all corpora in a common shard, so disjoint ones are compared too.
    sentinel_rows = corpus_stats.select(
        "corpus", lit("").alias("word"), lit(0).alias("frequency")
    )
    return (
        counts.unionByName(sentinel_rows)
        .withColumns(
            {
                "band": hash_bucket(num_bands, "corpus"),
                "shard": hash_bucket(num_shards, "word"),
            }
        )
        .withColumn("other", explode(sequence(lit(0), lit(num_bands - 1))))
        .withColumns(
            {"band_a": least("band", "other"), "band_b": greatest("band", "other")}
        )
        .drop("other")
    )


def _multiply_block(block: pd.DataFrame) -> pd.DataFrame:
    columns, corpus_names = pd.factorize(block["corpus"], sort=True)
    batch_ids, rows = np.divmod(pd.factorize(block["word"])[0], _WORD_BATCH_SIZE)
    frequencies = block["frequency"].to_numpy()
    dot_products, shared_words = np.zeros((2, len(corpus_names), len(corpus_names)))
    for indices in block.groupby(batch_ids).indices.values():
        matrix = np.zeros((_WORD_BATCH_SIZE, len(corpus_names)))
        matrix[rows[indices], columns[indices]] = frequencies[indices]
        indicator = np.sign(matrix)
        dot_products += matrix.T @ matrix
        shared_words += indicator.T @ indicator

    band = block["band"].groupby(columns).first().to_numpy()
    a, b = np.triu_indices(len(corpus_names), k=1)
    # Emit same-band pairs only from that band's diagonal block to avoid double counting.
    emit_mask = (band[a] != band[b]) | (
        block["band_a"].iat[0] == block["band_b"].iat[0]
    )
    a, b = a[emit_mask], b[emit_mask]
    return pd.DataFrame(
        {
            "corpus_a": corpus_names[a],
            "corpus_b": corpus_names[b],
            "shared_words": shared_words[a, b].astype(np.int64),
            "dot": dot_products[a, b],
        }
    )
