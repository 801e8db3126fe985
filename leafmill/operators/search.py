"""Batch search over index entries: vector, keyword, hybrid, and filtering by key or parent.

Results are ``(query_id, rank, content_id, score)``. Vectors with the wrong dimension, a missing
or infinite value, or zero norm are excluded from both entries and queries.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from leafmill.encoders import TextEncoder, encode_terms
from leafmill.functions.vectors import DIMENSIONS, is_searchable
from leafmill.operators import keywords
from leafmill.operators.embedding import embed_text, encode_in_batches
from leafmill.operators.indexing import parent_document_id
from leafmill.operators.neighbors import Scorer, dense_cosines, find_nearest_neighbors
from leafmill.operators.ranking import (
    SCORE_TOLERANCE,
    order_by_score_desc,
    top_hits,
    top_k,
)
from leafmill.runtime.balancing import lookup_join, spread
from leafmill.runtime.matrices import row_dot_products, to_matrix, normalize_rows
from leafmill.runtime.scratch import materialize

# Reciprocal rank fusion (Cormack et al., 2009).
RRF_RANK_CONSTANT = 60

# Bit flags for the two filters a query can set.
_BY_KEY, _BY_PARENT = 1, 2


def select_searchable(
    rows: DataFrame, vector_col: str, *cols: Column | str
) -> DataFrame:
    """Select ``cols`` and ``vector_col`` (as ``vector``) from rows with a searchable vector."""
    return rows.filter(is_searchable(vector_col)).select(
        *cols, col(vector_col).alias("vector")
    )


def entry_vectors(entries: DataFrame) -> DataFrame:
    """Return ``(content_id, vector)`` for the searchable entries."""
    return select_searchable(entries, "content_embedding", "content_id")


def query_vectors(queries: DataFrame) -> DataFrame:
    """Return ``(query_id, vector)`` for the searchable queries."""
    return select_searchable(queries, "query_embedding", "query_id")


def encode_texts(
    rows: DataFrame, key: str, text_col: str, encoder: TextEncoder
) -> DataFrame:
    """Embed ``text_col`` and return ``(key, vector)`` for rows with a searchable embedding."""
    return select_searchable(
        embed_text(rows.select(key, text_col), text_col, encoder, "double"),
        "vector",
        key,
    )


def vector_search(entries: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` entries with the highest cosine similarity to each query vector."""
    return find_nearest_neighbors(entry_vectors(entries), query_vectors(queries), k)


def search_by_text(
    entries: DataFrame,
    queries: DataFrame,
    k: int = 10,
    encoder: TextEncoder = encode_terms,
) -> DataFrame:
    """Embed passages and queries with one model; return the top ``k`` hits with a positive score.

    Each passage is encoded by the task that scores it, so its vector is never shuffled.
    """
    passages = spread(entries.select("content_id", col("content_text").alias("vector")))
    return nearest_to_texts(
        passages.dropna(subset="vector"),
        queries,
        k,
        encoder,
        partial(_text_cosine_scorer, encoder),
    )


def _text_cosine_scorer(
    encoder: TextEncoder, texts: pa.Array
) -> Callable[[pa.Array], np.ndarray]:
    """Build a cosine similarity scorer for ``texts``. Texts with an unsearchable vector score 0."""
    unit_vectors = np.empty((len(texts), DIMENSIONS))
    offset = 0
    for vectors, indices in encode_in_batches(texts, encoder, "double"):
        vectors[~np.isfinite(vectors).all(axis=1)] = 0
        unit_vectors[offset : offset + len(indices)] = normalize_rows(vectors)[
            indices.to_numpy()
        ]
        offset += len(indices)
    return (
        lambda query_vectors: normalize_rows(to_matrix(query_vectors)) @ unit_vectors.T
    )


def nearest_to_texts(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    encoder: TextEncoder,
    scorer: Scorer = dense_cosines,
) -> DataFrame:
    """Return the top ``k`` vectors with a positive similarity to each ``query_text``."""
    encoded_queries = encode_texts(queries, "query_id", "query_text", encoder)
    hits = find_nearest_neighbors(vectors, encoded_queries, k, scorer=scorer)
    return top_hits(hits.filter(col("score") > SCORE_TOLERANCE), k)


def document_search(entries: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` documents per query, each represented by its most similar entry."""
    document_entries = entries.withColumn("document_id", parent_document_id()).dropna(
        subset="document_id"
    )
    candidates = select_searchable(
        document_entries,
        "content_embedding",
        "document_id",
        "content_id",
        "document_title",
    )
    return find_nearest_neighbors(
        candidates, query_vectors(queries), k, one_per="document_id"
    )


def filter_index(entries: DataFrame, queries: DataFrame) -> DataFrame:
    """Pair each ``query_id`` with the entries matching its ``content_ids`` and ``parent_ids``.

    A null list disables that filter, and queries with no filters are skipped. Only ids are
    shuffled to find the matches.
    """

    def explode_filter(ids_col: str, flag: int) -> DataFrame:
        value = explode(array_distinct(ids_col)).alias("value")
        return queries.withColumn("required", required_mask).select(
            "query_id", "required", lit(flag).alias("condition"), value
        )

    def build_join_key(column: str, flag: int) -> Column:
        return struct(lit(flag).alias("condition"), col(column).alias("value"))

    key_flag = when(col("content_ids").isNull(), 0).otherwise(_BY_KEY)
    parent_flag = when(col("parent_ids").isNull(), 0).otherwise(_BY_PARENT)
    required_mask = key_flag + parent_flag
    filters = explode_filter("content_ids", _BY_KEY).union(
        explode_filter("parent_ids", _BY_PARENT)
    )
    join_keys = array(
        build_join_key("content_id", _BY_KEY),
        build_join_key("text_document_id", _BY_PARENT),
        build_join_key("image_document_id", _BY_PARENT),
    )
    matches = (
        lookup_join(
            entries.select("content_id", inline(join_keys)),
            filters,
            ["condition", "value"],
        )
        .groupBy("query_id", "content_id", "required")
        .agg(bit_or("condition").alias("met"))
        .filter(col("met") == col("required"))
        .select("query_id", "content_id")
    )
    return (
        materialize(matches)
        .join(entries, "content_id")
        .select("query_id", *entries.columns)
    )


def filtered_vector_search(
    entries: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Run ``vector_search`` over the entries that match each query's filters."""

    @arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            row_dot_products(
                normalize_rows(to_matrix(left)), normalize_rows(to_matrix(right))
            )
        )

    candidates = select_searchable(
        filter_index(entries, queries), "content_embedding", "query_id", "content_id"
    )
    query_embeddings = query_vectors(queries).withColumnRenamed(
        "vector", "query_vector"
    )
    scored = lookup_join(candidates, query_embeddings, "query_id").select(
        "query_id",
        "content_id",
        cosine_similarity("vector", "query_vector").alias("score"),
    )
    unfiltered_queries = queries.filter(
        col("content_ids").isNull() & col("parent_ids").isNull()
    )
    return top_hits(scored, k).unionByName(
        vector_search(entries, unfiltered_queries, k)
    )


def keyword_search(entries: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` entries for each query text by BM25 score over title and text."""
    query_terms = keywords.extract_query_terms(queries)
    return keywords.rank_by_bm25(
        keywords.build_postings(entries, query_terms), query_terms, k
    )


def hybrid_search(
    entries: DataFrame, queries: DataFrame, k: int = 10, rank_window_size: int = 50
) -> DataFrame:
    """Merge vector and keyword results by reciprocal rank fusion, summing 1 / (60 + rank)."""

    def select_ranks(hits: DataFrame, rank_col: str) -> DataFrame:
        return hits.select(
            "query_id", "content_id", "rank", col("rank").alias(rank_col)
        )

    vector_ranks = select_ranks(
        vector_search(entries, queries, rank_window_size), "vector_rank"
    )
    keyword_ranks = select_ranks(
        keyword_search(entries, queries, rank_window_size), "keyword_rank"
    )
    fused = (
        vector_ranks.unionByName(keyword_ranks, allowMissingColumns=True)
        .groupBy("query_id", "content_id")
        .agg(
            F.min("vector_rank").alias("vector_rank"),
            F.min("keyword_rank").alias("keyword_rank"),
            F.sum(1 / (RRF_RANK_CONSTANT + col("rank"))).alias("score"),
        )
    )
    ranked = top_k(
        fused, ["query_id"], order_by_score_desc("score", "content_id", decimals=9), k
    )
    return ranked.select(
        "query_id", "rank", "content_id", "vector_rank", "keyword_rank", "score"
    )
