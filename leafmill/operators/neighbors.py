"""Nearest neighbor search by cosine similarity, using matrix multiplication within tasks.

Queries are ``(query_id, vector)`` and entries ``(content_id, vector, ...)``. If the queries have a
``cell`` column, each query is compared only with entries in the same cell. A task scores a block of
queries against a block of entries and emits only the top k per query, avoiding a row for each pair.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, count, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from leafmill.functions.ids import hash_bucket
from leafmill.operators.ranking import (
    SCORE_DECIMALS,
    order_by_score_desc,
    first_per_group,
    top_k,
)
from leafmill.runtime.balancing import lookup_join
from leafmill.runtime.matrices import to_matrix, normalize_rows
from leafmill.runtime.scratch import materialize
from leafmill.runtime.tasks import slices

# Takes entry vectors and returns a function that maps query vectors to scores, one row per query.
Scorer = Callable[[pa.Array], Callable[[pa.Array], np.ndarray]]

# 4,096 vectors of 1,024 doubles take 32 MB. This limits both the broadcast and each side of a tile.
BLOCK_ROWS = 4096
_MAX_SCORES_PER_BATCH = 1 << 18


def dense_cosines(entry_vectors: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Return a cosine similarity scorer for dense vectors."""
    entries = normalize_rows(to_matrix(entry_vectors))
    return lambda query_vectors: normalize_rows(to_matrix(query_vectors)) @ entries.T


def sparse_cosine_scorer(entry_vectors: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Return a cosine similarity scorer for L2-normalized sparse ``(term, weight)`` vectors."""
    num_entries = len(entry_vectors)
    columns, terms, weights = _postings(entry_vectors)
    term_order = np.argsort(terms)
    columns, terms, weights = (
        columns[term_order],
        terms[term_order],
        weights[term_order],
    )

    def score(query_vectors: pa.Array) -> np.ndarray:
        rows, query_terms, query_weights = _postings(query_vectors)
        starts = np.searchsorted(terms, query_terms)
        counts = np.searchsorted(terms, query_terms, side="right") - starts
        # Indices of the matching entry postings, concatenated in query term order.
        posting_idx = np.arange(counts.sum()) + np.repeat(
            starts + counts - counts.cumsum(), counts
        )
        return np.bincount(
            np.repeat(rows * num_entries, counts) + columns[posting_idx],
            weights=np.repeat(query_weights, counts) * weights[posting_idx],
            minlength=len(query_vectors) * num_entries,
        ).reshape(-1, num_entries)

    return score


def _postings(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = vectors.flatten().flatten()
    return (
        vectors.value_parent_indices().to_numpy(),
        terms.to_numpy(),
        weights.to_numpy(),
    )


def find_nearest_neighbors(
    entries: DataFrame,
    queries: DataFrame,
    k: int,
    one_per: str | None = None,
    block_rows: int = BLOCK_ROWS,
    scorer: Scorer = dense_cosines,
) -> DataFrame:
    """Return the exact top ``k`` entries per query, with ``rank`` and ``score``.

    If ``one_per`` is set, hits are deduplicated on that column, keeping the highest score. Queries
    that fit in one block are broadcast, so the entries are not shuffled. Larger query sets fall
    back to ``find_nearest_neighbors_tiled``.
    """
    local_queries = queries.limit(block_rows + 1).toArrow()
    if local_queries.num_rows > block_rows:
        return find_nearest_neighbors_tiled(
            entries, queries, k, one_per, scorer, (block_rows, block_rows)
        )

    queries_broadcast = entries.sparkSession.sparkContext.broadcast(
        local_queries.combine_chunks()
    )
    schema = _hit_schema(entries, queries)
    arrow_schema = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, block_rows):
            for cell_queries, cell_entries in _split_by_cell(
                queries_broadcast.value, batch
            ):
                yield from _block_top_k(
                    cell_queries, cell_entries, k, one_per, scorer, arrow_schema
                )

    return _global_top_k(entries.mapInArrow(search, schema), k, one_per)


def _split_by_cell(queries: pa.Table, entries: pa.RecordBatch) -> Iterator[tuple]:
    if "cell" not in queries.column_names:
        yield queries, entries
        return
    for cell in entries["cell"].unique():
        yield tuple(
            table.filter(pc.equal(table["cell"], cell)) for table in (queries, entries)
        )


def find_nearest_neighbors_tiled(
    entries: DataFrame,
    queries: DataFrame,
    k: int,
    one_per: str | None = None,
    scorer: Scorer = dense_cosines,
    tile_shape: tuple[int, int] = (BLOCK_ROWS, BLOCK_ROWS),
) -> DataFrame:
    """Return the same result as ``find_nearest_neighbors``, scaling to any number of queries.

    Each cell's score matrix is partitioned into tiles of about ``tile_shape`` (queries, entries).
    Each tile is processed as a separate group, so cells can be arbitrarily large.
    """
    schema = _hit_schema(entries, queries)
    arrow_schema = to_arrow_schema(schema)
    if "cell" not in queries.columns:
        entries, queries = (df.withColumn("cell", lit(0)) for df in (entries, queries))

    def count_blocks(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / block_size).cast("int").alias(output_col)
        )

    layout = materialize(
        count_blocks(queries, tile_shape[0], "rows").join(
            count_blocks(entries, tile_shape[1], "columns"), "cell"
        )
    )

    def group_by_tile(
        df: DataFrame, key_col: str, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        # toDF assigns new attribute IDs, avoiding ambiguity when both sides come from one table.
        return (
            lookup_join(df.toDF(*df.columns), layout, "cell")
            .withColumn(hash_axis, hash_bucket(col(hash_axis), key_col))
            .withColumn(
                replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
            )
            .groupBy("cell", "rows", "columns")
        )

    def search(tile_queries: pa.Table, tile_entries: pa.Table) -> pa.Table:
        hits = (
            hit_batch
            for block in slices(
                tile_entries.combine_chunks().to_batches(), 2 * tile_shape[1]
            )
            for hit_batch in _block_top_k(
                tile_queries, block, k, one_per, scorer, arrow_schema
            )
        )
        return pa.Table.from_batches(hits, arrow_schema)

    cogrouped = group_by_tile(queries, "query_id", "rows", "columns").cogroup(
        group_by_tile(entries, "content_id", "columns", "rows")
    )
    return _global_top_k(cogrouped.applyInArrow(search, schema), k, one_per)


def _hit_schema(entries: DataFrame, queries: DataFrame) -> StructType:
    fields = [queries.schema["query_id"], *entries.drop("vector", "cell").schema]
    return StructType(fields).add("score", DoubleType()).toNullable()


def _block_top_k(
    queries: pa.Table,
    entries: pa.RecordBatch,
    k: int,
    one_per: str | None,
    scorer: Scorer,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` entries in one block, with at most one per ``one_per`` group."""
    # Sort by key so that argmax breaks score ties the same way as the final ranking.
    entries = entries.sort_by("content_id")
    score = scorer(entries["vector"])
    metadata = entries.select(schema.names[1:-1])
    groups = entries[one_per or "content_id"].dictionary_encode().indices.to_numpy()
    num_hits = min(k, groups.max() + 1)
    has_duplicates = groups.max() + 1 < len(groups)
    for batch in slices(
        queries.to_batches(), max(1, _MAX_SCORES_PER_BATCH // len(groups))
    ):
        scores = score(batch["vector"])
        rows = np.arange(batch.num_rows)
        remaining_scores = np.rint(scores * 10.0**SCORE_DECIMALS)
        top_idx = np.empty((num_hits, batch.num_rows), dtype=np.int64)
        for rank in range(num_hits):
            top_idx[rank] = best_idx = remaining_scores.argmax(axis=1)
            excluded = (
                (groups == groups[best_idx, None])
                if has_duplicates
                else (rows, best_idx)
            )
            remaining_scores[excluded] = -np.inf
        rows = np.tile(rows, num_hits)
        columns = top_idx.ravel()
        yield pa.record_batch(
            [
                batch["query_id"].take(rows),
                *metadata.take(columns).columns,
                scores[rows, columns],
            ],
            schema=schema,
        )


def _global_top_k(candidates: DataFrame, k: int, one_per: str | None) -> DataFrame:
    order = order_by_score_desc("score", "content_id")
    if one_per:
        candidates = first_per_group(candidates, ["query_id", one_per], order)
    ranked = top_k(candidates, ["query_id"], order, k)
    return ranked.select("query_id", "rank", *candidates.drop("query_id").columns)
