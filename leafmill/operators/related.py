"""Approximate nearest neighbours of every vector, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5

from leafmill.operators.cells import (
    assign_cells,
    probe_cells,
    estimate_probes_for_recall,
    train_cells,
)
from leafmill.operators.neighbors import find_nearest_neighbors_tiled
from leafmill.operators.ranking import order_by_score_desc, top_hits, top_k
from leafmill.runtime.balancing import lookup_join
from leafmill.runtime.matrices import pack_vectors
from leafmill.runtime.scratch import materialize

# Extra probes compensate for loosely converged cells and cost less than more training iterations.
_CONVERGENCE_THRESHOLD = 0.15


def find_related_entries(
    vectors: DataFrame, k: int = 4, recall: float = 0.97
) -> DataFrame:
    """Return each entry's ``k`` nearest neighbours as ``(content_id, rank, neighbor_id, score)``.

    The search is approximate and targets the given ``recall``, but scores are exact.

    Identical vectors would all fall in one cell, so vectors are deduplicated before the search and
    duplicates share the result. Ties are broken by key, so only the first ``k + 1`` duplicates can
    ever be neighbours.
    """
    entries = materialize(
        pack_vectors(vectors).withColumn("fingerprint", md5("vector"))
    )
    representatives = materialize(
        top_k(entries, ["fingerprint"], ["content_id"], k + 1)
    )
    distinct_vectors = representatives.filter(col("rank") == 1).select(
        col("fingerprint").alias("content_id"), "vector"
    )

    vector_hits = _nearest_distinct(distinct_vectors, k + 1, recall).select(
        "query_id", col("content_id").alias("fingerprint"), "score"
    )
    entry_hits = lookup_join(
        vector_hits, representatives.select("fingerprint", "content_id"), "fingerprint"
    )
    candidates = top_hits(entry_hits, k + 1).select(
        col("query_id").alias("fingerprint"),
        col("content_id").alias("neighbor_id"),
        "score",
    )
    neighbor_pairs = lookup_join(
        entries.drop("vector"), candidates, "fingerprint"
    ).filter(col("neighbor_id") != col("content_id"))
    ranked = top_k(
        neighbor_pairs, ["content_id"], order_by_score_desc("score", "neighbor_id"), k
    )
    return ranked.select("content_id", "rank", "neighbor_id", "score")


def _nearest_distinct(vectors: DataFrame, k: int, recall: float) -> DataFrame:
    """Find each vector's ``k`` nearest neighbours, including itself, by probing nearby cells."""
    cells = train_cells(vectors, unsettled_share=_CONVERGENCE_THRESHOLD)
    assignments = materialize(assign_cells(vectors, cells).drop("similarity"))
    num_probes = estimate_probes_for_recall(assignments, cells, k - 1, recall)
    queries = assignments.select(col("content_id").alias("query_id"), "vector")
    probed_cells = materialize(probe_cells(queries, cells, num_probes, k).drop("place"))
    return materialize(
        find_nearest_neighbors_tiled(
            assignments, probed_cells.join(queries, "query_id"), k
        )
    )
