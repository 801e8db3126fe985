"""Inverted file (IVF) cells (Jégou et al., 2011): vector clusters used to prune a search.

There are sqrt(n) cells for n vectors, so the centroids are kept in a DataFrame. A much smaller
number of *regions* partitions the space coarsely. Each region's nearest centroids are its
candidates, and a task compares a slice of one region's vectors against only those.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    xxhash64,
)

from leafmill.functions.ids import hash_bucket, deterministic_rand
from leafmill.functions.vectors import DIMENSIONS
from leafmill.operators.neighbors import find_nearest_neighbors
from leafmill.operators.ranking import (
    SCORE_TOLERANCE,
    sample_approx_size,
    sample_rows,
    top_k,
)
from leafmill.runtime.groups import GROUP_COLUMN, CogroupFunction, cogroup_in_batches
from leafmill.runtime.matrices import (
    pack_rows,
    row_dot_products,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from leafmill.runtime.scratch import materialize, release
from leafmill.runtime.tasks import slices
from leafmill.sources.datasets import empty_dataframe

CENTROIDS_SCHEMA = (
    "cell int, regions array<int>, size long, router binary, centre array<double>"
)

_VECTORS_PER_SLICE = 16_384
_VECTOR_BATCH_SIZE = 512
_CONVERGENCE_TOLERANCE = 0.0005
_MIN_NONEMPTY_CELL_FRACTION = 0.9
_MAX_FILL_PASSES = 12
_CELL_SUMS_SCHEMA = "cell int, size long, unsettled long, total array<double>"
# Unit vectors quantized at this scale have dot products below 2 ** 24, which float32 sums exactly
# in any order. This makes cell assignment independent of how the vectors are batched.
_QUANTIZATION_SCALE = 4000

log = logging.getLogger(__name__)


class CoarseQuantizer(NamedTuple):
    """Region direction vectors and a ``CENTROIDS_SCHEMA`` DataFrame with one row per cell.

    A vector is assigned to the cell with the nearest ``router`` among its region's candidates.
    ``centre`` is the normalized mean of the cell's vectors. Empty cells have a null router.
    """

    regions: np.ndarray
    centres: DataFrame


def train_cells(
    vectors: DataFrame,
    seed: int = 0,
    unsettled_share: float = 0.04,
    max_passes: int = 100,
    centres_per_region: int = 4096,
    sample_size: int = 512,
) -> CoarseQuantizer:
    """Cluster ``(content_id, vector)`` rows into sqrt(n) cells with spherical k-means.

    Training converges when at most ``unsettled_share`` of the vectors are closer to another of
    their ``centres_per_region`` candidate centroids, and either nearly all cells are non-empty or
    the pass limit for filling them is reached. Logs a warning if ``max_passes`` is reached first,
    or if about ``sample_size`` vectors checked against all centroids exceed that fraction.
    """
    num_vectors = vectors.count()
    if not num_vectors:
        return CoarseQuantizer(
            np.empty((0, DIMENSIONS), np.float32),
            empty_dataframe(vectors.sparkSession, CENTROIDS_SCHEMA),
        )
    quantizer = _initialize_cells(vectors, num_vectors, seed, centres_per_region)
    by_region = _VectorsByRegion(vectors, quantizer.regions, "content_id")
    sizes = np.zeros(quantizer.centres.count())
    for iteration in range(max_passes):
        sums = materialize(_reassign_vectors(by_region, quantizer.centres))
        counts = sums.drop("total").toArrow()
        reassigned_fraction = counts["unsettled"].to_numpy().sum() / num_vectors
        fill_done = (
            np.mean(sizes > 0) >= _MIN_NONEMPTY_CELL_FRACTION
            or iteration >= _MAX_FILL_PASSES
        )
        if fill_done and reassigned_fraction <= unsettled_share:
            break
        sizes = np.bincount(
            counts["cell"].to_numpy(), counts["size"].to_numpy(), len(sizes)
        )
        centroids = materialize(_update_centroids(quantizer.centres, sums, sizes))
        release(quantizer.centres, sums)
        quantizer = CoarseQuantizer(quantizer.regions, centroids)
    else:
        log.warning(
            "%.1f%% of the vectors were unsettled in the last pass",
            100 * reassigned_fraction,
        )
    release(sums, by_region.rows)
    if len(sizes) > centres_per_region:
        misassigned = _estimate_misassigned_fraction(
            sample_approx_size(vectors, sample_size, "content_id"), quantizer
        )
        if misassigned > unsettled_share:
            log.warning(
                "%.1f%% of the vectors have a nearer centre; offer more",
                100 * misassigned,
            )
    return quantizer


def assign_cells(vectors: DataFrame, quantizer: CoarseQuantizer) -> DataFrame:
    """Add each vector's ``cell`` and its ``similarity`` to that cell's centroid."""

    def assign_batches(
        batches: Iterable[pa.RecordBatch], candidates: pa.Table
    ) -> Iterator[list]:
        routers = to_matrix(candidates["router"])
        centroids = to_matrix(candidates["centre"])
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["vector"]))
            nearest = _route_to_nearest(
                _quantize(unit_vectors) @ routers.T, batch, candidates
            )
            cell_ids = candidates["cell"].to_numpy()[nearest]
            yield [
                *batch.select(input_columns).columns,
                cell_ids,
                row_dot_products(unit_vectors, centroids[nearest]),
            ]

    input_columns = vectors.columns
    schema = f"{vectors.schema.toDDL()}, cell int, similarity double"
    nonempty_cells = quantizer.centres.dropna(subset="router")
    return _VectorsByRegion(vectors, quantizer.regions, "content_id").meet(
        nonempty_cells, assign_batches, schema
    )


def probe_cells(
    queries: DataFrame, quantizer: CoarseQuantizer, num_probes: int, at_least: int = 0
) -> DataFrame:
    """Return ``(query_id, cell, place)`` for each query's ``num_probes`` nearest cells.

    ``place`` is the zero-based rank. More cells are added until they contain ``at_least`` vectors
    in total, so that every query gets enough results.
    """

    def probe_batches(
        batches: Iterable[pa.RecordBatch], candidates: pa.Table
    ) -> Iterator[list]:
        routers = to_matrix(candidates["router"])
        sizes = candidates["size"].to_numpy()
        for batch in batches:
            similarities = (
                _quantize(normalize_rows(to_matrix(batch["vector"]))) @ routers.T
            )
            order = np.argsort(-similarities, axis=1, kind="stable")
            probe_counts = np.maximum(
                (sizes[order].cumsum(axis=1) < at_least).sum(axis=1) + 1, num_probes
            )
            rows, ranks = np.nonzero(np.arange(len(sizes)) < probe_counts[:, None])
            yield [
                batch["query_id"].take(rows),
                candidates["cell"].to_numpy()[order[rows, ranks]],
                ranks,
            ]

    schema = f"{queries.select('query_id').schema.toDDL()}, cell int, place long"
    nonempty_cells = quantizer.centres.dropna(subset="router").drop("centre")
    return _VectorsByRegion(queries, quantizer.regions, "query_id").meet(
        nonempty_cells, probe_batches, schema
    )


def estimate_probes_for_recall(
    members: DataFrame,
    quantizer: CoarseQuantizer,
    k: int,
    recall: float,
    sample_size: int = 512,
) -> int:
    """Estimate how many cells a search must probe to reach the target ``recall`` at ``k``.

    Runs an exact search for about ``sample_size`` assigned vectors to find the probe ranks of their
    true neighbors. Logs a warning if probing every candidate cell still misses the target.
    """
    sample = (
        sample_approx_size(members, sample_size, "content_id", seed=1)
        .select("vector")
        .toArrow()
    )
    if len(sample) < 2:
        return 1
    sample = sample.append_column("query_id", pa.array(range(len(sample))))
    queries = members.sparkSession.createDataFrame(sample)
    neighbor_counts = _count_true_neighbours(
        members, queries, normalize_rows(to_matrix(sample["vector"])), k + 1
    )
    ranked = neighbor_counts.join(
        probe_cells(queries, quantizer, 2**31), ["query_id", "cell"], "left"
    ).toArrow()
    ranks = ranked["place"].fill_null(-1).to_numpy()
    # The last column counts neighbors outside the candidate cells.
    counts_by_rank = np.zeros((len(sample), ranks.max() + 2))
    np.add.at(
        counts_by_rank,
        (ranked["query_id"].to_numpy(), ranks),
        ranked["count"].to_numpy(),
    )
    # Exclude each query's self-match.
    *hits, total_neighbors = (np.minimum(counts_by_rank.cumsum(axis=1), k + 1) - 1).sum(
        axis=0
    )
    if hits[-1] < recall * total_neighbors:
        log.warning(
            "the cells on offer allow a recall of only %.3f", hits[-1] / total_neighbors
        )
    return int(np.searchsorted(hits, recall * total_neighbors)) + 1


class _VectorsByRegion:
    """Vectors materialized with their region, for cogrouping with its candidate centroids."""

    def __init__(self, vectors: DataFrame, regions: np.ndarray, key: str):
        def find_nearest_region(column: pa.Array) -> pa.Array:
            similarities = _quantize(normalize_rows(to_matrix(column))) @ regions.T
            return pa.array(similarities.argmax(axis=1), pa.int32())

        region = (
            _make_batched_udf(find_nearest_region, "int")("vector")
            if len(regions)
            else lit(0)
        )
        self.rows = materialize(
            vectors.withColumns({"region": region, "draw": xxhash64(key)})
        )

    def meet(
        self, centroids: DataFrame, func: CogroupFunction, schema: str
    ) -> DataFrame:
        """Cogroup each slice of vectors with its candidate centroids and apply ``func``."""

        def process_group(
            batches: Iterator[pa.RecordBatch], candidates: pa.Table
        ) -> Iterable[list]:
            return func(slices(batches, _VECTOR_BATCH_SIZE), candidates.sort_by("cell"))

        def add_group_key(df: DataFrame, slice_id: Column) -> DataFrame:
            # Safe to broadcast: one row per region, and only about n ** 0.25 regions.
            sliced = df.join(broadcast(slice_counts), "region").withColumn(
                "slice", slice_id
            )
            group_key = shiftleft(col("region").cast("long"), 32) + col("slice")
            return sliced.withColumn(GROUP_COLUMN, group_key).drop(
                "region", "slices", "slice"
            )

        num_slices = ceil(count("*") / _VECTORS_PER_SLICE).cast("int").alias("slices")
        slice_counts = self.rows.groupBy("region").agg(num_slices)
        last_slice = col("slices") - 1
        region_centroids = centroids.withColumn("region", explode("regions")).drop(
            "regions"
        )
        salted_vectors = add_group_key(self.rows, hash_bucket(col("slices"), "draw"))
        replicated_centroids = add_group_key(
            region_centroids, explode(sequence(lit(0), last_slice))
        )
        return cogroup_in_batches(
            salted_vectors, replicated_centroids, process_group, schema
        )


def _make_batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable:
    """Create an Arrow UDF that applies ``func`` to vectors in batches of bounded size."""

    @arrow_udf(return_type)
    def apply_in_batches(vectors: pa.Array) -> pa.Array:
        offsets = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        return pa.concat_arrays(
            [func(vectors.slice(offset, _VECTOR_BATCH_SIZE)) for offset in offsets]
        )

    return apply_in_batches


def _initialize_cells(
    vectors: DataFrame, num_vectors: int, seed: int, centres_per_region: int
) -> CoarseQuantizer:
    """Sample initial centroids, preferring distinct vectors. The first few also define regions."""
    num_cells = math.ceil(math.sqrt(num_vectors))
    random_key = deterministic_rand(seed, "content_id")
    sample = materialize(
        sample_rows(vectors, 8 * num_cells / num_vectors, seed, ["content_id"])
    )
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("vector")).orderBy(random_key)
    )
    ids = sample.select(
        "content_id", duplicate_rank.alias("copy"), random_key.alias("draw")
    )
    seed_ids = top_k(ids, [], ["copy", "draw"], num_cells).withColumn(
        "cell", col("rank") - 1
    )
    normalize_udf = _make_batched_udf(
        lambda column: to_vectors(normalize_rows(to_matrix(column))), "array<double>"
    )
    seeds = materialize(
        sample.join(seed_ids, "content_id").select(
            "cell", normalize_udf("vector").alias("centre")
        )
    )

    region_seeds = (
        seeds.filter(col("cell") < math.sqrt(num_cells)).toArrow().sort_by("cell")
    )
    regions = _quantize(to_matrix(region_seeds["centre"]))
    # Keep only regions that are assigned a vector, so each always has a non-empty cell.
    regions = regions[np.unique((regions @ regions.T).argmax(axis=1))]
    similarity_udf = _make_batched_udf(
        lambda column: to_vectors(to_matrix(column) @ regions.T), "array<double>"
    )
    scored = seeds.select(
        "cell", posexplode(similarity_udf("centre")).alias("region", "score")
    )
    candidates = top_k(
        scored, ["region"], [F.round("score", 3).desc(), "cell"], centres_per_region
    )
    cell_regions = candidates.groupBy("cell").agg(
        collect_list("region").alias("regions")
    )
    empty_cell_columns = lit(0).cast("long").alias("size"), lit(None).cast(
        "binary"
    ).alias("router")
    centroids = materialize(
        seeds.join(cell_regions, "cell", "left").select(
            "cell", "regions", *empty_cell_columns, "centre"
        )
    )
    release(sample, seeds)
    return CoarseQuantizer(regions, centroids)


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    return np.rint(unit_vectors * _QUANTIZATION_SCALE).astype(np.float32)


def _route_to_nearest(
    similarities: np.ndarray, batch: pa.RecordBatch, candidates: pa.Table
) -> np.ndarray:
    """Return the index of each row's most similar candidate, breaking ties by hash."""
    nearest = similarities.argmax(axis=1)
    is_best = similarities == similarities.max(axis=1, keepdims=True)
    tied_rows = np.flatnonzero(is_best.sum(axis=1) > 1)
    cell_hashes = (2 * candidates["cell"].to_numpy().astype(np.int64) + 1) ** 7
    tiebreakers = batch["draw"].to_numpy()[tied_rows, None] * cell_hashes
    nearest[tied_rows] = np.where(
        is_best[tied_rows], tiebreakers, np.iinfo(np.int64).min
    ).argmax(axis=1)
    return nearest


def _sums_by_cell(cells: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and the sum of the rows in each."""
    unique_cells = np.unique(cells)
    return unique_cells, (unique_cells[:, None] == cells).astype(float) @ rows


def _reassign_vectors(by_region: _VectorsByRegion, centroids: DataFrame) -> DataFrame:
    """Run the assignment step, returning each cell's size, reassignment count and vector sum."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch], candidates: pa.Table
    ) -> Iterator[list]:
        quantized_centroids = _quantize(to_matrix(candidates["centre"]))
        nonempty = np.flatnonzero(candidates["router"].is_valid().to_numpy())
        routers = (
            to_matrix(candidates["router"].take(nonempty)).astype(np.float32)
            if len(nonempty)
            else None
        )
        sums = np.zeros((len(quantized_centroids), 2 + DIMENSIONS))
        previous_cells = candidates.select(["cell"]).take(nonempty)
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["vector"]))
            similarities = (
                quantized := _quantize(unit_vectors)
            ) @ quantized_centroids.T
            ones = is_reassigned = np.ones(len(unit_vectors))
            if len(nonempty):
                previous_indices = nonempty[
                    _route_to_nearest(quantized @ routers.T, batch, previous_cells)
                ]
                gain = (
                    similarities.max(axis=1)
                    - similarities[np.arange(len(unit_vectors)), previous_indices]
                )
                is_reassigned = gain > _CONVERGENCE_TOLERANCE * _QUANTIZATION_SCALE**2
            row_stats = np.column_stack([ones, is_reassigned, unit_vectors])
            indices, batch_sums = _sums_by_cell(
                _route_to_nearest(similarities, batch, candidates), row_stats
            )
            sums[indices] += batch_sums
        indices = np.flatnonzero(sums[:, 0])
        counts = sums[indices, :2].astype(np.int64).T
        yield [
            candidates["cell"].to_numpy()[indices],
            *counts,
            to_vectors(sums[indices, 2:]),
        ]

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_sums = defaultdict(float)
        for batch in slices(batches, _VECTOR_BATCH_SIZE):
            rows = np.column_stack(
                [batch["size"], batch["unsettled"], to_matrix(batch["total"])]
            )
            for cell, row in zip(batch["cell"].to_pylist(), rows):
                cell_sums[cell] += row
        if cell_sums:
            sums = np.array(list(cell_sums.values()))
            columns = [
                np.int32(list(cell_sums)),
                *np.int64(sums[:, :2].T),
                to_vectors(sums[:, 2:]),
            ]
            yield pa.record_batch(columns, ["cell", "size", "unsettled", "total"])

    partial_sums = by_region.meet(centroids, compute_partial_sums, _CELL_SUMS_SCHEMA)
    return partial_sums.repartition("cell").mapInArrow(
        merge_partial_sums, _CELL_SUMS_SCHEMA
    )


def _update_centroids(
    centroids: DataFrame, sums: DataFrame, sizes: np.ndarray
) -> DataFrame:
    """Set centroids to normalized means. Empty cells copy a large cell's centroid to split it."""
    router_udf = _make_batched_udf(
        lambda column: pack_rows(_quantize(to_matrix(column))), "binary"
    )
    normalize_udf = _make_batched_udf(
        lambda column: to_vectors(normalize_rows(to_matrix(column))), "array<double>"
    )
    updated = (
        centroids.select("cell", "regions", "centre")
        .join(sums, "cell")
        .select(
            "cell",
            "regions",
            "size",
            router_udf("centre").alias("router"),
            normalize_udf("total").alias("centre"),
        )
    )
    if sizes.all():
        return updated
    empty_cells = np.flatnonzero(sizes == 0)
    largest_first = np.argsort(-sizes, kind="stable")
    cells_to_split = np.resize(
        largest_first[: np.count_nonzero(sizes)], len(empty_cells)
    )
    splits = pa.table(
        {
            "cell": cells_to_split.astype(np.int32),
            "borrower": empty_cells.astype(np.int32),
        }
    )
    reseeded = updated.join(centroids.sparkSession.createDataFrame(splits), "cell")
    return updated.union(
        reseeded.select("borrower", "regions", lit(0), lit(None), "centre")
    )


def _estimate_misassigned_fraction(
    sample: DataFrame, quantizer: CoarseQuantizer
) -> float:
    """Return the fraction of sampled vectors that are clearly closer to another cell's centroid."""
    assigned = materialize(
        assign_cells(sample, quantizer).withColumnRenamed("content_id", "query_id")
    )
    centroids = (
        quantizer.centres.filter("size > 0")
        .select("cell", "centre")
        .toDF("content_id", "vector")
    )
    nearest = find_nearest_neighbors(
        centroids, assigned.select("query_id", "vector"), 1
    ).join(assigned, "query_id")
    is_misassigned = col("score") - col("similarity") > 2 * _CONVERGENCE_TOLERANCE
    return nearest.agg(avg(is_misassigned.cast("double"))).first()[0] or 0.0


def _count_true_neighbours(
    members: DataFrame, queries: DataFrame, query_vectors: np.ndarray, k: int
) -> DataFrame:
    """Count, per query and cell, the members at least as close as the query's ``k``-th neighbor.

    Tied neighbors are interchangeable, so a search need not find every one of many near-duplicates.
    """
    neighbors_by_query = find_nearest_neighbors(
        members.select("content_id", "vector"), queries, k
    ).groupBy("query_id")
    thresholds = (
        neighbors_by_query.agg(F.min("score").alias("bar"))
        .toArrow()
        .sort_by("query_id")["bar"]
        .to_numpy()
    )

    def count_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _VECTOR_BATCH_SIZE):
            is_neighbor = (
                normalize_rows(to_matrix(batch["vector"])) @ query_vectors.T
                >= thresholds - SCORE_TOLERANCE
            )
            cell_ids, counts = _sums_by_cell(batch["cell"].to_numpy(), is_neighbor)
            rows, query_ids = np.nonzero(counts)
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "cell": cell_ids[rows],
                    "good": counts[rows, query_ids],
                }
            )

    partial_counts = members.select("cell", "vector").mapInArrow(
        count_neighbors, "query_id long, cell int, good double"
    )
    return partial_counts.groupBy("query_id", "cell").agg(F.sum("good").alias("count"))
