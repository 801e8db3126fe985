"""Tests for exact and approximate vector search against a brute-force NumPy baseline."""

import math

import numpy as np
import pytest

from leafmill.jobs.search_index import SearchIndex
from leafmill.jobs.vector_index import VectorIndex
from leafmill.operators.cells import (
    _VectorsByRegion,
    assign_cells,
    estimate_probes_for_recall,
    train_cells,
)
from leafmill.operators.neighbors import find_nearest_neighbors
from leafmill.operators.related import find_related_entries
from leafmill.operators.search import entry_vectors
from leafmill.runtime.matrices import pack_rows, to_matrix
from tests.building import at, clustered_vectors
from tests.comparing import get_physical_plan, collect_sorted


@pytest.fixture
def entries(frame):
    return lambda points: frame(
        "content_id string, vector array<float>",
        [(f"{n:04d}", v) for n, v in enumerate(points)],
    )


@pytest.fixture
def queries(frame):
    return lambda points: frame(
        "query_id long, vector array<float>", list(enumerate(points))
    )


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)


def with_duplicate_points(points: np.ndarray) -> np.ndarray:
    points[::3] = points[0]
    return points


def recall_at_k(hits: list[tuple], cosines: np.ndarray, k: int) -> float:
    """Validate (row, column, score) hits and return the fraction that are in the true top k."""
    rows, columns, scores = (np.array(values, dtype=float) for values in zip(*hits))
    assert len(set(zip(rows, columns))) == len(hits) == k * len(cosines)
    assert scores == pytest.approx(
        cosines[rows.astype(int), columns.astype(int)], abs=1e-12
    )
    return np.mean(scores >= np.sort(cosines)[rows.astype(int), -k] - 1e-6)


@pytest.mark.parametrize("block_rows", [7, 50], ids=["tiles", "broadcast"])
@pytest.mark.parametrize("one_per", [None, "group"])
def test_tiled_and_broadcast_search_match_brute_force(
    entries, queries, block_rows, one_per
):
    points = with_duplicate_points(clustered_vectors(120, 4))
    query_points = clustered_vectors(20, 4, seed=1)
    grouped = entries(points).selectExpr("*", "left(content_id, 3) AS group")
    hits = find_nearest_neighbors(
        grouped, queries(query_points), 5, one_per, block_rows
    )
    assert ("CoGroups" in get_physical_plan(hits)) == (block_rows < len(query_points))

    expected = []
    for query_id, cosines in enumerate(
        l2_normalize(query_points) @ l2_normalize(points).T
    ):
        best_per_group = {}
        for entry_id in np.argsort(-cosines.round(6), kind="stable"):
            best_per_group.setdefault(
                entry_id // 10 if one_per else entry_id, f"{entry_id:04d}"
            )
        expected += [
            (query_id, *hit)
            for hit in enumerate(list(best_per_group.values())[:5], start=1)
        ]
    assert collect_sorted(hits, "query_id", "rank", "content_id") == expected


def test_cells_converge_and_are_independent_of_partitioning(entries):
    points = with_duplicate_points(clustered_vectors(400, 9))
    vectors = entries(points)
    assigned = collect_sorted(
        assign_cells(vectors, train_cells(vectors)).drop("vector")
    )
    cell_ids, similarity = (np.array(column) for column in list(zip(*assigned))[1:])
    used_cells, centroid_idx = np.unique(cell_ids, return_inverse=True)
    assert used_cells.max() < 20 and len(used_cells) >= 16

    cosines = (
        l2_normalize(points)
        @ l2_normalize(
            np.array(
                [l2_normalize(points)[cell_ids == n].sum(axis=0) for n in used_cells]
            )
        ).T
    )
    assert similarity == pytest.approx(cosines[np.arange(400), centroid_idx], abs=1e-9)
    assert np.mean(cosines.max(axis=1) - similarity > 0.001) <= 0.05

    reassigned = assign_cells(vectors, train_cells(vectors.repartition(3)))
    assert collect_sorted(reassigned, "content_id", "cell") == [
        row[:2] for row in assigned
    ]


def test_cells_converge_when_no_task_has_all_centroids(entries, monkeypatch):
    monkeypatch.setattr("leafmill.operators.cells._VECTORS_PER_SLICE", 100)
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 900)
    points = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 1022)]
    )
    vectors = entries(points.astype(np.float32))
    cells = train_cells(vectors, centres_per_region=20)
    centroids_per_region = (
        cells.centres.selectExpr("explode(regions)").groupBy("col").count()
    )
    assert cells.centres.count() == 30 and max(
        collect_sorted(centroids_per_region, "count")
    ) < (30,)

    cell_ids = np.array(
        [
            row[1]
            for row in collect_sorted(
                assign_cells(vectors, cells), "content_id", "cell"
            )
        ]
    )
    used_cells, centroid_idx = np.unique(cell_ids, return_inverse=True)
    cosines = (
        points
        @ l2_normalize(
            np.array([points[cell_ids == n].sum(axis=0) for n in used_cells])
        ).T
    )
    assert (
        np.mean(cosines.max(axis=1) - cosines[np.arange(900), centroid_idx] > 0.001)
        <= 0.05
    )


def test_task_loads_slice_one_batch_at_a_time(entries, frame, settings):
    def measure_batches(batches, _):
        return (
            [[len(batch)], [len(batch["vector"].values) // 1024]] for batch in batches
        )

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    vectors_by_region = _VectorsByRegion(
        entries(clustered_vectors(400, 4)), np.ones((1, 1024)), "content_id"
    )
    centroids = frame("cell int, regions array<int>", [(0, [0])])
    batch_stats = vectors_by_region.meet(
        centroids, measure_batches, "seen long, loaded long"
    )
    row_counts, loaded_counts = zip(*collect_sorted(batch_stats))
    assert (
        sum(row_counts) == 400
        and max(loaded_counts) <= 50
        and "CoGroups" not in get_physical_plan(batch_stats)
    )


def test_pack_rows_is_zero_copy():
    points = clustered_vectors(10, 2).astype(np.float32)
    packed = pack_rows(points)
    assert np.array_equal(to_matrix(packed), points)
    assert packed.buffers()[2].address == points.ctypes.data


def test_train_cells_warns_on_too_few_passes_and_centroids_per_region(entries, caplog):
    train_cells(entries(clustered_vectors(400, 40)), max_passes=1, centres_per_region=3)
    assert "unsettled in the last pass" in caplog.text and "offer more" in caplog.text


def test_identical_vectors_are_distributed_across_empty_cells(entries):
    vectors = entries(np.ones((100, 1024), np.float32))
    assert train_cells(vectors).centres.filter("size > 0").count() >= 8


def test_near_duplicates_do_not_increase_probe_count(entries):
    points = clustered_vectors(900, 10)
    points[::3] = points[0] * np.linspace(1, 2, 300)[:, None]
    vectors = entries(points)
    cells = train_cells(vectors)
    sizes = np.array(collect_sorted(cells.centres, "size"))
    assert sizes.max() < 200 and np.mean(sizes > 0) >= 0.9
    assert (
        estimate_probes_for_recall(
            assign_cells(vectors, cells), cells, k=4, recall=0.95
        )
        <= 4
    )


def test_persisted_index_meets_recall_target_with_few_probes(reopen, entries, queries):
    points = clustered_vectors(900, 30)
    query_points = clustered_vectors(12, 30, seed=1)
    VectorIndex(reopen()).build(entries(points))

    warehouse = reopen()
    index = VectorIndex(warehouse)
    hits = collect_sorted(
        index.search(queries(query_points)), "query_id", "content_id", "score"
    )
    assert (
        recall_at_k(hits, l2_normalize(query_points) @ l2_normalize(points).T, 10)
        >= 0.9
    )
    assert index.centres().count() == 30 and index.probes() <= 10

    outliers = np.random.default_rng(5).normal(size=(12, 1024)).astype(np.float32)
    hits = collect_sorted(
        index.search_and_audit(queries(outliers)), "query_id", "content_id", "score"
    )
    report = warehouse.read("vector_index_recall").first()
    assert report.recall == pytest.approx(
        recall_at_k(hits, l2_normalize(outliers) @ l2_normalize(points).T, 10)
    )
    assert report.recall >= 0.9 and report.effort > 1


def test_vector_index_syncs_with_search_index_after_crash(
    warehouse, frame, queries, stop_before_commit
):
    def make_entry(key: int, point: np.ndarray) -> dict:
        return {
            "content_id": str(key),
            "text_document_id": str(key // 2),
            "content_embedding": point,
        }

    def get_nearest_ids() -> list[str]:
        return [
            row[1]
            for row in collect_sorted(
                vector_index.search(queries_df, k=1), "query_id", "content_id"
            )
        ]

    points = clustered_vectors(40, 4)
    new_points = clustered_vectors(2, 4, seed=1)
    search_index = SearchIndex(warehouse)
    vector_index = VectorIndex(warehouse)
    search_index.load(frame("index_entries", list(map(make_entry, range(40), points))))
    vector_index.build(entry_vectors(search_index.entries()))
    updates = [
        make_entry(n, point) | {"update_id": n, "sent_at": at()}
        for n, point in zip((0, 50), new_points)
    ]
    search_index.refresh_documents(frame("index_updates", updates))
    queries_df = queries([points[1], *new_points])
    initial_version = vector_index.versions.latest()

    stop_before_commit("members")
    with pytest.raises(RuntimeError, match="stopped"):
        vector_index.follow(search_index)
    assert get_nearest_ids()[0] == "1"
    vector_index.follow(search_index)
    vector_index.follow(search_index)
    nearest_to_deleted, *upserted_ids = get_nearest_ids()
    assert (
        nearest_to_deleted != "1"
        and upserted_ids == ["0", "50"]
        and vector_index.versions.latest() == initial_version
    )
    assert (
        vector_index.members().count()
        == np.sum(collect_sorted(vector_index.centres(), "size"))
        == 40
    )


def test_related_entries_meet_recall_target_with_duplicates(entries, as_if_large):
    points = with_duplicate_points(clustered_vectors(900, 40))
    cosines = l2_normalize(points) @ l2_normalize(points).T
    np.fill_diagonal(cosines, -math.inf)
    links = collect_sorted(
        find_related_entries(entries(points)), "content_id", "neighbor_id", "score"
    )
    assert recall_at_k(links, cosines, 4) >= 0.93


@pytest.mark.parametrize("count", [1, 3, 6])
def test_neighbor_count_is_capped_by_available_entries(entries, count):
    links = find_related_entries(entries(clustered_vectors(count, 50)))
    assert links.count() == count * min(4, count - 1)
