"""Persistent inverted file (IVF) index for approximate nearest neighbor search."""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, collect_set, count, lit

from leafmill.functions.vectors import DIMENSIONS
from leafmill.jobs.search_index import SearchIndex, with_update_stamp
from leafmill.operators import cells as operators
from leafmill.operators.cells import CoarseQuantizer
from leafmill.operators.neighbors import find_nearest_neighbors
from leafmill.operators.ranking import SCORE_TOLERANCE, sample_approx_size
from leafmill.operators.search import select_searchable
from leafmill.runtime.matrices import pack_vectors
from leafmill.runtime.scratch import materialize, release
from leafmill.runtime.session import run_concurrently
from leafmill.sources.keyed_table import KeyedTable
from leafmill.sources.versions import Versions
from leafmill.sources.warehouse import Warehouse

_MEMBERS_SCHEMA = (
    "content_id string, stamp long, vector binary, similarity double, cell int"
)
_SETTINGS_SCHEMA = "regions binary, cells long, probes long"

log = logging.getLogger(__name__)


class VectorIndex:
    """IVF index of centroids and vectors, partitioned by cell so searches can prune partitions."""

    def __init__(self, warehouse: Warehouse, name: str = "vector_index"):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.versions = warehouse.versions(name)

    def build(
        self,
        vectors: DataFrame,
        seed: int = 0,
        k: int = 10,
        recall: float | None = 0.99,
        sample_size: int = 512,
    ) -> None:
        """Index ``(content_id, vector)`` rows. The previous version is served until this completes.

        The default probe count is tuned to reach the target ``recall`` at ``k`` on about
        ``sample_size`` vectors. ``recall=None`` skips the tuning scans and uses a heuristic.
        """
        vectors = materialize(pack_vectors(with_update_stamp(vectors)))
        quantizer = operators.train_cells(vectors, seed)
        num_cells = quantizer.centres.count()
        with self.versions.new() as version_dir:
            members, centroids = self._tables(version_dir)
            assigned = operators.assign_cells(vectors, quantizer).hint(
                "rebalance", "cell"
            )
            run_concurrently(
                self.spark,
                lambda: members.overwrite(assigned),
                lambda: centroids.overwrite(quantizer.centres),
            )
            num_probes = math.ceil(math.sqrt(num_cells))
            if recall:
                num_probes = operators.estimate_probes_for_recall(
                    members.read(), quantizer, k, recall, sample_size
                )
            settings = {
                "regions": [quantizer.regions.tobytes()],
                "cells": [num_cells],
                "probes": [num_probes],
            }
            self.spark.createDataFrame(pa.table(settings)).write.parquet(
                f"{version_dir}/settings"
            )
        release(vectors, quantizer.centres)

    def follow(self, index: SearchIndex) -> None:
        """Incrementally apply changes from the search index that this index was built from.

        New vectors are assigned to the nearest existing cell, and the members table is updated
        atomically. The index is only rebuilt if it has no cells yet.
        """
        version_dir = self.versions.latest()
        (members, centroids), (quantizer, num_cells, _) = self._tables(
            version_dir
        ), self._cells(version_dir)
        new_entries, outdated = index.changes_since(
            members.read().select("content_id", "stamp")
        )
        vectors = select_searchable(
            new_entries, "content_embedding", "content_id", "stamp"
        )
        if not num_cells:
            self.build(vectors)
            return
        members.merge(
            operators.assign_cells(pack_vectors(vectors), quantizer), outdated
        )
        cell_counts = quantizer.centres.join(
            members.read().groupBy("cell").count(), "cell", "left"
        )
        new_size = coalesce("count", lit(0))
        centroids.merge(
            cell_counts.filter(col("size") != new_size).withColumn("size", new_size)
        )

    def members(self) -> DataFrame:
        """Return every packed vector with its ``cell`` and its ``similarity`` to the centroid."""
        return self._tables(self.versions.latest())[0].read()

    def centres(self) -> DataFrame:
        """Return every cell with its centroid (``centre``) and ``size``."""
        return self._tables(self.versions.latest())[1].read()

    def probes(self) -> int:
        """Return the default number of cells probed per query."""
        return self._cells(self.versions.latest())[2]

    def search(self, queries: DataFrame, k: int = 10, effort: int = 1) -> DataFrame:
        """Return the approximate ``k`` nearest neighbors of each ``(query_id, vector)`` row.

        Scores are exact. ``effort`` multiplies the number of cells probed per query.
        """
        version_dir = self.versions.latest()
        quantizer, _, num_probes = self._cells(version_dir)
        probes = materialize(
            operators.probe_cells(queries, quantizer, num_probes * effort, at_least=k)
        )
        probed_cells = probes.agg(collect_set("cell")).first()[0]
        members = (
            self._tables(version_dir)[0].read().filter(col("cell").isin(probed_cells))
        )
        cell_queries = probes.drop("place").join(queries, "query_id")
        return find_nearest_neighbors(
            members.select("content_id", "vector", "cell"), cell_queries, k
        )

    def search_and_audit(
        self,
        queries: DataFrame,
        k: int = 10,
        min_recall: float = 0.93,
        sample_size: int = 1000,
    ) -> DataFrame:
        """Run ``search`` and write the measured recall to the ``<name>_recall`` table.

        Recall is measured against an exact search on about ``sample_size`` queries, or all of them
        if there are fewer. Out-of-distribution queries may need more cells, so the search is
        retried with more probes. Logs a warning if probing every cell still misses ``min_recall``.
        """
        sample = sample_approx_size(queries, sample_size, "query_id")
        exact_hits = materialize(
            find_nearest_neighbors(
                self.members().select("content_id", "vector"), sample, k
            )
        )
        (_, num_cells, num_probes), effort = self._cells(self.versions.latest()), 1
        while True:
            hits = materialize(self.search(queries, k, effort))
            report = _recall(hits, exact_hits).withColumn("effort", lit(effort))
            recall = self.warehouse.overwrite(f"{self.name}_recall", report).first()[
                "recall"
            ]
            log.info("recall %s at effort %d", recall, effort)
            if recall is None or recall >= min_recall:
                return hits
            if num_probes * effort >= num_cells:
                log.warning(
                    "recall is %.3f with all cells on offer, not %.3f",
                    recall,
                    min_recall,
                )
                return hits
            release(hits)
            effort *= 4

    def _tables(self, version_dir: str) -> tuple[KeyedTable, KeyedTable]:
        members, centroids = (
            Versions(self.spark, f"{version_dir}/{table}")
            for table in ("members", "centres")
        )
        return (
            KeyedTable(members, _MEMBERS_SCHEMA, ["content_id"], partition_by=["cell"]),
            KeyedTable(centroids, operators.CENTROIDS_SCHEMA, ["cell"]),
        )

    def _cells(self, version_dir: str) -> tuple[CoarseQuantizer, int, int]:
        """Load the coarse quantizer, the cell count and the default probe count."""
        settings = (
            self.spark.read.schema(_SETTINGS_SCHEMA)
            .parquet(f"{version_dir}/settings")
            .first()
        )
        regions = np.frombuffer(settings.regions, np.float32).reshape(-1, DIMENSIONS)
        return (
            CoarseQuantizer(regions, self._tables(version_dir)[1].read()),
            settings.cells,
            settings.probes,
        )


def _recall(hits: DataFrame, exact_hits: DataFrame) -> DataFrame:
    """Compute recall as one row. A hit counts if it reaches its query's lowest exact score."""
    thresholds = exact_hits.groupBy("query_id").agg(
        (F.min("score") - SCORE_TOLERANCE).alias("bar")
    )
    return hits.join(thresholds, "query_id").agg(
        count("*").alias("audited_hits"),
        avg((col("score") >= col("bar")).cast("double")).alias("recall"),
    )
