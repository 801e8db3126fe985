"""Persistent search index with upserts, document refreshes and change tracking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from leafmill.operators.indexing import parent_document_id, update_validation_error
from leafmill.operators.ranking import first_per_group
from leafmill.runtime.balancing import lookup_join, prefilter_by_keys
from leafmill.runtime.scratch import materialize
from leafmill.runtime.session import run_concurrently
from leafmill.sources.datasets import SCHEMAS
from leafmill.sources.warehouse import Warehouse


class SearchIndex:
    """Stores one entry per ``content_id``, versioned by ``sent_at`` and ``update_id``.

    An entry is only replaced by a newer update, so late, out-of-order and duplicate updates are
    safe. Each call updates the index atomically. Rejected updates are written to ``quarantine``
    with a ``reason``.
    """

    def __init__(self, warehouse: Warehouse, name: str = "search_index"):
        schema = SCHEMAS["index_updates"]
        self.table = warehouse.keyed_table(name, schema, ["content_id"])
        self.quarantine = warehouse.keyed_table(
            f"{name}_quarantine", f"{schema}, reason string", ["update_id"]
        )

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        return self.table.read()

    def exists(self) -> bool:
        """Return whether the index has been written."""
        return bool(self.table.versions.current())

    def load(self, entries: DataFrame) -> None:
        """Overwrite the index without validation. Any update supersedes the loaded entries."""
        null_version = {"update_id": lit(None), "sent_at": lit(None)}
        self.table.overwrite(entries.withColumns(null_version))

    def upsert(self, updates: DataFrame) -> None:
        """Upsert the latest valid update for each key, replacing the entire entry."""
        validated = updates.withColumn("reason", update_validation_error())
        self._apply(
            validated, _get_latest_updates(_filter_valid(validated), self.entries())
        )

    def refresh_documents(
        self, updates: DataFrame, index_events: DataFrame | None = None
    ) -> None:
        """Replace each document's entries with those from its latest indexing run.

        Passages and images no longer in the document are deleted. ``index_events`` contains
        ``(document_id, sent_at)`` rows and can include documents that no longer have any entries.
        """
        parent_error = when(parent_document_id().isNull(), "missing_document")
        validated = updates.withColumn(
            "reason", coalesce(update_validation_error(), parent_error)
        )
        incoming = _filter_valid(validated).withColumn(
            "document_id", parent_document_id()
        )
        existing = self.entries().withColumn("document_id", parent_document_id())

        is_current = coalesce(col("sent_at") >= col("latest"), lit(False))
        events = incoming.select("document_id", "sent_at")
        events = events if index_events is None else events.unionByName(index_events)
        latest_times = _get_latest_index_times(events, existing)
        current_updates = lookup_join(incoming, latest_times, "document_id").filter(
            is_current
        )
        joined = lookup_join(existing, latest_times, "document_id", "left")
        is_stale = col("latest").isNotNull() & ~is_current
        self._apply(
            validated,
            _get_latest_updates(current_updates, joined.filter(~is_stale)),
            joined.filter(is_stale),
        )

    def stamped_entries(self) -> DataFrame:
        """Return the entries with a version hash in ``stamp``, which is 0 if never updated."""
        version_hash = when(col("sent_at").isNull(), 0).otherwise(xxhash64(_version()))
        return self.entries().withColumn("stamp", version_hash)

    def changes_since(self, snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compare the index with a snapshot of ``(content_id, stamp)`` rows.

        Returns the inserted or updated entries, and the snapshot keys that are now stale.
        """
        entries = self.stamped_entries()
        join_keys = ["content_id", "stamp"]
        updated = entries.filter(col("sent_at").isNotNull())
        changed, stale_keys = run_concurrently(
            self.table.spark,
            lambda: materialize(
                updated.select(*join_keys, "sent_at").join(snapshot, join_keys, "anti")
            ),
            lambda: materialize(
                snapshot.join(entries, join_keys, "anti").select("content_id")
            ),
        )
        # This predicate is pushed down to the scan, which skips files from earlier updates.
        recent = updated.filter(
            col("sent_at") >= changed.agg(F.min("sent_at")).scalar()
        )
        return (
            prefilter_by_keys(recent, changed, "content_id").join(
                changed, "content_id", "semi"
            ),
            stale_keys,
        )

    def _apply(
        self, validated: DataFrame, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        rejected = validated.dropna(subset="reason").dropDuplicates(["update_id"])
        run_concurrently(
            self.table.spark,
            lambda: self.quarantine.merge(rejected),
            lambda: self.table.merge(upserts, deletes),
        )


def with_update_stamp(entries: DataFrame) -> DataFrame:
    """Add a ``stamp`` of 0 (never updated) if the column is missing."""
    return (
        entries if "stamp" in entries.columns else entries.withColumn("stamp", lit(0))
    )


def _filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNull())


def _version() -> Column:
    return struct("sent_at", "update_id")


def _get_latest_updates(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each key's latest update if newer than its existing entry. Reads no stored vectors."""
    existing_versions = (
        existing.dropna(subset="sent_at")
        .join(updates.select("content_id").distinct(), "content_id", "left_semi")
        .select("content_id", _version().alias("stored"))
    )
    return (
        first_per_group(updates, ["content_id"], [desc("sent_at"), desc("update_id")])
        .join(existing_versions, "content_id", "left")
        .filter(col("stored").isNull() | (_version() > col("stored")))
    )


def _get_latest_index_times(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``(document_id, latest)`` per incoming document, across incoming and existing rows."""
    incoming_times = incoming.groupBy("document_id").agg(F.max("sent_at").alias("sent"))
    existing_times = existing.groupBy("document_id").agg(F.max("sent_at").alias("held"))
    joined = incoming_times.join(existing_times, "document_id", "left")
    return materialize(
        joined.select("document_id", greatest("sent", "held").alias("latest"))
    )
