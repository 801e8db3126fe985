"""Load passages and images from a folder of Office and PDF files into the search index."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, size, when, xxhash64

from leafmill.encoders import JointModel
from leafmill.formats.model import PdfDecoder
from leafmill.formats.simple_pdf import decode_simple_pdf
from leafmill.functions.ids import document_id
from leafmill.jobs.search_index import SearchIndex
from leafmill.operators import extraction, indexing
from leafmill.operators.audits import NO_LIMIT, run_summary
from leafmill.operators.embedding import embed_images, embed_text
from leafmill.operators.search import entry_vectors, nearest_to_texts
from leafmill.runtime.scratch import materialize
from leafmill.runtime.session import run_concurrently
from leafmill.sources.files import Folder, list_files, read_contents
from leafmill.sources.keyed_table import KeyedTable
from leafmill.sources.sinks import export_binaries
from leafmill.sources.warehouse import Warehouse

_FILE_VERSION_SCHEMA = "path string, modification_time timestamp, length long"
_IMAGE_SIZE_COLUMNS = ("width", "height", "fit_width", "fit_height", "resized")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Indexer:
    """Maintains search index entries for the passages and images of the files in ``source``.

    Images are written to ``image_store``, whose address is the ``content_path`` prefix. Keys and
    paths are derived from the source file path, so reruns replace entries without duplicating
    them. Per-file failures do not abort a run, and unreadable files keep their existing entries.
    Every run writes ``indexing_failures``, ``indexing_summary``, ``images_set_aside`` (items the
    model rejected) and ``indexed_image_sizes`` (image dimensions fitted to the index's limits).
    """

    warehouse: Warehouse
    source: Folder
    image_store: Folder
    model: JointModel = JointModel()
    decoder: PdfDecoder = decode_simple_pdf
    max_failed: int = NO_LIMIT

    def index(self, only_changed: bool = False) -> DataFrame:
        """Replace the entries of every readable or empty file and return the new entries' details.

        With ``only_changed``, skip indexed files whose modification time and size are unchanged.
        """
        listing = list_files(self.warehouse.spark, self.source)
        if only_changed:
            listing = listing.join(
                self._indexed_files().read(), listing.columns, "left_anti"
            )
        _, updates = self._refresh(listing)
        return updates.filter(indexing.update_validation_error().isNull()).select(
            "content_id",
            indexing.parent_document_id().alias("document_id"),
            "item_type",
            "ordinal",
            "document_title",
            "content_text",
            "content_path",
            "location_metadata.page_number",
            size("content_embedding").alias("embedding_size"),
        )

    def sync(self) -> DataFrame:
        """Reindex all files and delete the entries of documents whose source file is missing.

        Returns one row per document with its ``path``, ``action`` (``indexed``, ``removed`` or
        ``unread``), ``entries_before``, and current ``passages`` and ``images`` counts.
        """
        index = SearchIndex(self.warehouse)
        listing = list_files(self.warehouse.spark, self.source)
        counts_before = indexing.count_entries_per_document(
            index.entries(), count("*").alias("entries_before")
        )
        counts_before = materialize(counts_before.drop("passages", "images"))
        source_ids = listing.select(document_id("path").alias("document_id"))
        # Stop tracking deleted files so they are reindexed if restored, regardless of mtime or size.
        indexed_files = self._indexed_files()
        indexed_files.overwrite(indexed_files.matching(listing))
        documents, _ = self._refresh(
            listing, counts_before.join(source_ids, "document_id", "left_anti")
        )

        action = (
            when(coalesce("length", lit(0)) == 0, "removed")
            .when(col("error").isNull(), "indexed")
            .otherwise("unread")
        )
        count_columns = ["entries_before", "passages", "images"]
        return (
            documents.withColumnRenamed("doc_id", "document_id")
            .join(counts_before, "document_id", "full")
            .join(
                indexing.count_entries_per_document(index.entries()),
                "document_id",
                "left",
            )
            .select("document_id", "path", action.alias("action"), *count_columns)
            .fillna(0, count_columns)
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` indexed passages and images for each ``(query_id, query_text)``."""
        vectors = entry_vectors(SearchIndex(self.warehouse).entries())
        hits = nearest_to_texts(vectors, queries, k, self.model.text)
        return hits.select(
            "query_id", "rank", "content_id", *indexing.entry_key_parts(), "score"
        )

    def _indexed_files(self) -> KeyedTable:
        return self.warehouse.keyed_table(
            "indexed_files", _FILE_VERSION_SCHEMA, ["path"]
        )

    def _refresh(
        self, listing: DataFrame, deleted_docs: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Update the index atomically and return the extracted documents and their entries."""
        store = self.image_store
        now = lit(datetime.now(UTC))
        files = extraction.add_file_identifiers(read_contents(listing, self.source))
        content = materialize(extraction.extract_document_content(files, self.decoder))
        documents = extraction.get_extracted_documents(content)
        images = indexing.build_image_items(
            extraction.get_extracted_images(content), store.address
        )
        entries = indexing.project_index(
            embed_text(
                indexing.build_passage_items(documents), "content_text", self.model.text
            ),
            embed_images(images, self.model),
        ).withColumns({"sent_at": now, "update_id": xxhash64("content_id")})
        entries, _, _ = run_concurrently(
            self.warehouse.spark,
            lambda: materialize(entries),
            lambda: export_binaries(images, store, "relative_path", "image_bytes"),
            lambda: self._record_run(documents, images),
        )

        processed_docs = documents.filter(col("error").isNull() | (col("length") == 0))
        ids_to_refresh = processed_docs.select(col("doc_id").alias("document_id"))
        if deleted_docs is not None:
            ids_to_refresh = ids_to_refresh.union(deleted_docs.select("document_id"))
        updates = entries.filter("error IS NULL")
        rejected = entries.filter("error IS NOT NULL")
        quarantined = rejected.select("content_id", "content_path", "error")
        run_concurrently(
            self.warehouse.spark,
            lambda: self._store(updates, ids_to_refresh.withColumn("sent_at", now)),
            lambda: self.warehouse.overwrite("images_set_aside", quarantined),
        )
        self._indexed_files().merge(processed_docs)
        return documents, updates

    def _store(self, updates: DataFrame, index_events: DataFrame) -> None:
        index = SearchIndex(self.warehouse)
        if index.exists():
            index.refresh_documents(updates, index_events)
        else:
            index.upsert(updates)

    def _record_run(self, documents: DataFrame, images: DataFrame) -> None:
        status = when(col("error").isNull(), "indexed").otherwise("failed")
        outcomes = documents.withColumn("status", status)
        self.warehouse.overwrite_all(
            indexing_failures=documents.dropna(subset="error").select(
                "doc_id", "path", "error"
            ),
            indexing_summary=run_summary(
                outcomes, ["indexed", "failed"], max_failed=self.max_failed
            ),
            indexed_image_sizes=images.select(
                "content_id", "content_path", *_IMAGE_SIZE_COLUMNS
            ),
        )
        log.info(
            "extraction finished: %s",
            self.warehouse.read("indexing_summary").first().asDict(),
        )
