"""Streaming ingestion of files and pages into the document layers.

These streams must be the only writers of their tables, so do not share the batch job's warehouse.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from leafmill.formats.model import PdfDecoder
from leafmill.formats.simple_pdf import decode_simple_pdf
from leafmill.functions.paths import file_name
from leafmill.operators import extraction, layers
from leafmill.runtime.balancing import estimate_file_task_count
from leafmill.runtime.scratch import materialize
from leafmill.runtime.session import run_concurrently
from leafmill.sources.files import Folder, list_visible_files, read_contents
from leafmill.sources.warehouse import Warehouse
from leafmill.streaming.runner import append_to_tables


def ingest_new_pdfs(
    warehouse: Warehouse,
    roots: Sequence[Folder],
    decoder: PdfDecoder = decode_simple_pdf,
) -> DataFrame:
    """Store and decode the PDFs at new paths, and return a summary of all ingested files.

    Appends to ``bronze_pdf_bin``, ``bronze_pdf_pages`` and ``bronze_pdf_quarantine``. The last two
    are derived from ``bronze_pdf_parts``, so each file is decoded only once.
    """
    files = stream_new_files(warehouse, "pdf_arrivals", roots)
    append_to_tables(warehouse, bronze_pdf_bin=extraction.add_file_identifiers(files))

    stored_files = warehouse.read_stream("bronze_pdf_bin")
    decoded_parts = extraction.decode_pdfs(stored_files, decoder, pictures=False)
    append_to_tables(warehouse, bronze_pdf_parts=decoded_parts)

    parts = warehouse.read_stream("bronze_pdf_parts")
    append_to_tables(
        warehouse,
        bronze_pdf_pages=extraction.select_page_rows(parts).drop("path"),
        bronze_pdf_quarantine=extraction.get_unreadable_files(parts),
    )
    return _ingested_files(warehouse)


def stream_new_files(
    warehouse: Warehouse, table_name: str, roots: Sequence[Folder], glob: str = "*.pdf"
) -> DataFrame:
    """Stream matching files with their ``content``, once per path, regardless of file age.

    Spark tasks list the roots and append new paths to ``table_name``, which is then read as a
    stream. This avoids holding all paths in a single process.
    """

    def list_files(root: Folder) -> DataFrame:
        files = list_visible_files(warehouse.spark, root, glob)
        return files.withColumn("root", lit(root.address))

    listings = run_concurrently(
        warehouse.spark, *(partial(list_files, root) for root in roots)
    )
    new_files = reduce(DataFrame.union, listings)
    if warehouse.exists(table_name):
        new_files = materialize(
            new_files.join(warehouse.read(table_name, ["path"]), "path", "left_anti")
        )
    warehouse.append(table_name, new_files)
    file_stream = warehouse.read_stream(table_name)
    num_tasks = estimate_file_task_count(new_files)
    root_streams = (
        file_stream.filter(col("root") == root.address).drop("root") for root in roots
    )
    return reduce(
        DataFrame.union,
        map(partial(read_contents, tasks=num_tasks), root_streams, roots),
    )


def _ingested_files(warehouse: Warehouse) -> DataFrame:
    doc_totals = (
        warehouse.read("bronze_pdf_pages")
        .groupBy("doc_id")
        .agg(
            count("*").cast("int").alias("pages"),
            F.sum("page_text_len").alias("text_length"),
        )
    )
    is_readable = col("error").isNull()
    return (
        warehouse.read("bronze_pdf_bin", ["doc_id", "path"])
        .join(
            warehouse.read("bronze_pdf_quarantine", ["doc_id", "error"]),
            "doc_id",
            "left",
        )
        .join(doc_totals, "doc_id", "left")
        .select(
            "doc_id",
            "path",
            is_readable.alias("readable"),
            when(is_readable, coalesce("pages", lit(0))).alias("pages"),
            when(is_readable, coalesce("text_length", lit(0))).alias("text_length"),
        )
    )


def chunk_new_pages(
    warehouse: Warehouse, pages: DataFrame, files: DataFrame
) -> DataFrame:
    """Append the chunks of newly extracted pages to ``gold_pdf_text_chunks`` and return it."""
    enriched_pages = layers.with_file_path(pages, files).select(
        "doc_id",
        "page_num",
        file_name("path").alias("file_name"),
        "loaded_at",
        "page_text_raw",
    )
    chunks = layers.chunk_pages(enriched_pages, "page_text_raw").select(
        "id", "doc_id", "page_num", "file_name", "chunk_index", "content", "loaded_at"
    )
    append_to_tables(warehouse, gold_pdf_text_chunks=chunks)
    return warehouse.read("gold_pdf_text_chunks")
