"""Per-step plans for the document layers over ``stored_files``, ``pdf_pages`` and ``pdf_images``.

A document's id is the SHA-256 of its file path, and page numbers are zero-based.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, sha2, split

from leafmill.formats.model import PageRenderer, PdfDecoder
from leafmill.formats.raster import render_blank_page
from leafmill.formats.simple_pdf import decode_simple_pdf
from leafmill.functions.ids import sha256_text, stable_id
from leafmill.functions.images import EMBEDDED, PAGE_RENDER, fit_image_size
from leafmill.functions.paths import StorageHosts, file_name
from leafmill.jobs.current_chunks import merge_page_load
from leafmill.jobs.documents import (
    DocumentSettings,
    layer_counts,
    publish_items,
    rebuild_layers,
    store_bronze,
)
from leafmill.jobs.images import export_images, upload_images, verify_export
from leafmill.operators import audits, extraction, layers, words
from leafmill.operators.passages import split_passages
from leafmill.operators.ranking import preview
from leafmill.plans import site
from leafmill.runtime.scratch import materialize
from leafmill.sources.datasets import read_dataset
from leafmill.sources.files import Folder
from leafmill.sources.warehouse import Warehouse

SECOND_LOAD_FROM = datetime(2025, 2, 15, tzinfo=UTC)


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_files")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "pdf_pages")


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "pdf_images")


def _read_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.add_file_identifiers(
        extraction.select_pdfs(_read_files(spark, data_dir))
    )


def _silver_pages(spark: SparkSession, data_dir: str, hosts=site.HOSTS) -> DataFrame:
    pages = layers.with_file_path(
        _read_pages(spark, data_dir), _read_files(spark, data_dir)
    )
    return layers.enrich_pages(pages, hosts)


def _silver_images(
    spark: SparkSession, data_dir: str, image_root=site.IMAGE_ROOT, hosts=site.HOSTS
) -> DataFrame:
    images = layers.with_file_path(
        _read_images(spark, data_dir), _read_files(spark, data_dir)
    )
    return layers.enrich_images(images, image_root, hosts)


def _n_bytes() -> Column:
    return length("image_bytes").cast("long").alias("n_bytes")


def bronze_page_extract(
    spark: SparkSession, data_dir: str, decoder: PdfDecoder = decode_simple_pdf
) -> DataFrame:
    """Extract the page text of every readable PDF into ``bronze_pdf_pages``."""
    warehouse = Warehouse.default(spark)
    parts = materialize(
        extraction.decode_pdfs(_read_pdfs(spark, data_dir), decoder, pictures=False)
    )
    store_bronze(warehouse, parts, image_kinds=())
    return warehouse.read("bronze_pdf_pages")


def _store_bronze_images(
    spark: SparkSession, data_dir: str, kind: str, **options
) -> DataFrame:
    warehouse = Warehouse.default(spark)
    parts = materialize(
        extraction.decode_pdfs(_read_pdfs(spark, data_dir), text=False, **options)
    )
    store_bronze(warehouse, parts, pages=False, image_kinds=[kind])
    return warehouse.read("bronze_pdf_images").filter(col("image_kind") == kind)


def bronze_image_extract(
    spark: SparkSession, data_dir: str, decoder: PdfDecoder = decode_simple_pdf
) -> DataFrame:
    """Extract embedded images into ``bronze_pdf_images`` and return their sizes and checksums."""
    stored_images = _store_bronze_images(spark, data_dir, EMBEDDED, decoder=decoder)
    checksum = sha2("image_bytes", 256).alias("bytes_sha256")
    return stored_images.select("*", _n_bytes(), checksum).drop("image_bytes")


def bronze_page_render(
    spark: SparkSession,
    data_dir: str,
    renderer: PageRenderer = render_blank_page,
    dpi: int = extraction.RENDER_DPI,
    decoder: PdfDecoder = decode_simple_pdf,
) -> DataFrame:
    """Render each PDF page as a PNG in ``bronze_pdf_images`` to preserve scans and charts."""
    stored_images = _store_bronze_images(
        spark,
        data_dir,
        PAGE_RENDER,
        decoder=decoder,
        pictures=False,
        renderer=renderer,
        dpi=dpi,
    )
    return stored_images.select("*", _n_bytes()).drop("image_bytes")


def silver_pages(
    spark: SparkSession, data_dir: str, hosts: StorageHosts = site.HOSTS
) -> DataFrame:
    """Write pages enriched with their source file, its download URL and cleaned text."""
    pages = _silver_pages(spark, data_dir, hosts)
    return Warehouse.default(spark).overwrite("silver_pdf_pages", pages)


def silver_images(
    spark: SparkSession,
    data_dir: str,
    image_root: str = site.IMAGE_ROOT,
    hosts: StorageHosts = site.HOSTS,
) -> DataFrame:
    """Write images enriched with their source PDF, storage path and URL.

    The returned DataFrame replaces ``image_bytes`` with its length.
    """
    images = _silver_images(spark, data_dir, image_root, hosts)
    stored_images = Warehouse.default(spark).overwrite("silver_pdf_images", images)
    return stored_images.select(
        [
            _n_bytes() if name == "image_bytes" else name
            for name in stored_images.columns
        ]
    )


def gold_text_chunks(
    spark: SparkSession,
    data_dir: str,
    max_len: int = layers.CHUNK_LENGTH,
    overlap: int = layers.CHUNK_OVERLAP,
) -> DataFrame:
    """Write overlapping text chunks for every page, with stable ids and the PDF URL."""
    chunks = layers.text_items(_silver_pages(spark, data_dir), max_len, overlap)
    return Warehouse.default(spark).overwrite("gold_pdf_text_chunks", chunks)


def gold_image_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one item per image, with URLs instead of the image bytes."""
    items = layers.image_items(_silver_images(spark, data_dir))
    return Warehouse.default(spark).overwrite("gold_pdf_image_items", items)


def gold_unified_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write text chunks and image items, and publish their union as one table."""
    return publish_items(
        Warehouse.default(spark),
        layers.text_items(_silver_pages(spark, data_dir)),
        layers.image_items(_silver_images(spark, data_dir)),
    )


def layers_from_bronze(
    spark: SparkSession,
    data_dir: str,
    chunk_length: int = 2000,
    chunk_overlap: int = 200,
) -> DataFrame:
    """Build silver and gold from the bronze datasets, then rebuild gold with a new chunk size.

    No PDFs are decoded. Returns per-document row counts for the five tables.
    """
    warehouse = Warehouse.default(spark)
    warehouse.attach(
        bronze_pdf_bin=_read_files(spark, data_dir),
        bronze_pdf_pages=_read_pages(spark, data_dir),
        bronze_pdf_images=_read_images(spark, data_dir),
    )
    settings = DocumentSettings(Folder(site.IMAGE_ROOT), site.HOSTS)
    rebuild_layers(warehouse, settings, start="silver")
    rechunk_settings = replace(
        settings, chunk_length=chunk_length, chunk_overlap=chunk_overlap
    )
    rebuild_layers(warehouse, rechunk_settings, start="gold")
    return layer_counts(warehouse)


def unified_items_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 unified items for manual inspection.

    Ordering by id gives a mix of documents and item types.
    """
    items = layers.unify_items(
        layers.text_items(_silver_pages(spark, data_dir)),
        layers.image_items(_silver_images(spark, data_dir)),
    )
    return preview(items, ["id", "content"], 20)


def gold_chunk_merge(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Write chunks for pages loaded before ``second_load_from``, then merge in the later pages."""
    warehouse = Warehouse.default(spark)
    pages = _read_pages(spark, data_dir)
    is_second_load = col("loaded_at") >= second_load_from
    merge_page_load(warehouse, pages.filter(~is_second_load))
    return merge_page_load(warehouse, pages.filter(is_second_load))


def table_overwrite_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages, then overwrite them with a different schema; the two schemas are merged."""
    warehouse = Warehouse.default(spark)
    pages = _read_pages(spark, data_dir)
    warehouse.overwrite("bronze_pdf_pages", pages.drop("loaded_at"))
    warehouse.overwrite("bronze_pdf_pages", pages.drop("page_text_len"))
    return warehouse.read("bronze_pdf_pages", pages.columns)


def page_text_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's text hash and version id for change detection."""
    return _read_pages(spark, data_dir).select(
        "doc_id",
        "page_num",
        "loaded_at",
        sha256_text("page_text_raw").alias("text_sha256"),
        stable_id("doc_id", "page_num", "page_text_raw").alias("version_id"),
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document's current text into overlapping passages that span page boundaries."""
    return split_passages(layers.current_pages(_read_pages(spark, data_dir)))


def document_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words in each document's current text, excluding stop words."""
    line = explode(split("page_text_raw", "[\n\r]")).alias("line")
    lines = layers.current_pages(_read_pages(spark, data_dir)).select("doc_id", line)
    counts = words.count_words(
        lines, read_dataset(spark, data_dir, "stop_words"), "doc_id"
    )
    return (
        words.top_words(counts, "doc_id")
        .join(layers.file_paths(_read_files(spark, data_dir)), "doc_id", "left")
        .select(
            "doc_id", file_name("path").alias("file_name"), "rank", "word", "frequency"
        )
    )


def document_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize extracted pages and images per document, including unsearchable scanned pages."""
    return audits.document_inventory(
        _read_pages(spark, data_dir),
        _read_images(spark, data_dir),
        _read_files(spark, data_dir),
    )


def layer_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and referential integrity violations per document.

    The layers assume these constraints but do not enforce them.
    """
    return audits.find_integrity_violations(
        _read_pages(spark, data_dir),
        _read_images(spark, data_dir),
        _read_files(spark, data_dir),
    )


def document_content_extract(
    spark: SparkSession, data_dir: str, decoder: PdfDecoder = decode_simple_pdf
) -> DataFrame:
    """Return text, metadata and image totals, or a read error, for each file in the office folder.

    The stored table ``document_content`` also has a row for each image, with its bytes and size.
    """
    files = _read_files(spark, data_dir).filter(
        col("path").startswith(site.OFFICE_ROOT)
    )
    content = extraction.add_file_identifiers(
        extraction.extract_document_content(files, decoder)
    )
    stored_content = Warehouse.default(spark).overwrite("document_content", content)
    return extraction.get_extracted_documents(stored_content).select(
        col("doc_id").alias("document_id"),
        "file_name",
        "length",
        "modification_time",
        "file_format",
        "content_text",
        "image_count",
        "image_pixels",
        "error",
    )


def image_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every image to its own file under ``image_store`` and report on the exported files."""
    warehouse = Warehouse.default(spark)
    images = _read_images(spark, data_dir)
    store = Folder(f"{warehouse.root}/image_store", site.IMAGE_ROOT)
    export_images(warehouse, images, store)
    return verify_export(images, store)


def image_blob_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload every image to the ``image_container`` folder; return its recorded status and URL."""
    warehouse = Warehouse.default(spark)
    container = Folder(f"{warehouse.root}/image_container", site.IMAGE_URL)
    return upload_images(warehouse, _read_images(spark, data_dir), container)


def image_size_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's dimensions when scaled down to fit 2000x2000 pixels for indexing."""
    sizes = (
        _read_images(spark, data_dir).select("image_id", "width", "height").distinct()
    )
    scaled_size = fit_image_size(col("width"), col("height"))
    return sizes.withColumn("fit", scaled_size).select(*sizes.columns, "fit.*")


def image_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize images by file extension, including counts of MIME type mismatches."""
    return audits.summarize_image_formats(_read_images(spark, data_dir))
