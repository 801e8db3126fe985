"""Transformations between the medallion layers for documents.

Bronze holds raw extracted pages and images, silver cleans them and adds URLs, and gold turns them
into search items. Only ``with_file_path`` shuffles between layers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, posexplode, struct

from leafmill.functions.ids import document_id, item_id
from leafmill.functions.images import image_path
from leafmill.functions.paths import StorageHosts, file_name, storage_url
from leafmill.functions.text import chunk_text, normalize_whitespace
from leafmill.runtime.balancing import fits_broadcast, lookup_join, salted_join
from leafmill.runtime.scratch import materialize

CHUNK_LENGTH = 1200
CHUNK_OVERLAP = 150

# Image metadata columns shared by all layers.
IMAGE_METADATA_COLUMNS = (
    "doc_id",
    "page_num",
    "image_id",
    "image_kind",
    "image_name",
    "image_mime",
)


def file_paths(files: DataFrame) -> DataFrame:
    """Return ``(doc_id, path)`` for every file."""
    return files.select(document_id("path").alias("doc_id"), "path")


def with_file_path(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``path`` of each row's document, or null if no file has that ``doc_id``.

    The file table's size is a poor estimate for its paths alone, so the paths are materialized
    unless they are known to fit in a broadcast. This also avoids rehashing them in every
    micro-batch of a stream.
    """
    paths = file_paths(files)
    paths = paths if fits_broadcast(paths) else materialize(paths)
    if rows.isStreaming:
        return salted_join(rows, paths, "doc_id", col("page_num"), "left")
    return lookup_join(rows, paths, "doc_id", "left")


def image_store_path() -> Column:
    """Return the image store path for a bronze image row."""
    return image_path(
        *map(col, ("doc_id", "page_num", "image_kind", "image_id", "image_name"))
    )


def enrich_pages(pages: DataFrame, hosts: StorageHosts) -> DataFrame:
    """Build silver pages from bronze pages that have a ``path`` column."""
    return pages.select(
        "doc_id",
        "page_num",
        "page_text_raw",
        "page_text_len",
        "path",
        file_name("path").alias("file_name"),
        storage_url("path", hosts).alias("pdf_url"),
        normalize_whitespace("page_text_raw", unicode=False).alias("page_text_clean"),
    )


def enrich_images(images: DataFrame, image_root: str, hosts: StorageHosts) -> DataFrame:
    """Build silver images from bronze images that have a ``path`` column."""
    root = lit(image_root.removesuffix("/") + "/")
    return (
        images.withColumn("pdf_url", storage_url("path", hosts))
        .withColumn("image_abfss_path", concat(root, image_store_path()))
        .withColumn("image_url", storage_url("image_abfss_path", hosts))
    )


def chunk_pages(
    pages: DataFrame,
    text_col: str,
    max_len: int = CHUNK_LENGTH,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Split ``text_col`` into one row per chunk, adding an ``id`` and keeping the other columns."""
    other_cols = pages.drop(text_col).columns
    chunks = posexplode(chunk_text(text_col, max_len, overlap)).alias(
        "chunk_index", "content"
    )
    identifier = item_id("doc_id", "page_num", lit("text"), "chunk_index")
    return pages.select(*other_cols, chunks).select(identifier.alias("id"), "*")


def text_items(
    silver_pages: DataFrame, max_len: int = CHUNK_LENGTH, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Build gold text chunks, each with the URL of its PDF."""
    pages = silver_pages.select(
        "doc_id", "page_num", "file_name", "pdf_url", "page_text_raw"
    )
    return chunk_pages(pages, "page_text_raw", max_len, overlap)


def image_items(silver_images: DataFrame) -> DataFrame:
    """Build gold image items with image and PDF URLs, dropping the image bytes."""
    identifier = item_id("doc_id", "page_num", lit("image"), "image_id")
    return silver_images.select(
        identifier.alias("id"), *IMAGE_METADATA_COLUMNS, "image_url", "pdf_url"
    )


def unify_items(texts: DataFrame, images: DataFrame) -> DataFrame:
    """Union text and image items. ``content`` is null for images and ``image_url`` for text."""
    items = texts.withColumn("item_type", lit("text")).unionByName(
        images.withColumn("item_type", lit("image")), allowMissingColumns=True
    )
    return items.select(
        "id", "doc_id", "page_num", "item_type", "content", "image_url", "pdf_url"
    )


def current_pages(pages: DataFrame) -> DataFrame:
    """Return the latest text of each page, breaking ``loaded_at`` ties by the greatest text."""
    latest = F.max(struct("loaded_at", "page_text_raw")).alias("newest")
    return (
        pages.groupBy("doc_id", "page_num")
        .agg(latest)
        .select("doc_id", "page_num", "newest.*")
    )
