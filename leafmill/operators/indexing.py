"""Build index entries, validate updates, and reconcile the index with the file store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from leafmill.functions.ids import document_id
from leafmill.functions.images import bounding_polygons, fit_image_size
from leafmill.functions.paths import has_extension
from leafmill.functions.text import chunk_text
from leafmill.functions.vectors import DIMENSIONS, all_finite
from leafmill.operators.passages import PASSAGE_LENGTH, PASSAGE_OVERLAP

INDEXED_EXTENSIONS = ("pdf", "doc", "docx")


def parent_document_id() -> Column:
    """Return the parent document ID of a passage or image entry."""
    return coalesce("text_document_id", "image_document_id")


def update_validation_error(dimensions: int = DIMENSIONS) -> Column:
    """Return the validation error code for an index update, or null if it is valid."""
    return (
        when(coalesce("content_id", lit("")) == "", "missing_key")
        .when(col("content_embedding").isNull(), "missing_vector")
        .when(size("content_embedding") != dimensions, "wrong_vector_size")
        .when(~all_finite("content_embedding"), "vector_not_finite")
    )


def entry_key(
    doc_id: Column | str, item_type: Column | str, ordinal: Column | str
) -> Column:
    """Build the key of a passage or image. Keys sort by document ID, item type and ordinal."""
    return format_string("%s_%s_%010d", doc_id, item_type, ordinal)


def entry_key_parts(key_col: str = "content_id") -> list[Column]:
    """Parse an ``entry_key`` into ``document_id``, ``item_type`` and ``ordinal``.

    All three are null for keys in any other format.
    """
    parts = when(col(key_col).rlike(r"^[0-9a-f]+_[a-z]+_\d{10}$"), split(key_col, "_"))
    ordinal = parts[2].try_cast("int")
    return [
        parts[0].alias("document_id"),
        parts[1].alias("item_type"),
        ordinal.alias("ordinal"),
    ]


def _with_entry_keys(df: DataFrame, item_type: str) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {"doc_id": "document_id", "file_name": "document_title"}
    )
    key = entry_key("document_id", "item_type", "ordinal")
    return renamed.withColumn("item_type", lit(item_type)).withColumn("content_id", key)


def build_passage_items(documents: DataFrame) -> DataFrame:
    """Split extracted documents into one row per passage."""
    passages = posexplode(chunk_text("content_text", PASSAGE_LENGTH, PASSAGE_OVERLAP))
    exploded = documents.select(
        "doc_id", "file_name", passages.alias("ordinal", "content_text")
    )
    return _with_entry_keys(exploded, "text")


def build_image_items(images: DataFrame, container: str) -> DataFrame:
    """Add the storage path, location metadata and capped dimensions to each extracted image.

    Images with no bounding box on a page, such as those in Word files, use their own full extent.
    """
    default_box = array(lit(0), lit(0), "width", "height")
    location = struct(
        "page_number",
        bounding_polygons(coalesce("box", default_box)).alias("bounding_polygons"),
    )
    path = format_string("%s/figure_%d.%s", "document_id", "ordinal", "extension")
    return (
        _with_entry_keys(images, "image")
        .withColumn("relative_path", path)
        .withColumn("content_path", concat(lit(container), "relative_path"))
        .withColumn("location_metadata", location)
        .withColumn("fit", fit_image_size(col("width"), col("height")))
        .select("*", "fit.*")
        .drop("fit", "box", "page_number")
    )


def project_index(passages: DataFrame, images: DataFrame) -> DataFrame:
    """Union embedded passages and images and project them to the index schema.

    The result also includes ``item_type``, ``ordinal`` and ``error``.
    """
    item_type = col("item_type")
    parent_id = col("document_id")
    return passages.unionByName(images, allowMissingColumns=True).select(
        "content_id",
        when(item_type == "text", parent_id).alias("text_document_id"),
        when(item_type == "image", parent_id).alias("image_document_id"),
        "document_title",
        "content_text",
        "content_path",
        col("vector").alias("content_embedding"),
        "location_metadata",
        "item_type",
        "ordinal",
        "error",
    )


def count_entries_per_document(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count ``passages`` and ``images`` per ``document_id``, and compute any ``extra_aggs``."""
    return (
        entries.filter(parent_document_id().isNotNull())
        .groupBy(parent_document_id().alias("document_id"))
        .agg(
            count("text_document_id").alias("passages"),
            count_if(col("text_document_id").isNull()).alias("images"),
            *extra_aggs,
        )
    )


def index_coverage(entries: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Return entry counts and status (``indexed``, ``not_indexed``, ``orphaned``) per document."""
    sources = files.filter(
        col("path").startswith(root) & has_extension("path", INDEXED_EXTENSIONS)
    ).select(document_id("path").alias("document_id"), "path")
    without_vector = count_if(col("content_embedding").isNull()).alias("without_vector")
    entry_counts = count_entries_per_document(entries, without_vector)
    status = (
        when(col("path").isNull(), "orphaned")
        .when(col("passages").isNull(), "not_indexed")
        .otherwise("indexed")
    )
    count_cols = ["passages", "images", "without_vector"]
    return (
        sources.join(entry_counts, "document_id", "full")
        .select("document_id", "path", status.alias("status"), *count_cols)
        .fillna(0, count_cols)
    )
