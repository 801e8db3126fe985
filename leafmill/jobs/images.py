"""Export extracted images from warehouse tables to a file store."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, desc, length, lit, sha2, when

from leafmill.functions.images import upload_path
from leafmill.functions.paths import relative_path
from leafmill.operators.layers import IMAGE_METADATA_COLUMNS, image_store_path
from leafmill.operators.ranking import first_per_group
from leafmill.runtime.balancing import prefilter_by_keys
from leafmill.sources.files import Folder, list_files, read_contents
from leafmill.sources.sinks import export_binaries, upload_blobs
from leafmill.sources.warehouse import Warehouse

UPLOAD_PREFIX = "pdf_extracted_images"

log = logging.getLogger(__name__)


class ExportReport(NamedTuple):
    """Counts of files written and of rows that had image bytes but no path."""

    written: int
    without_path: int


def _select_exportable_images(images: DataFrame) -> DataFrame:
    return images.filter(col("image_bytes").isNotNull()).withColumn(
        "relative_path", image_store_path()
    )


def export_images(
    warehouse: Warehouse, images: DataFrame, store: Folder
) -> ExportReport:
    """Write every image with non-null bytes to the store. A failed write fails the job.

    Images are deduplicated by path, keeping the highest ``image_id``. Images without a page number
    have no path and are recorded in the ``images_without_path`` table.
    """
    images = _select_exportable_images(images)
    has_path = col("relative_path").isNotNull()
    images_without_path = warehouse.overwrite(
        "images_without_path", images.filter(~has_path).select(*IMAGE_METADATA_COLUMNS)
    )
    image_files = deduplicate_images_by_path(images.filter(has_path))
    written_count = export_binaries(image_files, store, "relative_path", "image_bytes")
    report = ExportReport(written_count, images_without_path.count())
    log.info("wrote %d images; %d had no path", *report)
    return report


def deduplicate_images_by_path(images: DataFrame) -> DataFrame:
    """Keep the highest ``image_id`` per ``relative_path``, shuffling only the duplicate rows."""
    duplicate_paths = images.groupBy("relative_path").count().filter(col("count") > 1)
    duplicates = prefilter_by_keys(images, duplicate_paths, "relative_path")
    deduped = first_per_group(duplicates, ["relative_path"], [desc("image_id")])
    return prefilter_by_keys(
        images, duplicate_paths, "relative_path", "left_anti"
    ).unionByName(deduped)


def verify_export(images: DataFrame, store: Folder) -> DataFrame:
    """Read back each file in the store and return its size, hash and matching source row count."""
    expected = (
        _select_exportable_images(images)
        .groupBy("relative_path")
        .agg(count("*").alias("source_rows"))
    )
    return (
        read_contents(list_files(images.sparkSession, store, missing_ok=True), store)
        .select(
            relative_path("path", store.address).alias("relative_path"),
            length("content").cast("long").alias("n_bytes"),
            sha2("content", 256).alias("bytes_sha256"),
        )
        .join(expected, "relative_path", "left")
        .select("relative_path", "source_rows", "n_bytes", "bytes_sha256")
        .fillna(0, ["source_rows"])
    )


def upload_images(
    warehouse: Warehouse,
    images: DataFrame,
    container: Folder,
    prefix: str = UPLOAD_PREFIX,
) -> DataFrame:
    """Upload all images, continuing on failure, and write one status row per image.

    The container address is the base download URL. Returns the ``image_upload_status`` table.
    """
    path = upload_path(prefix, col("doc_id"), col("image_kind"), col("image_name"))
    blobs = images.withColumn("blob_path", path).fillna(0, ["width", "height"])
    succeeded = col("error").isNull()
    status = upload_blobs(blobs, container, "blob_path", "image_bytes").select(
        *IMAGE_METADATA_COLUMNS,
        "width",
        "height",
        when(succeeded, concat(lit(container.address), "blob_path")).alias("image_url"),
        succeeded.alias("upload_ok"),
        "error",
    )
    return warehouse.overwrite("image_upload_status", status)
