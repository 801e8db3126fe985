"""Audit reports on extraction output.

Pages and images are projected to narrow rows before the union, then aggregated per page and finally
per document, so a long document is never processed in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    struct,
    when,
)

from leafmill.functions.images import EMBEDDED, PAGE_RENDER, image_mime
from leafmill.functions.paths import file_extension, relative_path
from leafmill.functions.text import is_blank
from leafmill.operators.layers import file_paths

NO_LIMIT = -1


def _coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def _distinct_images(images: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate images, adding each image's size (``n_bytes``) and row count (``copies``)."""
    n_bytes = F.length("image_bytes").alias("n_bytes")
    return images.groupBy("image_id", *columns, n_bytes).agg(count("*").alias("copies"))


def _page_profiles(pages: DataFrame, images: DataFrame) -> DataFrame:
    """Aggregate metrics for each page in either table. ``text_rows`` is 0 if only in ``images``."""
    text_rows = pages.select(
        "doc_id",
        "page_num",
        lit(True).alias("is_text"),
        is_blank("page_text_raw").alias("blank"),
        (
            _coalesce_zero("page_text_len") != _coalesce_zero(F.length("page_text_raw"))
        ).alias("wrong_length"),
    )
    image_rows = _distinct_images(images, "doc_id", "page_num", "image_kind")
    is_image = col("is_text").isNull()
    kind = col("image_kind")
    return (
        text_rows.unionByName(image_rows, allowMissingColumns=True)
        .groupBy("doc_id", "page_num")
        .agg(
            count("is_text").alias("text_rows"),
            bool_and("blank").alias("blank"),
            bool_or("wrong_length").alias("wrong_length"),
            count_if(is_image).alias("images"),
            count_if(kind == PAGE_RENDER).alias("renders"),
            count_if(kind == EMBEDDED).alias("embedded_images"),
            count_if(col("copies") > 1).alias("repeated_images"),
            count_if(is_image & (_coalesce_zero("n_bytes") == 0)).alias("empty_images"),
            F.sum(_coalesce_zero("n_bytes")).alias("n_bytes"),
        )
    )


def document_inventory(
    pages: DataFrame, images: DataFrame, files: DataFrame
) -> DataFrame:
    """Count pages and images per document. A scanned page has an embedded image but no text."""
    return (
        _page_profiles(pages, images)
        .groupBy("doc_id")
        .agg(
            struct(
                count_if(col("text_rows") > 0).alias("pages"),
                count_if("blank").alias("blank_pages"),
                count_if(col("blank") & (col("embedded_images") > 0)).alias(
                    "scanned_pages"
                ),
                F.sum("renders").alias("renders"),
                F.sum("embedded_images").alias("embedded_images"),
                F.sum("n_bytes").alias("image_bytes_total"),
            ).alias("totals")
        )
        .join(file_paths(files), "doc_id", "left")
        .select("doc_id", "path", "totals.*")
    )


def find_integrity_violations(
    pages: DataFrame, images: DataFrame, files: DataFrame
) -> DataFrame:
    """Return ``(doc_id, problem, cases)`` for each integrity check that a document fails."""
    is_page = col("text_rows") > 0
    renders = col("renders")
    checks = {
        "repeated_page": count_if(col("text_rows") > 1),
        "wrong_length": count_if("wrong_length"),
        "page_without_render": count_if(is_page & (renders == 0)),
        "several_renders": count_if(is_page & (renders > 1)),
        "repeated_image": F.sum("repeated_images"),
        "image_without_page": F.sum(when(~is_page, col("images"))),
        "image_without_bytes": F.sum("empty_images"),
    }
    return (
        _page_profiles(pages, images)
        .groupBy("doc_id")
        .agg(
            count_if(is_page).alias("pages"),
            *(checks[name].alias(name) for name in checks),
        )
        .join(file_paths(files), "doc_id", "left")
        .withColumn("page_without_file", when(col("path").isNull(), col("pages")))
        .unpivot("doc_id", [*checks, "page_without_file"], "problem", "cases")
        .filter(col("cases") > 0)
    )


def summarize_image_formats(images: DataFrame) -> DataFrame:
    """Count images per file extension, reporting missing bytes and MIME type mismatches."""
    return (
        _distinct_images(images, "image_name", "image_mime")
        .withColumn("extension", file_extension("image_name", "bin"))
        .withColumn("mime", image_mime("extension"))
        .groupBy("extension", "mime")
        .agg(
            count("*").alias("images"),
            count_if(col("n_bytes").isNull()).alias("without_bytes"),
            count_if(~col("image_mime").eqNullSafe(col("mime"))).alias(
                "mime_mismatches"
            ),
            F.sum(_coalesce_zero("n_bytes")).alias("total_bytes"),
        )
    )


def list_folder_entries(files: DataFrame, root: str) -> DataFrame:
    """List the direct children of ``root`` in ``files`` as ``(name, is_folder, length)``."""
    descendants = files.filter(col("path").startswith(root) & (col("path") != root))
    name = regexp_extract(relative_path("path", root), "^[^/]*/?", 0)
    is_folder = name.endswith("/")
    length = when(is_folder, 0).otherwise(col("length"))
    return descendants.select(
        name.alias("name"), is_folder.alias("is_folder"), length.alias("length")
    ).distinct()


def run_summary(
    outcomes: DataFrame,
    statuses: Sequence[str],
    by: Sequence[str] = (),
    max_failed: int = NO_LIMIT,
) -> DataFrame:
    """Count files in total (``found``) and per ``status``, and check the failure budget."""
    status = col("status")
    within_budget = lit(max_failed == NO_LIMIT) | (
        count_if(status == "failed") <= max_failed
    )
    return outcomes.groupBy(*by).agg(
        count("*").alias("found"),
        *(count_if(status == name).alias(name) for name in statuses),
        within_budget.alias("within_budget"),
    )
