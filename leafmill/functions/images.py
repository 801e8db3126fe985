"""Names, IDs, storage paths, MIME types and dimensions of extracted images."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    concat_ws,
    format_string,
    greatest,
    least,
    lit,
    lower,
    struct,
    to_json,
    when,
)

from leafmill.functions.ids import stable_id
from leafmill.functions.paths import file_extension

# Image kinds: a full-page render, or an image embedded in a page.
PAGE_RENDER = "page_render"
EMBEDDED = "embedded"
IMAGE_KINDS = (PAGE_RENDER, EMBEDDED)

MAX_INDEXED_SIDE = 2000


def _pad_page_number(page_num: Column) -> Column:
    """Zero-pad the page number to four digits. Unlike ``lpad``, this never truncates."""
    return when(page_num.isNotNull(), format_string("%04d", page_num))


def image_mime(extension: Column | str) -> Column:
    """Return the MIME type for a file extension."""
    extension = lower(extension)
    return (
        when(extension == "png", "image/png")
        .when(extension.isin("jpg", "jpeg"), "image/jpeg")
        .otherwise("application/octet-stream")
    )


def image_name(
    page_num: Column, kind: Column, position: Column, extension: Column
) -> Column:
    """Build an image's file name.

    For example, ``page_0007.png`` for a render or ``p0007_embedded_2.jpeg`` for a page's third
    embedded image.
    """
    page = _pad_page_number(page_num)
    embedded_name = concat(
        lit("p"), page, lit("_embedded_"), position, lit("."), extension
    )
    render_name = concat(lit("page_"), page, lit(".png"))
    return when(kind == PAGE_RENDER, render_name).otherwise(embedded_name)


def image_id(
    doc_id: Column,
    page_num: Column,
    kind: Column,
    object_number: Column,
    name: Column,
    n_bytes: Column,
) -> Column:
    """Derive an ID from the image's location and size. Only embedded images have a PDF object number."""
    render_id = stable_id(doc_id, page_num, kind, name, n_bytes)
    embedded_id = stable_id(doc_id, page_num, kind, object_number, name, n_bytes)
    return when(kind == PAGE_RENDER, render_id).otherwise(embedded_id)


def image_path(
    doc_id: Column, page_num: Column, kind: Column, identifier: Column, name: Column
) -> Column:
    """Build an image's path relative to the image store root, or null if ``page_num`` is null."""
    page = _pad_page_number(page_num)
    render_path = concat(lit("page_"), page, lit(".png"))
    embedded_path = concat(
        lit("embedded/p"),
        page,
        lit("_"),
        identifier,
        lit("."),
        file_extension(name, "png"),
    )
    return concat(
        doc_id,
        lit("/"),
        when(kind == PAGE_RENDER, render_path).otherwise(embedded_path),
    )


def upload_path(prefix: str, doc_id: Column, kind: Column, name: Column) -> Column:
    """Build an image's path in a blob container. A null kind or name becomes ``"None"``."""
    segments = (coalesce(segment, lit("None")) for segment in (doc_id, kind, name))
    return concat_ws("/", lit(prefix), *segments)


def fit_image_size(
    width: Column,
    height: Column,
    max_width: int = MAX_INDEXED_SIDE,
    max_height: int = MAX_INDEXED_SIDE,
) -> Column:
    """Return ``(fit_width, fit_height, resized)`` for an image downscaled to fit the bounds.

    Preserves the aspect ratio, never upscales, and rounds dimensions down with a minimum of 1.
    Returns null if the original size is unknown.
    """

    def scale_side(
        side: Column, limit: int, other_side: Column, other_limit: int
    ) -> Column:
        aspect_limit = call_function("div", side.cast("long") * other_limit, other_side)
        return greatest(least(side, lit(limit), aspect_limit), lit(1)).cast("int")

    size = struct(
        scale_side(width, max_width, height, max_height).alias("fit_width"),
        scale_side(height, max_height, width, max_width).alias("fit_height"),
        ((width > max_width) | (height > max_height)).alias("resized"),
    )
    return when((width >= 1) & (height >= 1), size)


def bounding_polygons(box: Column) -> Column:
    """Convert a ``[left, top, right, bottom]`` box to a JSON array with one clockwise polygon."""
    corners = [(0, 1), (2, 1), (2, 3), (0, 3)]
    polygon = array(*(struct(box[x].alias("x"), box[y].alias("y")) for x, y in corners))
    return to_json(array(polygon))
