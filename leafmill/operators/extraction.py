"""Extract text and image rows from binary file content.

Tasks only call the format backend. Names, ids and text cleaning are column expressions. An
unreadable file produces a single row with an ``error`` and no content. A missing backend fails the
job, since that is a problem with the environment rather than with any file.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from pyspark.sql.types import StructType

from leafmill.formats.docx import read_docx
from leafmill.formats.model import Page, PageRenderer, PdfDecoder, DocumentImage
from leafmill.formats.raster import identify_image
from leafmill.formats.simple_pdf import decode_simple_pdf
from leafmill.functions.ids import document_id
from leafmill.functions.images import (
    EMBEDDED,
    PAGE_RENDER,
    image_id,
    image_mime,
    image_name,
)
from leafmill.functions.paths import file_name, is_hidden
from leafmill.functions.text import normalize_whitespace
from leafmill.runtime.balancing import spread
from leafmill.runtime.tasks import Record, describe_failure, map_records

RENDER_DPI = 150

_PAGE_TEXT = "page_text"
_IMAGE_FIELDS = "extension string, image_bytes binary, width int, height int"
_PDF_PART_SCHEMA = f"""
    kind string, page_num int, page_text_raw string, position int, object_number long,
    {_IMAGE_FIELDS}, error string
"""
_DOCUMENT_FIELDS = (
    "file_format string, image_count int, image_pixels long, error string"
)
_POSITIONED_IMAGE_FIELDS = (
    f"ordinal int, page_number int, box array<int>, {_IMAGE_FIELDS}"
)


def add_file_identifiers(files: DataFrame) -> DataFrame:
    """Add ``doc_id`` and ``file_name`` columns derived from ``path``."""
    return files.select(
        document_id("path").alias("doc_id"),
        "path",
        file_name("path").alias("file_name"),
        *files.drop("path").columns,
    )


def select_pdfs(files: DataFrame) -> DataFrame:
    """Filter to non-empty, non-hidden files with a lowercase ``.pdf`` extension."""
    is_visible_pdf = col("path").endswith(".pdf") & ~is_hidden("path")
    return files.filter(is_visible_pdf & (length("content") > 0))


def decode_pdfs(
    files: DataFrame,
    decoder: PdfDecoder = decode_simple_pdf,
    text: bool = True,
    pictures: bool = True,
    renderer: PageRenderer | None = None,
    dpi: int = RENDER_DPI,
) -> DataFrame:
    """Decode each file once into one row per requested part of each page. Requires ``doc_id``.

    Materialize the result, then split it with ``select_page_rows``, ``build_image_rows`` and
    ``get_unreadable_files``. Every row includes ``path`` so later steps need not shuffle the image
    bytes. Page renders are far larger than the source file, so they are yielded one at a time; a
    page that fails to render produces an ``error`` row in place of its render.
    """

    def extract_page_parts(pages: list[Page]) -> Iterator[Record]:
        for page in pages:
            if text:
                yield {
                    "kind": _PAGE_TEXT,
                    "page_num": page.number,
                    "page_text_raw": page.text,
                }
            for position, image in enumerate(page.pictures if pictures else ()):
                metadata = {
                    "kind": EMBEDDED,
                    "page_num": page.number,
                    "position": position,
                }
                yield {
                    **metadata,
                    "object_number": image.object_number,
                    **_image_fields(image),
                }

    def render_page(content: bytes, page: Page) -> Record:
        try:
            image = _image_fields(identify_image(renderer(content, page, dpi)))
        except Exception as error:
            return {"error": f"page {page.number}: {_describe_file_error(error)}"}
        return {"kind": PAGE_RENDER, "page_num": page.number, **image}

    def decode_partition(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            try:
                content = _pop_content(record)
                pages = list(decoder(content))
                parts = list(extract_page_parts(pages))
            except Exception as error:
                yield {**record, "error": _describe_file_error(error)}
                continue
            yield from (record | part for part in parts)
            if renderer:
                yield from (record | render_page(content, page) for page in pages)

    input_columns = [
        name
        for name in ("doc_id", "path", "content", "read_error")
        if name in files.columns
    ]
    return map_records(
        spread(files.select(input_columns)),
        decode_partition,
        _PDF_PART_SCHEMA,
        keep=["doc_id", "path"],
    )


def select_page_rows(parts: DataFrame) -> DataFrame:
    """Return one row per page, including blank pages, with its raw text and text length."""
    return parts.filter(col("kind") == _PAGE_TEXT).select(
        "doc_id",
        "page_num",
        "page_text_raw",
        length("page_text_raw").alias("page_text_len"),
        "path",
    )


def build_image_rows(parts: DataFrame) -> DataFrame:
    """Return one row per page render or embedded image, with a stable name and id."""
    doc_id, page_num, kind, name = map(
        col, ("doc_id", "page_num", "kind", "image_name")
    )
    identifier = image_id(
        doc_id, page_num, kind, col("object_number"), name, length("image_bytes")
    )
    return (
        parts.filter(kind.isin(EMBEDDED, PAGE_RENDER))
        .withColumn(
            "image_name", image_name(page_num, kind, col("position"), col("extension"))
        )
        .select(
            doc_id,
            page_num,
            identifier.alias("image_id"),
            kind.alias("image_kind"),
            name,
            image_mime("extension").alias("image_mime"),
            "image_bytes",
            "width",
            "height",
            "path",
        )
    )


def get_unreadable_files(parts: DataFrame) -> DataFrame:
    """Return ``(doc_id, path, error)`` for files that could not be decoded."""
    return parts.filter(col("error").isNotNull()).select("doc_id", "path", "error")


def extract_document_content(
    files: DataFrame,
    decoder: PdfDecoder = decode_simple_pdf,
    docx_reader: Callable[[bytes], tuple[str, list[DocumentImage]]] = read_docx,
) -> DataFrame:
    """Decode each file into one row for its text and one row for each of its images.

    The format (PDF or DOCX) is detected from magic bytes, not the file name. Materialize the
    result, then split it with ``get_extracted_documents`` and ``get_extracted_images``.
    """

    def extract_parts(content: bytes) -> Iterator[Record]:
        if content.startswith(b"PK"):
            file_format, pages = "docx", [Page(None, 0, 0, *docx_reader(content))]
        elif content.startswith(b"%PDF-"):
            file_format, pages = "pdf", list(decoder(content))
        else:
            raise ValueError("neither a PDF file nor a DOCX package")
        page_images = [(page, image) for page in pages for image in page.pictures]
        yield {
            "file_format": file_format,
            "text": "\n".join(page.text for page in pages),
            "image_count": len(page_images),
            "image_pixels": min(
                sum(image.width * image.height for _, image in page_images), 2**63 - 1
            ),
        }
        for ordinal, (page, image) in enumerate(page_images):
            metadata = {
                "ordinal": ordinal,
                "page_number": page.number,
                "box": image.box,
            }
            yield {**metadata, "text": page.text, **_image_fields(image)}

    def extract_partition(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            try:
                parts = list(extract_parts(_pop_content(record)))
            except Exception as error:
                parts = [{"error": _describe_file_error(error)}]
            yield from (record | part for part in parts)

    added_schema = f"text string, {_DOCUMENT_FIELDS}, {_POSITIONED_IMAGE_FIELDS}"
    passthrough_columns = files.drop("content", "read_error").columns
    return map_records(
        spread(files), extract_partition, added_schema, keep=passthrough_columns
    )


def get_extracted_documents(content: DataFrame) -> DataFrame:
    """Return each file's ``file_format``, ``content_text`` and image totals, or its ``error``."""
    return (
        content.filter(col("ordinal").isNull())
        .withColumn("content_text", normalize_whitespace("text"))
        .drop("text", *StructType.fromDDL(_POSITIONED_IMAGE_FIELDS).names)
    )


def get_extracted_images(content: DataFrame) -> DataFrame:
    """Return one row per image, with the text of its page or Word file as ``surrounding_text``."""
    return (
        content.filter(col("ordinal").isNotNull())
        .withColumnRenamed("text", "surrounding_text")
        .drop(*StructType.fromDDL(_DOCUMENT_FIELDS).names)
    )


def _describe_file_error(error: Exception) -> str:
    if isinstance(error, ImportError):
        raise error
    return describe_failure(error)


def _pop_content(record: Record) -> bytes:
    content = record.pop("content")
    if not content:
        raise OSError(record.get("read_error") or "the file has no content")
    return content


def _image_fields(image: DocumentImage) -> Record:
    geometry = (image.width, image.height, *(image.box or ()))
    if max(map(abs, geometry)) >= 1 << 31:
        raise ValueError("a picture has an impossible size")
    return {
        "extension": image.extension.lower(),
        "image_bytes": image.data,
        "width": image.width,
        "height": image.height,
    }
