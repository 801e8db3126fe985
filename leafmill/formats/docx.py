"""DOCX text and image extraction, and a text-only PDF converter."""

import io
import posixpath
import re
import warnings
import zipfile
from xml.etree import ElementTree

from leafmill.formats.model import ConversionLossWarning, DocumentImage
from leafmill.formats.raster import identify_image

_WORD_NAMESPACE = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_IMAGE_TAG = "{http://schemas.openxmlformats.org/drawingml/2006/main}blip"
_IMAGE_EMBED_ATTR = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}embed"
)
_SEPARATORS = {
    f"{_WORD_NAMESPACE}p": "\n",
    f"{_WORD_NAMESPACE}br": "\n",
    f"{_WORD_NAMESPACE}cr": "\n",
    f"{_WORD_NAMESPACE}tab": "\t",
}

_LINE_WRAP_PATTERN = re.compile(r"\S.{0,94}(?!\S)|\S+")
_LINES_PER_PAGE = 54


def read_docx(
    content: bytes, max_unpacked_bytes: int = 1 << 30
) -> tuple[str, list[DocumentImage]]:
    """Extract text (one paragraph or table cell per line) and images in document order.

    Raises if ``content`` is not a valid DOCX package or unpacks to over ``max_unpacked_bytes``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        if sum(part.file_size for part in package.infolist()) > max_unpacked_bytes:
            raise ValueError("the package is too large to unpack")
        if corrupt_part := package.testzip():
            raise ValueError(f"the package's part {corrupt_part} is damaged")
        body = ElementTree.fromstring(package.read("word/document.xml"))
        text = "".join(
            (
                (node.text or "")
                if node.tag == f"{_WORD_NAMESPACE}t"
                else _SEPARATORS.get(node.tag, "")
            )
            for node in body.iter()
        )
        rel_ids = [
            rel_id
            for node in body.iter(_IMAGE_TAG)
            if (rel_id := node.get(_IMAGE_EMBED_ATTR))
        ]
        part_paths = _read_relationships(package) if rel_ids else {}
        return text.removeprefix("\n"), [
            identify_image(package.read(part_paths[rel_id])) for rel_id in rel_ids
        ]


def _read_relationships(package: zipfile.ZipFile) -> dict[str, str]:
    relationships = ElementTree.fromstring(package.read("word/_rels/document.xml.rels"))
    return {
        rel.get("Id"): posixpath.normpath(posixpath.join("/word", rel.get("Target")))[
            1:
        ]
        for rel in relationships
    }


def convert_text_only(content: bytes, _extension: str = "docx") -> bytes:
    """Stand-in converter: the document's text on letter pages, without layout or pictures.

    The font only supports Windows-1252. Lines with other characters store the original text in
    ``ActualText``, so they can still be extracted and searched. Dropped images and unsupported
    characters each emit a ``ConversionLossWarning``.
    """
    text, images = read_docx(content)
    if images:
        warnings.warn(f"pictures left out: {len(images)}", ConversionLossWarning)
    if n_unsupported := len(text) - len(text.encode("cp1252", "ignore")):
        warnings.warn(
            f"characters drawn as question marks: {n_unsupported}",
            ConversionLossWarning,
        )
    lines = _LINE_WRAP_PATTERN.findall(text.replace("\t", " "))
    page_starts = range(0, max(len(lines), 1), _LINES_PER_PAGE)
    page_refs = " ".join(f"{4 + 2 * page} 0 R" for page in range(len(page_starts)))
    objects = [
        "<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Kids [{page_refs}] /Count {len(page_starts)} /MediaBox [0 0 612 792] >>",
        "<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>",
    ]
    for start in page_starts:
        text_ops = "".join(
            map(_format_pdf_line, lines[start : start + _LINES_PER_PAGE])
        )
        content_stream = f"BT /F1 10 Tf 12 TL 54 720 Td\n{text_ops}ET"
        objects += [
            "<< /Type /Page /Parent 2 0 R /Resources << /Font << /F1 3 0 R >> >>"
            f" /Contents {len(objects) + 2} 0 R >>",
            f"<< /Length {len(content_stream)} >>\nstream\n{content_stream}\nendstream",
        ]
    return _serialize_pdf(objects)


def _format_pdf_line(line: str) -> str:
    encoded = line.encode("cp1252", "replace")
    text_ops = f"<{encoded.hex()}> Tj"
    if encoded.decode("cp1252") != line:
        text_ops = f"/Span << /ActualText <feff{line.encode('utf-16-be').hex()}> >> BDC {text_ops} EMC"
    return f"{text_ops} T*\n"


def _serialize_pdf(objects: list[str]) -> bytes:
    buffer = bytearray(b"%PDF-1.4\n")
    xref = ["0000000000 65535 f \n"]
    for object_number, body in enumerate(objects, start=1):
        xref.append(f"{len(buffer):010d} 00000 n \n")
        buffer += f"{object_number} 0 obj\n{body}\nendobj\n".encode()
    footer = (
        f"xref\n0 {len(xref)}\n{''.join(xref)}"
        f"trailer\n<< /Size {len(xref)} /Root 1 0 R >>\nstartxref\n{len(buffer)}\n%%EOF\n"
    )
    return bytes(buffer + footer.encode())
