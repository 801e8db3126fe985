"""Builders for small tables and files. They share no code with the readers under test."""

import io
import struct
import zipfile
import zlib
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafmill.runtime import balancing
from leafmill.sources.datasets import SCHEMAS


def disable_broadcast(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every input as too large to broadcast, forcing the non-broadcast join path."""
    monkeypatch.setattr(balancing, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(balancing, "BROADCAST_BYTES", -1)


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days, seconds)


def arrow_table(schema: str, rows: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table for a dataset name or DDL schema. Omitted fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    """Write files under ``root`` and return its path."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    """Return the contents of all files under ``root``, keyed by relative path."""
    files = (path for path in root.rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def vector(*values: float | None, size: int = 1024) -> list:
    """Build a vector from the given values, right-padded with zeros to ``size``."""
    return [*values, *[0.0] * (size - len(values))]


def clustered_vectors(count: int, num_clusters: int, seed: int = 0) -> np.ndarray:
    """Generate vectors of varying magnitude around centroids that do not depend on the seed."""
    centroids = np.random.default_rng(99).normal(size=(num_clusters, 1024))
    rng = np.random.default_rng(seed)
    points = centroids[rng.integers(num_clusters, size=count)] + rng.normal(
        size=(count, 1024)
    )
    return (points * rng.uniform(0.5, 2, size=(count, 1))).astype(np.float32)


def png(width: int, height: int) -> bytes:
    """Build a PNG header."""
    return b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR" + struct.pack(">II", width, height)


def grey_png(pixels: np.ndarray) -> bytes:
    """Build an 8-bit greyscale PNG with zeroed checksums."""
    data = zlib.compress(np.pad(pixels.astype(np.uint8), [(0, 0), (1, 0)]).tobytes())
    header = png(*pixels.shape[::-1]) + bytes([8, 0, 0, 0, 0]) + bytes(4)
    return header + struct.pack(">I", len(data)) + b"IDAT" + data + bytes(4)


def jpeg(width: int, height: int) -> bytes:
    """Build a JPEG header followed by bytes that look like PDF syntax."""
    frame = b"\xff\xc0" + struct.pack(">HBHH", 11, 8, height, width)
    return b"\xff\xd8\xff\xe0\0\x04ab" + frame + b"\nendstream (\xff\xd9"


class PdfPage(NamedTuple):
    """A page specification for ``pdf``. ``drawing`` is a raw content stream added after the text."""

    lines: Sequence[str] = ()
    pictures: Sequence[tuple[int, int]] = ()
    attributes: bytes = b""
    drawing: bytes = b""


def pdf(*pages: PdfPage | str, compress: bool = False, trailer: bytes = b"") -> bytes:
    """Build a PDF with a nested page tree and pages stored in reverse order.

    Identical images share one object.
    """
    objects = [b"<< /Type /Catalog /Pages 2 0 R >>", b""]
    image_refs = {}
    kids = []

    def add_object(body: bytes) -> bytes:
        objects.append(body)
        return b"%d 0 R" % len(objects)

    def add_stream(header: bytes, data: bytes) -> bytes:
        return add_object(
            b"<< %s /Length %d >>\nstream\r\n%s\nendstream" % (header, len(data), data)
        )

    for page in reversed(
        [PdfPage([page]) if isinstance(page, str) else page for page in pages]
    ):
        for size in page.pictures:
            if size not in image_refs:
                header = (
                    b"/Subtype /Image /Width %d /Height %d /Filter /DCTDecode" % size
                )
                image_refs[size] = add_stream(header, jpeg(*size))
        page_image_refs = (image_refs[size] for size in page.pictures)
        xobjects = b" ".join(
            b"/Im%d %s" % entry for entry in enumerate(page_image_refs)
        )
        text = b"BT %s ET" % b"".join(
            b"(%s) Tj T* " % line.encode("cp1252") for line in page.lines
        )
        contents = b" ".join(
            (
                add_stream(b"/Filter /FlateDecode", zlib.compress(part))
                if compress
                else add_stream(b"", part)
            )
            for part in (text, page.drawing)
        )
        page_template = (
            b"<< /Type /Page /Resources << /XObject << %s >> >> /Contents [%s] %s >>"
        )
        kids.insert(
            0,
            add_object(
                b"<< /Kids [%s] >>"
                % add_object(page_template % (xobjects, contents, page.attributes))
            ),
        )
    objects[1] = b"<< /Type /Pages /Kids [%s] /MediaBox [0 0 612 792] >>" % b" ".join(
        kids
    )

    output = b"%PDF-1.4\n"
    xref_table = b"0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_number, body in enumerate(objects, start=1):
        xref_table += b"%010d 00000 n \n" % len(output)
        output += b"%d 0 obj\n%s\nendobj\n" % (object_number, body)
    footer_template = b"xref\n%strailer\n<< /Root 1 0 R %s >>\nstartxref\n%d\n%%%%EOF\n"
    return output + footer_template % (xref_table, trailer, len(output))


def zip_archive(entries: Mapping[str, str | bytes]) -> bytes:
    """Build a ZIP archive from a mapping of entry names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in entries.items():
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def docx(*paragraphs: str, pictures: Sequence[bytes] = (), markup: str = "") -> bytes:
    """Build a DOCX with the paragraphs (two runs each), raw ``markup`` and pictures, in order."""
    namespace_base = "http://schemas.openxmlformats.org"
    body = "".join(
        f"<w:p><w:r><w:t>{text[:2]}</w:t></w:r><w:r><w:t>{text[2:]}</w:t></w:r></w:p>"
        for text in paragraphs
    )
    image_ids = range(len(pictures))
    drawings = "".join(f'<w:p><a:blip r:embed="r{n}"/></w:p>' for n in image_ids)
    relationships = "".join(
        f'<Relationship Id="r{n}" Target="media/{n}"/>' for n in image_ids
    )
    document = (
        f'<w:document xmlns:w="{namespace_base}/wordprocessingml/2006/main"'
        f' xmlns:a="{namespace_base}/drawingml/2006/main"'
        f' xmlns:r="{namespace_base}/officeDocument/2006/relationships">'
        f"<w:body>{body}{markup}{drawings}</w:body></w:document>"
    )
    return zip_archive(
        {
            "word/document.xml": document,
            "word/_rels/document.xml.rels": f"<Relationships>{relationships}</Relationships>",
            **{f"word/media/{n}": picture for n, picture in enumerate(pictures)},
        }
    )


CHOICES = [
    ("incident_type", "Mail – Stuck", 11),
    ("incident_type", "Printer", None),
    *[("urgency", level) for level in ("Low", "Medium")],
    *[("impact", level) for level in ("Low", "High", "Critical")],
    ("category", "Desk"),
    ("service", "Software"),
    ("source", "Chat"),
]


def incident(request_id: int, **overrides) -> dict:
    """Build a request that is valid under ``CHOICES``. The email address is fictitious."""
    return {
        "request_id": request_id,
        "requested_at": at(),
        "email": "someone@example.com",
        "incident_type": "Mail – Stuck",
        "symptom": "nothing arrives",
        "impact": "Low",
        "category": "Desk",
        "service": "Software",
    } | overrides


def reply(reply_id: int, request_id: int, seconds: float = 1, **overrides) -> dict:
    """Build a successful reply from the ticket service."""
    return {
        "reply_id": reply_id,
        "endpoint": "incidents",
        "request_id": request_id,
        "replied_at": at(seconds),
        "status_code": 201,
        "body": '{"message": "opened"}',
    } | overrides
