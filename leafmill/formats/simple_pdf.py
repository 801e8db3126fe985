"""The default PDF decoder, limited to simple files.

Supports a single classic cross-reference table, uncompressed or Flate content streams, WinAnsi
text and JPEG images. Other PDFs require a full engine; see ``leafmill.formats.engines``.
"""

import re
import zlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np

from leafmill.formats.model import Page, DocumentImage

_TOKEN = re.compile(
    rb"""(?:[\s\0]|%[^\r\n]*+)*+
    (?: (?P<link>\d+)\s+\d+\s+R\b | (?P<number>[+-]?(?:\d+\.?\d*|\.\d+))
      | /(?P<name>[^\s/<>\[\]()%]*) | (?P<open><<|\[) | (?P<close>>>|\])
      | <(?P<hex>[0-9A-Fa-f\s]*)> | (?P<string>\() | (?P<word>[^\s/<>\[\]()%]+) )""",
    re.VERBOSE,
)
_STRING_SPECIAL = re.compile(rb"\\([0-7]{1,3})|\\(\r\n|.)|[()]", re.DOTALL)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_INHERITED_PAGE_KEYS = ("Resources", "MediaBox", "Rotate")


class _IndirectRef(NamedTuple):
    number: int


def decode_simple_pdf(
    content: bytes, max_drawing_bytes: int = 1 << 30
) -> Iterator[Page]:
    """Yield pages in reading order. Raises on non-PDF, truncated or encrypted files."""
    pdf = _PdfFile(content)
    catalog = pdf.resolve(pdf.trailer["Root"])
    for page_num, page in enumerate(pdf.pages(catalog["Pages"], {}, set())):
        left, bottom, right, top = map(pdf.resolve, pdf.resolve(page["MediaBox"]))
        size = (abs(right - left), abs(top - bottom))
        if pdf.resolve(page.get("Rotate", 0)) % 180:
            size = size[::-1]
        text, corners = _parse_content_stream(pdf.drawing(page, max_drawing_bytes))
        boxes = {
            name: _bounding_box((points - (left, top)) * (1, -1))
            for name, points in corners.items()
        }
        yield Page(page_num, *size, text, pdf.pictures(page, boxes))


class _PdfFile:
    """Reader for the indirect objects of a PDF file."""

    def __init__(self, data: bytes):
        if not data.startswith(b"%PDF-"):
            raise ValueError("not a PDF file")
        startxref_match = re.search(
            rb"startxref\s+(\d+)\s+%%EOF[\s\0]*\Z", data[-1024:]
        )
        if not startxref_match:
            raise ValueError("the PDF is cut short")
        self.data = data
        self.offsets = {}
        self.shared = {}
        _, keyword, offset = _parse_statement(data, int(startxref_match[1]))
        if keyword != b"xref":
            raise ValueError("the PDF has no classic cross-reference table")
        object_number = 0
        while keyword in (b"xref", b"n", b"f"):
            values, keyword, offset = _parse_statement(data, offset)
            # Entries are "offset generation n"; each subsection has a "number count" header.
            object_number = values[-4] if len(values) >= 4 else object_number + 1
            if keyword == b"n":
                self.offsets[object_number] = values[-2]
        (self.trailer,), _, _ = _parse_statement(data, offset)
        if "Encrypt" in self.trailer:
            raise ValueError("the PDF is encrypted")
        if "Prev" in self.trailer:
            raise ValueError("the PDF has several cross-reference tables")

    def _object(self, ref: _IndirectRef) -> tuple[Any, int]:
        _, _, offset = _parse_statement(self.data, self.offsets[ref.number])
        (value,), _, offset = _parse_statement(self.data, offset)
        return value, offset

    def resolve(self, value: Any) -> Any:
        return self._object(value)[0] if isinstance(value, _IndirectRef) else value

    def stream(self, ref: _IndirectRef) -> tuple[dict, list[str], bytes]:
        """Return a stream's dictionary, filters and raw bytes."""
        header, offset = self._object(ref)
        start = self.data.index(b"\n", offset) + 1
        filters = self.resolve(header.get("Filter", []))
        data = self.data[start : start + self.resolve(header["Length"])]
        return header, [filters] if isinstance(filters, str) else filters, data

    def pages(self, ref: _IndirectRef, inherited: dict, visited: set) -> Iterator[dict]:
        if ref in visited:
            raise ValueError("the PDF's page tree has a loop")
        visited.add(ref)
        node = inherited | self.resolve(ref)
        if "Kids" not in node:
            yield node
        for child in self.resolve(node.get("Kids", [])):
            yield from self.pages(
                child,
                {key: node[key] for key in _INHERITED_PAGE_KEYS if key in node},
                visited,
            )

    def resources(self, page: dict, resource_type: str) -> dict:
        return self.resolve(
            self.resolve(page.get("Resources", {})).get(resource_type, {})
        )

    def drawing(self, page: dict, max_bytes: int) -> bytes:
        fonts = map(self.resolve, self.resources(page, "Font").values())
        if any(font.get("Subtype") == "Type0" for font in fonts):
            raise ValueError("the PDF uses composite fonts")
        contents = self.resolve(page.get("Contents", []))
        streams = []
        for ref in contents if isinstance(contents, list) else [page["Contents"]]:
            _, filters, data = self.stream(ref)
            if filters not in ([], ["FlateDecode"]):
                raise ValueError(f"the PDF uses the filters {filters}")
            streams.append(_inflate(data, max_bytes) if filters else data)
        return b"\n".join(streams)

    def pictures(self, page: dict, boxes: dict) -> list[DocumentImage]:
        images_by_ref = {}
        for name, ref in self.resources(page, "XObject").items():
            if ref not in self.shared:
                self.shared[ref] = self.stream(ref)
            header, filters, data = self.shared[ref]
            if header.get("Subtype") == "Image":
                extension = "jpeg" if filters == ["DCTDecode"] else "bin"
                size = (
                    int(self.resolve(header.get(dim, 0))) for dim in ("Width", "Height")
                )
                image = DocumentImage(
                    data, extension, *size, ref.number, boxes.get(name)
                )
                images_by_ref.setdefault(ref, image)
        return list(images_by_ref.values())


def _inflate(data: bytes, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj()
    decompressed = decompressor.decompress(data, max_bytes)
    if not decompressor.eof:
        raise ValueError("a content stream is cut short or too large")
    return decompressed


def _parse_statement(data: bytes, offset: int) -> tuple[list, bytes | None, int]:
    """Parse from ``offset`` through the next keyword and return (values, keyword, end offset)."""
    stack = [[]]
    while token := _TOKEN.match(data, offset):
        token_type, offset = token.lastgroup, token.end()
        text = token[token_type]
        if token_type == "open":
            stack.append([])
            continue
        if token_type == "word" and len(stack) == 1:
            return stack[0], text, offset
        if token_type == "number":
            value = float(text) if b"." in text else int(text)
        elif token_type == "string":
            value, offset = _parse_literal_string(data, offset)
        elif token_type == "link":
            value = _IndirectRef(int(text))
        elif token_type == "close":
            items = stack.pop()
            value = items if text == b"]" else dict(zip(items[::2], items[1::2]))
        elif token_type == "hex":
            digits = "".join(text.decode().split())
            value = bytes.fromhex(digits + "0" * (len(digits) % 2))
        else:
            value = text.decode("latin-1")
        stack[-1].append(value)
    return stack[0], None, offset


def _parse_literal_string(data: bytes, offset: int) -> tuple[bytes, int]:
    text, depth = bytearray(), 1
    for match in _STRING_SPECIAL.finditer(data, offset):
        text += data[offset : match.start()]
        offset, (octal, escaped) = match.end(), match.groups()
        if octal:
            text.append(int(octal, 8) & 0xFF)
        elif escaped:
            text += _ESCAPES.get(escaped, escaped.strip(b"\r\n"))
        else:
            depth += 1 if match[0] == b"(" else -1
            if not depth:
                return bytes(text), offset
            text += match[0]
    raise ValueError("the PDF has a string without an end")


def _parse_content_stream(content_stream: bytes) -> tuple[str, dict[str, np.ndarray]]:
    """Extract a page's text and the corner coordinates of each image's first placement."""
    lines, line_is_open, actual_text = [], False, None
    corners = {}
    matrix = np.identity(3)
    matrix_stack = []
    operands, op, offset = _parse_statement(content_stream, 0)
    while op:
        if (
            op in (b"ET", b"T*", b"Tm", b"'", b'"')
            or op in (b"Td", b"TD")
            and operands[1]
        ):
            line_is_open = False
        if op in (b"Tj", b"TJ", b"'", b'"'):
            if not line_is_open:
                lines.append("")
            fragments = operands[-1] if op == b"TJ" else operands[-1:]
            encoded = b"".join(
                fragment for fragment in fragments if isinstance(fragment, bytes)
            )
            lines[-1] += (
                encoded.decode("cp1252", "replace")
                if actual_text is None
                else actual_text
            )
            line_is_open = True
            actual_text = actual_text and ""
        elif op in (b"BDC", b"EMC"):
            raw_text = (
                operands[-1].get("ActualText")
                if operands and type(operands[-1]) is dict
                else None
            )
            actual_text = (
                raw_text.decode("utf-16")
                if raw_text and raw_text[:2] == b"\xfe\xff"
                else None
            )
        elif op == b"q":
            matrix_stack.append(matrix)
        elif op == b"Q" and matrix_stack:
            matrix = matrix_stack.pop()
        elif op == b"cm":
            matrix = (
                np.array(
                    [[*operands[0:2], 0], [*operands[2:4], 0], [*operands[4:6], 1]]
                )
                @ matrix
            )
        elif op == b"Do":
            unit_square = [[0, 0, 1], [0, 1, 1], [1, 0, 1], [1, 1, 1]]
            corners.setdefault(operands[0], unit_square @ matrix[:, :2])
        operands, op, offset = _parse_statement(content_stream, offset)
    return "".join(line + "\n" for line in lines), corners


def _bounding_box(points: np.ndarray) -> tuple[int, int, int, int]:
    return tuple(
        round(float(edge)) for edge in (*points.min(axis=0), *points.max(axis=0))
    )
