"""Image header parsing, grayscale PNG decoding and a placeholder page renderer."""

import math
import struct
import zlib
from fractions import Fraction

import numpy as np

from leafmill.formats.model import Page, DocumentImage

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_JPEG_SIGNATURE = b"\xff\xd8"
_JPEG_FRAME_MARKERS = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}


def identify_image(data: bytes) -> DocumentImage:
    """Read the format and dimensions from the header. Unknown formats return ``bin`` and size 0."""
    if data.startswith(_PNG_SIGNATURE) and len(data) >= 24:
        return DocumentImage(data, "png", *struct.unpack_from(">ii", data, 16))
    if data.startswith(_JPEG_SIGNATURE):
        offset = len(_JPEG_SIGNATURE)
        while offset + 9 <= len(data) and data[offset] == 0xFF:
            marker, length, _, height, width = struct.unpack_from(
                ">BHBHH", data, offset + 1
            )
            if marker in _JPEG_FRAME_MARKERS:
                return DocumentImage(data, "jpeg", width, height)
            offset += 2 + length
        return DocumentImage(data, "jpeg", 0, 0)
    return DocumentImage(data, "bin", 0, 0)


def decode_grayscale_png(data: bytes, max_pixels: int = 1 << 26) -> np.ndarray:
    """Decode a non-interlaced, unfiltered 8-bit grayscale PNG. Other input raises ValueError."""
    _, extension, width, height, *_ = identify_image(data)
    if extension != "png" or data[24:29] != bytes([8, 0, 0, 0, 0]):
        raise ValueError("not an 8-bit grey PNG")
    if min(width, height) < 1 or width * height > max_pixels:
        raise ValueError("the image has no pixels or too many")
    offset = len(_PNG_SIGNATURE)
    compressed = bytearray()
    while offset + 8 <= len(data):
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        compressed += (
            data[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    try:
        scanlines = zlib.decompressobj().decompress(compressed, (width + 1) * height)
    except zlib.error as error:
        raise ValueError("the image is damaged") from error
    if len(scanlines) < (width + 1) * height or any(scanlines[:: width + 1]):
        raise ValueError("the image is cut short or uses row filters")
    return np.frombuffer(scanlines, np.uint8).reshape(height, width + 1)[:, 1:]


def render_blank_page(_content: bytes, page: Page, dpi: int) -> bytes:
    """Stand-in renderer: a white PNG of the page's exact pixel size, with nothing drawn on it."""
    width, height = (
        math.ceil(Fraction(str(points)) * dpi / 72)
        for points in (page.width, page.height)
    )
    scanline = b"\x00" + b"\xff" * math.ceil(width / 8)
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 1, 0, 0, 0, 0),
        b"IDAT" + zlib.compress(scanline * height, level=1),
        b"IEND",
    )
    return _PNG_SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
