"""Input and output types for format engines.

Any picklable callable with a matching signature can be used as an engine. Engines raise on
unreadable files; jobs record the error and continue.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple


class DocumentImage(NamedTuple):
    """An image embedded in a document. Dimensions are in pixels, or 0 if unknown.

    ``box`` is the bounding box (left, top, right, bottom), in points from the page's top left.
    """

    data: bytes
    extension: str
    width: int
    height: int
    object_number: int | None = None
    box: tuple[int, int, int, int] | None = None


class Page(NamedTuple):
    """A PDF page with its zero-based number, displayed size in points, text and images."""

    number: int
    width: float
    height: float
    text: str
    pictures: list[DocumentImage]


class ConversionLossWarning(UserWarning):
    """Emitted by a converter when its PDF omits part of the source document. Recorded by jobs."""


# PDF bytes -> pages in order.
PdfDecoder = Callable[[bytes], Iterable[Page]]
# (PDF bytes, page, DPI) -> PNG bytes without an alpha channel.
PageRenderer = Callable[[bytes, Page, int], bytes]
# (Word file bytes, file extension) -> PDF bytes.
Converter = Callable[[bytes, str], bytes]
