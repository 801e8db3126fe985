"""Adapters for full format engines, which must be installed on the executors."""

import os
import signal
from collections.abc import Iterator, Sequence
from pathlib import Path
from subprocess import DEVNULL, PIPE, Popen
from tempfile import TemporaryDirectory

from leafmill.formats.model import Page, DocumentImage

# Use a separate profile per call, because instances that share a profile block each other.
LIBREOFFICE = (
    "soffice",
    "-env:UserInstallation=file://{folder}/profile",
    "--headless",
    "--convert-to",
    "pdf",
    "--outdir",
    "{folder}",
    "{input}",
)


class CommandConverter:
    """Converter backed by an external command that writes a PDF next to its input file.

    The ``{input}`` and ``{folder}`` placeholders expand to the input file and its directory. Each
    file gets a temporary directory under ``work_dir``, which must be writable on every executor.
    """

    def __init__(self, work_dir: str, command: Sequence[str] = LIBREOFFICE):
        self.work_dir = work_dir
        self.command = command

    def __call__(self, content: bytes, extension: str) -> bytes:
        with TemporaryDirectory(prefix="convert-", dir=self.work_dir) as temp_dir:
            input_path = Path(temp_dir, f"document.{extension}")
            input_path.write_bytes(content)
            command = [
                arg.format(input=input_path, folder=temp_dir) for arg in self.command
            ]
            _run_command(command)
            return input_path.with_suffix(".pdf").read_bytes()


def _run_command(command: list[str]) -> None:
    """Run a subprocess, killing its entire process group if the wait is interrupted."""
    with Popen(
        command, stdout=DEVNULL, stderr=PIPE, errors="replace", process_group=0
    ) as process:
        try:
            stderr = process.communicate()[1]
        except BaseException:
            os.killpg(process.pid, signal.SIGKILL)
            raise
    if process.returncode:
        raise ChildProcessError(f"exit status {process.returncode}: {stderr.strip()}")


def decode_with_mupdf(content: bytes) -> Iterator[Page]:
    """Yield the pages of any PDF that PyMuPDF can open."""
    with _open_with_mupdf(content) as document:
        for page in document:
            xrefs = dict.fromkeys(image_info[0] for image_info in page.get_images())
            images = [_extract_mupdf_image(document, page, xref) for xref in xrefs]
            yield Page(
                page.number, page.rect.width, page.rect.height, page.get_text(), images
            )


class MupdfRenderer:
    """PyMuPDF page renderer that caches the open document across pages of the same file."""

    def __init__(self):
        self._content = self._document = None

    def __call__(self, content: bytes, page: Page, dpi: int) -> bytes:
        if content is not self._content:
            self._content, self._document = content, _open_with_mupdf(content)
        return self._document[page.number].get_pixmap(dpi=dpi).tobytes()

    def __reduce__(self) -> tuple:
        return type(self), ()

    def __repr__(self) -> str:
        return "MupdfRenderer()"


render_with_mupdf = MupdfRenderer()


def _open_with_mupdf(content: bytes):
    import pymupdf

    document = pymupdf.open("pdf", content)
    if document.needs_pass:
        raise ValueError("the PDF is encrypted")
    return document


def _extract_mupdf_image(document, page, xref: int) -> DocumentImage:
    image = document.extract_image(xref)
    box = next((tuple(map(round, rect)) for rect in page.get_image_rects(xref)), None)
    return DocumentImage(
        image["image"], image["ext"], image["width"], image["height"], xref, box
    )
