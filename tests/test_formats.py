"""Tests for the file format helpers. All corrupt files here are synthetic."""

import struct
import sys
import time
import zlib

import pytest

from leafmill.formats.docx import convert_text_only, read_docx
from leafmill.formats.engines import (
    CommandConverter,
    decode_with_mupdf,
    render_with_mupdf,
)
from leafmill.formats.model import Page
from leafmill.formats.raster import identify_image, render_blank_page
from leafmill.formats.simple_pdf import decode_simple_pdf
from leafmill.runtime.tasks import time_limit
from tests.building import PdfPage, docx, jpeg, zip_archive, pdf, png


@pytest.mark.parametrize("compress", [False, True])
def test_pages_are_decoded_in_reading_order(compress):
    content = pdf(
        PdfPage(["Für “you”", "(nested) €"]), PdfPage(), "last", compress=compress
    )
    pages = [(page.number, page.text) for page in decode_simple_pdf(content)]
    assert pages == [(0, "Für “you”\n(nested) €\n"), (1, ""), (2, "last\n")]


def test_decodes_hex_literal_and_escaped_strings():
    content_stream = (
        b"BT <4869 2> Tj 0 -11 Td [(jo) -15 <696e> 3.5 (ed)] TJ 40 0 Td (!) Tj % (note) Tj\n"
        b"(\\223a\\) \\\\ 5% b\\\nc) ' ET BT (Tj ET) Tj ET"
    )
    (page,) = decode_simple_pdf(pdf(PdfPage(drawing=content_stream)))
    assert page.text == "Hi \njoined!\n“a) \\ 5% bc\nTj ET\n"


def test_page_sizes_are_inherited_and_rotated():
    custom_size_page = PdfPage(attributes=b"/MediaBox [10 10 110.5 60] /Rotate 180")
    pages = decode_simple_pdf(
        pdf(PdfPage(), PdfPage(attributes=b"/Rotate -90"), custom_size_page)
    )
    assert [(page.width, page.height) for page in pages] == [
        (612, 792),
        (792, 612),
        (100.5, 50),
    ]


def test_images_are_deduplicated_per_page_and_keep_first_bounding_box():
    draw_twice = b"q 2 0 0 2 0 0 cm q 45 0 0 20 20 10 cm /Im1 Do Q Q /Im1 Do"
    content = pdf(
        PdfPage([], [(8, 6), (4, 2)], drawing=draw_twice), PdfPage([], [(4, 2)])
    )
    (undrawn, drawn), (shared,) = (page.pictures for page in decode_simple_pdf(content))
    assert undrawn[:4] == (jpeg(8, 6), "jpeg", 8, 6) and undrawn.box is None
    assert drawn.box == (40, 732, 130, 772)
    assert shared.object_number == drawn.object_number != undrawn.object_number


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"<html>", "not a PDF"),
        (pdf("text")[:-20], "cut short"),
        (pdf("text", trailer=b"/Encrypt 2 0 R"), "encrypted"),
        (pdf("text", trailer=b"/Prev 9"), "several"),
        (pdf(PdfPage(attributes=b"/Kids [2 0 R]")), "loop"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_unreadable_pdfs_raise_descriptive_errors(content, reason):
    with pytest.raises(ValueError, match=reason):
        list(decode_simple_pdf(content))


def test_identify_image_parses_headers():
    assert identify_image(png(3, 4))[1:4] == ("png", 3, 4)
    assert identify_image(jpeg(300, 2))[1:4] == ("jpeg", 300, 2)
    assert identify_image(jpeg(300, 2)[:9])[1:4] == ("jpeg", 0, 0)
    assert identify_image(b"")[1:4] == ("bin", 0, 0)


def test_blank_page_renders_as_valid_png_of_exact_size():
    image = render_blank_page(b"", Page(0, 612, 842, "", []), 150)
    chunks, offset = {}, 8
    while offset < len(image):
        (length,) = struct.unpack_from(">I", image, offset)
        chunk = image[offset + 4 : offset + 8 + length]
        offset = offset + 12 + length
        assert image[offset - 4 : offset] == struct.pack(">I", zlib.crc32(chunk))
        chunks[chunk[:4]] = chunk[4:]
    assert struct.unpack(">IIBB3x", chunks[b"IHDR"]) == (1275, 1755, 1, 0)
    assert len(zlib.decompress(chunks[b"IDAT"])) == 1755 * 161


def test_read_docx_returns_text_and_images_in_order():
    cell = "<w:tc><w:p><w:r><w:t>a</w:t><w:tab/><w:t>b &amp; c</w:t><w:br/></w:r></w:p></w:tc>"
    text, images = read_docx(
        docx("split word", markup=cell, pictures=[png(1, 2), jpeg(3, 4)])
    )
    assert text.rstrip() == "split word\na\tb & c"
    assert [image[1:4] for image in images] == [("png", 1, 2), ("jpeg", 3, 4)]


def test_read_docx_rejects_corrupt_packages():
    valid_docx = docx("words", pictures=[b"picture bytes"])
    for content in (
        valid_docx[:-30],
        valid_docx.replace(b"e bytes", b"e bites"),
        zip_archive({"a": "b"}),
    ):
        with pytest.raises(Exception, match="zip|damaged|document.xml"):
            read_docx(content)


@pytest.mark.parametrize(
    "words", [[], ["(a)", "\\b", "é" * 200], [f"w{n}" for n in range(3000)]]
)
def test_converted_text_round_trips(words):
    pages = list(decode_simple_pdf(convert_text_only(docx(" ".join(words)))))
    assert pages and [word for page in pages for word in page.text.split()] == words


def test_command_converter(tmp_path):
    def convert(script: str) -> bytes:
        command = [
            sys.executable,
            "-c",
            f"import os, sys, time; {script}",
            "{input}",
            "{folder}",
        ]
        return CommandConverter(str(tmp_path), command)(b"%PDF-", "doc")

    assert convert("os.link(sys.argv[1], sys.argv[2] + '/document.pdf')") == b"%PDF-"
    with pytest.raises(ChildProcessError, match="no fonts"):
        convert("sys.exit('no fonts')")
    with pytest.raises(FileNotFoundError):
        convert("pass")
    start_time = time.monotonic()
    with pytest.raises(TimeoutError), time_limit(0.2):
        convert("time.sleep(60)")
    assert time.monotonic() - start_time < 30
    assert not list(tmp_path.iterdir())


def test_mupdf_engine_matches_default_implementation():
    pytest.importorskip("pymupdf")
    content = convert_text_only(docx("one line"))
    (page,) = decode_with_mupdf(content)
    assert [page] == list(decode_simple_pdf(content))
    assert identify_image(render_with_mupdf(content, page, 150))[1:4] == (
        "png",
        1275,
        1650,
    )
