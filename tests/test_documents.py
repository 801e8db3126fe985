"""Tests for processing PDFs into items and exported images. The corrupt files are synthetic."""

import importlib
import random
import re
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from leafmill.formats.model import Page, DocumentImage
from leafmill.formats.simple_pdf import decode_simple_pdf
from leafmill.jobs.current_chunks import merge_page_load
from leafmill.jobs.documents import (
    DocumentSettings,
    process_pdf_folders,
    rebuild_layers,
)
from leafmill.jobs.images import export_images, upload_images
from leafmill.operators import extraction
from leafmill.operators.passages import split_passages
from leafmill.plans import documents as queries
from leafmill.plans.site import HOSTS, IMAGE_ROOT, IMAGE_URL, OFFICE_ROOT
from leafmill.sources.files import Folder
from leafmill.sources.warehouse import ROOT_SETTING, SCHEMA_SETTING
from tests.building import PdfPage, at, docx, jpeg, pdf, png, read_tree, write_tree
from tests.comparing import collect_sorted, reference_chunks
from tests.odd_rows import MANUAL_DOC_ID, EDGE_CASE_ROWS, sha256, write_datasets

LONG_LINE = "word " * 300
ROTATED_PAGE = PdfPage(attributes=b"/Rotate 90")
FILES = {
    "a b/guide.pdf": pdf(PdfPage(["Title", LONG_LINE], [(8, 6)]), ROTATED_PAGE),
    "locked.pdf": pdf("secret", trailer=b"/Encrypt 2 0 R"),
    "misnamed.pdf": docx(
        "Hello", "world\u00a0 again", pictures=[png(10, 20), jpeg(3, 4)]
    ),
    "_drafts/hidden.pdf": pdf("hidden"),
    "empty.pdf": b"",
}
GUIDE_DOC_ID = sha256(f"{OFFICE_ROOT}a b/guide.pdf")


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    rows = [
        (OFFICE_ROOT + name, at(), len(content), content)
        for name, content in FILES.items()
    ]
    return write_datasets(
        tmp_path, {"stored_files": [*rows, (f"{OFFICE_ROOT}gone.pdf", at(), 9)]}
    )


def test_page_text_round_trip(spark, data_dir):
    expected = [
        (GUIDE_DOC_ID, 0, f"Title\n{LONG_LINE}\n", 1507),
        (GUIDE_DOC_ID, 1, "", 0),
    ]
    assert collect_sorted(queries.bronze_page_extract(spark, data_dir)) == expected


def test_configured_warehouse_stores_latest_run(spark, data_dir, tmp_path, settings):
    settings({ROOT_SETTING: str(tmp_path / "named"), SCHEMA_SETTING: "named"})
    queries.bronze_page_render(spark, data_dir)
    queries.bronze_image_extract(spark, data_dir)
    assert queries.bronze_page_render(spark, data_dir, dpi=72).count() == 2
    assert collect_sorted(spark.table("named.bronze_pdf_images"), "width") == [
        (8,),
        (612,),
        (792,),
    ]
    assert collect_sorted(spark.table("named.bronze_pdf_quarantine"), "error") == [
        ("ValueError: not a PDF file",),
        ("ValueError: the PDF is encrypted",),
    ]


def test_embedded_image_round_trip(spark, data_dir):
    name = "p0000_embedded_0.jpeg"
    size = len(jpeg(8, 6))
    object_number = int(
        re.search(rb"(\d+) 0 obj\n<< /Subtype /Image", FILES["a b/guide.pdf"])[1]
    )
    image_id = sha256(f"{GUIDE_DOC_ID}||0||embedded||{object_number}||{name}||{size}")
    (row,) = collect_sorted(
        queries.bronze_image_extract(spark, data_dir).drop("bytes_sha256")
    )
    assert row == (
        GUIDE_DOC_ID,
        0,
        image_id,
        "embedded",
        name,
        "image/jpeg",
        8,
        6,
        size,
    )


def test_render_dimensions_match_page_size_and_dpi(spark, data_dir):
    renders = (
        queries.bronze_page_render(spark, data_dir, dpi=100)
        .orderBy("page_num")
        .collect()
    )
    assert [(row.width, row.height) for row in renders] == [(850, 1100), (1100, 850)]
    assert [row.image_id for row in renders] == [
        sha256(f"{GUIDE_DOC_ID}||{n}||page_render||page_000{n}.png||{row.n_bytes}")
        for n, row in enumerate(renders)
    ]


def test_detects_file_format_from_content(spark, data_dir):
    content_df = queries.document_content_extract(spark, data_dir)
    columns = (
        "file_name",
        "file_format",
        "content_text",
        "image_count",
        "image_pixels",
    )
    assert collect_sorted(content_df.filter("error IS NULL"), *columns) == [
        ("guide.pdf", "pdf", f"Title {LONG_LINE.strip()}", 1, 48),
        ("hidden.pdf", "pdf", "hidden", 0, 0),
        ("misnamed.pdf", "docx", "Hello world again", 2, 212),
    ]
    assert collect_sorted(content_df.filter("error != ''"), *columns) == [
        (name, None, None, None, None)
        for name in ("empty.pdf", "gone.pdf", "locked.pdf")
    ]


def test_custom_decoder_failure_discards_partial_output_and_records_error(frame):
    def decoder(content):
        yield Page(0, 72, 72, "decoded", [DocumentImage(b"GIF", "GIF", 1, 1, 5)])
        if content == b"bad":
            raise KeyError("page 1")

    rows = [("1", "", b"ok"), ("2", "", b"bad")]
    files_df = frame("doc_id string, path string, content binary", rows)
    decoded_df = extraction.decode_pdfs(files_df, decoder)
    assert collect_sorted(
        extraction.select_page_rows(decoded_df), "doc_id", "page_text_raw"
    ) == [("1", "decoded")]
    assert collect_sorted(extraction.build_image_rows(decoded_df), "image_name") == [
        ("p0000_embedded_0.gif",)
    ]
    assert collect_sorted(extraction.get_unreadable_files(decoded_df)) == [
        ("2", "", "KeyError: 'page 1'")
    ]


def test_render_failure_drops_only_that_page_image(frame):
    def renderer(_content, page, dpi):
        return png(dpi // page.number, dpi)

    files_df = frame(
        "doc_id string, path string, content binary", [("1", "", pdf("a", "b"))]
    )
    decoded_df = extraction.decode_pdfs(files_df, renderer=renderer)
    assert extraction.select_page_rows(decoded_df).count() == 2
    assert collect_sorted(
        extraction.build_image_rows(decoded_df), "page_num", "width"
    ) == [(1, 150)]
    assert (
        extraction.get_unreadable_files(decoded_df)
        .first()
        .error.startswith("page 0: ZeroDivisionError")
    )


def test_missing_decoder_dependency_fails_job(frame):
    files_df = frame(
        "doc_id string, path string, content binary", [("1", "", pdf("a"))]
    )
    with pytest.raises(PythonException, match="no_such_engine"):
        extraction.decode_pdfs(
            files_df, lambda _: importlib.import_module("no_such_engine")
        ).count()


def test_pdf_pipeline_recovers_after_interruption(reopen, tmp_path, stop_before_commit):
    roots = [Folder(write_tree(tmp_path / "pdfs", FILES), OFFICE_ROOT)]
    settings = DocumentSettings(Folder(str(tmp_path / "images"), IMAGE_ROOT), HOSTS)
    stop_before_commit("gold_pdf_image_items")
    with pytest.raises(RuntimeError, match="stopped"):
        process_pdf_folders(reopen(), roots, settings)

    warehouse = reopen()
    items_df = process_pdf_folders(warehouse, roots, settings)
    chunks = reference_chunks(f"Title {LONG_LINE}", 1200, 150)
    assert collect_sorted(
        items_df.filter("item_type = 'text'"), "id", "content"
    ) == sorted(
        (sha256(f"{GUIDE_DOC_ID}||0||text||{n}"), chunk)
        for n, chunk in enumerate(chunks)
    )
    exported_urls = sorted(
        (IMAGE_URL + path,) for path in read_tree(tmp_path / "images")
    )
    assert len(exported_urls) == 3
    assert (
        collect_sorted(items_df.filter("item_type = 'image'"), "image_url")
        == exported_urls
    )
    url = "https://kbstore.blob.example.net/office/a b/guide.pdf"
    assert set(collect_sorted(items_df, "pdf_url")) == {(url,)}
    assert warehouse.read("bronze_pdf_bin").count() == 3
    assert warehouse.read("bronze_pdf_quarantine").count() == 2


def test_restarts_and_rebuilds_skip_decoding_unchanged_files(
    reopen, tmp_path, stop_before_commit
):
    def decoder(content):
        with open(call_log_path, "a") as log:
            log.write(".")
        return decode_simple_pdf(content)

    call_log_path = tmp_path / "calls"
    roots = [Folder(write_tree(tmp_path / "in", {"a.pdf": pdf("abcd")}))]
    settings = DocumentSettings(
        Folder(str(tmp_path / "images")), HOSTS, decoder, renderer=None
    )
    stop_before_commit("silver_pdf_pages")
    with pytest.raises(RuntimeError, match="stopped"):
        process_pdf_folders(reopen(), roots, settings)
    assert collect_sorted(
        process_pdf_folders(reopen(), roots, settings), "content"
    ) == [("abcd",)]
    rechunked_df = rebuild_layers(
        reopen(), replace(settings, chunk_length=2, chunk_overlap=0)
    )
    assert (
        collect_sorted(rechunked_df, "content") == [("ab",), ("cd",)]
        and call_log_path.read_text() == "."
    )

    write_tree(tmp_path / "in", {"a.pdf": pdf("wxyz")})
    assert collect_sorted(
        process_pdf_folders(reopen(), roots, settings), "content"
    ) == [("wxyz",)]


def test_same_decoder_name_with_different_options_triggers_reprocessing(
    reopen, tmp_path
):
    def run_pipeline(text):
        def decoder(_content):
            return [Page(0, 72, 72, text, [])]

        settings = DocumentSettings(
            Folder(str(tmp_path / "images")), HOSTS, decoder, renderer=None
        )
        return collect_sorted(process_pdf_folders(reopen(), roots, settings), "content")

    roots = [Folder(write_tree(tmp_path / "in", {"a.pdf": pdf("abcd")}))]
    assert [run_pipeline("plain"), run_pipeline("recognised")] == [
        [("plain",)],
        [("recognised",)],
    ]


def test_rendering_and_content_extraction_use_custom_decoder(spark, data_dir):
    def decoder(_content):
        return [
            Page(n, 72, 72, "any", [DocumentImage(b"letterhead", "gif", 2, 3)])
            for n in range(50)
        ]

    assert (
        queries.bronze_page_render(spark, data_dir, decoder=decoder).count() == 3 * 50
    )
    content_df = queries.document_content_extract(spark, data_dir, decoder)
    encrypted_df = content_df.filter("file_name = 'locked.pdf'")
    assert collect_sorted(encrypted_df, "image_count", "image_pixels") == [(50, 300)]


def test_returns_one_row_per_extracted_image(frame):
    pages = [PdfPage([text], [(8, 6)]) for text in ("one", "two")]
    content_df = extraction.extract_document_content(
        frame("content binary", [(pdf(*pages),)])
    )
    images_df = extraction.get_extracted_images(content_df)
    assert collect_sorted(
        images_df, "ordinal", "page_number", "surrounding_text", "image_bytes"
    ) == [
        (0, 0, "one\n", jpeg(8, 6)),
        (1, 1, "two\n", jpeg(8, 6)),
    ]


@pytest.mark.parametrize(("length", "overlap"), [(20, 3), (7, 5), (6, 0)])
def test_passages_match_sliding_windows_over_concatenated_pages(frame, length, overlap):
    rng = random.Random(length)
    documents = {
        f"doc{n}": {
            page: "".join(rng.choices("ab😀 \n", k=rng.choice([0, 1, 4, 19, 90])))
            or None
            for page in sorted(rng.sample(range(-50, 20_000), n))
        }
        for n in range(1, 25)
    }
    pages = [
        (doc_id, *page)
        for doc_id, page_texts in documents.items()
        for page in page_texts.items()
    ]
    expected = [
        (doc_id, *passage)
        for doc_id, page_texts in documents.items()
        for passage in enumerate(
            reference_chunks(
                " ".join(filter(None, page_texts.values())), length, overlap
            )
        )
    ]
    assert collect_sorted(
        split_passages(frame("pdf_pages", pages), length, overlap)
    ) == sorted(expected)


def test_chunk_merge_handles_interruptions_replays_and_late_data(
    warehouse, frame, stop_before_commit
):
    def merge_pages(*pages):
        chunks_df = merge_page_load(warehouse, frame("pdf_pages", pages))
        return collect_sorted(chunks_df, "page_num", "chunk_index", "content")

    older_pages = [("d", 0, "x" * 1300, 0, at(1)), ("d", 1, "to vanish", 0, at(1))]
    newer_pages = [("d", 0, "shorter", 0, at(2)), ("d", 1, " ", 0, at(2))]
    stop_before_commit("gold_pdf_current_chunks", nth=2)
    initial_chunks = merge_pages(*older_pages)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_pages(*newer_pages)
    assert len(initial_chunks) == 3 and merge_pages() == initial_chunks
    assert merge_pages(*newer_pages) == merge_pages(*older_pages) == [(0, 0, "shorter")]


def test_export_overwrites_existing_files_and_reports_images_without_path(
    warehouse, frame, tmp_path
):
    store = Folder(
        write_tree(tmp_path / "store", {f"{MANUAL_DOC_ID}/page_0000.png": b"stale"})
    )
    assert export_images(
        warehouse, frame("pdf_images", EDGE_CASE_ROWS["pdf_images"]), store
    ) == (3, 1)
    assert read_tree(tmp_path / "store") == {
        f"{MANUAL_DOC_ID}/page_0000.png": png(2, 2),
        f"{MANUAL_DOC_ID}/embedded/p0002_e1.jpg": jpeg(3, 3),
        f"{MANUAL_DOC_ID}/embedded/p12345_e2.png": b"",
    }
    assert collect_sorted(warehouse.read("images_without_path"), "image_id") == [
        ("e3",)
    ]


def test_write_failure_aborts_export_but_not_upload(warehouse, frame, tmp_path):
    store = Folder(
        write_tree(tmp_path / "store", {"blocked": b"", "up/blocked": b""}), "https://x"
    )
    images_df = frame(
        "pdf_images",
        [(doc_id, 0, "i", "k", "n", None, b"1") for doc_id in ("blocked", "ok")],
    )
    with pytest.raises(PythonException):
        export_images(warehouse, images_df, store)

    status_df = upload_images(warehouse, images_df, store, prefix="up")
    (tmp_path / "store/up/ok/k/n").write_bytes(b"changed since")
    failed_row, uploaded_row = collect_sorted(
        status_df, "upload_ok", "image_url", "error"
    )
    assert failed_row[:2] == (False, None) and "Error: " in failed_row[2]
    assert uploaded_row == (True, "https://x/up/ok/k/n", None)
    assert (tmp_path / "store/up/ok/k/n").read_bytes() == b"changed since"
