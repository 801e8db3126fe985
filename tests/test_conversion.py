"""Tests for Word-to-PDF conversion. The corrupt files are synthetic."""

import os
import time

import pytest

from leafmill.formats.simple_pdf import decode_simple_pdf
from leafmill.jobs.conversion import (
    convert_word_files,
    list_word_files,
    process_word_folder,
)
from leafmill.jobs.documents import DocumentSettings
from leafmill.plans.conversion import conversion_run_summary
from leafmill.plans.site import HOSTS, IMAGE_ROOT, OFFICE_ROOT, PDF_ROOT
from leafmill.sources.files import Folder
from tests.building import at, docx, pdf, png, read_tree, write_tree
from tests.comparing import collect_sorted
from tests.odd_rows import write_datasets

SOURCES = {
    "_top.DOCX": docx("top"),
    "done/old.docx": docx("newer"),
    "done/~$old.docx": b"",
    "v1.2/a.DOC": b"\xd0\xcf\x11\xe0 damaged",
    "v1.2/a.doc": docx("second"),
    "v1.2/a.docx": docx("third"),
    "v1.2/b.docm": docx("not a source"),
}
TARGETS = {"done/old.pdf": pdf("kept")}


@pytest.fixture
def folders(tmp_path) -> tuple[Folder, Folder]:
    source = Folder(write_tree(tmp_path / "office", SOURCES), OFFICE_ROOT)
    return source, Folder(write_tree(tmp_path / "pdfs", TARGETS), PDF_ROOT)


def statuses(outcomes_df) -> list[str]:
    return [
        status for _, status in collect_sorted(outcomes_df, "source_path", "status")
    ]


def texts(root) -> dict[str, str]:
    files = read_tree(root)
    return {name: next(decode_simple_pdf(files[name])).text.strip() for name in files}


def test_lists_word_files_by_extension(spark, folders):
    listed_files = collect_sorted(
        list_word_files(spark, folders[0]), "relative_path", "extension"
    )
    assert listed_files == list(
        zip(SOURCES, ["docx", "docx", "docx", "doc", "doc", "docx"])
    )


def test_sources_with_same_target_run_in_order_and_rerun_is_idempotent(
    warehouse, folders, tmp_path
):
    outcomes_df = convert_word_files(warehouse, *folders)
    assert (
        statuses(outcomes_df)
        == "converted skipped failed failed converted skipped".split()
    )
    assert outcomes_df.filter("(status = 'failed') != (error IS NOT NULL)").isEmpty()
    assert collect_sorted(warehouse.read("conversion_summary")) == [(6, 2, 2, 2, True)]
    assert "converted" not in statuses(convert_word_files(warehouse, *folders))
    expected = {"_top.pdf": "top", "done/old.pdf": "kept", "v1.2/a.pdf": "second"}
    assert texts(tmp_path / "pdfs") == expected


def test_forced_conversion_overwrites_targets_only_on_success(
    warehouse, folders, tmp_path
):
    write_tree(tmp_path / "pdfs", {"done/~$old.pdf": pdf("untouched")})
    outcomes_df = convert_word_files(warehouse, *folders, skip_existing=False)
    assert (
        statuses(outcomes_df) == ["converted"] * 2 + ["failed"] * 2 + ["converted"] * 2
    )
    assert texts(tmp_path / "pdfs/done") == {
        "old.pdf": "newer",
        "~$old.pdf": "untouched",
    }


def test_converter_timeout_or_missing_output_fails_only_that_file(warehouse, tmp_path):
    def converter(content, _extension):
        time.sleep(60 if content == b"slow" else 0)
        return None if content == b"silent" else b"%PDF-" + content

    files = {f"{name}.doc": name.encode() for name in ("fine", "silent", "slow")}
    source = Folder(write_tree(tmp_path / "in", files))
    target = Folder(str(tmp_path / "out"))
    outcomes_df = convert_word_files(
        warehouse, source, target, converter, seconds_per_file=1
    )
    assert [
        error for _, error in collect_sorted(outcomes_df, "source_path", "error")
    ] == [
        None,
        "ValueError: the converter produced no PDF",
        "TimeoutError: no result within 1 seconds",
    ]
    assert read_tree(tmp_path / "out") == {"fine.pdf": b"%PDF-fine"}


def test_task_retry_after_worker_crash_produces_same_outcomes(warehouse, tmp_path):
    def converter(content, _extension):
        if (tmp_path / "out/a.pdf").exists() and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            os._exit(1)
        return b"%PDF-" + content

    source = Folder(
        write_tree(tmp_path / "in", {"a.doc": b"first", "a.docx": b"second"})
    )
    target = Folder(str(tmp_path / "out"))
    outcomes_df = convert_word_files(
        warehouse, source, target, converter, skip_existing=False
    )
    assert (tmp_path / "died").exists()
    assert (
        collect_sorted(outcomes_df, "target_existed", "status")
        == [(False, "converted")] * 2
    )
    assert read_tree(tmp_path / "out") == {"a.pdf": b"%PDF-second"}


def test_word_pipeline_recovers_after_interruption(
    reopen, folders, tmp_path, stop_before_commit
):
    settings = DocumentSettings(
        Folder(str(tmp_path / "images"), IMAGE_ROOT), HOSTS, renderer=None
    )
    write_tree(tmp_path / "pdfs", {"unrelated.pdf": pdf("unrelated")})
    stop_before_commit("bronze_pdf_bin")
    with pytest.raises(RuntimeError, match="stopped"):
        process_word_folder(reopen(), *folders, settings)
    items_df = process_word_folder(reopen(), *folders, settings)
    assert collect_sorted(items_df, "content") == [("kept",), ("second",), ("top",)]


def test_preserves_unicode_text_in_items_and_records_conversion_losses(
    warehouse, tmp_path
):
    files = {
        "a.docx": docx("Привет 東京 😀", "café"),
        "b.docx": docx("x", pictures=[png(1, 1)]),
    }
    source = Folder(write_tree(tmp_path / "in", files))
    target = Folder(str(tmp_path / "out"))
    settings = DocumentSettings(
        Folder(str(tmp_path / "images"), IMAGE_ROOT), HOSTS, renderer=None
    )
    items_df = process_word_folder(warehouse, source, target, settings)
    assert collect_sorted(items_df, "content") == [("x",), ("Привет 東京 😀 café",)]
    assert collect_sorted(warehouse.read("conversion_outcomes"), "loss") == [
        ("characters drawn as question marks: 9",),
        ("pictures left out: 1",),
    ]


def test_run_summary_aggregates_by_folder(spark, tmp_path):
    files = [
        (OFFICE_ROOT + name, at(), 1, content) for name, content in SOURCES.items()
    ]
    files += [
        (f"{PDF_ROOT}done/old.pdf", at(), 1),
        (f"{OFFICE_ROOT}v1.2/archived.doc", at(), 1),
    ]
    data_dir = write_datasets(tmp_path, {"stored_files": files})
    assert collect_sorted(conversion_run_summary(spark, data_dir, max_failed=1)) == [
        ("", 1, 1, 0, 0, True),
        ("done", 2, 0, 1, 1, True),
        ("v1.2", 4, 1, 1, 2, False),
    ]
