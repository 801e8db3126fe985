"""Tests for streaming queries across restarts and crashes. The corrupt files are synthetic."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leafmill.jobs.search_index import SearchIndex
from leafmill.operators.tickets import DEFAULT_SKILL, IncidentForm
from leafmill.sources.datasets import stream_dataset
from leafmill.sources.files import Folder
from leafmill.streaming.conversion import convert_new_files, target_states
from leafmill.streaming.documents import chunk_new_pages, ingest_new_pdfs
from leafmill.streaming.search import apply_index_updates
from leafmill.streaming.service_desk import (
    ingest_incidents,
    track_failures,
    track_replies,
)
from leafmill.streaming.words import update_word_counts
from tests.building import (
    CHOICES,
    arrow_table,
    at,
    docx,
    incident,
    pdf,
    read_tree,
    reply,
    vector,
    write_tree,
)
from tests.comparing import collect_sorted
from tests.odd_rows import sha256


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a dataset's inbox and reads it as a stream."""

    def append_and_stream(dataset: str, *rows):
        inbox = tmp_path / dataset
        inbox.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                arrow_table(dataset, rows), inbox / f"{uuid.uuid4()}.parquet"
            )
        return stream_dataset(spark, str(inbox), dataset, files_per_batch=1)

    return append_and_stream


def test_word_counts_apply_batch_exactly_once_after_crash(
    reopen, arrive, frame, stop_before_commit
):
    def update_counts(*lines):
        stream = arrive("corpus_lines", *(("c", 1, 0, line) for line in lines))
        return collect_sorted(
            update_word_counts(reopen(), stream, frame("stop_words", [("the",)]))
        )

    stop_before_commit("live_word_frequencies", nth=2)
    assert update_counts("The cat", "dog", None) == [("c", "cat", 1), ("c", "dog", 1)]
    with pytest.raises(StreamingQueryException, match="stopped"):
        update_counts("cat", "cat")
    assert update_counts() == update_counts() == [("c", "cat", 3), ("c", "dog", 1)]


def test_ingests_only_pdfs_at_new_paths(reopen, tmp_path):
    def ingest(files):
        root = write_tree(tmp_path / "watched", files)
        for name in files:
            os.utime(f"{root}/{name}", (0, 0) if "ancient" in name else None)
        return collect_sorted(
            ingest_new_pdfs(reopen(), [Folder(root, "kb")]).drop("doc_id")
        )

    assert ingest({}) == []
    first = ingest(
        {"[a] 100% #1.pdf": pdf("one", "two"), "cut.pdf": pdf("x")[:50], ".x.pdf": b"1"}
    )
    assert first == [
        ("kb/[a] 100% #1.pdf", True, 2, 8),
        ("kb/cut.pdf", False, None, None),
    ]
    second = ingest({"cut.pdf": pdf("mended"), "sub/ancient é 10:30.pdf": pdf()})
    assert second == ingest({}) == [*first, ("kb/sub/ancient é 10:30.pdf", True, 0, 0)]


def test_large_document_is_chunked_across_multiple_tasks(
    warehouse, arrive, frame, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    pages = arrive(
        "pdf_pages", *((sha256("big.pdf"), n, "text", 4, at()) for n in range(200))
    )
    chunks = chunk_new_pages(warehouse, pages, frame("stored_files", [("big.pdf",)]))
    assert collect_sorted(chunks, "page_num", "file_name") == [
        (n, "big.pdf") for n in range(200)
    ]
    assert chunks.selectExpr("input_file_name()").distinct().count() >= 4


def test_pages_are_chunked_once_per_delivery(reopen, arrive, frame):
    files = frame("stored_files", [("kb/a.pdf",)])
    page = (sha256("kb/a.pdf"), 0, "text", 4, at())
    chunk_new_pages(reopen(), arrive("pdf_pages", page), files)
    chunks = chunk_new_pages(
        reopen(), arrive("pdf_pages", page, ("lost", 1, "x", 1, at())), files
    )
    assert collect_sorted(chunks, "file_name", "content") == [
        (None, "x"),
        *[("a.pdf", "text")] * 2,
    ]


def test_stream_rejects_sink_table_written_by_batch_job(warehouse, arrive, frame):
    warehouse.overwrite("gold_pdf_text_chunks", frame("id string", [("kept",)]))
    with pytest.raises(ValueError, match="would hide"):
        chunk_new_pages(warehouse, arrive("pdf_pages"), frame("stored_files", []))


def test_replayed_batch_reports_pdfs_from_failed_attempt_as_created(
    reopen, arrive, tmp_path, stop_before_commit
):
    target = Folder(write_tree(tmp_path / "pdfs", {"old.pdf": b"kept"}), "out")

    def convert(files):
        rows = ((f"in/{name}", at(), 1, content) for name, content in files.items())
        return convert_new_files(reopen(), arrive("stored_files", *rows), "in/", target)

    stop_before_commit("conversion_ledger", nth=2)
    with pytest.raises(StreamingQueryException, match="stopped"):
        convert(
            {
                "a.docx": docx("first"),
                "b.doc": None,
                "c.doc": b"?",
                "old.doc": docx("new"),
            }
        )
    pdfs_at_crash = read_tree(tmp_path / "pdfs")
    outcomes = convert(
        {"a.doc": docx("second"), "b.docx": docx("mends b"), "d.txt": b""}
    )
    assert collect_sorted(target_states(outcomes)) == [
        ("out/a.pdf", "created", 2),
        ("out/b.pdf", "created", 2),
        ("out/c.pdf", "failed", 1),
        ("out/old.pdf", "existed", 1),
    ]
    assert collect_sorted(outcomes.dropna(), "source_path") == [
        ("in/b.doc",),
        ("in/c.doc",),
    ]
    assert (
        pdfs_at_crash["old.pdf"] == b"kept"
        and pdfs_at_crash.items() < read_tree(tmp_path / "pdfs").items()
    )


def test_late_update_does_not_overwrite_newer_entry(reopen, arrive, frame):
    def make_update(update_id, seconds, content_id, size=1024):
        return (
            update_id,
            at(seconds),
            content_id,
            *[None] * 5,
            vector(update_id, size=size),
        )

    SearchIndex(reopen()).load(frame("index_entries", [("a",), ("untouched",)]))
    apply_index_updates(
        reopen(),
        arrive("index_updates", make_update(1, 9, "a"), make_update(2, 5, "b")),
    )
    late_updates = arrive(
        "index_updates",
        make_update(3, 8, "a"),
        make_update(4, 5, "b"),
        make_update(5, 99, "b", size=2),
    )
    entries = apply_index_updates(reopen(), late_updates)
    assert collect_sorted(entries, "content_id", "update_id", "content_embedding") == [
        ("a", 1, vector(1)),
        ("b", 4, vector(4)),
        ("untouched", None, None),
    ]


def test_ingest_incidents_deduplicates_redelivered_requests(reopen, arrive, frame):
    form = IncidentForm(frame("field_choices", CHOICES))
    high_impact = incident(1, impact="High")
    invalid = incident(2, email=None, impact="High")
    ingest_incidents(
        reopen(), arrive("incident_requests", high_impact, high_impact, invalid), form
    )
    unrouted = incident(
        4, impact="Critical", incident_type="Printer", requested_at=at(days=-900)
    )
    warehouse = reopen()
    ingest_incidents(
        warehouse, arrive("incident_requests", high_impact, incident(3), unrouted), form
    )
    assert collect_sorted(warehouse.read("incident_outbox"), "request_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert collect_sorted(warehouse.read("callback_queue")) == [
        (1, 11),
        (4, DEFAULT_SKILL),
    ]
    quarantine = warehouse.read("incident_intake_quarantine")
    assert collect_sorted(quarantine) == [(2, [("email", "missing", None)])]


def test_replies_match_requests_regardless_of_arrival_order(reopen, arrive):
    def track(requests, replies):
        streams = arrive("incident_requests", *requests), arrive(
            "service_replies", *replies
        )
        return collect_sorted(track_replies(reopen(), *streams))

    first, second, third = (incident(n, requested_at=at(29.5)) for n in (1, 2, 3))
    unmatched_replies = [
        reply(4, 2, 29.499),
        reply(5, 2, 59.501),
        reply(6, 2, 30, status_code=None),
    ]
    assert track(
        [first, second], [reply(9, 1, 40), reply(7, 3, 59.5), *unmatched_replies]
    ) == [
        (1, True, 9, 201, 10_500),
        (2, False, None, None, None),
    ]
    assert track([third, first], [reply(8, 1, 29.5019, status_code=500)]) == [
        (1, True, 8, 500, 1),
        (2, False, None, None, None),
        (3, True, 7, 201, 30_000),
    ]


def test_late_reply_updates_hourly_aggregate(reopen, arrive):
    initial_replies = [reply(1, 1, 3599), reply(2, 1, 3600), reply(3, 1, 9_000_000)]
    track_failures(reopen(), arrive("service_replies", *initial_replies))
    hourly_stats = track_failures(
        reopen(),
        arrive("service_replies", initial_replies[0], reply(4, 1, 0, body="[")),
    )
    assert collect_sorted(
        hourly_stats.selectExpr("unix_seconds(hour_start)", "replies", "failure_share")
    ) == [
        (at(0).timestamp(), 2, 0.5),
        (at(3600).timestamp(), 1, 0),
        (at(9_000_000).timestamp(), 1, 0),
    ]
