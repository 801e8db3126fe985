"""A small dataset of edge-case rows. Names, numbers and malformed payloads are synthetic."""

import hashlib
import math
from pathlib import Path

import pyarrow.parquet as pq

from leafmill.plans.site import OFFICE_ROOT, PDF_ROOT
from tests.building import (
    CHOICES,
    arrow_table,
    at,
    docx,
    incident,
    jpeg,
    pdf,
    png,
    reply,
    vector,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


MANUAL_DOC_ID = sha256(f"{PDF_ROOT}Q&A/100% ü #1.pdf")
OLD_DOC_ID = sha256("file:/mnt/old.pdf")
MISSING_DOC_ID = sha256("no such file")

INDENTED_JSON = '{\n "message": "\\u2713", "incident_data": {"b": [1, 2], "a": null}}'

EDGE_CASE_ROWS = {
    "corpus_lines": [
        ("songs", 1, 0, "\ufeff1:1 Don't STOP—the well-known  élan\tof\u00a0it \u212a"),
        ("songs", 1, 1, None),
        ("songs", 1, 2, " \x1f\u3000cat cat dog\u2028 "),
        ("songs", 1, 2, " \x1f\u3000cat cat dog\u2028 "),
        ("songs", 2, 0, "cat\rbird\r\nfish 😀\r"),
        ("only stop words", 3, 0, "The of the"),
        ("", 4, 0, "all equally frequent"),
        ("", 2, 1, "a chapter id of another corpus"),
        ("007/%20=ü", 5, 0, "?!"),
        *[
            ("long", 6 + n // 30, n % 30, f"cat w{n % 7} " * (n % 4))
            for n in range(50, -1, -1)
        ],
    ],
    "stop_words": [("the",), ("of",), ("don't",), ("Cat",)],
    "stored_files": [
        (f"{PDF_ROOT}Q&A/100% ü #1.pdf", at(1), 5, pdf("first", "second")),
        (f"{PDF_ROOT}Q&A.pdf", at(2), 0, b""),
        (f"{PDF_ROOT}_drafts/a.pdf", at(3), 5, pdf("hidden")),
        (f"{PDF_ROOT}_year=2025/a.pdf", at(3), 5, pdf("hidden")),
        (f"{PDF_ROOT}[a]{{b}}*+%20.pdf", at(3), 5, b"<html>"),
        (f"{PDF_ROOT}v1.2/done.pdf", at(4), 9, None),
        (f"{PDF_ROOT}v1.2/a.b.PDF", at(4), 9, pdf("capitals")),
        ("file:/mnt/old.pdf", at(5), 7, pdf("old")),
        (f"{OFFICE_ROOT}v1.2/done.docx", at(6), 1, docx("done")),
        (f"{OFFICE_ROOT}v1.2/a.b.DOCX", at(7), 2, docx("capitals")),
        (f"{OFFICE_ROOT}v1.2/a.b.doc", at(8), 3, None),
        (f"{OFFICE_ROOT}.docx", at(9), 4, b""),
        (f"{OFFICE_ROOT}old.doc/a.docx.tmp", at(9), 4, b"x"),
    ],
    "pdf_pages": [
        (MANUAL_DOC_ID, 0, "😀ab " * 900, 3600, at()),
        (MANUAL_DOC_ID, 0, "short\u00a0now\x0b\x1c\r\nand Cat", 1, at(days=60)),
        (MANUAL_DOC_ID, 1, "x" * 1201, 1201, at(days=60)),
        (MANUAL_DOC_ID, 1, None, None, at(days=60)),
        (MANUAL_DOC_ID, 2, "was here", 8, at()),
        (MANUAL_DOC_ID, 2, " \u2003\n", 3, at(days=70)),
        (MANUAL_DOC_ID, 12345, "é😀 z" * 1300, None, at()),
        (OLD_DOC_ID, 0, "twice", 5, at()),
        (OLD_DOC_ID, 0, "twice", 5, at()),
        (MISSING_DOC_ID, 3, None, 4, at()),
    ],
    "pdf_images": [
        (
            MANUAL_DOC_ID,
            0,
            "r1",
            "page_render",
            "page_0000.png",
            "image/png",
            png(1, 1),
            1275,
            1650,
        ),
        (
            MANUAL_DOC_ID,
            0,
            "r2",
            "page_render",
            "page_0000.png",
            "image/png",
            png(2, 2),
            4001,
            3,
        ),
        (
            MANUAL_DOC_ID,
            2,
            "e1",
            "embedded",
            "A.JPG",
            "image/png",
            jpeg(3, 3),
            2000,
            2001,
        ),
        (
            MANUAL_DOC_ID,
            2,
            "e1",
            "embedded",
            "A.JPG",
            "image/png",
            jpeg(3, 3),
            2000,
            2001,
        ),
        (MANUAL_DOC_ID, 12345, "e2", None, "a.jpeg~", None, b"", 0, 5),
        (
            OLD_DOC_ID,
            None,
            "e3",
            "embedded",
            None,
            "application/octet-stream",
            b"?",
            None,
            5,
        ),
        (
            OLD_DOC_ID,
            9,
            "e4",
            "embedded",
            "a.png\n",
            "image/png",
            None,
            2_000_000_000,
            7,
        ),
    ],
    "index_entries": [
        (
            "a",
            MANUAL_DOC_ID,
            None,
            "Reset_VPN.pdf",
            "Reset the VPN, reset ２ times",
            None,
            vector(1, 1),
        ),
        (
            "B",
            MANUAL_DOC_ID,
            None,
            None,
            "Reset the VPN, reset ２ times",
            None,
            vector(2, 2),
        ),
        (
            "c",
            None,
            MANUAL_DOC_ID,
            "Größe",
            None,
            "kb/c.png",
            vector(-1),
            {"page_number": 3},
        ),
        ("d", OLD_DOC_ID, MISSING_DOC_ID, "", "", None, vector(0)),
        ("e", None, None, "printer", "½ x² printer", None, vector(1, 0, 1)),
        ("f", sha256(f"{OFFICE_ROOT}v1.2/done.docx"), None, "done", "?!", None, None),
        (
            "g",
            OLD_DOC_ID,
            None,
            "vpn",
            "printer",
            None,
            vector(1, None, math.inf, math.nan),
        ),
        ("h", MISSING_DOC_ID, None, "short", "vector", None, vector(1, size=3)),
    ],
    "index_updates": [
        (1, at(9), "a", MANUAL_DOC_ID, None, None, "newest", None, vector(1)),
        (1, at(9), "a", MANUAL_DOC_ID, None, None, "newest", None, vector(1)),
        (2, at(5), "a", MANUAL_DOC_ID, None, "t", "older", None, vector(2)),
        (3, at(5), "new", MANUAL_DOC_ID, None, "t", "dropped later", None, vector(3)),
        (4, at(99), "a", MANUAL_DOC_ID, None, "t", "invalid", None, vector(math.nan)),
        (5, at(5), "e", None, None, "t", "no parent", None, vector(0)),
        (6, at(5), "h", None, OLD_DOC_ID, "t", "moved", None, vector(6)),
        (7, at(5), "h", None, OLD_DOC_ID, "t", "tie", None, vector(7)),
        (8, at(5), "", OLD_DOC_ID, None, "t", "no key", None, vector(1)),
        (9, at(5), None, OLD_DOC_ID, None, "t", "no key", None, vector(1)),
        (10, at(5), "g", OLD_DOC_ID, None, "t", "hole", None, vector(1, None)),
        (11, at(5), "g", OLD_DOC_ID, None, "t", "long", None, vector(1, size=1025)),
    ],
    "search_queries": [
        (1, "RESET reset größe", vector(1, 1), None, None),
        (2, "printer x", vector(3), [MANUAL_DOC_ID, None, MANUAL_DOC_ID], None),
        (3, None, vector(0, 1), [OLD_DOC_ID, MISSING_DOC_ID], ["d", "a", "d", "G"]),
        (4, " ?! ", vector(1), [], ["a"]),
        (5, "vpn ２", vector(0), None, ["B", None]),
        (6, "unknown", None, [OLD_DOC_ID, MISSING_DOC_ID], None),
    ],
    "incident_requests": [
        incident(1, subject='say "hi"\\\n', impact="High"),
        incident(1, subject='say "hi"\\\n', impact="High"),
        incident(
            2, subject="", urgency="Low", impact="Critical", incident_type="Printer"
        ),
        incident(3, subject=" ", email="", source=""),
        incident(4, email=None, incident_type=None, impact="High"),
        incident(5, incident_type="Mail - Stuck", impact="High "),
        incident(6),
    ],
    "callback_requests": [
        (1, at(-0.25), 1, "+1 (202) 555-0100 x7", 0),
        (1, at(-0.25), 1, "+1 (202) 555-0100 x7", 0),
        (2, at(60), 1, "２０２５５５０１００", None),
        (3, at(5), 99, "555-0100²²²", 7),
        (4, at(5), None, None, None),
    ],
    "service_replies": [
        reply(1, 1, 30, body=INDENTED_JSON),
        reply(1, 1, 30, body=INDENTED_JSON),
        reply(2, 2, 30.000001, body='{"message": "ok"} trailing'),
        reply(3, 2, 30.000001, status_code=302, body=None),
        reply(4, 3, -1, body='{"message": 5, "incident_data": null}'),
        reply(
            5,
            4,
            2,
            status_code=None,
            exception_kind="request",
            exception_message="refused",
        ),
        reply(6, 4, 86_399, status_code=None),
        reply(7, 5, 0, body="[{}]"),
        reply(8, 99, 86_400, body="{}"),
        reply(
            9,
            1,
            endpoint="callbacks",
            body='{"contactId": 70000000001, "data": "text"}',
        ),
        reply(10, 2, endpoint="callbacks", body="{'contactId': 1}"),
    ],
    "field_choices": CHOICES,
}


def write_datasets(output_dir: Path, datasets: dict[str, list]) -> str:
    """Write each dataset to a Parquet file in `output_dir` and return the directory path."""
    for name, rows in datasets.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
