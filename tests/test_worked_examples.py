"""Tests for queries on small datasets with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import log, sqrt

import pytest

from leafmill.cli import QUERIES
from leafmill.plans.site import OFFICE_ROOT, PDF_ROOT
from tests.building import at, incident, reply, vector
from tests.odd_rows import sha256, write_datasets

GUIDE_PATH = f"{OFFICE_ROOT}guide.pdf"
MEMO_PATH = f"{OFFICE_ROOT}memo.DOCX"
GUIDE = sha256(GUIDE_PATH)
MEMO = sha256(MEMO_PATH)

DATASETS = {
    "stop_words": [("the",)],
    "corpus_lines": [
        ("farm", 1, 0, "The cat, the cat!"),
        ("farm", 1, 1, "cat dog"),
        ("farm", 2, 0, "cat cat hen"),
        ("zoo", 3, 0, "dog yak yak"),
        ("void", 4, 0, "the"),
    ],
    "stored_files": [
        *[(path, at(9), 1) for path in (GUIDE_PATH, MEMO_PATH, f"{OFFICE_ROOT}a.txt")],
        (f"{PDF_ROOT}memo.pdf", at(3), 1),
    ],
    "pdf_pages": [
        (GUIDE, 0, "outdated", 8, at(1)),
        (GUIDE, 0, "The fan\nfan belt", 16, at(2)),
        (GUIDE, 1, " ", 5, at(1)),
        ("lost", 0, "note", 4, at(1)),
    ],
    "pdf_images": [
        (GUIDE, 0, "r1", "page_render", "a.png", "image/png", b"123"),
        (GUIDE, 0, "r2", "page_render", "a.PNG", "image/jpeg", None),
        *[(GUIDE, 1, "e1", "embedded", "b.jpg", "image/jpeg", b"12345")] * 2,
        (GUIDE, 7, "e2", "embedded", "plain", None, b"1"),
    ],
    "index_entries": [
        ("a", GUIDE, None, None, "fan belt", None, vector(1, 0)),
        ("b", None, GUIDE, None, None, "b.png", vector(3, 4), {"page_number": 2}),
        ("c", "lost", None, "Fan", "fan fan oil", None, None),
    ],
    "search_queries": [
        (1, "fan", vector(0, 2)),
        (2, "belt?", vector(5, 0), [GUIDE], ["b", "c"]),
    ],
    "incident_requests": [
        incident(1, impact="High"),
        incident(2, impact="Critical"),
        incident(3),
    ],
    "callback_requests": [(1, at(90), 1), (2, at(30.5), 1)],
    "service_replies": [
        reply(1, 1, 5, status_code=503),
        *[reply(2, 1, 9)] * 2,
        reply(3, 2, 86_400, status_code=None, exception_kind="request"),
        reply(4, 1, 95, endpoint="callbacks"),
        reply(5, 2, 40, endpoint="callbacks", body="[]"),
    ],
}


def bm25_term_score(doc_freq: int, term_freq: int, doc_length: int) -> float:
    """Return one term's BM25 score for three entries with an average length of two terms."""
    idf = log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
    return idf * 2.2 * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / 2))


EXPECTED = {
    "top_words_overall": [
        (1, "cat", 5, 1),
        (2, "the", 3, 2),
        (3, "dog", 2, 2),
        (4, "yak", 2, 1),
        (5, "hen", 1, 1),
    ],
    "rare_word_share": [
        ("farm", 3, 2, 2 / 3),
        ("void", 0, 0, None),
        ("zoo", 2, 2, 1.0),
    ],
    "term_frequency": [
        (1, "cat", 3, 4, 3 / 4),
        (1, "dog", 1, 4, 1 / 4),
        (2, "cat", 2, 3, 2 / 3),
        (2, "hen", 1, 3, 1 / 3),
        (3, "dog", 1, 3, 1 / 3),
        (3, "yak", 2, 3, 2 / 3),
    ],
    "tf_idf": [
        (1, "cat", 3, 3 / 4 * log(1.5)),
        (1, "dog", 1, 1 / 4 * log(1.5)),
        (2, "cat", 2, 2 / 3 * log(1.5)),
        (2, "hen", 1, 1 / 3 * log(3)),
        (3, "dog", 1, 1 / 3 * log(1.5)),
        (3, "yak", 2, 2 / 3 * log(3)),
    ],
    "chapter_keywords": [
        (1, 1, "cat", 3 / 4 * log(1.5)),
        (1, 2, "dog", 1 / 4 * log(1.5)),
        (2, 1, "hen", 1 / 3 * log(3)),
        (2, 2, "cat", 2 / 3 * log(1.5)),
        (3, 1, "yak", 2 / 3 * log(3)),
        (3, 2, "dog", 1 / 3 * log(1.5)),
    ],
    "corpus_distinctive_words": [
        ("farm", 1, "cat", 5, 1, 5 / 7 * log(2)),
        ("farm", 2, "hen", 1, 1, 1 / 7 * log(2)),
        ("farm", 3, "dog", 1, 2, 0.0),
        ("zoo", 1, "yak", 2, 1, 2 / 3 * log(2)),
        ("zoo", 2, "dog", 1, 2, 0.0),
    ],
    "corpus_vocabulary_overlap": [("farm", "zoo", 1, 2, 1, 1 / 4, 1 / sqrt(27 * 5))],
    "document_top_words": [
        (GUIDE, "guide.pdf", 1, "fan", 2),
        (GUIDE, "guide.pdf", 2, "belt", 1),
        ("lost", None, 1, "note", 1),
    ],
    "document_inventory": [
        (GUIDE, GUIDE_PATH, 2, 1, 1, 2, 2, 9),
        ("lost", None, 1, 0, 0, 0, 0, 0),
    ],
    "layer_integrity_audit": [
        (GUIDE, "image_without_bytes", 1),
        (GUIDE, "image_without_page", 1),
        (GUIDE, "page_without_render", 1),
        (GUIDE, "repeated_image", 1),
        (GUIDE, "repeated_page", 1),
        (GUIDE, "several_renders", 1),
        (GUIDE, "wrong_length", 1),
        ("lost", "page_without_file", 1),
        ("lost", "page_without_render", 1),
    ],
    "image_format_report": [
        ("bin", "application/octet-stream", 1, 0, 1, 1),
        ("jpg", "image/jpeg", 1, 0, 0, 5),
        ("png", "image/png", 2, 1, 1, 3),
    ],
    "stale_conversions": [(f"{PDF_ROOT}memo.pdf", MEMO_PATH, at(9), at(3), "outdated")],
    "index_lookup": [(2, "b", None, GUIDE, None, "b.png", 2)],
    "index_coverage": [
        (GUIDE, GUIDE_PATH, "indexed", 1, 1, 0),
        (MEMO, MEMO_PATH, "not_indexed", 0, 0, 0),
        ("lost", None, "orphaned", 1, 0, 1),
    ],
    "filtered_vector_search": [(1, 1, "b", 0.8), (1, 2, "a", 0.0), (2, 1, "b", 0.6)],
    "keyword_search": [
        (1, 1, "c", bm25_term_score(2, 3, 4)),
        (1, 2, "a", bm25_term_score(2, 1, 2)),
        (2, 1, "a", bm25_term_score(1, 1, 2)),
    ],
    "hybrid_search": [
        (1, 1, "a", 2, 2, 2 / 62),
        (1, 2, "b", 1, None, 1 / 61),
        (1, 3, "c", None, 1, 1 / 61),
        (2, 1, "a", 1, 1, 2 / 61),
        (2, 2, "b", 2, None, 1 / 62),
    ],
    "search_by_text": [
        (1, 1, "c", 2 / sqrt(5)),
        (1, 2, "a", sqrt(0.5)),
        (2, 1, "a", sqrt(0.5)),
    ],
    "delivery_daily_summary": [
        ("callbacks", date(2025, 1, 1), 2, 2, 1, 0, 0, 1, 0.5),
        ("incidents", date(2025, 1, 1), 2, 1, 1, 1, 0, 0, 0.5),
        ("incidents", date(2025, 1, 2), 1, 1, 0, 0, 1, 0, 1.0),
    ],
    "delivery_backlog": [
        ("callbacks", 2, at(30.5), 1, "unexpected_error", at(40)),
        ("incidents", 2, at(), 1, "request_error", at(days=1)),
        ("incidents", 3, at(), 0, "no_reply", None),
    ],
    "escalation_follow_up": [
        (1, "High", True, 2, 1, 30.5),
        (2, "Critical", False, 0, 0, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently and yield their futures, keyed by query name."""

    def run_query(name: str) -> list[tuple]:
        return [
            tuple(row.values())
            for row in QUERIES[name](spark, data_dir).toArrow().to_pylist()
        ]

    data_dir = write_datasets(tmp_path_factory.mktemp("worked"), DATASETS)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    def normalize_rows(rows: list[tuple]) -> list:
        return sorted(
            ([round(v, 9) if type(v) is float else v for v in r] for r in rows), key=str
        )

    assert normalize_rows(results[name].result()) == normalize_rows(EXPECTED[name])
