"""Tests for embedding, the indexing job and the persisted index. Corrupt inputs are synthetic."""

import json

import numpy as np
import pytest
from pyspark.errors import PythonException

from leafmill.encoders import JointModel, hash_terms
from leafmill.jobs.indexing import Indexer
from leafmill.jobs.keyword_index import KeywordIndex
from leafmill.jobs.search_index import SearchIndex
from leafmill.operators.embedding import NO_BYTES_ERROR, embed_images, embed_text
from leafmill.operators.search import keyword_search
from leafmill.plans import search as queries
from leafmill.sources.files import Folder
from tests.building import (
    PdfPage,
    at,
    docx,
    jpeg,
    pdf,
    png,
    read_tree,
    vector,
    write_tree,
)
from tests.comparing import assert_same_rows, collect_sorted, reference_chunks
from tests.odd_rows import EDGE_CASE_ROWS, sha256, write_datasets


def test_embed_text_uses_custom_encoder_and_validates_dimension(frame):
    texts_df = frame("text string", [("abc",), (None,), ("",)])
    embedded_df = embed_text(
        texts_df, "text", lambda batch: [vector(len(text)) for text in batch]
    )
    assert collect_sorted(embedded_df) == [
        (None, None),
        ("", vector(0)),
        ("abc", vector(3)),
    ]
    with pytest.raises(PythonException, match="1024 values"):
        embed_text(texts_df, "text", lambda batch: np.ones((len(batch), 512))).collect()


def fake_joint_model() -> JointModel:
    """Return a fake model that skips each image's four-byte header and embeds the rest as text."""

    def encode_images(images):
        return hash_terms([image[4:].decode() for image in images])

    return JointModel(hash_terms, encode_images)


def test_text_to_image_search_matches_on_page_text(spark, tmp_path):
    pages = [
        ("d", 0, "printer jam", 0, at(1)),
        ("d", 1, "old", 0, at(1)),
        ("d", 1, "vpn", 0, at(2)),
    ]
    contents = [
        (0, "render", png(9, 9)),
        (1, "figure", b"II*\0"),
        (1, "none", b""),
        (2, "x", b"1"),
    ]
    images = [
        ("d", page, name, "embedded", "n", "m", data) for page, name, data in contents
    ] * 2
    search_queries = [(1, "Printer"), (2, "the VPN"), (3, "?"), (4, "old")]
    tables = {
        "pdf_pages": pages,
        "pdf_images": images,
        "search_queries": search_queries,
    }
    data_dir = write_datasets(tmp_path, tables)

    squared_weights_df = queries.image_embeddings(spark, data_dir).selectExpr(
        "image_id", "weight * weight"
    )
    squared_norms = collect_sorted(squared_weights_df.groupBy("image_id").sum())
    assert squared_norms == [("figure", pytest.approx(1)), ("render", pytest.approx(1))]
    hits_df = queries.text_to_image_search(spark, data_dir)
    assert collect_sorted(hits_df, "query_id", "image_id", "page_num") == [
        (1, "render", 0),
        (2, "figure", 1),
    ]


def test_embed_images_passes_all_formats_to_custom_model_and_isolates_failures(frame):
    contents = [b"II*\0tiff", b"\x89PNG\xff", b"RIFFwebp", b"", None]
    images_df = frame("n int, image_bytes binary", list(enumerate(contents * 5)))
    rows = collect_sorted(
        embed_images(images_df, fake_joint_model()), "n", "vector", "error"
    )
    tiff_vector, webp_vector = hash_terms(["tiff", "webp"]).tolist()
    assert [row[1] for row in rows] == [tiff_vector, None, webp_vector, None, None] * 5
    errors = [error and error.partition(":")[0] for _, _, error in rows]
    assert (
        errors == [None, "UnicodeDecodeError", None, NO_BYTES_ERROR, NO_BYTES_ERROR] * 5
    )


def test_index_search_returns_passages_and_images(warehouse, frame, tmp_path):
    files = {
        "a.pdf": pdf("printer", PdfPage(["vpn"], [(8, 6)])),
        "b.docx": docx("mail"),
    }
    source = Folder(write_tree(tmp_path / "office", files), "kb")
    indexer = Indexer(warehouse, source, Folder(f"{tmp_path}/images"))
    indexer.index()
    hits_df = indexer.search(
        frame("search_queries", [(1, "VPN"), (2, "mail"), (3, None)])
    )
    assert collect_sorted(hits_df.drop("content_id")) == [
        (1, 1, sha256("kb/a.pdf"), "image", 0, 1.0),
        (1, 2, sha256("kb/a.pdf"), "text", 0, pytest.approx(0.5**0.5, abs=1e-12)),
        (2, 1, sha256("kb/b.docx"), "text", 0, 1.0),
    ]


def test_image_embedding_failure_does_not_abort_indexing(warehouse, frame, tmp_path):
    files = {"a.docx": docx("text", pictures=[b"\x89PNG\xff", b"II*\0chart"])}
    source = Folder(write_tree(tmp_path / "office", files))
    image_store = Folder(f"{tmp_path}/images")
    indexer = Indexer(warehouse, source, image_store, fake_joint_model())
    assert collect_sorted(indexer.index(), "item_type", "ordinal") == [
        ("image", 1),
        ("text", 0),
    ]
    assert warehouse.read("images_set_aside").count() == 1
    hits_df = indexer.search(frame("search_queries", [(1, "chart")]))
    assert collect_sorted(hits_df, "item_type", "ordinal") == [("image", 1)]


def test_sync_reconciles_index_with_source_files(
    warehouse, frame, tmp_path, stop_before_commit
):
    files = {
        "blank": docx(),
        "cut": b"%PDF-",
        "edited": docx("new"),
        "emptied": b"",
        "new": pdf("a"),
    }
    indexed_files = ["blank", "cut", "edited", "edited", "emptied", "gone"]
    entries = [
        (str(n), sha256(f"kb/{name}")) for n, name in enumerate(indexed_files)
    ] + [("orphan",)]
    index = SearchIndex(warehouse)
    index.load(frame("index_entries", entries))
    source = Folder(write_tree(tmp_path / "office", files), "kb")
    indexer = Indexer(warehouse, source, Folder(f"{tmp_path}/images"))
    stop_before_commit("search_index")
    with pytest.raises(RuntimeError, match="stopped"):
        indexer.sync()
    assert index.entries().count() == 7

    assert collect_sorted(indexer.sync().drop("document_id")) == [
        (None, "removed", 1, 0, 0),
        ("kb/blank", "indexed", 1, 0, 0),
        ("kb/cut", "unread", 1, 1, 0),
        ("kb/edited", "indexed", 2, 1, 0),
        ("kb/emptied", "removed", 1, 0, 0),
        ("kb/new", "indexed", 0, 1, 0),
    ]
    synced_rows = collect_sorted(index.entries(), "content_id", "content_text")
    indexer.sync()
    assert (
        len(synced_rows) == 4
        and collect_sorted(index.entries(), "content_id", "content_text") == synced_rows
    )


def test_indexing_job_is_idempotent(reopen, tmp_path):
    text = "passage " * 300
    figure_page = PdfPage([], [(8, 6)], drawing=b"10 0 0 20 5 772 cm /Im0 Do")
    files = {
        "_notes.bin": docx(text, pictures=[png(4000, 1000)]),
        "sub/guide.pdf": pdf("first page", figure_page),
        "blank.docx": docx(),
        "cut.pdf": pdf("lost")[:-30],
    }
    source = Folder(write_tree(tmp_path / "office", files), "office")
    image_store = Folder(str(tmp_path / "images"), "kb-images")
    Indexer(reopen(), source, image_store).index()
    warehouse = reopen()
    indexed_df = Indexer(warehouse, source, image_store).index()

    notes_id = sha256("office/_notes.bin")
    guide_id = sha256("office/sub/guide.pdf")
    first_chunk, second_chunk = reference_chunks(text, 2000, 200)
    assert set(collect_sorted(indexed_df.drop("content_id", "document_title"))) == {
        (notes_id, "text", 0, first_chunk, None, None, 1024),
        (notes_id, "text", 1, second_chunk, None, None, 1024),
        (notes_id, "image", 0, None, f"kb-images/{notes_id}/figure_0.png", None, 1024),
        (guide_id, "text", 0, "first page", None, None, 1024),
        (guide_id, "image", 0, None, f"kb-images/{guide_id}/figure_0.jpeg", 1, 1024),
    }
    assert read_tree(tmp_path / "images") == {
        f"{notes_id}/figure_0.png": png(4000, 1000),
        f"{guide_id}/figure_0.jpeg": jpeg(8, 6),
    }
    entries_df = SearchIndex(warehouse).entries()
    assert entries_df.count() == 5
    location = (
        entries_df.filter(entries_df.image_document_id == guide_id)
        .first()
        .location_metadata
    )
    (corners,) = json.loads(location.bounding_polygons)
    assert [(point["x"], point["y"]) for point in corners] == [
        (5, 0),
        (15, 0),
        (15, 20),
        (5, 20),
    ]
    sizes_df = warehouse.read("indexed_image_sizes", ["fit_width", "fit_height"])
    assert collect_sorted(sizes_df) == [(8, 6), (2000, 500)]
    assert collect_sorted(warehouse.read("indexing_summary")) == [(4, 3, 1, True)]
    assert collect_sorted(warehouse.read("indexing_failures"), "path") == [
        ("office/cut.pdf",)
    ]


def test_incremental_indexing_processes_only_new_and_changed_files(warehouse, tmp_path):
    def index_changes(files) -> list[tuple]:
        source = Folder(write_tree(tmp_path / "office", files))
        image_store = Folder(f"{tmp_path}/images")
        return collect_sorted(
            Indexer(warehouse, source, image_store).index(only_changed=True),
            "content_text",
        )

    initial_files = {
        "a.docx": docx("stays"),
        "b.docx": docx("old", pictures=[png(1, 1)]),
    }
    assert index_changes(initial_files) == [(None,), ("old",), ("stays",)]
    assert index_changes({"b.docx": docx("edited"), "c.pdf": pdf("new")}) == [
        ("edited",),
        ("new",),
    ]
    assert SearchIndex(warehouse).entries().count() == 3
    assert index_changes({"a.docx": docx(), "c.pdf": b""}) == []
    assert collect_sorted(SearchIndex(warehouse).entries(), "content_text") == [
        ("edited",)
    ]


def test_keyword_index_search_with_and_without_term_pushdown(
    reopen, frame, monkeypatch
):
    entries_df, queries_df = (
        frame(name, EDGE_CASE_ROWS[name])
        for name in ("index_entries", "search_queries")
    )
    expected = keyword_search(entries_df, queries_df).toArrow()
    KeywordIndex(reopen()).build(entries_df)
    for max_terms in (1000, 2):
        monkeypatch.setattr("leafmill.jobs.keyword_index._MAX_PUSHED_TERMS", max_terms)
        assert_same_rows(KeywordIndex(reopen()).search(queries_df).toArrow(), expected)


def test_keyword_index_sync_recovers_after_interrupted_commit(
    warehouse, frame, stop_before_commit
):
    def collect_hits() -> list[tuple]:
        return collect_sorted(
            keyword_index.search(queries_df), "query_id", "content_id"
        )

    index = SearchIndex(warehouse)
    keyword_index = KeywordIndex(warehouse)
    entries = [
        ("a", "doc", None, "", "old"),
        ("b", "doc", None, "", "old"),
        ("z", "x", None, "new"),
    ]
    update = (1, at(1), "a", "doc", None, None, "new words", None, vector(1))
    queries_df = frame("search_queries", [(1, "old"), (2, "new")])
    index.load(frame("index_entries", entries))
    keyword_index.build(index.stamped_entries())
    index.refresh_documents(frame("index_updates", [update]))
    stop_before_commit("keyword_postings")
    with pytest.raises(RuntimeError, match="stopped"):
        keyword_index.follow(index)
    assert collect_hits() == [(1, "a"), (1, "b"), (2, "z")]
    for _ in range(2):
        keyword_index.follow(index)
        assert collect_hits() == [(2, "a"), (2, "z")]


def test_invalid_updates_are_quarantined_with_reason(warehouse, frame):
    index = SearchIndex(warehouse)
    index.refresh_documents(frame("index_updates", EDGE_CASE_ROWS["index_updates"] * 2))
    assert collect_sorted(index.quarantine.read(), "update_id", "reason") == [
        (4, "vector_not_finite"),
        (5, "missing_document"),
        (8, "missing_key"),
        (9, "missing_key"),
        (10, "vector_not_finite"),
        (11, "wrong_vector_size"),
    ]


def test_refresh_is_atomic_and_ignores_stale_updates(
    warehouse, frame, stop_before_commit
):
    def make_updates(second: int, *keys: str):
        base_entry = {
            "sent_at": at(second),
            "text_document_id": "doc",
            "content_embedding": vector(1),
        }
        updates = [
            {"update_id": 100 * second + ord(key), "content_id": key} for key in keys
        ]
        return frame("index_updates", [base_entry | update for update in updates])

    def refresh_and_get_keys(updates_df) -> str:
        index.refresh_documents(updates_df)
        return "".join(key for (key,) in collect_sorted(index.entries(), "content_id"))

    index = SearchIndex(warehouse)
    index.load(
        frame("index_entries", [("a", "doc"), ("b", None, "doc"), ("z", "other")])
    )
    stop_before_commit("search_index")
    with pytest.raises(RuntimeError, match="stopped"):
        index.refresh_documents(make_updates(5, "a", "c"))
    assert refresh_and_get_keys(make_updates(0)) == "abz"
    assert (
        refresh_and_get_keys(make_updates(5, "a", "c"))
        == refresh_and_get_keys(make_updates(4, "a", "b"))
        == "acz"
    )
    assert refresh_and_get_keys(make_updates(5, "c", "d")) == "acdz"
