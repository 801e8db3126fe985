"""The approximate and learned queries reach their marks on the sample datasets."""

import math
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from leafmill.cli import QUERIES
from tests.comparing import collect_sorted

QUERY_NAMES = """
    vector_index_maintenance approx_vector_search related_index_entries index_cell_training
    incident_article_matches chapter_clusters chapter_topics index_document_refresh
""".split()


@pytest.fixture(scope="module")
def result(spark, data_root):
    """Run the queries concurrently and yield a function that returns a query's rows by name."""

    def run_query(name: str) -> list[tuple]:
        return collect_sorted(QUERIES[name](spark, str(data_root / "sf0.01")))

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in QUERY_NAMES}
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def table(data_root):
    return lambda name: pq.read_table(
        data_root / "sf0.01" / f"{name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="module")
def chapters(table) -> dict[int, Counter]:
    stop_words = {row["word"] for row in table("stop_words")} | {""}
    words = {}
    for row in table("corpus_lines"):
        tokens = (
            re.sub(r"[^A-Za-z0-9\s]", "", row["line"] or "").lower().strip().split(" ")
        )
        words.setdefault(row["chapter_id"], []).extend(
            w for w in tokens if w not in stop_words
        )
    return {
        chapter: Counter(words[chapter]) for chapter in sorted(words) if words[chapter]
    }


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True).clip(1e-300)


def term_count_matrix(texts, corpus) -> np.ndarray:
    vocabulary = sorted({word for text in corpus for word in text})
    return np.array([[text[word] for word in vocabulary] for text in texts], float)


def tf_idf(texts, corpus) -> np.ndarray:
    doc_freq = (term_count_matrix(corpus, corpus) > 0).sum(axis=0)
    return l2_normalize(
        term_count_matrix(texts, corpus) * np.log(len(corpus) / doc_freq)
    )


def get_valid_unit_vectors(rows: list[dict], id_col: str, vector_col: str) -> dict:
    vectors = {row[id_col]: np.array(row[vector_col] or [], float) for row in rows}
    valid_keys = (
        key
        for key, v in vectors.items()
        if len(v) == 1024 and np.isfinite(v).all() and v.any()
    )
    return {key: l2_normalize(vectors[key]) for key in valid_keys}


def recall(hits: list[tuple], queries: dict, entries: dict, k: int) -> float:
    """Verify the hit scores and return recall@k relative to exact search."""
    matrix = np.array(list(entries.values()))
    thresholds = {}
    num_expected = 0
    for query_id, vector in queries.items():
        scores = [
            s for key, s in zip(entries, matrix @ vector) if key != query_id and s != 0
        ]
        top_scores = sorted(scores)[-k:]
        thresholds[query_id], num_expected = min(
            top_scores, default=0
        ), num_expected + len(top_scores)
    assert [row[3] for row in hits] == pytest.approx(
        [queries[r[0]] @ entries[r[2]] for r in hits]
    )
    return (
        sum(score >= thresholds[query_id] - 1e-6 for query_id, _, _, score in hits)
        / num_expected
    )


def test_approximate_search_recall(result, table):
    entries = get_valid_unit_vectors(
        table("index_entries"), "content_id", "content_embedding"
    )
    queries = get_valid_unit_vectors(
        table("search_queries"), "query_id", "query_embedding"
    )
    assert recall(result("approx_vector_search"), queries, entries, 10) >= 0.9
    assert recall(result("related_index_entries"), entries, entries, 4) >= 0.85


def test_approximate_search_recall_after_updates(result, table):
    original_entries = {row["content_id"]: row for row in table("index_entries")}
    updates = {row["update_id"]: row for row in table("index_updates")}
    refreshed_rows = [
        updates.get(row[2]) or original_entries[row[0]]
        for row in result("index_document_refresh")
    ]
    entries = get_valid_unit_vectors(refreshed_rows, "content_id", "content_embedding")
    queries = get_valid_unit_vectors(
        table("search_queries"), "query_id", "query_embedding"
    )
    assert recall(result("vector_index_maintenance"), queries, entries, 10) >= 0.9


def test_index_cells_are_populated_and_converged(result, table):
    entries = get_valid_unit_vectors(
        table("index_entries"), "content_id", "content_embedding"
    )
    keys, cells, similarity = zip(*result("index_cell_training"))
    vectors, (used_cells, assignments) = np.array(
        [entries[key] for key in keys]
    ), np.unique_inverse(cells)
    num_cells = math.ceil(math.sqrt(len(entries)))
    assert (
        len(keys) == len(entries)
        and used_cells.max() < num_cells
        and len(used_cells) >= 0.8 * num_cells
    )
    cosines = vectors @ l2_normalize(np.eye(len(used_cells))[assignments].T @ vectors).T
    assert similarity == pytest.approx(
        cosines[np.arange(len(keys)), assignments], abs=1e-9
    )
    assert np.mean(cosines.max(axis=1) - similarity > 0.001) <= 0.05


def test_article_match_recall(result, table):
    def count_terms(*texts: str | None) -> Counter:
        tokens = re.findall(r"[^\W_]+", " ".join(filter(None, texts)))
        return Counter(
            term for term in map(str.lower, tokens) if term not in stop_words
        )

    stop_words = {row["word"] for row in table("stop_words")}
    passages = {
        r["content_id"]: t
        for r in table("index_entries")
        if (t := count_terms(r["content_text"]))
    }
    requests = {
        r["request_id"]: count_terms(r["subject"], r["symptom"])
        for r in table("incident_requests")
    }
    request_vectors, passage_vectors = (
        dict(zip(s, tf_idf(s.values(), passages.values())))
        for s in (requests, passages)
    )
    assert (
        recall(result("incident_article_matches"), request_vectors, passage_vectors, 3)
        >= 0.8
    )


def test_clusters_outperform_random_baseline(result, chapters):
    def mean_similarity(assignments) -> float:
        return np.linalg.norm(np.eye(10)[assignments].T @ vectors, axis=1).sum() / len(
            vectors
        )

    chapter_ids, clusters, _ = map(list, zip(*result("chapter_clusters")))
    vectors = tf_idf([chapters[chapter] for chapter in chapter_ids], chapters.values())
    random_clusters = np.random.default_rng(0).permutation(clusters)
    assert mean_similarity(clusters) >= 1.2 * mean_similarity(random_clusters)


def test_topics_outperform_random_baseline(result, chapters):
    def mean_log_likelihood(assignments) -> float:
        topic_word_counts = np.eye(10)[assignments].T @ counts
        word_probs = topic_word_counts.clip(1) / topic_word_counts.sum(
            axis=1, keepdims=True
        ).clip(1)
        return (topic_word_counts * np.log(word_probs)).sum() / topic_word_counts.sum()

    counts = term_count_matrix(chapters.values(), chapters.values())
    dominant_topics = np.reshape(
        [row[2] for row in result("chapter_topics")], (-1, 10)
    ).argmax(axis=1)
    random_topics = np.random.default_rng(0).permutation(dominant_topics)
    assert (
        mean_log_likelihood(dominant_topics) >= mean_log_likelihood(random_topics) + 0.1
    )
