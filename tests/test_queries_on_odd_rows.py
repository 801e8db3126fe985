"""Tests for queries that have no reference SQL, using a small edge-case dataset."""

import pytest

from leafmill.cli import QUERIES
from tests.comparing import collect_sorted
from tests.odd_rows import EDGE_CASE_ROWS, write_datasets

CHAPTERS_WITH_WORDS = [1, 2, 4, 6, 7]
SEARCHABLE_ENTRIES = ["B", "a", "c", "e"]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name: QUERIES[name](spark, write_datasets(tmp_path, EDGE_CASE_ROWS))


def test_fewer_chapters_than_clusters(run):
    chapters, clusters, similarities = zip(*collect_sorted(run("chapter_clusters")))
    assert list(chapters) == CHAPTERS_WITH_WORDS and set(clusters) <= set(range(10))
    assert all(0 < similarity < 1 + 1e-9 for similarity in similarities)


def test_fewer_chapters_than_topics(run):
    totals_df = run("chapter_topics").groupBy("chapter_id").sum("topic", "weight")
    assert collect_sorted(totals_df) == [
        (chapter, 45, pytest.approx(1)) for chapter in CHAPTERS_WITH_WORDS
    ]


def test_classifiers_predict_known_labels_for_chapters_and_requests(run):
    chapters, corpora = zip(
        *collect_sorted(run("corpus_attribution"), "chapter_id", "predicted_corpus")
    )
    assert chapters == (1, 2, 2, 4, 6, 7) and set(corpora) <= {"songs", "", "long"}

    _, labels, predictions, confidences = zip(
        *collect_sorted(run("incident_type_prediction"))
    )
    assert labels == (
        "Mail – Stuck",
        "Printer",
        "Mail – Stuck",
        None,
        None,
        "Mail – Stuck",
    )
    assert set(predictions) <= {"Mail – Stuck", "Printer"}
    assert all(0 <= confidence <= 1 for confidence in confidences)


def test_approximate_search_is_exact_on_small_index(run):
    columns = ("query_id", "rank", "content_id")
    assert collect_sorted(run("approx_vector_search"), *columns) == collect_sorted(
        run("vector_search"), *columns
    )
    assert [
        row[0] for row in collect_sorted(run("index_cell_training"))
    ] == SEARCHABLE_ENTRIES
    neighbors = collect_sorted(
        run("related_index_entries"), "content_id", "rank", "neighbor_id"
    )
    assert (
        "".join(neighbor_id for _, _, neighbor_id in neighbors)
        == "aec" + "Bec" + "Bae" + "Bac"
    )


def test_out_of_vocabulary_requests_have_no_matches(run):
    assert run("incident_article_matches").isEmpty()


def test_text_encoder_embeds_only_passages_with_terms(run):
    squared_weights_df = run("text_encoder_training").selectExpr(
        "content_id", "weight * weight"
    )
    assert collect_sorted(squared_weights_df.groupBy("content_id").sum()) == [
        (key, pytest.approx(1)) for key in "Baegh"
    ]
