"""Tests for embedding and searching text without holding a full batch of vectors in memory."""

import tracemalloc

import numpy as np
import pytest

from leafmill.operators.embedding import embed_text
from leafmill.operators.search import search_by_text
from tests.comparing import get_physical_plan, collect_sorted


def test_search_by_text_scores_passages_without_separate_embedding_udf(frame):
    def encoder(texts):
        return np.array(
            [[float(value) for value in text.split()] + [0] * 1022 for text in texts]
        )

    texts = ["3 4", "nan 1", "inf 0", "0 0", None, "-1 0", "2 0", "3 4"]
    entries = frame("content_id long, content_text string", list(enumerate(texts)))
    queries = frame("query_id long, query_text string", [(0, "1 0"), (1, None)])
    hits = search_by_text(entries, queries, encoder=encoder)
    tied_score = pytest.approx(0.6)
    assert collect_sorted(hits) == [
        (0, 1, 6, 1.0),
        (0, 2, 0, tied_score),
        (0, 3, 7, tied_score),
    ]
    assert "ArrowEvalPython" not in get_physical_plan(hits)


def test_embed_text_does_not_allocate_full_batch_of_vectors(
    spark, as_if_large, settings
):
    def encode_memory_usage(texts):
        if not tracemalloc.is_tracing():
            tracemalloc.start()
        allocated_bytes, _ = tracemalloc.get_traced_memory()
        if texts[-1] == "5999":
            tracemalloc.stop()
        return np.full((len(texts), 1024), allocated_bytes, np.float32)

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3000"})
    texts = spark.range(6000, numPartitions=1).selectExpr("string(id) AS text")
    peak_bytes = (
        embed_text(texts, "text", encode_memory_usage)
        .selectExpr("max(vector[0])")
        .first()[0]
    )
    assert 0 < peak_bytes < 3000 * 1024 * 4
