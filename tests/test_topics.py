"""Tests for LDA parity with MLlib and block inference efficiency, using synthetic word counts."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array

from leafmill.operators import lda, themes
from leafmill.runtime.scratch import materialize
from tests.comparing import collect_sorted
from tests.test_learning import generate_topic_texts


@pytest.mark.parametrize(("documents", "k", "seed"), [(90, 10, 0), (1, 3, 7)])
def test_model_and_topic_mixtures_match_mllib(
    frame, settings, tmp_path, documents, k, seed
):
    def collect_weights(df) -> np.ndarray:
        return np.array([row[1] for row in sorted(df.collect())])

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    texts = [
        text[: 1 + 3 * n] for n, text in enumerate(generate_topic_texts(documents, 300))
    ]
    rows = [
        (n, *word_count)
        for n, text in enumerate(texts)
        for word_count in Counter(text).items()
    ]
    counts = frame("doc long, word string, frequency long", rows)
    vectors = materialize(themes.hashed_vectors(counts, "doc", "frequency", 512))
    mllib_model = LDA(
        k=k,
        maxIter=6,
        subsamplingRate=1.0,
        learningOffset=0.01,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
        seed=seed,
    ).fit(vectors)

    topics = lda.fit_topics(vectors, "doc", k, 6, seed)
    topics.model.save(str(tmp_path / "model"))
    loaded_model = LocalLDAModel.load(str(tmp_path / "model"))
    mixtures = collect_weights(topics.mixtures)
    assert loaded_model.topicsMatrix().toArray() == pytest.approx(
        mllib_model.topicsMatrix().toArray()
    )
    for model in (mllib_model, loaded_model):
        inferred = model.transform(vectors).select(
            "doc", vector_to_array("topicDistribution")
        )
        assert mixtures == pytest.approx(collect_weights(inferred), abs=1e-8)


def test_block_inference_stops_when_slowest_document_converges(monkeypatch):
    def run_inference(rows: slice) -> tuple[np.ndarray, int]:
        ratios_spy.reset_mock()
        return (
            lda._infer_gamma(word_weights[rows], counts[rows], np.ones(4)),
            ratios_spy.call_count,
        )

    monkeypatch.setattr(lda, "_ratios", ratios_spy := Mock(wraps=lda._ratios))
    rng = np.random.default_rng(0)
    word_weights = rng.random((30, 4, 20))
    counts = rng.integers(1, 9, (30, 20))
    doc_gammas, iterations = zip(*(run_inference(slice(n, n + 1)) for n in range(30)))
    assert run_inference(slice(None)) == (
        pytest.approx(np.concatenate(doc_gammas)),
        max(iterations),
    )


def test_padded_blocks_keep_documents_intact_and_limit_padding():
    lengths = [40_000, 1, *range(1, 500)]
    sparse_vectors = pa.array(
        [{"indices": list(range(n)), "values": [2.0] * n} for n in lengths]
    )
    checksums = []
    for rows, features, counts in lda._padded_blocks(sparse_vectors, 10):
        assert 10 * counts[1:].size <= lda._VALUES_PER_BLOCK
        assert counts.size <= 1.5 * np.count_nonzero(counts)
        checksums += zip(rows, counts.sum(axis=1), (features * counts).sum(axis=1))
    assert sorted(checksums) == [
        (row, 2 * n, n * (n - 1)) for row, n in enumerate(lengths)
    ]


def test_top_words_per_topic_prunes_candidates_before_ranking(frame, monkeypatch):
    monkeypatch.setattr(themes, "top_k", top_k_spy := Mock(wraps=themes.top_k))
    # In topic 0, "a" scores just below "b" and "c", but ties after rounding and sorts first.
    mixtures = [(0, [0.5, 0.5]), (1, [0.5 - 1e-11, 0.5 + 1e-11]), (2, [0.0, 1.0])]
    rows = [(1, "a", 9000), (0, "b", 9000), (0, "c", 9000), (2, "d", 5000)]
    rows += [(0, f"w{n}", n) for n in range(1, 3000)]
    topics = themes.Topics(LDA(k=2), frame("doc long, weights array<double>", mixtures))
    counts = frame("doc long, word string, frequency long", rows)
    top_words = collect_sorted(
        themes.top_words_per_topic(counts, "doc", topics, 2), "topic", "rank", "word"
    )
    assert top_words == [(0, 1, "a"), (0, 2, "b"), (1, 1, "d"), (1, 2, "a")]
    assert top_k_spy.call_args.args[0].count() < 100
