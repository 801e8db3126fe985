"""Tests for model training and inference on synthetic texts with known topics."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import LocalLDAModel

from leafmill.encoders import encode_terms
from leafmill.jobs.models import train_classifier, train_topics
from leafmill.operators.classification import classify, cross_fit
from leafmill.operators.figures import FigureEncoder, train_figure_encoder
from leafmill.operators.latent import encode_with_term_vectors, train_term_vectors
from leafmill.operators.themes import cluster_documents
from leafmill.plans import learning as queries
from tests.building import grey_png
from tests.comparing import collect_sorted

NUM_TOPICS = 4


def generate_topic_texts(
    num_texts: int, words: int = 40, seed: int = 0
) -> list[list[str]]:
    """Generate texts where text n is half topic ``n % NUM_TOPICS`` words and half shared words."""
    rng = random.Random(seed)
    return [
        [f"t{n % NUM_TOPICS}w{rng.randrange(40)}" for _ in range(words // 2)]
        + [f"any{int(rng.paretovariate(0.4))}" for _ in range(words // 2)]
        for n in range(num_texts)
    ]


def normalized_tf_idf(texts: list[list[str]], corpus: list[list[str]]) -> np.ndarray:
    doc_freq = Counter(word for text in corpus for word in set(text))
    idf = np.log(len(corpus) / np.array(list(doc_freq.values())))
    weights = (
        np.array(
            [
                [term_freq[word] for word in doc_freq]
                for term_freq in map(Counter, texts)
            ]
        )
        * idf
    )
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)


@pytest.fixture
def counts(frame):
    def build_term_counts(texts: list[list[str]], id_col: str = "doc"):
        rows = [
            (n, *term_count)
            for n, text in enumerate(texts)
            for term_count in Counter(text).items()
        ]
        return frame(f"{id_col} long, word string, frequency long", rows)

    return build_term_counts


def test_clustering_converges_on_full_vocabulary(counts):
    texts = [[*text, "everywhere"] for text in generate_topic_texts(200)]
    corpus = [*texts, ["everywhere"]]
    # Using so few features degrades the initial clustering, which exercises the refinement step.
    clustered_df = cluster_documents(counts(corpus), "doc", k=4, features=32)
    doc_ids, clusters, similarity = zip(*collect_sorted(clustered_df))
    assert doc_ids == tuple(range(200))

    vectors = normalized_tf_idf(texts, corpus)
    clusters = np.unique(clusters, return_inverse=True)[1]
    cluster_sums = np.eye(clusters.max() + 1)[clusters].T @ vectors
    cosines = vectors @ cluster_sums.T / np.linalg.norm(cluster_sums, axis=1)
    assert similarity == pytest.approx(cosines[np.arange(200), clusters], abs=1e-9)
    assert np.mean(cosines.max(axis=1) - similarity > 0.001) <= 0.05


def test_clustering_logs_non_convergence(counts, caplog):
    cluster_documents(
        counts(generate_topic_texts(200)), "doc", k=4, max_passes=1, features=4
    )
    assert "nearer to another cluster" in caplog.text


def test_lda_separates_known_topics(warehouse, counts):
    texts = generate_topic_texts(200, words=300)
    mixtures = collect_sorted(train_topics(warehouse, counts(texts), "doc"))
    weights = np.array([weight for _, _, weight in mixtures]).reshape(200, 10)
    assert weights.min() >= 0 and weights.sum(axis=1) == pytest.approx(1)
    contingency = np.zeros((10, NUM_TOPICS))
    np.add.at(contingency, (weights.argmax(axis=1), np.arange(200) % NUM_TOPICS), 1)
    assert contingency.max(axis=1).sum() >= 180

    vocabulary = sorted({word for text in texts for word in text})
    topic_word_counts = weights.T @ np.array(
        [[term_freq[word] for word in vocabulary] for term_freq in map(Counter, texts)]
    )
    assert collect_sorted(warehouse.read("topic_words")) == [
        (topic, rank, vocabulary[word_index], pytest.approx(row[word_index]))
        for topic, row in enumerate(topic_word_counts)
        for rank, word_index in enumerate(
            np.argsort(-row.round(6), kind="stable")[:10], start=1
        )
    ]
    assert LocalLDAModel.load(warehouse.versions("topic_model").latest()).getK() == 10


def test_persisted_classifier_scores_unseen_texts(warehouse, frame, counts):
    labels_df = frame(
        "doc long, label string", [(n, f"theme {n % NUM_TOPICS}") for n in range(120)]
    )
    train_classifier(
        warehouse, "theme", labels_df, counts(generate_topic_texts(120)), "doc"
    )
    assert collect_sorted(warehouse.read("theme_accuracy")) == [(120, 1.0)]

    unseen_df = frame("doc long", [(n,) for n in range(21)])
    model = warehouse.read("theme_model")
    *predictions, empty_prediction = collect_sorted(
        classify(unseen_df, counts(generate_topic_texts(20, seed=1)), "doc", model)
    )
    assert [row[1] for row in predictions] == [
        f"theme {n % NUM_TOPICS}" for n in range(20)
    ]
    assert empty_prediction[2] == pytest.approx(1 / NUM_TOPICS)


def test_scores_match_reference_naive_bayes(frame, counts):
    texts = [["a", "a", "b"], ["b"], ["c", "a"]]
    labels = [(0, "x"), (1, "x"), (2, "y")]
    fit = cross_fit(
        frame("doc long, label string", labels), counts(texts), "doc", smoothing=1
    )
    predictions_df = classify(
        frame("doc long", [(0,)]), counts([["a", "c", "c"]]), "doc", fit.model
    )
    x_score = 2 * (3 / 7) * (1 / 7) ** 2
    y_score = 1 * (2 / 5) * (2 / 5) ** 2
    assert collect_sorted(predictions_df) == [
        (0, "y", pytest.approx(y_score / (x_score + y_score)))
    ]


def test_held_out_predictions_have_no_label_leakage(frame, counts, as_if_large):
    def predict_held_out(first_label: str | None) -> tuple:
        labels = [
            (0, first_label),
            *((n, f"theme {n % NUM_TOPICS}") for n in range(1, 40)),
        ]
        fit = cross_fit(
            frame("doc long, label string", labels),
            counts(generate_topic_texts(40, 4)),
            "doc",
        )
        return collect_sorted(fit.held_out, "doc", "prediction", "confidence")[0]

    assert predict_held_out("a label of its own") == pytest.approx(
        predict_held_out(None)
    )


@pytest.mark.parametrize(
    ("query", "truth", "guess"),
    [
        (queries.corpus_attribution, "corpus", "predicted_corpus"),
        (queries.incident_type_prediction, "given_type", "predicted_type"),
    ],
)
def test_held_out_accuracy_on_sample_datasets(spark, data_root, query, truth, guess):
    pairs = collect_sorted(query(spark, str(data_root / "sf0.01")), truth, guess)
    assert {prediction for _, prediction in pairs} <= {
        label for label, _ in pairs if label
    }
    assert np.mean([label == prediction for label, prediction in pairs if label]) > 0.65


def test_text_encoder_matches_same_topic_texts_without_shared_words(warehouse, frame):
    texts = [
        *(" ".join(["The", *text]) for text in generate_topic_texts(200)),
        "",
        "?!",
    ]
    passages_df = frame("content_id long, content_text string", list(enumerate(texts)))
    term_vectors_df = train_term_vectors(
        passages_df, frame("stop_words", [("the",)]), rank=6
    )
    model = warehouse.overwrite("encoder", term_vectors_df)

    vocab_splits = (range(0, 8), range(8, 16))
    unseen_texts = [
        " ".join(f"T{topic}w{n}" for n in split)
        for split in vocab_splits
        for topic in range(NUM_TOPICS)
    ]
    unseen_df = frame(
        "n int, text string", list(enumerate([*unseen_texts, "the unknown"]))
    )
    vectors = np.array(
        [
            row[1]
            for row in collect_sorted(
                encode_with_term_vectors(unseen_df, "n", "text", model)
            )
        ]
    )
    assert vectors.shape == (2 * NUM_TOPICS, 1024)
    cosines = vectors[:NUM_TOPICS] @ vectors[NUM_TOPICS:].T
    assert (
        cosines.diagonal().min() > 0.8
        and cosines[~np.eye(NUM_TOPICS, dtype=bool)].max() < 0.3
    )


def test_text_encoder_embeds_every_passage_with_large_vocabulary(warehouse, frame):
    texts = [
        (n, " ".join(f"w{50 * n + offset}" for offset in range(50)))
        for n in range(1400)
    ]
    passages_df = frame("content_id long, content_text string", texts)
    term_vectors_df = train_term_vectors(
        passages_df, frame("stop_words", []), rank=4, passes=1
    )
    model = warehouse.overwrite("encoder", term_vectors_df)
    assert model.count() == 70_000
    assert (
        encode_with_term_vectors(
            passages_df, "content_id", "content_text", model
        ).count()
        == 1400
    )


def test_text_encoder_is_independent_of_block_size(frame, monkeypatch, settings):
    def compute_similarities() -> np.ndarray:
        model = train_term_vectors(
            passages_df, frame("stop_words", []), rank=4, passes=1
        )
        encoded_df = encode_with_term_vectors(
            passages_df, "content_id", "content_text", model
        )
        vectors = np.array([vector for _, vector in collect_sorted(encoded_df)])
        return vectors @ vectors.T

    texts = list(enumerate(map(" ".join, generate_topic_texts(60))))
    passages_df = frame("content_id long, content_text string", texts)
    single_block_similarities = compute_similarities()
    monkeypatch.setattr("leafmill.operators.latent._COUNTS_PER_BLOCK", 500)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert compute_similarities() == pytest.approx(single_block_similarities, abs=1e-6)


def test_figure_encoder_matches_unseen_images_to_captions(warehouse, frame):
    rng = np.random.default_rng(0)
    labels = ["north", "east", "south", "west"]

    def make_figure(quadrant: int, size: int) -> bytes:
        mask = np.kron(
            np.arange(4).reshape(2, 2) == quadrant, np.ones((size // 2, size // 2))
        )
        return grey_png(
            mask * rng.integers(40, 150) + rng.integers(0, 100, (size, size))
        )

    examples = [(make_figure(n % 4, 32), f"The {labels[n % 4]}") for n in range(80)]
    examples += [
        (b"damaged", "north"),
        (make_figure(0, 32)[:60], "east"),
        (make_figure(1, 32), None),
    ]
    figures_df = frame("image_bytes binary, caption string", examples)
    encoder_df = train_figure_encoder(figures_df, encode_terms).to_table(
        warehouse.spark
    )
    encoder = FigureEncoder.from_table(
        warehouse.overwrite("figure_encoder", encoder_df)
    )
    unseen_vectors = encoder(
        [make_figure(quadrant, size) for size in (8, 96) for quadrant in range(4)]
    )
    assert (unseen_vectors @ encode_terms(labels).T).argmax(axis=1).tolist() == [
        0,
        1,
        2,
        3,
    ] * 2
    with pytest.raises(ValueError, match="grey PNG"):
        encoder([b"damaged"])
