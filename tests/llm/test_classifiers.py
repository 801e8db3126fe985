"""Tests for the language, toxicity and quality classifiers.

All text, including the toxic words, is synthetic.
"""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafmill.llm.language import fit_language_model
from leafmill.llm.quality_classifier import fit_quality_model
from leafmill.llm.toxicity import fit_toxicity_model, maximal_segments
from tests.comparing import collect_sorted

ALPHABETS = {"aa": ("bdgkl", "aeo"), "bb": ("dgklm", "aeu"), "cc": ("бдгкл", "аео")}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def test_identifies_language_of_unseen_text(frame, texts, prose):
    languages = ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 20
    examples = [
        (n, prose.text(40, *ALPHABETS[lang]), lang) for n, lang in enumerate(languages)
    ]
    examples += [(None, None, "dd"), (900, "123", "dd"), (901, prose.text(9), None)]
    model = fit_language_model(
        frame(LABELLED_SCHEMA, examples), examples_per_language=50, landmarks=30
    )
    assert model.languages == tuple(ALPHABETS)

    test_texts = [
        prose.text(size, *ALPHABETS[lang]).upper()
        for lang in ALPHABETS
        for size in (8, 30_000)
    ]
    predicted = collect_sorted(
        model.predict(texts(list(enumerate([*test_texts, None, "", "1 + 2 😀"]))))
    )
    assert [row[2] for row in predicted] == [
        *sorted([*ALPHABETS] * 2),
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < row[3] <= 1 for row in predicted[:6]) and predicted[-1][3] == 0


def test_language_is_undetermined_without_labelled_examples(frame, texts):
    model = fit_language_model(frame(LABELLED_SCHEMA, [(1, "words", None)]))
    assert collect_sorted(model.predict(texts([(1, "words")]))) == [
        (1, "words", "und", 0)
    ]


def reference_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest maximum-sum segment, then recurse to its left and right."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    left = reference_maximal_segments(scores[:a], offset)
    right = reference_maximal_segments(scores[b:], offset + b)
    return [*left, (offset + a, offset + b, sum(scores[a:b])), *right]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert maximal_segments(np.array(scores)) == reference_maximal_segments(scores)


def test_locates_toxic_passages_in_long_texts(frame, texts, prose, odd_rows):
    def make_toxic_text(num_words: int) -> str:
        return " ".join(f"zyxq{word}" for word in prose.words(num_words))

    rows = [
        (n, f"{prose.text(40)} {make_toxic_text(3 * (n % 5 == 0))} {prose.text(40)}")
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    model = fit_toxicity_model(
        texts(rows + odd_rows), frame("doc_id long, toxic int", labels)
    )

    first = make_toxic_text(4).upper()
    second = make_toxic_text(3)
    filler = prose.text(20_000)
    test_texts = [f"é😀 {filler} «{first}» {filler} {second}!", filler, "", None]
    (_, text, passages, score), *clean_rows = collect_sorted(
        model.score(texts(list(enumerate(test_texts))))
    )
    assert [text[passage.start : passage.end] for passage in passages] == [
        first,
        second,
    ]
    assert score > 0.9 and all(0 < passage.p_value < 0.01 for passage in passages)
    assert all(not passages and 0 < score < 0.1 for _, _, passages, score in clean_rows)


def test_predicts_non_toxic_without_labels(frame, texts):
    documents = texts([(1, "words")])
    model = fit_toxicity_model(documents, frame("doc_id long, toxic int", []))
    assert model.score(documents).first().score < 0.5


def test_learns_quality_and_class_prior_from_positive_labels_only(frame, texts, prose):
    def make_text(doc_id: int) -> str:
        words = prose.words(prose.random.randint(40, 200))
        corrupted = {
            0: "### ".join(words),
            1: " ".join(words[:4] * 30),
            2: " ".join(words).upper(),
        }
        return corrupted.get(doc_id % 10, " ".join(words))

    trusted_ids = frame(
        "doc_id long", [(n,) for n in range(400) if n % 10 > 2] * 2 + [(None,)]
    )
    model = fit_quality_model(
        texts([(n, make_text(n)) for n in range(1000)]), trusted_ids
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)
    *scored, null_text_row = collect_sorted(
        model.score(texts([(n, make_text(n)) for n in range(200)] + [(200, None)]))
    )
    assert np.mean([(score >= 0.5) == (n % 10 > 2) for n, _, score in scored]) >= 0.97
    assert null_text_row[2] == 0


def test_detects_rare_low_quality_text_with_few_sampled_positives(frame, texts, prose):
    def make_text(doc_id: int) -> str:
        text = prose.text(prose.random.randint(80, 120))
        return text.replace(" ", "!!! 123 ") if doc_id % 100 == 0 else text

    documents = texts([(n, make_text(n)) for n in range(1000)])
    trusted_ids = frame("doc_id long", [(n,) for n in range(1000) if n % 100])
    scored = collect_sorted(
        fit_quality_model(documents, trusted_ids, max_examples=20).score(documents)
    )
    assert all(score < 0.3 for n, _, score in scored if n % 100 == 0)
    assert np.mean([score >= 0.3 for n, _, score in scored if n % 100]) >= 0.9


def test_no_length_bias_when_low_quality_examples_are_long(frame, texts, prose):
    vocabulary, rng = prose.words(400), prose.random

    def make_text(num_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=num_words))

    rows = [
        (n, make_text(rng.randint(60, 200)) if n % 5 else make_text(5) * 400)
        for n in range(600)
    ]
    trusted_ids = frame("doc_id long", [(n,) for n in range(400) if n % 5])
    model = fit_quality_model(texts(rows), trusted_ids)
    clean_row, repetitive_row = collect_sorted(
        model.score(texts([(1, make_text(50_000)), (2, make_text(5) * 10_000)]))
    )
    assert clean_row[2] > 0.9 and repetitive_row[2] < 0.1


def test_quality_score_is_neutral_without_trusted_documents(frame, texts):
    documents = texts([(1, "words")])
    model = fit_quality_model(documents, frame("doc_id long", []))
    assert model.score(documents).first().score == 0.5
