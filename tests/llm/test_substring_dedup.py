"""Tests for substring deduplication against a brute-force reference."""

from string import ascii_lowercase

import pytest

from leafmill.llm.substring_dedup import remove_repeated_substrings
from tests.comparing import collect_sorted
from tests.llm import by_hand


def assert_matches_reference(texts, rows, min_length):
    deduped_df = remove_repeated_substrings(texts(rows), min_length)
    assert collect_sorted(deduped_df.drop("text")) == by_hand.sort_rows(
        by_hand.bytes_left(rows, min_length)
    )


def test_detects_duplicate_substrings_at_exact_byte_offsets(texts, prose, odd_rows):
    passage = prose.text(400)
    boundary_text = prose.text(200)
    samples = [passage, *(prose.edited(passage, edits) for edits in range(8))]
    for length in range(394, 406):
        shared_text = prose.text(120)[:length]
        samples += [
            f"{prose.text(30)}<{shared_text}>",
            f"{shared_text}]{prose.text(9)}",
        ]
    samples += [
        "a" * 400,
        "b" * 401,
        "c" * 9000,
        "x" + "é😀" * 90 + "y",
        "be " * 150,
        "be " * 133,
    ]
    samples += [
        boundary_text[:300],
        boundary_text[300:600],
        boundary_text[:600],
        f"{prose.text(120_000)} {passage[:450]}",
    ]
    samples += [
        (prose.text(7) + " ") * repeats + prose.text(3) for repeats in range(8, 16)
    ]
    assert_matches_reference(texts, [*enumerate(samples), *odd_rows], 400)


@pytest.mark.parametrize("length", [3, 24])
def test_small_alphabets_match_reference_across_segments_and_slices(
    texts, prose, as_if_large, monkeypatch, length
):
    monkeypatch.setattr("leafmill.llm.substring_dedup._WINDOWS_PER_SEGMENT", 50)
    monkeypatch.setattr("leafmill.llm.substring_dedup._CONTEXTS_PER_SLICE", 2)
    fragments = (
        ["a", "b", "ab", "aaaa", "abababab", "bbbbbbb"]
        if length > 3
        else ascii_lowercase
    )
    rows = [(n, "".join(prose.random.choices(fragments, k=n))) for n in range(120)]
    assert_matches_reference(texts, rows + rows[100:] * 2, length)
