"""Tests for detecting benchmark contamination in documents."""

import pytest

from leafmill.llm.decontamination import find_benchmark_items, mark_contaminated
from tests.comparing import collect_sorted
from tests.llm import by_hand

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.35)])
def test_matches_equal_brute_force(
    texts, frame, prose, odd_rows, as_if_large, width, threshold
):
    items = [(size, prose.text(size)) for size in (1, 3, 5, 6, 14, 20, 33, 57, 200)]
    rows = [
        (0, f"{prose.text(100_000)} {items[4][1].upper().replace(' ', ', ')}."),
        (1, items[1][1]),
    ]
    for doc_id in range(2, 300):
        words = prose.edited(prose.random.choice(items)[1], doc_id % 4).split()
        rows.append((doc_id, " ".join(prose.words(doc_id % 30) + words[doc_id % 5 :])))
    rows += [*odd_rows, rows[1], (None, items[5][1])]
    items += [items[0], (None, items[6][1]), (900, None), (901, "?!")]

    matches = find_benchmark_items(
        texts(rows), frame(ITEMS_SCHEMA, items), width, threshold
    )
    expected = by_hand.find_contained_items(rows, items, width, threshold)
    assert len(expected) > 40 and collect_sorted(
        matches.drop("containment")
    ) == by_hand.sort_rows(expected)


def test_containment_threshold_is_inclusive(texts, frame):
    words = [f"w{i}" for i in range(14)]
    items = [(7, " ".join(words)), (8, "北京是中国的首都吗")]
    rows = [
        (1, " ".join(words[2:])),
        (2, " ".join(words[3:])),
        (3, "请问北京是中国的首都吗？是。"),
    ]
    marked = mark_contaminated(texts(rows), frame(ITEMS_SCHEMA, items))
    assert collect_sorted(marked.drop("text")) == [
        (1, True, [7]),
        (2, False, []),
        (3, True, [8]),
    ]


def test_empty_benchmark_returns_no_matches(texts, frame, odd_rows):
    assert find_benchmark_items(texts(odd_rows), frame(ITEMS_SCHEMA, [])).isEmpty()
