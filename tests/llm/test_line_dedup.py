"""Tests for line-level deduplication."""

import numpy as np
import pytest

from leafmill.llm.line_dedup import BloomFilter, remove_repeated_lines
from tests.comparing import collect_sorted
from tests.llm import by_hand


def test_lines_are_trimmed_ascii_lowercased_and_compared_by_code_point(texts):
    rows = [
        (1, "Shared Line\nÉéééé\néééé\nshared line"),
        (2, " \tSHARED LINE\r\nééééé\néééé\n"),
        (3, "shared line"),
    ]
    assert collect_sorted(remove_repeated_lines(texts(rows), min_chars=5)) == [
        (1, rows[0][1], 4, 0),
        (2, "ééééé\néééé\n", 4, 1),
        (3, "", 1, 1),
    ]


@pytest.mark.parametrize(
    ("keep", "choose", "filter_bytes"), [("first", min, 1 << 20), ("last", max, 1)]
)
def test_deduplication_is_exact_for_any_bloom_filter_size(
    texts, prose, odd_rows, as_if_large, keep, choose, filter_bytes
):
    footer = prose.text(9)
    line_pool = [prose.text(prose.random.randint(1, 8)) for _ in range(400)]
    rows = [
        (n, "\n".join(prose.random.choices(line_pool, k=4) + [footer] * (n % 3)))
        for n in range(200)
    ]
    rows += [*odd_rows, (None, footer), (7, "\n".join([footer, *prose.words(100_000)]))]
    deduped_df = remove_repeated_lines(texts(rows), 20, 3, keep, filter_bytes)
    assert collect_sorted(deduped_df) == by_hand.sort_rows(
        by_hand.lines_left(rows, 20, 3, choose)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    added_hashes, absent_hashes = np.random.default_rng(0).integers(
        0, 2**64, (2, 4000), np.uint64
    )
    bloom_filter = BloomFilter(np.zeros(1000, np.uint64), shards=8)
    bloom_filter.add(added_hashes)
    assert (
        bloom_filter.holds(added_hashes).all()
        and bloom_filter.holds(absent_hashes).mean() < 0.02
    )
