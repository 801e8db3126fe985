"""Tests for byte-pair encoding, using tiktoken as the reference."""

import itertools

import pytest
import tiktoken

from leafmill.llm import bpe
from leafmill.llm.queries import RANK_FILE
from tests.comparing import collect_sorted
from tests.llm import by_hand

BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(texts, prose, odd_rows, rank_file):
    ranks = bpe.read_ranks(rank_file)
    choices = prose.random.choices
    fragments = [*"aeinst'  \n\t\r0189.!é中😀\x00\x1c\x85 ́ ½", "'ll", "ing", " the"]
    samples = ["".join(choices(fragments, k=length)) for length in range(300)]
    samples += [
        "a" * 5001,
        " " * 3000 + "x",
        "".join(prose.words(900)),
        prose.text(200_000),
    ]
    rows = [*enumerate(samples), *odd_rows]
    reference = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (*row, reference.encode_ordinary(row[1] or ""), (row[1] or "").encode())
        for row in rows
    ]
    assert collect_sorted(
        bpe.decode(bpe.encode(texts(rows), ranks), ranks)
    ) == by_hand.sort_rows(expected)


def test_merges_lowest_rank_first_and_leftmost_on_ties(texts):
    ranks = BYTE_VOCAB | {b"bc": 256, b"aa": 257, b"ab": 258, b"xyz": 300}
    encoded = bpe.encode(texts(list(enumerate(["aaa", "abc", "xyz", "xyzx"]))), ranks)
    assert [row[2] for row in collect_sorted(encoded)] == [
        [257, 97],
        [97, 256],
        [300],
        list(b"xyzx"),
    ]


@pytest.mark.parametrize("share_kept", [0.3, 0.6, 1])
def test_long_pieces_match_tiktoken_with_shuffled_ranks(texts, prose, share_kept):
    rng = prose.random
    tokens = [
        bytes(ngram)
        for size in (2, 3, 4)
        for ngram in itertools.product(b"abc", repeat=size)
    ]
    shuffled = rng.sample(tokens, int(share_kept * len(tokens)))
    ranks = BYTE_VOCAB | {token: rank for rank, token in enumerate(shuffled, 256)}
    patterns = [
        "".join(rng.choices("abc", k=size)) for size in (1, 2, 3, 5, 8, 700) * 12
    ]
    rows = list(
        enumerate((pattern * 700)[: rng.randint(200, 700)] for pattern in patterns)
    )
    reference = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    expected = [(*row, reference.encode_ordinary(row[1])) for row in rows]
    assert collect_sorted(bpe.encode(texts(rows), ranks)) == expected


def test_encodes_multi_megabyte_piece_without_splitting(texts):
    ranks = BYTE_VOCAB | {b"a" * 2**power: 255 + power for power in range(1, 11)}
    encoded = bpe.encode(texts([(1, "a" * (2**22 + 3))]), ranks)
    assert collect_sorted(encoded, "token_ids") == [([265] * 2**12 + [256, 97],)]


def test_lists_with_unknown_ids_decode_to_null(frame):
    token_id_lists = [
        None,
        [],
        [104, 0xC3],
        [104, None],
        [104, 270],
        [999],
        [-1],
        [300],
    ]
    encoded = frame("n int, token_ids array<int>", list(enumerate(token_id_lists)))
    decoded = [
        row[2]
        for row in collect_sorted(bpe.decode(encoded, BYTE_VOCAB | {b"xyz": 300}))
    ]
    assert decoded == [None, b"", b"h\xc3", None, None, None, None, b"xyz"]


def test_rejects_vocabulary_with_missing_bytes(texts):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(texts([]), {b"a": 0})
