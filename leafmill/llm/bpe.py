"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces are
bucketed by length into padded matrices, and in each round every row merges its leftmost
lowest-rank pair. Finished rows are dropped, and the rest are compacted to remove the gaps left by
merges. Long rows apply all consecutive merges of the same rank in one round, so a text with no
split points takes roughly one step per distinct merge.
"""

import base64
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from leafmill.llm.batches import (
    binary_column,
    expand_counts,
    flatten_bytes,
    frees_memory,
    list_column,
    lengths_to_offsets,
    make_text_udf,
)
from leafmill.llm.corpus import sanitized_text

# Pre-tokenization pattern used to train the GPT-2 style vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
_GAP = -1
_SLICE_BYTES = 2 << 20
_DECODE_BATCH_SIZE = 512
_LONG_ROW_THRESHOLD = 256


def read_ranks(file_name: str, directory: str | None = None) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line.

    The file is read on the driver from ``directory``, which defaults to ``$TOKENIZER_DIR``.
    """
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        .read_bytes()
        .splitlines()
    )
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column of ranks, empty for null or empty text.

    Each match of ``pattern`` is encoded separately, and special tokens are not recognized.
    ``ranks`` must contain all 256 single-byte tokens.
    """
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    vocabulary = _Vocabulary(ranks)

    def encode_texts(texts: pa.Array) -> pa.Array:
        pretokenize = regex.compile(pattern).findall
        pieces = pa.array(
            [pretokenize(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        dict_encoded = pieces.values.cast(pa.binary()).dictionary_encode()
        ids = vocabulary.encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    encode_udf = make_text_udf(encode_texts, "array<int>", max_bytes=_SLICE_BYTES)
    return documents.withColumn("token_ids", encode_udf(sanitized_text()))


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    tokens = _tokens_by_rank(ranks)

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        row_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        data, byte_offsets = flatten_bytes(token_bytes)
        cumulative_nulls = np.searchsorted(
            pc.indices_nonzero(token_bytes.is_null()).to_numpy(), row_offsets
        )
        is_decodable = pc.and_(
            id_lists.is_valid(), pa.array(np.diff(cumulative_nulls) == 0)
        )
        return pc.if_else(
            is_decodable, binary_column(data, byte_offsets[row_offsets]), None
        )

    @arrow_udf("binary")
    @frees_memory
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                yield decode_lists(id_lists.slice(start, _DECODE_BATCH_SIZE))

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def _tokens_by_rank(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
    )


class _MergeRankTable:
    """Linear probing hash table that maps a token pair to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, or ``_NO_MERGE`` if the pair is unknown or contains a gap."""
        keys, slots = self._hash(left, right)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] = self._next(slots[probing])
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self._ranks[slots]

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        slots = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - self._bits
        return keys, slots.view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._keys)


class _Vocabulary:
    """Array-backed BPE vocabulary and merge table."""

    def __init__(self, ranks: Mapping[bytes, int]):
        byte_ids = [ranks.get(bytes([value])) for value in range(256)]
        if None in byte_ids:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._byte_ids = np.array(byte_ids, np.int32)
        self._tokens = _tokens_by_rank(ranks)
        self._pairs = _MergeRankTable(ranks)

    def encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        exact_match_ids = pc.index_in(pieces, self._tokens).fill_null(_GAP).to_numpy()
        # A piece never has more tokens than bytes, so its ids can reuse its byte offsets.
        ids = np.full(len(data), _GAP, np.int32)
        ids[starts[lengths > 0]] = exact_match_ids[lengths > 0]

        pending = np.flatnonzero((exact_match_ids == _GAP) & (lengths > 0))
        buckets = np.ceil(2 * np.log2(lengths[pending]))
        for piece_idx in (pending[buckets == bucket] for bucket in np.unique(buckets)):
            row, column = expand_counts(lengths[piece_idx])
            matrix = np.full(
                (len(piece_idx), lengths[piece_idx].max() + 1), _GAP, np.int32
            )
            matrix[row, column] = self._byte_ids[data[starts[piece_idx][row] + column]]
            for finished, merged in self._merge(matrix):
                row, column = np.nonzero(merged != _GAP)
                ids[starts[piece_idx[finished]][row] + column] = merged[row, column]
        is_token = ids != _GAP
        return list_column(
            ids[is_token], np.diff(lengths_to_offsets(is_token)[offsets])
        )

    def _merge(self, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges until none remain, yielding row indices and token ids as rows finish.

        The last column is always a gap and acts as the sentinel for both ends of a row.
        """
        row_idx = np.arange(len(matrix))
        while True:
            unfinished = np.zeros(len(matrix), bool)
            unfinished[
                self._run_rounds(
                    matrix, np.clip(matrix.shape[1] // 2, 8, _LONG_ROW_THRESHOLD)
                )
            ] = True
            yield row_idx[~unfinished], matrix[~unfinished]
            if not unfinished.any():
                return
            row_idx = row_idx[unfinished]
            matrix = _compact_rows(matrix[unfinished])

    def _run_rounds(self, matrix: np.ndarray, max_rounds: int) -> np.ndarray:
        """Merge in place for up to ``max_rounds`` and return the rows that may have merges left."""
        height, width = matrix.shape
        ids = matrix.ravel()
        positions = np.arange(matrix.size)
        ranks = self._pairs.rank(ids, np.roll(ids, -1))
        prev_pos, next_pos = positions - 1, positions + 1
        rank_matrix = ranks.reshape(height, width)
        rows = np.arange(height)
        for _ in range(max_rounds):
            left = rows * width + (
                rank_matrix if len(rows) == height else rank_matrix[rows]
            ).argmin(axis=1)
            can_merge = ranks[left] != _NO_MERGE
            rows, left = rows[can_merge], left[can_merge]
            if not len(rows):
                break
            if width > _LONG_ROW_THRESHOLD:
                left = self._next_of_same_rank(
                    left, ids, rank_matrix, prev_pos, next_pos
                )
            right = next_pos[left]
            successor = next_pos[right]
            ids[left], ids[right], ranks[right] = ranks[left], _GAP, _NO_MERGE
            next_pos[left], prev_pos[successor] = successor, left
            new_left = np.append(prev_pos[left], left)
            new_right = np.append(left, successor)
            ranks[new_left] = self._pairs.rank(ids[new_left], ids[new_right])
        return rows

    def _next_of_same_rank(
        self,
        selected: np.ndarray,
        ids: np.ndarray,
        ranks: np.ndarray,
        prev_pos: np.ndarray,
        next_pos: np.ndarray,
    ) -> np.ndarray:
        """Return the positions of the ``selected`` pairs and the same-rank pairs that merge next.

        Each row's pairs are taken from left to right, skipping any that overlap an earlier merge,
        up to and including the first whose merge creates a lower-rank pair.
        """
        height, width = ranks.shape
        min_ranks = np.full(height, -1, np.int32)
        min_ranks[selected // width] = ranks.ravel()[selected]
        left = np.flatnonzero(ranks == min_ranks[:, None])
        chain_starts = np.flatnonzero(np.append(True, next_pos[left[:-1]] != left[1:]))
        _, chain_pos = expand_counts(np.diff(chain_starts, append=len(left)))
        left = left[chain_pos % 2 == 0]

        row = left // width
        successor = next_pos[next_pos[left]]
        merged = min_ranks[row]
        is_adjacent = np.append(False, successor[:-1] == left[1:])
        prev_ids = np.where(is_adjacent, merged, ids[prev_pos[left]])
        new_ranks = self._pairs.rank(prev_ids, merged), self._pairs.rank(
            merged, ids[successor]
        )
        creates_lower_rank = np.minimum(*new_ranks) < merged
        cutoff = np.full(height, ranks.size)
        np.minimum.at(cutoff, row[creates_lower_rank], left[creates_lower_rank])
        return left[left <= cutoff[row]]


def _compact_rows(matrix: np.ndarray) -> np.ndarray:
    """Move the gaps to the end of each row and shrink the matrix to the minimum width needed."""
    is_token = matrix != _GAP
    lengths = is_token.sum(axis=1)
    compacted = np.full((len(matrix), lengths.max() + 1), _GAP, np.int32)
    compacted[np.arange(compacted.shape[1]) < lengths[:, None]] = matrix[is_token]
    return compacted
