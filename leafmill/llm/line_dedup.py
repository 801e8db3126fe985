"""Cross-document line deduplication using two Bloom filters.

The filters are sharded by hash. A line's hash is added to its shard's *seen-twice* filter if it is
already in the *seen-once* filter. Only lines that match the seen-twice filter are then shuffled, to
get exact document counts and choose the document that retains each line.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    size,
    split,
    transform,
    when,
)

from leafmill.llm.batches import (
    binary_column,
    flatten_bytes,
    frees_memory,
    combine_hashes,
    run_starts,
    text_batches,
)
from leafmill.llm.corpus import (
    KEY,
    document_key,
    store,
    sanitized_text,
    join_document_results,
)
from leafmill.llm.expressions import empty, index_range, let
from leafmill.runtime.balancing import lookup_join_with_counts, shuffle_partitions
from leafmill.runtime.scratch import release

_SEEN_ONCE_BITS_PER_LINE = 16
_SEEN_TWICE_BITS_PER_LINE = 2
_BITS_PER_HASH = 4
_LINES_PER_SHARD = 16_000_000
_BATCH_LIMITS = {"max_bytes": 16 << 20, "max_rows": 10_000}


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = 20,
    min_documents: int = 2,
    keep: str = "first",
    max_filter_bytes: int = 128 << 20,
) -> DataFrame:
    """Remove each duplicate line from all documents but one.

    Texts are split on ``\\n``; a null or empty text counts as one empty line. Lines are compared
    after trimming ASCII whitespace and ASCII-lowercasing. A line is a duplicate if it then has at
    least ``min_chars`` code points and appears under at least ``min_documents`` distinct ids. Only
    the document with the smallest id (``keep="first"``) or the largest (``"last"``) retains it,
    including any repeats within that document. Null ids count as a single id that sorts first.

    The broadcast seen-twice filter is capped at ``max_filter_bytes``. An undersized filter causes
    more lines to be shuffled but does not change the result.

    Adds ``n_lines`` and ``n_dropped``, and replaces ``text``, preserving nulls.
    """
    if keep not in ("first", "last") or min_documents < 2:
        raise ValueError("keep must be 'first' or 'last', and min_documents at least 2")
    texts = documents.select(*document_key(), sanitized_text().alias("text"))
    candidates = store(
        _find_duplicate_candidates(
            texts,
            min_chars,
            _build_seen_twice_filter(texts, min_chars, max_filter_bytes),
        )
    )
    duplicates = store(
        candidates.groupBy("digest")
        .agg(
            count("*").alias("count"),
            count_distinct("_id").alias("documents"),
            (F.min if keep == "first" else F.max)("_id").alias("keeper"),
        )
        .filter(col("documents") >= min_documents)
    )
    lines_to_drop = store(
        lookup_join_with_counts(candidates, duplicates, "digest")
        .filter(col("_id") != col("keeper"))
        .groupBy(KEY)
        .agg(collect_set("line").alias("lines"))
    )
    release(candidates, duplicates)

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": remove_lines(col("text"), result["lines"]),
            "n_lines": _line_count(sanitized_text()),
            "n_dropped": size(coalesce(result["lines"], empty("int"))).cast("long"),
        }

    return join_document_results(documents, lines_to_drop, build_output_columns)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers``. A null array removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(index_range(size(lines)), line_numbers)
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


class BloomFilter:
    """A blocked Bloom filter that stores all bits for a hash in one of its 64-bit ``words``."""

    def __init__(self, words: np.ndarray, shards: int = 1):
        self.words, self._shards = words, shards

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes to the filter."""
        np.bitwise_or.at(self.words, *self._places(hashes))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. May return false positives, but never false negatives."""
        word_indices, masks = self._places(hashes)
        return self.words[word_indices] & masks == masks

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words_per_shard = len(self.words) // self._shards
        mixed = combine_hashes(hashes)
        bits = [np.uint64(1) << (mixed >> 6 * i & 63) for i in range(_BITS_PER_HASH)]
        word_indices = (
            hashes % self._shards * words_per_shard
            + (mixed >> 6 * _BITS_PER_HASH) % words_per_shard
        )
        return word_indices.astype(np.intp), np.bitwise_or.reduce(bits)


def _line_count(text: Column) -> Column:
    return size(split(text, "\n")).cast("long")


def _line_digests(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and SHA-256 (four uint64s) of each long enough line."""
    rows, line_numbers, digests = [], [], bytearray()
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                rows.append(row)
                line_numbers.append(line_number)
                digests += hashlib.sha256(key).digest()
    digest_words = np.frombuffer(digests, np.uint64).reshape(-1, 4)
    return np.array(rows, np.int64), np.array(line_numbers, np.int32), digest_words


def _build_seen_twice_filter(
    texts: DataFrame, min_chars: int, max_bytes: int
) -> tuple[np.ndarray, int]:
    """Return the seen-twice filter's words and shard count. Seen-once filters are task-local."""
    num_lines = texts.agg(F.sum(_line_count(col("text")))).first()[0] or 1
    shards = max(shuffle_partitions(texts), math.ceil(num_lines / _LINES_PER_SHARD))
    seen_once_words = math.ceil(num_lines * _SEEN_ONCE_BITS_PER_LINE / 64 / shards)
    seen_twice_words = max(
        1, min(num_lines * _SEEN_TWICE_BITS_PER_LINE // 8, max_bytes) // 8 // shards
    )

    @frees_memory
    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, **_BATCH_LIMITS):
            hashes = np.sort(_line_digests(batch["text"], min_chars)[2][:, 0])
            # Keep at most two copies of each hash, since more would not change the filters.
            hashes = np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
            hashes = hashes[np.argsort(hashes % shards)]
            starts = run_starts(shard_ids := (hashes % shards).astype(np.int32))
            packed = binary_column(hashes, np.append(starts, len(hashes)))
            yield pa.record_batch({"shard": shard_ids[starts], "hashes": packed})

    @frees_memory
    def build_shard_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_once = BloomFilter(np.zeros(seen_once_words, np.uint64))
        seen_twice = BloomFilter(np.zeros(seen_twice_words, np.uint64))
        shard = None
        for batch in filter(len, batches):
            batch_hashes = flatten_bytes(batch["hashes"])[0].view(np.uint64)
            hashes, counts = np.unique(batch_hashes, return_counts=True)
            seen_twice.add(hashes[(counts > 1) | seen_once.holds(hashes)])
            seen_once.add(hashes)
            shard = batch["shard"][:1]
        if shard is not None:
            yield pa.record_batch(
                {"shard": shard, "words": [seen_twice.words.tobytes()]}
            )

    shard_filters = (
        texts.select("text")
        .mapInArrow(partition_hashes, "shard int, hashes binary")
        .repartitionById(shards, "shard")
        .mapInArrow(build_shard_filter, "shard int, words binary")
    )
    words = np.zeros((shards, seen_twice_words), np.uint64)
    for shard, bits in shard_filters.collect():
        words[shard] = np.frombuffer(bits, np.uint64)
    return words.ravel(), shards


def _find_duplicate_candidates(
    texts: DataFrame, min_chars: int, filter_state: tuple[np.ndarray, int]
) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(filter_state)

    @frees_memory
    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_twice = BloomFilter(*broadcast_filter.value)
        for batch in text_batches(batches, **_BATCH_LIMITS):
            rows, line_numbers, digests = _line_digests(batch["text"], min_chars)
            is_candidate = seen_twice.holds(digests[:, 0])
            packed = binary_column(
                digests[is_candidate].ravel(), 4 * np.arange(is_candidate.sum() + 1)
            )
            keys = {name: batch[name].take(rows[is_candidate]) for name in KEY}
            yield pa.record_batch(
                keys | {"line": line_numbers[is_candidate], "digest": packed}
            )

    return texts.mapInArrow(
        probe_filter, "_id long, _version long, line int, digest binary"
    )
