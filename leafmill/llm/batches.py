"""Helpers for vectorized text processing within a task, using NumPy views of Arrow columns."""

import ctypes
import functools
import hashlib
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_POWERS_PER_ROW = 4096
# Polynomial hashes modulo 2**64 have known collisions at lengths of 1,024 and above.
_MAX_POLYNOMIAL_LENGTH = 512


def frees_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a task to release unused memory to the OS when it finishes.

    Executors keep idle Python workers alive, and their allocators would otherwise retain the peak
    memory of their largest task.
    """

    @functools.wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield row slices within the byte and row limits. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def text_batches(
    batches: Iterable[pa.RecordBatch], **limits: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that their ``text`` column stays within the ``text_slices`` limits."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], **limits):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, **limits: int
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to slices of a text column and any extra columns."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @frees_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in text_slices(columns[0], **limits):
                yield func(*(column[row_slice] for column in columns)).cast(arrow_type)

    # Mark as nondeterministic so that filtering on the result doesn't evaluate the UDF twice.
    udf = arrow_udf(run, spark_type).asNondeterministic()
    return lambda *columns: udf(struct(*columns))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer ``keys`` so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(*(combined[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and its ``n + 1`` offsets."""
    _, offset_buffer, data = (large_binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = (np.asarray(offsets, np.int64) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Build a list column by splitting ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def struct_column(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's 0-based position."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - lengths_to_offsets(counts)[group_idx]


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_ranges(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the words (runs in the mask), and the text offsets in words."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into well-distributed 64-bit hashes."""
    state = np.uint64(_HASH_BASE)
    for part in parts:
        # SplitMix64 finalizer.
        state = state + part.astype(np.uint64, copy=False)
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to compute 64-bit hashes of byte ranges."""

    def __init__(self, data: np.ndarray):
        num_rows = len(data) // _POWERS_PER_ROW + 1
        terms = np.zeros((num_rows, _POWERS_PER_ROW), np.uint64)
        terms.ravel()[1 : len(data) + 1] = data
        column_powers, row_powers = _power_tables(_HASH_BASE, num_rows)
        terms *= column_powers
        terms *= row_powers[:, None]
        self._data = data
        self._sums = np.cumsum(terms.ravel(), out=terms.ravel())
        self._inverse_within, self._inverse_between = _power_tables(
            pow(_HASH_BASE, -1, 2**64), num_rows
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each byte range ``[start, end)``."""
        row, column = np.divmod(starts, _POWERS_PER_ROW)
        lengths = (ends - starts).astype(np.uint64)
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._inverse_between[row] * self._inverse_within[column]
        for i in np.flatnonzero(lengths > _MAX_POLYNOMIAL_LENGTH):
            digest = hashlib.blake2b(
                self._data[starts[i] : ends[i]], digest_size=8
            ).digest()
            hashes[i] = int.from_bytes(digest)
        return combine_hashes(hashes + lengths)


def _power_tables(base: int, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row and first column of a row-major table of the powers of ``base``."""

    def powers(factor: int, count: int) -> np.ndarray:
        factors = np.full(count, factor, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return powers(base, _POWERS_PER_ROW), powers(
        pow(base, _POWERS_PER_ROW, 2**64), num_rows
    )
