"""Helpers for Python tasks that process one file or request at a time."""

import signal
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

# Spark and Arrow both use signed 32-bit offsets, which limits the size of a value.
MAX_ROW_BYTES = 2_000_000_000

_BATCH_BYTES = 16 << 20
_UNPACK_BATCH_SIZE = 256


def map_records(
    df: DataFrame,
    transform: Callable[[Iterator[Record]], Iterable[Record]],
    added_schema: str,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of dicts, using ``mapInArrow``.

    The result has the input columns in ``keep`` plus those declared in ``added_schema``; missing
    keys become null. Output is batched by byte size, since one file can yield many images.
    """
    fields = [df.schema[name] for name in keep] + StructType.fromDDL(
        added_schema
    ).fields
    schema = StructType(fields).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in slices(batches, _UNPACK_BATCH_SIZE)
            for record in batch.to_pylist()
        )
        buffer, buffered_bytes = [], 0
        for record in transform(records):
            buffer.append(record)
            buffered_bytes += _estimate_bytes(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def slices(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def describe_failure(error: Exception) -> str:
    """Format an exception's type and message for storing with the failed row."""
    return f"{type(error).__name__}: {error}"


@contextmanager
def time_limit(seconds: float) -> Iterator[None]:
    """Raise TimeoutError inside the block if it runs longer than ``seconds``.

    This is a no-op outside the main thread, as only that thread receives signals. Spark's Python
    workers run tasks on the main thread.
    """
    if threading.current_thread() is not threading.main_thread():
        yield
        return

    def raise_timeout(*_) -> None:
        raise TimeoutError(f"no result within {seconds:g} seconds")

    previous_handler = signal.signal(signal.SIGALRM, raise_timeout)
    signal.setitimer(signal.ITIMER_REAL, seconds)
    try:
        yield
    finally:
        signal.setitimer(signal.ITIMER_REAL, 0)
        signal.signal(signal.SIGALRM, previous_handler)


def _estimate_bytes(value: Any) -> int:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(value, (bytes, str)):
        return 48 + len(value)
    if isinstance(value, dict):
        return sum(map(_estimate_bytes, value.values()))
    return sum(map(_estimate_bytes, value)) if isinstance(value, list) else 32
