"""Utilities for Arrow/NumPy vector conversion and distributed matrix aggregation."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

# Maps a partition's batches to pairs of (distinct matrix row indices, values to add to those rows).
PartialSumFunction = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray | int, np.ndarray]]
]

_PACKED_DTYPE = np.dtype("<f4")
_PACK_BATCH_SIZE = 512


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length list or packed vectors to a float64 matrix."""
    if pa.types.is_nested(vectors.type):
        values = pc.list_flatten(vectors).to_numpy()
    else:
        values = np.frombuffer(b"".join(vectors.to_pylist()), _PACKED_DTYPE)
    return values.reshape(len(vectors), -1).astype(np.float64)


def pack_vectors(df: DataFrame) -> DataFrame:
    """Convert the ``vector`` column from float arrays to packed binary.

    Spark reads, shuffles and converts arrays element by element, but handles binary values in a
    single copy. Packing is worthwhile for vectors that are scanned more than once.
    """

    @arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _PACK_BATCH_SIZE):
                yield pack_rows(to_matrix(vectors.slice(start, _PACK_BATCH_SIZE)))

    return df.withColumn("vector", pack("vector"))


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack matrix rows into an Arrow binary array. Zero-copy for contiguous float32 input."""
    values = np.ascontiguousarray(matrix, _PACKED_DTYPE)
    offsets = pa.array(
        np.arange(len(values) + 1) * values.shape[1] * values.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise dot products of two matrices."""
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(row_dot_products(matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def solve(coefficients: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the least-squares solution of a linear system.

    ``numpy.linalg.solve`` can deadlock in OpenBLAS once the process has forked to start the JVM.
    """
    return np.linalg.lstsq(coefficients, targets)[0]


def sum_over_rows(
    df: DataFrame, partial_sum_fn: PartialSumFunction, shape: tuple[int, int]
) -> np.ndarray:
    """Aggregate the partial sums over ``df`` into a single matrix of the given shape.

    Each task sums the output of ``partial_sum_fn`` for its partition. These sums are shuffled by
    matrix row and reduced on the executors, so only the total is collected to the driver.
    """

    def sum_partitions(
        input_df: DataFrame, get_addends: PartialSumFunction
    ) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = _sum_addends(get_addends(batches), shape)
            nonzero_rows = np.flatnonzero(total.any(axis=1)).astype(np.int32)
            yield pa.record_batch(
                {"row": nonzero_rows, "values": to_vectors(total[nonzero_rows])}
            )

        return input_df.mapInArrow(sum_batches, "row int, values array<double>")

    totals_df = sum_partitions(
        sum_partitions(df, partial_sum_fn).repartition("row"), _matrix_rows
    )
    return _sum_addends(_matrix_rows(totals_df.toArrow().to_batches()), shape)


def _matrix_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in filter(len, batches):
        yield from zip(batch["row"].to_pylist(), to_matrix(batch["values"]))


def _sum_addends(addends: Iterable[tuple], shape: tuple[int, int]) -> np.ndarray:
    total = np.zeros(shape)
    for row_indices, values in addends:
        total[row_indices] += values
    return total
