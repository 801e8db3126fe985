"""Partitioning and skew handling for small inputs, file listings, duplicates and hot-key joins."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from leafmill.runtime.scratch import materialize, release

SMALL_INPUT_BYTES = 32 << 20
BROADCAST_BYTES = 10 << 20

_MAX_TASKS_FOR_SMALL_INPUT = 64
_FILE_BYTES_PER_TASK = 128 << 20
_FILES_PER_TASK = 2000
_SCREEN_WORDS = 1 << 20
_SALTS = 16


def _input_bytes(rows: DataFrame) -> float:
    """Return the source size of ``rows``, or infinity if it is streaming or may fetch more data."""
    plan = rows._jdf.queryExecution().analyzed()
    if rows.isStreaming or "MapInArrow" in plan.toString():
        return math.inf
    scans = plan.collectLeaves()
    return sum(
        int(scans.apply(i).computeStats().sizeInBytes()) for i in range(scans.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the source data of ``rows`` is known to fit in ``SMALL_INPUT_BYTES``."""
    return _input_bytes(rows) <= SMALL_INPUT_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is known to fit both the module and session broadcast thresholds."""
    session_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= min(BROADCAST_BYTES, session_threshold)


def with_known_size(lookup_df: DataFrame) -> DataFrame:
    """Materialize the lookup, unless it is small, so ``lookup_join`` gets a reliable size estimate.

    The optimizer estimates an aggregate to be about as large as its input, however few rows it has.
    """
    return lookup_df if is_small(lookup_df) else materialize(lookup_df)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(min(cores, _MAX_TASKS_FOR_SMALL_INPUT))
        if is_small(rows)
        else rows
    )


def repartition_files(files_df: DataFrame, key: str) -> DataFrame:
    """Repartition a file listing based on file count and total ``length``, not its own size."""
    return files_df.repartition(estimate_file_task_count(files_df), key)


def estimate_file_task_count(files_df: DataFrame) -> int:
    """Estimate the number of tasks needed to process the listed files."""
    file_count, total_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
    return _task_count(
        files_df,
        file_count,
        max(file_count / _FILES_PER_TASK, (total_bytes or 0) / _FILE_BYTES_PER_TASK),
    )


def repartition_for_tasks(
    rows: DataFrame, key: str, count: int, min_tasks: float
) -> DataFrame:
    """Repartition ``count`` costly rows into ``min_tasks`` tasks, or more to use idle cores."""
    return rows.repartition(_task_count(rows, count, min_tasks), key)


def _task_count(rows: DataFrame, count: int, min_tasks: float) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(count, cores), math.ceil(min_tasks))


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose ``key`` occurs in ``keys_df``, allowing false positives.

    With ``left_anti``, return the remaining rows instead. Unlike an exact join, this never
    shuffles ``rows``. It broadcasts a bitmap of at most ``_SCREEN_WORDS`` rows, regardless of
    the size of ``keys_df``.
    """
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 6) % _SCREEN_WORDS
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap_df), is_bit_set, how)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, with map-side deduplication before the shuffle.

    Spark does this automatically for batch inputs, but in a stream it sends all duplicates of a
    key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[key].unique(), batch[key]))
            for batch in batches
        )

    if rows.isStreaming:
        rows = rows.mapInArrow(deduplicate_batches, rows.schema)
    return rows.dropDuplicates([key])


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed join keys in ``rows``.

    The lookup is broadcast if it is known to fit. Otherwise, each key too frequent for one shuffle
    partition is salted, and its lookup rows are replicated for every salt value. Adaptive query
    execution cannot be relied on here: it does not split skewed partitions when one side is an
    aggregate on the join key. If given, ``census`` is used to count keys; it should be a cheaper
    DataFrame with the same keys as ``rows``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), join_keys, how)
    if rows.isStreaming or is_small(rows):
        return rows.join(lookup_df, join_keys, how)
    return _skew_join(
        rows,
        lookup_df,
        join_keys,
        how,
        _find_hot_keys(rows if census is None else census, join_keys),
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, salt: Column, how: str = "inner"
) -> DataFrame:
    """Perform a ``lookup_join`` on a stream, where hot keys cannot be counted in advance.

    If the lookup is too large to broadcast, every key is salted with a hash of ``salt``.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), on, how)
    salted_df = rows.withColumn("_slice", pmod(F.hash(salt), _SALTS))
    replicated_df = lookup_df.withColumn(
        "_slice", explode(sequence(lit(0), lit(_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [on, "_slice"], how).drop("_slice")


@contextmanager
def repeated_joins(
    rows: DataFrame, on: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function equivalent to ``lookup_join(rows, lookup_df, on)``.

    Hot keys are counted once, and ``rows`` is shuffled once and persisted with that partitioning.
    """
    with ExitStack() as cleanup:

        @cache
        def salt_and_persist() -> tuple[DataFrame, DataFrame]:
            hot_keys_df = materialize(_find_hot_keys(rows, [on]))
            cleanup.callback(release, hot_keys_df)
            salted_df = _salt_hot_keys(rows, hot_keys_df, [on]).repartition(
                shuffle_partitions(rows), on, "_slice"
            )
            cleanup.callback(salted_df.persist(StorageLevel.DISK_ONLY).unpersist)
            return salted_df, hot_keys_df

        def join(lookup_df: DataFrame) -> DataFrame:
            if fits_broadcast(lookup_df):
                return rows.join(broadcast(lookup_df), on)
            salted_df, hot_keys_df = salt_and_persist()
            return salted_df.join(
                _replicate_lookup(lookup_df, hot_keys_df, [on]), [on, "_slice"]
            ).drop("_slice")

        yield join


def lookup_join_with_counts(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a ``lookup_join`` using precomputed counts to avoid scanning for hot keys.

    The lookup must have one row per key and a ``count`` column with that key's frequency in
    ``rows``. The ``count`` column is dropped from the result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df) or is_small(rows):
        return lookup_join(rows, lookup_df.drop("count"), join_keys, how)
    hot_keys_df = _filter_hot_keys(
        lookup_df, join_keys, lookup_df.agg(F.sum("count")).scalar()
    )
    return _skew_join(rows, lookup_df.drop("count"), join_keys, how, hot_keys_df)


def _skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    hot_keys_df: DataFrame,
) -> DataFrame:
    salted_df = _salt_hot_keys(rows, hot_keys_df, join_keys)
    replicated_df = _replicate_lookup(lookup_df, hot_keys_df, join_keys)
    return salted_df.join(replicated_df, [*join_keys, "_slice"], how).drop("_slice")


def _with_salt_counts(
    rows: DataFrame, hot_keys_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    return rows.join(broadcast(hot_keys_df), join_keys, "left").fillna(1, ["_slices"])


def _salt_hot_keys(
    rows: DataFrame, hot_keys_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    # Salting by partition ID also distributes identical rows and is stable across task retries.
    salt = spark_partition_id() % col("_slices")
    return (
        _with_salt_counts(rows, hot_keys_df, join_keys)
        .withColumn("_slice", salt)
        .drop("_slices")
    )


def _replicate_lookup(
    lookup_df: DataFrame, hot_keys_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    salt_values = explode(sequence(lit(0), col("_slices") - 1))
    return (
        _with_salt_counts(lookup_df, hot_keys_df, join_keys)
        .withColumn("_slice", salt_values)
        .drop("_slices")
    )


def _find_hot_keys(rows: DataFrame, join_keys: list[str]) -> DataFrame:
    return _filter_hot_keys(
        rows.groupBy(join_keys).count(), join_keys, rows.agg(F.count("*")).scalar()
    )


def _filter_hot_keys(
    counts_df: DataFrame, join_keys: list[str], total_rows: Column
) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition.

    There are always fewer such keys than partitions.
    """
    num_salts = ceil(col("count") / total_rows * shuffle_partitions(counts_df))
    return counts_df.select(*join_keys, num_salts.cast("int").alias("_slices")).filter(
        col("_slices") > 1
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
