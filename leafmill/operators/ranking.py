"""Top-k, slices, previews and samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, row_number, spark_partition_id

from leafmill.functions.ids import deterministic_rand

Order = Sequence[Column | str]

# Scores closer than this count as equal.
SCORE_DECIMALS = 6
SCORE_TOLERANCE = 1e-6


def top_k(rows: DataFrame, by: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Each task limits every group to ``k`` rows before the shuffle, so groups can be of any size.
    Spark does this itself for ``k`` up to its window group limit threshold; above that, the
    per-partition limit is applied explicitly.
    """
    if not by:
        rows = rows.orderBy(*order).limit(k)
    elif k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = rows.withColumn("_task", spark_partition_id())
        rows = _top_k_per_group(with_partition_id, [*by, "_task"], order, k).drop(
            "_task"
        )
    return _top_k_per_group(rows, by, order, k)


def _top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_group(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k(rows, by, order, 1).drop("rank")


def order_by_score_desc(
    score_col: str, tiebreaker: str, decimals: int = SCORE_DECIMALS
) -> Order:
    """Build a descending sort order on the score, rounded to ignore floating-point noise."""
    return [F.round(score_col, decimals).desc(), asc(tiebreaker)]


def top_hits(scored: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` entries as ``(query_id, rank, content_id, score)``."""
    ranked = top_k(scored, ["query_id"], order_by_score_desc("score", "content_id"), k)
    return ranked.select("query_id", "rank", "content_id", "score")


def slice_rows(
    rows: DataFrame, order: Order, start: int, stop: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return rows ``start`` to ``stop - 1`` of each group with a 0-based ``position``."""
    return (
        top_k(rows, by, order, stop)
        .select(
            *by,
            (col("rank") - 1).cast("long").alias("position"),
            *rows.drop(*by).columns
        )
        .filter(col("position") >= start)
    )


def preview(rows: DataFrame, order: Order, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows with a 0-based ``position``."""
    return slice_rows(rows, order, 0, n)


def sample_rows(
    rows: DataFrame, fraction: float, seed: int, key_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep each row with probability ``fraction``, without replacement.

    With ``key_cols`` that uniquely identify each row, the sample is reproducible on any cluster.
    Without them, it is reproducible only for the same partitioning.
    """
    if not key_cols:
        return rows.sample(fraction=fraction, seed=seed)
    return rows.filter(deterministic_rand(seed, *key_cols) < fraction)


def sample_approx_size(
    rows: DataFrame, size: int, key: str, seed: int = 0
) -> DataFrame:
    """Sample about ``size`` rows by their unique ``key``, or all rows if there are fewer."""
    return sample_rows(rows, size / max(rows.count(), 1), seed, [key])
