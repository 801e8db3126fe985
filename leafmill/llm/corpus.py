"""Corpus table schemas and helpers for joining results back to documents."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from leafmill.functions.ids import deterministic_rand
from leafmill.operators.ranking import top_k
from leafmill.runtime.balancing import lookup_join
from leafmill.runtime.scratch import materialize, prompt_shuffle_cleanup

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

# Composite key that identifies a document even with null or duplicate ids. Null ids sort first.
KEY = ["_id", "_version"]

_NO_ID = -(2**63)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce("text", lit("")))


def document_key(*extra_columns: str) -> list[Column]:
    """Build the ``KEY`` columns. Rows that differ in ``extra_columns`` get different keys."""
    hash_inputs = [
        part
        for name in ("doc_id", *extra_columns)
        for part in (isnull(name), col(name))
    ]
    return [
        coalesce(col("doc_id").cast("long"), lit(_NO_ID)).alias("_id"),
        xxhash64(*hash_inputs, coalesce("text", lit(""))).alias("_version"),
    ]


def with_derived_columns(
    documents: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns ``derive_columns`` builds from it."""
    name = _temp_column_name()
    return (
        documents.withColumn(name, value)
        .withColumns(dict(derive_columns(col(name))))
        .drop(name)
    )


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    *extra_columns: str,
) -> DataFrame:
    """Left join ``results`` to the documents and add the columns built by ``derive_columns``.

    ``results`` must have at most one row per ``KEY``, built with the same ``extra_columns``.
    ``derive_columns`` receives its non-key columns as a struct, null for unmatched documents.
    """
    join_keys = [_temp_column_name() for _ in KEY]
    result_column = _temp_column_name()
    value_columns = [column for column in results.columns if column not in KEY]
    packed = results.select(*KEY, struct(*value_columns)).toDF(
        *join_keys, result_column
    )
    keyed = documents.withColumns(dict(zip(join_keys, document_key(*extra_columns))))
    joined = keyed.join(packed, join_keys, "left")
    return joined.withColumns(dict(derive_columns(col(result_column)))).drop(
        *join_keys, result_column
    )


def bounded_sample(
    df: DataFrame, size: int, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``size`` rows per group by hashing their unique ``key``, and add ``rank``.

    Rows are counted first so that only about twice the requested number are shuffled.
    """
    if by:
        with_counts = lookup_join(df, store(df.groupBy(*by).count()), by)
    else:
        with_counts = df.withColumn("count", lit(df.count()))
    random_value = deterministic_rand(0, key)
    candidates = with_counts.filter(random_value * col("count") < 2 * size + 20).select(
        df.columns
    )
    return top_k(candidates, by, [random_value], size)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files immediately."""
    with prompt_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().int}"
