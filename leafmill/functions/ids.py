"""Deterministic IDs and pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

ID_SEPARATOR = "||"


def sha256_text(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of ``text``, treating null as an empty string."""
    return sha2(coalesce(text, lit("")), 256)


def document_id(path: Column | str) -> Column:
    """Hash a path into a document ID. Identical files at different paths get different IDs."""
    return sha2(path, 256)


def stable_id(*parts: Column | str) -> Column:
    """Hash the concatenated parts, treating nulls as empty strings and keeping their separators."""
    return item_id(*(concat_ws("", part) for part in parts))


def item_id(*parts: Column | str) -> Column:
    """Hash the concatenated parts, skipping nulls and their separators."""
    return sha2(concat_ws(ID_SEPARATOR, *parts), 256)


def deterministic_rand(seed: int, *keys: Column | str) -> Column:
    """Return a value in [0, 1) that depends only on ``seed`` and ``keys``, not on partitioning."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
