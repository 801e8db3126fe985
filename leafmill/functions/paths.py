"""Column expressions for file names, source-to-target path mapping and download URLs."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    rlike,
    substr,
    substring_index,
    when,
)


class StorageHosts(NamedTuple):
    """Host suffixes of a storage account's DFS (file system) and blob (download) endpoints."""

    dfs_suffix: str
    blob_suffix: str


def file_name(path: Column | str) -> Column:
    """Return the path segment after the last slash."""
    return substring_index(path, "/", -1)


def file_extension(name: Column | str, default: str = "") -> Column:
    """Return the lowercased ASCII alphanumeric extension without the dot, or ``default``."""
    suffix = regexp_substr(name, lit(r"\.[A-Za-z0-9]+\z"))
    return coalesce(lower(substr(suffix, lit(2))), lit(default))


def has_extension(path: Column | str, extensions: Sequence[str]) -> Column:
    """Check whether the path ends with one of ``extensions``, ignoring case."""
    return rlike(path, lit(rf"(?i)\.(?:{'|'.join(map(re.escape, extensions))})\z"))


def is_hidden(path: Column | str) -> Column:
    """Check whether any path segment starts with an underscore or a dot."""
    return rlike(path, lit(r"(?:^|/)[_.]"))


def relative_path(path: Column | str, root: str) -> Column:
    """Strip the ``root`` prefix from ``path``, which must start with it."""
    return substr(path, lit(len(root) + 1))


def target_path(
    source: Column | str, source_root: str, target_root: str, extension: str = "pdf"
) -> Column:
    """Return the same relative path under ``target_root``, with its last extension replaced."""
    stem = regexp_replace(relative_path(source, source_root), r"\.[^./]*\z", "")
    return concat(lit(target_root), stem, lit(f".{extension}"))


def storage_url(path: Column | str, hosts: StorageHosts) -> Column:
    """Convert ``abfss://container@account.<dfs>/key`` to ``https://account.<blob>/container/key``.

    Returns null for any other path. The key is not percent-encoded.
    """
    prefix_pattern = (
        rf"(?s)\Aabfss://([^@]+)@([^.]+)\.{re.escape(hosts.dfs_suffix)}/(?=.)"
    )
    url = regexp_replace(path, prefix_pattern, f"https://$2.{hosts.blob_suffix}/$1/")
    return when(rlike(path, lit(prefix_pattern)), url)
