"""Read text lines, binary files and recursive file listings into DataFrames."""

import fnmatch
import posixpath
from collections import deque
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from leafmill.functions.paths import file_name, has_extension, is_hidden, relative_path
from leafmill.functions.records import JSON_OPTIONS
from leafmill.runtime.balancing import estimate_file_task_count
from leafmill.runtime.scratch import materialize
from leafmill.runtime.tasks import MAX_ROW_BYTES, Record, describe_failure, map_records
from leafmill.sources.blob_store import BlobStore

_LISTING_SCHEMA = (
    "relative_path string, is_folder boolean, modification_time timestamp, length long"
)


class Folder:
    """A directory tree with a physical ``location`` and a logical path prefix, ``address``.

    Document IDs and URLs derive from paths, so paths must stay stable when the storage is mounted
    or mirrored elsewhere. ``address`` defaults to ``location``.
    """

    def __init__(self, location: str, address: str | None = None):
        self.location = location if ":/" in location else posixpath.abspath(location)
        self.address = (address or self.location).removesuffix("/") + "/"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files into ``(corpus, line)`` rows, including blank lines.

    The corpus comes from the ``corpus=<name>`` partition directory if there is one, and otherwise
    from the file name without its extension.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines_df = spark.read.text(paths)
    if "corpus" not in lines_df.columns:
        name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
        corpus = regexp_replace(name, r"\.[^.]*\z", "")
    else:
        if dict(lines_df.dtypes)["corpus"] != "string":
            lines_df = spark.read.schema("value string, corpus string").text(paths)
        corpus = coalesce("corpus", lit(""))
    return lines_df.select(corpus.alias("corpus"), col("value").alias("line"))


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with an explicit schema, keeping corrupt records in ``unparsed``."""
    return spark.read.options(**JSON_OPTIONS).json(
        path, schema=f"{schema}, unparsed string", columnNameOfCorruptRecord="unparsed"
    )


def read_binary_files(
    spark: SparkSession, folder: Folder, glob: str = "*.pdf"
) -> DataFrame:
    """Read the files from ``list_visible_files``, adding ``content`` or ``read_error`` to each."""
    return read_contents(list_visible_files(spark, folder, glob), folder)


def list_visible_files(
    spark: SparkSession, folder: Folder, glob: str = "*.pdf"
) -> DataFrame:
    """Recursively list the files whose names match ``glob``.

    Following Spark's convention, empty files and names starting with ``_`` or ``.`` are skipped.
    """
    matches_glob = file_name("path").rlike(rf"\A{fnmatch.translate(glob)}")
    is_visible = (col("length") > 0) & ~is_hidden(relative_path("path", folder.address))
    return list_files(spark, folder).filter(matches_glob & is_visible)


def list_files(
    spark: SparkSession,
    folder: Folder,
    extensions: Sequence[str] | None = None,
    missing_ok: bool = False,
    entries_per_walk: int = 2500,
) -> DataFrame:
    """Recursively list files as ``(path, modification_time, length)`` without reading them.

    The traversal runs on the executors. After ``entries_per_walk`` entries, a walk returns its
    unvisited folders, which are repartitioned to spread large subtrees across tasks. Listing
    errors fail the job; ``missing_ok`` only allows the root to be missing.
    """

    def list_partition(roots: Iterator[Record]) -> Iterator[Record]:
        store = BlobStore(folder.location)
        if missing_ok and not store.exists(""):
            return
        for root in roots:
            yield from _walk(store, root["relative_path"], entries_per_walk)

    is_folder = col("is_folder")
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("relative_path"))
    entries_df = new_entries_df = materialize(
        map_records(root_df, list_partition, _LISTING_SCHEMA)
    )
    while num_pending := new_entries_df.filter(is_folder).count():
        tasks = min(
            num_pending, max(spark.sparkContext.defaultParallelism, num_pending // 1000)
        )
        pending_df = new_entries_df.filter(is_folder).repartition(
            tasks, "relative_path"
        )
        new_entries_df = materialize(
            map_records(pending_df, list_partition, _LISTING_SCHEMA)
        )
        entries_df = entries_df.union(new_entries_df)
    path = concat(lit(folder.address), "relative_path").alias("path")
    files_df = entries_df.filter(~is_folder).select(path, "modification_time", "length")
    return (
        files_df.filter(has_extension("path", extensions)) if extensions else files_df
    )


def _walk(store: BlobStore, start_path: str, entry_budget: int) -> Iterator[Record]:
    pending_folders = deque([start_path])
    while pending_folders and entry_budget > 0:
        parent = pending_folders.popleft()
        for entry in store.children(parent):
            entry_budget -= 1
            path = posixpath.join(parent, entry.base_name)
            if entry.is_file:
                yield {
                    "relative_path": path,
                    "is_folder": False,
                    "modification_time": entry.mtime,
                    "length": entry.size,
                }
            elif entry_budget > 0:
                pending_folders.append(path)
            else:
                yield {"relative_path": path, "is_folder": True}
    for path in pending_folders:
        yield {"relative_path": path, "is_folder": True}


def read_contents(
    listing: DataFrame, folder: Folder, tasks: int | None = None
) -> DataFrame:
    """Add each listed file's ``content``, or a ``read_error`` if it cannot be read.

    ``tasks`` is required for a streaming listing, whose size cannot be estimated.
    """

    def read_partition(files: Iterator[Record]) -> Iterator[Record]:
        store = BlobStore(folder.location)
        for file in files:
            try:
                if file["length"] > MAX_ROW_BYTES:
                    raise OSError("the file is too large for one row")
                file["content"] = store.read(file["path"].removeprefix(folder.address))
            except OSError as error:
                file["read_error"] = describe_failure(error)
            yield file

    df = listing.repartition(tasks or estimate_file_task_count(listing), "path")
    return map_records(
        df, read_partition, "content binary, read_error string", keep=listing.columns
    )


def mark_existing(
    df: DataFrame, folder: Folder, path_column: str, output_column: str
) -> DataFrame:
    """Add a column flagging whether each path exists. For few paths, this is cheaper than listing."""

    def check_paths(records: Iterator[Record]) -> Iterator[Record]:
        store = BlobStore(folder.location)
        for record in records:
            rel_path = record[path_column].removeprefix(folder.address)
            yield {**record, output_column: store.exists(rel_path)}

    return map_records(df, check_paths, f"{output_column} boolean", keep=df.columns)
