"""Sinks that write one file per row from the executors.

Writes are idempotent: a row's path and content are fixed and each write replaces the whole file,
so task retries and reruns produce the same files.
"""

from collections import deque
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leafmill.runtime.balancing import spread
from leafmill.runtime.tasks import Record, describe_failure, map_records
from leafmill.sources.blob_store import BlobStore
from leafmill.sources.files import Folder

_MAX_RECENT_PATHS = 256


def export_binaries(
    df: DataFrame, folder: Folder, path_column: str, bytes_column: str
) -> int:
    """Write each row's bytes to its relative path and return the number of files written.

    Rows with null bytes are skipped. A failed write fails the job.
    """

    def write(files: Iterator[Record]) -> Iterator[Record]:
        store, num_written = BlobStore(folder.location), 0
        for file in files:
            store.write(file[path_column], file[bytes_column])
            num_written += 1
        yield {"written": num_written}

    files_df = df.filter(col(bytes_column).isNotNull()).select(
        path_column, bytes_column
    )
    return (
        map_records(spread(files_df), write, "written long")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )


def upload_blobs(
    df: DataFrame, folder: Folder, path_column: str, bytes_column: str
) -> DataFrame:
    """Write files like ``export_binaries``, but record failures in each row's ``error`` column.

    Returns the rows without ``bytes_column``. Uploads run lazily, so materialize the result.
    If rows share a path, only one row's content is kept; each task skips paths it recently wrote.
    """

    def upload(blobs: Iterator[Record]) -> Iterator[Record]:
        store = BlobStore(folder.location)
        recent_paths = deque(maxlen=_MAX_RECENT_PATHS)
        for blob in blobs:
            path = blob[path_column]
            data = blob.pop(bytes_column)
            if data is None:
                blob["error"] = f"{bytes_column} is null"
            elif path not in recent_paths:
                try:
                    store.write(path, data)
                    recent_paths.append(path)
                except Exception as error:
                    blob["error"] = describe_failure(error)
            yield blob

    passthrough_columns = [name for name in df.columns if name != bytes_column]
    return map_records(spread(df), upload, "error string", keep=passthrough_columns)
