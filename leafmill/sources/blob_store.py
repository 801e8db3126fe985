"""Reading and writing single files from inside a task."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress

from pyarrow import fs

# Hadoop's names for the file systems that Arrow calls otherwise.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# On these, a file appears only when its upload is complete.
_ATOMIC_UPLOAD_FILESYSTEMS = {"s3", "gcs"}
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.unfinished")


class BlobStore:
    """The files below one location. Make one per task; it holds the connection.

    Relative paths are taken literally, so ``%``, ``#`` and spaces need no escaping.
    Credentials come from the executor's environment.
    """

    def __init__(self, location: str):
        scheme, _, rest = location.partition(":")
        if location.startswith("/") or not rest:
            self._fs = fs.LocalFileSystem()
            self._root = location
        elif scheme == "file":
            self._fs = fs.LocalFileSystem()
            self._root = "/" + rest.lstrip("/")
        else:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
            self._fs, self._root = fs.FileSystem.from_uri(uri)

    def resolve(self, relative: str) -> str:
        """The path on the file system. Paths come from data, so they may not leave the root."""
        if ".." in relative.split("/"):
            raise ValueError(f"path leaves its root: {relative}")
        return f"{self._root.rstrip('/')}/{relative}"

    def exists(self, relative: str) -> bool:
        """Whether anything is stored there. A failed look-up raises."""
        return (
            self._fs.get_file_info(self.resolve(relative)).type != fs.FileType.NotFound
        )

    def children(self, relative: str) -> Iterator[fs.FileInfo]:
        """The files and folders directly in a folder; one by one where the store can do that."""
        if self._fs.type_name == "local":
            entries = _list_mounted_folder(self.resolve(relative))
        else:
            entries = self._fs.get_file_info(fs.FileSelector(self.resolve(relative)))
        return (
            entry
            for entry in entries
            if not _TEMP_FILE_PATTERN.fullmatch(entry.base_name)
        )

    def read(self, relative: str) -> bytes:
        """A file's bytes."""
        with self._fs.open_input_stream(
            self.resolve(relative), compression=None
        ) as stream:
            return stream.read()

    def write(self, relative: str, data: bytes) -> None:
        """Create or replace a file. Nobody sees half of it, even if the task dies."""
        path = self.resolve(relative)
        if self._fs.type_name in _ATOMIC_UPLOAD_FILESYSTEMS:
            self._put(path, data)
            return
        folder = posixpath.dirname(path)
        self._fs.create_dir(folder)
        draft = f"{folder}/.{uuid.uuid4().hex}.unfinished"
        try:
            self._put(draft, data)
            self._fs.move(draft, path)
        except BaseException:
            with suppress(OSError):
                self._fs.delete_file(draft)
            raise

    def _put(self, path: str, data: bytes) -> None:
        with self._fs.open_output_stream(path, compression=None) as stream:
            stream.write(data)


def _list_mounted_folder(folder: str) -> Iterator[fs.FileInfo]:
    """Names are taken as UTF-8 whatever the locale. Links that lead nowhere are passed over."""
    with os.scandir(folder.encode()) as entries:
        for entry in entries:
            if entry.is_dir():
                yield fs.FileInfo(entry.path.decode(), fs.FileType.Directory)
            elif entry.is_file():
                status = entry.stat()
                details = {"mtime_ns": status.st_mtime_ns, "size": status.st_size}
                yield fs.FileInfo(entry.path.decode(), fs.FileType.File, **details)
