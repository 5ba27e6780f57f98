"""File system access from inside Spark tasks: listing directories, fetching metadata and reading files.

A location is either a plain path, interpreted literally, or a URL with a scheme and a percent-encoded path. Tasks can
access mounted file systems, HTTP(S), and any store that PyArrow supports, such as HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import os
import re
import stat
import sys
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, unquote, unquote_to_bytes
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

URL_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:/"
HTTP_URL_PATTERN = r"(?i)^https?://"
_TIMEOUT_SECONDS = 120

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NoClientError(OSError):
    """Raised when a task has no client for a store. Spark's built-in readers may still be able to access it."""


class FileVersion(NamedTuple):
    """File size and modification time, used for change detection."""

    size_bytes: int
    modified: int | None


class Stores:
    """Cached storage clients for a task. Plain paths are resolved against the `base` URL, as in Spark."""

    def __init__(self, base: str) -> None:
        self._base, self._clients = base, {}

    def url(self, location: str) -> str:
        """Resolve a location to a fully qualified URL."""
        if re.match(URL_SCHEME_PATTERN, location):
            return location
        return (
            _split_url(self._base)[0] if location.startswith("/") else f"{self._base}/"
        ) + quote(location)

    def reaches(self, location: str) -> bool:
        """Return whether a client is available for the store at `location`."""
        try:
            self._store(location)
        except NoClientError:
            return False
        return True

    def entries(self, folder: str) -> Iterator[tuple[bytes, bool]]:
        """List the direct children of `folder` as `(name, is_folder)` pairs."""
        store, path = self._store(folder)
        return store.entries(path)

    def version(self, location: str) -> FileVersion:
        """Return the file's current version. Raise `OSError` if it is missing or not a regular file."""
        store, path = self._store(location)
        return store.version(path)

    def open(self, location: str) -> BinaryIO:
        """Open a file as a seekable binary stream."""
        store, path = self._store(location)
        return store.open(path)

    def read(
        self, location: str, expected_version: FileVersion, start: int, length: int
    ) -> bytes:
        """Read a byte range. Raise `OSError` if the file no longer matches `expected_version`."""
        with self.open(location) as stream:
            stream.seek(start)
            content = stream.read(length)
        if len(content) != length or self.version(location) != expected_version:
            raise OSError(f"{location} changed while it was read.")
        return content

    def _store(
        self, location: str
    ) -> tuple[_MountedFileSystem | _RemoteFileSystem, str]:
        root, path = _split_url(self.url(location))
        if root not in self._clients:
            try:
                self._clients[root] = (
                    _MountedFileSystem()
                    if root.lower().startswith("file:")
                    else _RemoteFileSystem(root)
                )
            except (OSError, pa.ArrowException):
                self._clients[root] = None
        if self._clients[root] is None:
            raise NoClientError(f"Tasks have no client for {root}.")
        return self._clients[root], path


def iter_http_parts(url: str, part_bytes: int) -> Iterator[tuple[bytes, bool]]:
    """Stream an HTTP response as `(part, is_last)` pairs. Raise `OSError` if the response is truncated."""
    try:
        response = urlopen(url, timeout=_TIMEOUT_SECONDS)
    except HTTPError as error:
        raise (FileNotFoundError if error.code in (404, 410) else OSError)(
            str(error)
        ) from error
    with response:
        part, bytes_received, content_length = (
            response.read(part_bytes),
            0,
            response.headers.get("Content-Length"),
        )
        while next_part := response.read(part_bytes):
            yield part, False
            part, bytes_received = next_part, bytes_received + len(part)
        if content_length and int(content_length) != bytes_received + len(part):
            raise OSError(
                f"{url} ended after {bytes_received + len(part)} of {content_length} bytes."
            )
        yield part, True


class _MountedFileSystem:
    """A file system mounted on every node. File names are raw bytes and may not be valid UTF-8."""

    def entries(self, path: str) -> Iterator[tuple[bytes, bool]]:
        with os.scandir(unquote_to_bytes(path)) as dir_entries:
            yield from (
                (entry.name, entry.is_dir(follow_symlinks=False))
                for entry in dir_entries
            )

    def version(self, path: str) -> FileVersion:
        file_stat = os.stat(unquote_to_bytes(path))
        if not stat.S_ISREG(file_stat.st_mode):
            raise OSError(
                f"{unquote(path)} is neither a file nor a folder that could be listed."
            )
        return FileVersion(file_stat.st_size, file_stat.st_mtime_ns)

    def open(self, path: str) -> BinaryIO:
        return open(unquote_to_bytes(path), "rb")


class _RemoteFileSystem:
    def __init__(self, root: str) -> None:
        self._client, self._top = fs.FileSystem.from_uri(f"{root}/")
        self._client.get_file_info(self._top)

    def entries(self, path: str) -> Iterator[tuple[bytes, bool]]:
        file_infos = self._client.get_file_info(fs.FileSelector(self._inside(path)))
        return (
            (entry.base_name.encode(), entry.type == fs.FileType.Directory)
            for entry in file_infos
        )

    def version(self, path: str) -> FileVersion:
        info = self._client.get_file_info(self._inside(path))
        if not info.is_file:
            raise (FileNotFoundError if info.type == fs.FileType.NotFound else OSError)(
                f"{info.path} is no file."
            )
        return FileVersion(info.size, info.mtime_ns)

    def open(self, path: str) -> BinaryIO:
        return self._client.open_input_file(self._inside(path))

    def _inside(self, path: str) -> str:
        return self._top.rstrip("/") + unquote(path)


def _split_url(url: str) -> tuple[str, str]:
    scheme, host, path = re.fullmatch(r"(?s)([^:]*):(?://([^/]*))?(.*)", url).groups("")
    return f"{scheme}://{host}", path or "/"
