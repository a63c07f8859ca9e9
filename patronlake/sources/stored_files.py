"""List and open files by URI through Arrow, which works on executors and skips no files.

Spark's own readers skip empty files and names that start with a dot or an underscore, and cannot
pass more than 2 GB of a file to a task at once.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator

from pyarrow import NativeFile, RecordBatch
from pyarrow.fs import FileInfo, FileSelector, FileSystem

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 17
_BATCH_BYTES = 8 << 20


class StorageError(Exception):
    """A read failed in the storage layer. This does not imply that the file is corrupt."""


class FileSystemCache:
    """A cache of lazily created file system connections.

    URIs have the form ``scheme://authority/path``, with the path unescaped.
    """

    def __init__(self) -> None:
        self._connected: dict[str, tuple[FileSystem, str]] = {}

    def list(self, uri: str) -> Iterator[tuple[str, FileInfo]]:
        """Recursively list the URI and metadata of every file at or under ``uri``."""
        file_system, path = self._locate(uri)
        entries = [file_system.get_file_info(path)]
        if not entries[0].is_file:
            entries = file_system.get_file_info(FileSelector(path, recursive=True))
        return (
            (uri + file.path.removeprefix(path), file)
            for file in entries
            if file.is_file
        )

    def open(self, uri: str) -> io.BufferedReader:
        """Open a file as a seekable stream."""
        file_system, path = self._locate(uri)
        return io.BufferedReader(
            _StorageReader(file_system.open_input_file(path)), _BUFFER_BYTES
        )

    def _locate(self, uri: str) -> tuple[FileSystem, str]:
        scheme, _, rest = uri.partition("://")
        authority, _, path = rest.partition("/")
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self._connected:
            self._connected[root] = FileSystem.from_uri(root)
        file_system, base = self._connected[root]
        return file_system, f"{base.rstrip('/')}/{path}"


def text_lines(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
    """Read each ``file_path`` as one binary ``value`` per line, split like Spark's text reader."""
    fs_cache = FileSystemCache()
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        with fs_cache.open(uri) as file:
            if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
                file.seek(0)
            while lines := file.readlines(_BATCH_BYTES):
                values = [line.removesuffix(b"\n") for line in lines]
                yield RecordBatch.from_pydict(
                    {"file_path": [uri] * len(values), "value": values}
                )


class _StorageReader(io.RawIOBase):
    """A reader that raises ``StorageError`` to distinguish I/O failures from corrupt content."""

    def __init__(self, file: NativeFile):
        self._file, self._place = file, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = max(offset + (0, self._place, self._file.size())[whence], 0)
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._file.size() - self._place)
        try:
            data = self._file.read_at(read_size, self._place) if read_size > 0 else b""
        except OSError as exc:
            raise StorageError(exc) from exc
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()
