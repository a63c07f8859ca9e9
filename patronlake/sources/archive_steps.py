"""Executor-side archive processing steps, each a generator over rows represented as dictionaries.

Each file row holds either the content in ``file_bytes`` or a ``file_path`` to read it from.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from patronlake.sources import zip_files
from patronlake.sources.stored_files import FileSystemCache
from patronlake.sources.zip_files import OK, UNREADABLE, ZipMember, UnreadableZipError

# A task processes about this many compressed bytes at once and buffers up to twice as much text.
HELD_BYTES = 32 << 20

Rows = Iterable[dict]


class ArchiveSteps:
    """Processing steps for archives that share a password."""

    def __init__(self, password: str = ""):
        self._password = password.encode()
        self._stores = FileSystemCache()

    def digest(self, files: Rows) -> Iterator[dict]:
        """Add the SHA-256 ``digest`` of each file's content."""
        for file in files:
            digest = hashlib.sha256()
            with self._content(file) as content:
                while block := content.read(1 << 20):
                    digest.update(block)
            yield file | {"digest": digest.hexdigest()}

    def open(self, files: Rows) -> Iterator[dict]:
        """Add each file's ``status`` and its compressed ``members``."""
        for file in files:
            with self._content(file) as content:
                status, members = zip_files.read_members(content)
                members = [
                    zip_files.fetch_member(member, content) for member in members
                ]
            yield file | {"status": status, "members": members}

    def take_apart(self, files: Rows) -> Iterator[dict]:
        """Like ``open``, but yield one row per member, with its index in ``place``.

        Member data is not loaded for files referenced by path.
        """
        for file in files:
            with self._content(file) as content:
                status, members = zip_files.read_members(content)
                for index, member in enumerate(members):
                    if "file_bytes" in file:
                        member = zip_files.fetch_member(member, content)
                    yield file | {"status": status, "place": index, "members": [member]}
            if not members:
                yield file | {"status": status, "place": 0, "members": []}

    def fetch(self, member_rows: Rows) -> Iterator[dict]:
        """Load the members that ``take_apart`` deferred, if they fit in memory."""
        for row in member_rows:
            for member in row["members"]:
                if member["packed"] is None and member["packed_size"] <= HELD_BYTES:
                    with self._content(row) as content:
                        member.update(zip_files.fetch_member(member, content))
            yield row

    def decrypt(self, files: Rows) -> Iterator[dict]:
        """Decrypt members in batches that span multiple files."""
        for batch in _batch_files(files):
            members = [member for file in batch for member in file["members"]]
            zip_files.decrypt_members(members, self._password)
            yield from batch

    def inflate(self, files: Rows) -> Iterator[dict]:
        """Yield one row per block of ``lines``. An invalid file ends with an error status row."""
        for file in files:
            if file["status"] != OK:
                yield file
            try:
                for member in file["members"]:
                    member_row = file | {"member_name": member["name"]}
                    for first_line_no, lines in zip_files.iter_line_blocks(
                        self._text(file, member)
                    ):
                        yield member_row | {
                            "first_line_no": first_line_no,
                            "lines": lines,
                        }
            except UnreadableZipError:
                yield file | {"status": UNREADABLE}

    def inflate_whole(self, files: Rows) -> Iterator[dict]:
        """Like ``inflate``, but yield no lines from an invalid file.

        Lines are buffered until every checksum is verified. Only files too large to buffer are
        decompressed twice.
        """
        for file in files:
            if sum(member["size"] for member in file["members"]) <= 2 * HELD_BYTES:
                blocks = list(self.inflate([file]))
                yield from [
                    block for block in blocks if block["status"] != OK
                ] or blocks
            else:
                [checked] = self.measure([file])
                yield from (
                    self.inflate([file]) if checked["status"] == OK else [checked]
                )

    def measure(self, files: Rows) -> Iterator[dict]:
        """Validate every member and add ``member_count`` and ``unpacked_bytes`` to valid files."""
        for file in files:
            try:
                sizes = [
                    sum(map(len, self._text(file, member)))
                    for member in file["members"]
                ]
            except UnreadableZipError:
                yield file | {"status": UNREADABLE}
            else:
                stats = {"member_count": len(sizes), "unpacked_bytes": sum(sizes)}
                yield file | stats if file["status"] == OK else file

    def _content(self, file: dict) -> BinaryIO:
        if "file_bytes" in file:
            return io.BytesIO(file["file_bytes"])
        return self._stores.open(file["file_path"])

    def _text(self, file: dict, member: ZipMember) -> Iterator[bytes]:
        if member["packed"] is not None:
            yield from zip_files.text_blocks(
                member, io.BytesIO(member["packed"]), self._password
            )
            return
        with self._content(file) as content:
            content.seek(member["offset"])
            yield from zip_files.text_blocks(member, content, self._password)


def _batch_files(files: Rows) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for file in files:
        batch.append(file)
        batch_bytes += sum(member["packed_size"] for member in file["members"])
        if batch_bytes >= HELD_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
