"""Split a zip archive into members that can be distributed and processed independently.

``zipfile`` reads the central directory, validates headers and decompresses. Only decryption is
handled separately, because decrypting members in batches is much faster than one at a time.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO, TypedDict
from zipfile import ZipExtFile, ZipFile, ZipInfo

from patronlake.sources.stored_files import StorageError
from patronlake.sources.zip_cipher import DecryptingReader, decrypt_payloads

OK = "ok"
NOT_ZIP = "not_zip"
UNREADABLE = "unreadable"

# Longer lines are too large for a task to parse, so their member is treated as unreadable.
MAX_LINE_BYTES = 256 << 20

# Sizes, signatures and flags of the zip format.
_END_SIGNATURE = b"PK\x05\x06"
_END_SIZE = 22
_MAX_COMMENT = 0xFFFF
_HEADER_SIZE, _HEADER_LENGTHS = 30, "<26x2H"
_ENCRYPTED, _STREAMED = 0x1, 0x8
_CIPHER_HEADER = 12

_BLOCK_SIZE = 1 << 19

MEMBER_TYPE = """struct<name: string, method: int, crc: bigint, size: bigint, check_byte: int,
                        offset: bigint, packed_size: bigint, packed: binary>"""


class ZipMember(TypedDict):
    """A file in a zip archive. ``check_byte`` is None unless it is encrypted.

    The compressed data starts at ``offset`` in the archive and is held in ``packed`` once fetched.
    """

    name: str
    method: int
    crc: int
    size: int
    check_byte: int | None
    offset: int
    packed_size: int
    packed: bytes | None


class UnreadableZipError(Exception):
    """A zip is damaged or has another password."""


def read_members(file: BinaryIO) -> tuple[str, list[ZipMember]]:
    """Return the archive's status, based on its headers only, and its non-directory members."""
    size = file.seek(0, io.SEEK_END)
    file.seek(max(size - _END_SIZE - _MAX_COMMENT, 0))
    tail = file.read()
    if not 0 <= tail.find(_END_SIGNATURE) <= len(tail) - _END_SIZE:
        return NOT_ZIP, []
    try:
        with _translate_zip_errors():
            archive = ZipFile(file)
            entries = (entry for entry in archive.infolist() if not entry.is_dir())
            return OK, [_build_member(archive, entry, size) for entry in entries]
    except UnreadableZipError:
        return UNREADABLE, []


def fetch_member(member: ZipMember, file: BinaryIO) -> ZipMember:
    """Return a copy of the member with its compressed data loaded into ``packed``."""
    file.seek(member["offset"])
    return member | {"packed": file.read(member["packed_size"])}


def decrypt_members(members: Sequence[ZipMember], password: bytes) -> None:
    """Decrypt fetched members in place. Those whose header shows another password are skipped."""
    encrypted = [
        m for m in members if m["check_byte"] is not None and m["packed"] is not None
    ]
    headers = decrypt_payloads(
        [member["packed"][:_CIPHER_HEADER] for member in encrypted], password
    )
    matched = [
        member
        for member, header in zip(encrypted, headers)
        if _matches_check_byte(member, header)
    ]
    for member, decrypted in zip(
        matched, decrypt_payloads([m["packed"] for m in matched], password)
    ):
        packed = bytes(decrypted[_CIPHER_HEADER:])
        member.update(check_byte=None, packed=packed, packed_size=len(packed))


def text_blocks(
    member: ZipMember, packed: BinaryIO, password: bytes
) -> Iterator[bytes]:
    """Decompress a member from the ``packed`` stream, yielding blocks of complete lines.

    Raises ``UnreadableZipError`` as soon as corruption is detected, which may not be until the
    final CRC check.
    """
    entry = ZipInfo(member["name"])
    entry.compress_type, entry.compress_size = member["method"], member["packed_size"]
    entry.file_size, entry.CRC = member["size"], member["crc"]
    if member["check_byte"] is not None:
        packed = DecryptingReader(packed, password)
        entry.compress_size -= _CIPHER_HEADER
        if not _matches_check_byte(member, packed.read(_CIPHER_HEADER)):
            raise UnreadableZipError(f"{member['name']} has another password")
    with _translate_zip_errors(), io.BufferedReader(
        ZipExtFile(packed, "r", entry)
    ) as reader:
        while block := reader.read(_BLOCK_SIZE):
            rest_of_line = reader.readline(MAX_LINE_BYTES)
            if len(rest_of_line) == MAX_LINE_BYTES:
                raise UnreadableZipError(f"{member['name']} is not made of lines")
            yield block + rest_of_line


def iter_line_blocks(blocks: Iterable[bytes]) -> Iterator[tuple[int, list[str]]]:
    """Yield each block's starting line number and lines. Only LF and CRLF terminate a line."""
    line_no = 1
    for block in blocks:
        lines = (
            block.decode(errors="replace")
            .replace("\r\n", "\n")
            .removesuffix("\n")
            .split("\n")
        )
        yield line_no, lines
        line_no += len(lines)


@contextmanager
def _translate_zip_errors() -> Iterator[None]:
    """Re-raise exceptions as ``UnreadableZipError``, except for memory and storage errors.

    A corrupt archive can raise almost any exception type, depending on which byte is affected.
    """
    try:
        yield
    except (MemoryError, StorageError):
        raise
    except Exception as exc:
        raise UnreadableZipError(exc) from exc


def _build_member(archive: ZipFile, entry: ZipInfo, archive_size: int) -> ZipMember:
    check_byte = _get_check_byte(entry)
    # Clear the encryption flag so zipfile can validate the header without the password.
    entry.flag_bits &= ~_ENCRYPTED
    archive.open(entry).close()
    archive.fp.seek(entry.header_offset)
    name_and_extra_size = sum(
        struct.unpack(_HEADER_LENGTHS, archive.fp.read(_HEADER_SIZE))
    )
    return ZipMember(
        name=entry.orig_filename,
        method=entry.compress_type,
        crc=entry.CRC,
        size=min(entry.file_size, 2**63 - 1),
        check_byte=check_byte,
        offset=entry.header_offset + _HEADER_SIZE + name_and_extra_size,
        packed_size=min(entry.compress_size, archive_size),
        packed=None,
    )


def _get_check_byte(entry: ZipInfo) -> int | None:
    """Return the expected last byte of the decrypted cipher header, or None if not encrypted."""
    if not entry.flag_bits & _ENCRYPTED:
        return None
    hour, minute = entry.date_time[3:5]
    return hour << 3 | minute >> 3 if entry.flag_bits & _STREAMED else entry.CRC >> 24


def _matches_check_byte(member: ZipMember, header: bytes) -> bool:
    return len(header) == _CIPHER_HEADER and header[-1] == member["check_byte"]
