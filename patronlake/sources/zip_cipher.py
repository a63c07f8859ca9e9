"""Traditional zip (ZipCrypto) decryption, per section 6.1 of the .ZIP File Format Specification.

Each byte depends on the previous one, so a single member cannot be vectorised, and decrypting it
in Python costs more than the rest of ingestion combined. Members are independent of each other,
however, so numpy vectorises each step across members.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, MutableSequence, Sequence
from typing import BinaryIO

import numpy as np

# Cipher constants, and lookup tables for the CRC update and the keystream byte.
_FIRST_KEYS = (0x12345678, 0x23456789, 0x34567890)
_MULTIPLIER = 134775813
_CRC = [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)]
_PAD = bytes((((key | 2) * ((key | 2) ^ 1)) >> 8) & 0xFF for key in range(1 << 16))

# With fewer members than this, numpy's per-call overhead outweighs the speedup.
_MIN_TOGETHER = 32
_STRIDE = 256


class DecryptingReader:
    """A streaming decryptor for members too large to fit in memory."""

    def __init__(self, encrypted: BinaryIO, password: bytes):
        self._encrypted = encrypted
        self._keys = _derive_keys(password)

    def read(self, size: int) -> bytes:
        """Read and decrypt up to ``size`` bytes."""
        plain = bytearray()
        self._keys = _decrypt(self._encrypted.read(size), self._keys, plain)
        return bytes(plain)


def decrypt_payloads(payloads: Sequence[bytes], password: bytes) -> list[bytearray]:
    """Decrypt each payload from its start. A wrong password produces garbage, not an error."""
    plain = [bytearray() for _ in payloads]
    keys = np.full((len(payloads), 3), _derive_keys(password))
    tables = np.array(_CRC), np.frombuffer(_PAD, np.uint8)
    pending, offset = range(len(payloads)), 0
    while len(pending) >= _MIN_TOGETHER:
        chunks = b"".join(
            payloads[i][offset : offset + _STRIDE].ljust(_STRIDE) for i in pending
        )
        steps = np.frombuffer(chunks, np.uint8).reshape(-1, _STRIDE).T
        decrypted = []
        keys[pending] = np.transpose(
            _decrypt(steps, keys[pending].T, decrypted, *tables)
        )
        for i, chunk in zip(pending, np.stack(decrypted, axis=1)):
            plain[i] += chunk[: len(payloads[i]) - offset].tobytes()
        offset += _STRIDE
        pending = [i for i in pending if len(payloads[i]) > offset]
    for i in pending:
        _decrypt(payloads[i][offset:], keys[i].tolist(), plain[i])
    return plain


def _derive_keys(password: bytes) -> Sequence[int]:
    """Derive the cipher keys. They update on plaintext, so password bytes are encrypted first."""
    keys = _FIRST_KEYS
    for byte in password:
        keys = _decrypt([byte ^ _PAD[keys[2] & 0xFFFF]], keys, [])
    return keys


def _decrypt(
    steps: Iterable, keys: Sequence, plain: MutableSequence, crc=_CRC, pad=_PAD
) -> tuple:
    """Decrypt the ciphertext in ``steps``, append it to ``plain`` and return the updated keys.

    Each step and the three keys are either scalars or arrays with one element per member.
    """
    key0, key1, key2 = keys
    for byte in steps:
        byte = byte ^ pad[key2 & 0xFFFF]
        plain.append(byte)
        key0 = (key0 >> 8) ^ crc[(key0 & 0xFF) ^ byte]
        key1 = ((key1 + (key0 & 0xFF)) * _MULTIPLIER + 1) & 0xFFFFFFFF
        key2 = (key2 >> 8) ^ crc[(key2 & 0xFF) ^ (key1 >> 24)]
    return key0, key1, key2
