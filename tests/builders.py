"""Test data builders. All customers, passwords and corrupt files are synthetic."""

import io
import json
import struct
import zipfile
import zlib
from datetime import datetime, timedelta

from pyspark.sql.types import StructType

from patronlake import schema
from patronlake.sources.archives import derive_password
from patronlake.workspace import create_small_df

# Dummy password for tests; not a secret.
PASSWORD = "made-up-for-tests"
# Published password for the synthetic sample exports; also not a secret.
SAMPLE_PASSWORD = derive_password("open-sample-exports")

LANDED_SCHEMA = f"{schema.ARCHIVE_SCHEMA}, file_size bigint"

START = datetime(2024, 3, 9, 22, 0)


def record(customer_id=1, **values):
    """Build a complete customer record with one order, placed ten days (240 hours) ago."""
    defaults = dict.fromkeys(schema.RECORD_FIELDS, 0) | dict.fromkeys(
        schema.DOUBLE_FIELDS, 0.0
    )
    return defaults | {
        "customer_id": customer_id,
        "days_since_first_order": 10,
        "days_since_last_order": 240,
        "is_newsletter_subscriber": "Y",
        "orders": 1,
        "items": 1,
        "revenue": 10.0,
        **values,
    }


def record_with_order_ages(first_age, last_age, customer_id=1, **values):
    """Build a record with the given first and last order ages."""
    return record(
        customer_id,
        days_since_first_order=first_age,
        days_since_last_order=last_age,
        **values,
    )


def update(update_id, customer_id, hour=0, **values):
    """Build a customer update exported and received ``hour`` hours after ``START``."""
    timestamp = START + timedelta(hours=hour)
    metadata = {
        "update_id": update_id,
        "exported_at": timestamp,
        "received_at": timestamp,
    }
    return record(customer_id, **{**metadata, "source_system": "shop", **values})


def make_line_rows(lines, file_name="export.json", first_id=1):
    """Build rows for the lines table from the lines of one file."""
    return [
        {
            "line_id": first_id + index,
            "file_name": file_name,
            "line_no": index + 1,
            "received_at": START + timedelta(minutes=first_id),
            "line_text": text,
        }
        for index, text in enumerate(lines)
    ]


def make_series_rows(exports):
    """Build rows for the export series table from a mapping of export numbers to lines."""
    lines = [
        (export_no, text)
        for export_no, export_lines in exports.items()
        for text in export_lines
    ]
    return [
        {
            "line_id": line_id,
            "export_no": export_no,
            "received_at": START,
            "line_text": text,
        }
        for line_id, (export_no, text) in enumerate(lines)
    ]


def create_df(spark, rows, table_schema=schema.BRONZE_SCHEMA):
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    columns = StructType.fromDDL(table_schema).names
    return create_small_df(
        spark, [[row.get(name) for name in columns] for row in rows], table_schema
    )


def to_json_lines(*records):
    """Serialize records as JSON Lines."""
    return "".join(json.dumps(row) + "\n" for row in records)


def make_zip(members, password=PASSWORD, method=zipfile.ZIP_DEFLATED, streamed=False):
    """Build a zip from a name-to-text mapping, using ZipCrypto unless ``password`` is None.

    The standard library can read ZipCrypto but not write it, so the bytes are assembled manually.
    """
    body = io.BytesIO()
    directory = io.BytesIO()
    dos_time = 0x7B2F
    for name, text in members.items():
        plaintext, name = text.encode(), name.encode()
        checksum = zlib.crc32(plaintext)
        flags = 0x800 | 0x8 * streamed
        data = (
            zlib.compress(plaintext)[2:-4]
            if method == zipfile.ZIP_DEFLATED
            else plaintext
        )
        if password is not None and not name.endswith(b"/"):
            check_byte = dos_time >> 8 if streamed else checksum >> 24
            data = _encrypt(bytes([*range(11), check_byte]) + data, password)
            flags = flags | 0x1
        crc_and_sizes = (checksum, len(data), len(plaintext), len(name), 0)
        header = struct.pack(
            "<5H3L2H", 20, flags, method, dos_time, 0x21, *crc_and_sizes
        )
        directory_fields = struct.pack("<3H2L", 0, 0, 0, 0, body.tell())
        directory.write(b"PK\x01\x02\x14\x00" + header + directory_fields + name)
        body.write(b"PK\x03\x04" + header + name + data)
    count = len(members)
    end_record = struct.pack(
        "<4H2LH", 0, 0, count, count, directory.tell(), body.tell(), 0
    )
    return body.getvalue() + directory.getvalue() + b"PK\x05\x06" + end_record


def _encrypt(plaintext, password):
    keys = [0x12345678, 0x23456789, 0x34567890]

    def update_crc(value, byte):
        return zlib.crc32(bytes([byte]), value ^ 0xFFFFFFFF) ^ 0xFFFFFFFF

    def encrypt_byte(byte):
        keystream_seed = keys[2] | 2
        keys[0] = update_crc(keys[0], byte)
        keys[1] = ((keys[1] + keys[0] % 256) * 134775813 + 1) % 2**32
        keys[2] = update_crc(keys[2], keys[1] >> 24)
        return byte ^ (keystream_seed * (keystream_seed ^ 1) >> 8) % 256

    return bytes(map(encrypt_byte, password.encode() + plaintext))[-len(plaintext) :]


def flip_byte(content, offset):
    """Return a copy of ``content`` with the byte at ``offset`` corrupted."""
    return content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]


def make_archive_rows(*contents):
    """Build rows for the archives table, received an hour apart, with IDs starting at 1."""
    return [
        {
            "archive_id": index + 1,
            "file_name": "upload.zip",
            "received_at": START + timedelta(hours=index),
            "file_size": len(content),
            "file_bytes": content,
        }
        for index, content in enumerate(contents)
    ]
