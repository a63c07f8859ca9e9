"""Pure Python reference implementations of ingestion steps that cannot be expressed in SQL."""

import io
import json
import zipfile
import zlib

from patronlake.schema import FIELD_TYPES, CORE_COLUMNS

_ALLOWED_TYPES = {"bigint": (int,), "double": (int, float), "string": (str,)}


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_line(text):
    """Parse a JSON line and return its status and records."""
    if not text.strip(" \t"):
        return "blank", []
    try:
        value = json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return "not_json", []
    objects = value if isinstance(value, list) else [value]
    if not all(isinstance(obj, dict) for obj in objects):
        return "not_records", []
    records = [{name: obj.get(name) for name in FIELD_TYPES} for obj in objects]
    for record in records:
        for name, data_type in FIELD_TYPES.items():
            if record[name] is not None:
                if type(record[name]) not in _ALLOWED_TYPES[data_type]:
                    return "wrong_type", []
                record[name] = _ALLOWED_TYPES[data_type][-1](record[name])
    return "good", records


def kept(record):
    """Return a record's core column values as a tuple."""
    return tuple(record.get(name) for name in CORE_COLUMNS)


def unzip(content, password):
    """Return an archive's status and a mapping of member names to their text."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "not_zip", {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = [name for name in archive.namelist() if not name.endswith("/")]
        return "ok", {
            name: archive.read(name, password.encode()).decode() for name in names
        }
    except (RuntimeError, zipfile.BadZipFile, zlib.error):
        return "unreadable", {}


def archive_lines(content, password):
    """Yield the member name, line number and text of each line in an archive."""
    for name, text in unzip(content, password)[1].items():
        lines = text.replace("\r\n", "\n").split("\n")
        for line_no, line in enumerate(lines if lines[-1] else lines[:-1], 1):
            yield name, line_no, line


def archive_rows(content, password):
    """Return the expected bronze rows for an archive."""
    lines = archive_lines(content, password)
    return [kept(record) for _, _, line in lines for record in parse_line(line)[1]]
