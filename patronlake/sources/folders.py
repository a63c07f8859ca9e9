"""Batch and streaming readers for landing folders of archives, JSON Lines or Parquet.

Spark's readers skip names that start with a dot or an underscore. Batch loads of archives or JSON
Lines include those files. Streams do not, because uploads use such names to stay hidden until
they are complete and renamed.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from patronlake import storage
from patronlake.operators.partitions import ensure_parallelism
from patronlake.sources import stored_files
from patronlake.sources.stored_files import FileSystemCache, text_lines
from patronlake.workspace import create_small_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(stored_files)

# Streams process a backlog in micro-batches of this size, so a failure costs at most one batch.
BATCH_BYTES = 64 << 30

# Relative paths that Spark's readers skip, and metadata or temporary files from its writers.
_SKIPPED_PATH_RE = re.compile(
    r"/\.|/_[^/=]*$|/_(?!(common_)?metadata)[^/=]*/|\._COPYING_(/|$)"
)
_METADATA_PATH_RE = re.compile(
    r"/(_SUCCESS|\.[^/]*\.crc)$|/(_temporary|[._]spark[-_][^/]*)/"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": "string",
        "file_path": "string",
        "file_size": "int64",
        "millis": "int64",
    }
)


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, including empty and hidden files, without opening any.

    The columns are ``archive_id``, ``file_name`` relative to the folder, ``received_at`` in UTC,
    ``file_size`` and ``file_path``. The id is a hash of name, size and modification time, so it is
    stable across runs and changes when the file is replaced.
    """
    folder = storage.resolve_uri(spark, path)
    files = [
        (
            uri[len(folder) :].lstrip("/") or file.base_name,
            uri,
            file.size,
            file.mtime_ns // 10**6,
        )
        for uri, file in FileSystemCache().list(folder)
    ]
    listing = (
        pa.table(list(zip(*files)), schema=_LISTING_SCHEMA)
        if files
        else _LISTING_SCHEMA.empty_table()
    )
    return spark.createDataFrame(listing).selectExpr(
        "xxhash64(file_name, file_size, millis) AS archive_id",
        "file_name",
        f"timestampadd(MILLISECOND, millis, {_EPOCH}) AS received_at",
        "file_size",
        "file_path",
    )


def read_json_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line, with ``file_name`` and ``line_text``. Only LF and CRLF end a line.

    Lines are not numbered because large files are split across tasks. A file that Spark would
    skip because of its name is streamed by a single task instead. Only Spark's own markers,
    checksums and uncommitted writes are excluded.
    """
    lines = _read_lines(spark.read, path)
    skipped_paths = _list_skipped_files(spark, path)
    if not skipped_paths:
        return lines
    files = ensure_parallelism(
        create_small_df(spark, zip(skipped_paths), "file_path string"), "file_path"
    )
    extra_lines = files.mapInArrow(text_lines, "file_path string, value binary")
    return lines.union(
        _strip_trailing_cr(
            extra_lines.selectExpr("file_path", "string(value) AS value")
        )
    )


def stream_json_folder(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from files as they arrive, with the same schema as ``read_json_folder``."""
    return _read_lines(_create_stream_reader(spark, batch_bytes), path)


def stream_parquet_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files as they arrive anywhere under ``path``."""
    return (
        _create_stream_reader(spark, batch_bytes)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, *, is_open: bool = True
) -> DataFrame:
    """Stream a Parquet table stored as a single file, a folder or a partitioned folder.

    If ``is_open`` is false, the stream matches no files. It can be enabled on a later restart.
    """
    if storage.is_file(spark, path):
        # Spark can only stream folders and glob patterns.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    reader = _create_stream_reader(spark, BATCH_BYTES).schema(schema)
    stream = reader.parquet(path, pathGlobFilter="*" if is_open else "_none")
    return stream.select(*StructType.fromDDL(schema).names)


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default, Spark ignores late-arriving files more than a week older than the newest one.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def _list_skipped_files(spark: SparkSession, path: str) -> list[str]:
    """List the data files under a folder that Spark skips. A glob pattern returns none."""
    if not storage.exists(spark, path):
        return []
    folder = storage.resolve_uri(spark, path)
    names = (uri.removeprefix(folder) for uri, _ in FileSystemCache().list(folder))
    return [
        folder + n
        for n in names
        if _SKIPPED_PATH_RE.search(n) and not _METADATA_PATH_RE.search(n)
    ]


def _read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return _strip_trailing_cr(lines.select("_metadata.file_path", "value"))


def _strip_trailing_cr(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "file_path AS file_name",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
