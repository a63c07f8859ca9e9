"""File sinks. Each write overwrites the previous output, so jobs are safe to rerun.

Spark deletes a directory's contents on overwrite. To prevent data loss from a mistyped path,
a write is rejected if the directory contains anything other than recognized output files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from patronlake import storage

# Metadata files that this library adds to an output directory.
COMMIT_MARKER = "_COMMITTED"
RECEIPT_FILE = "_RECEIPT.json"

# Match those files, Spark's part files and markers, their checksums, and staging directories.
_OUTPUT_FILE_PATTERN = (
    rf"part-\d{{5,}}[-.].*|_SUCCESS|{COMMIT_MARKER}|{re.escape(RECEIPT_FILE)}"
)
_OUTPUT_NAME_RE = re.compile(
    rf"{_OUTPUT_FILE_PATTERN}|\.({_OUTPUT_FILE_PATTERN})\.crc|_temporary|\.spark-staging-.*"
)

# Standard CSV, with doubled quotes. Spark trims whitespace by default, but it matters in ids.
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_CSV_OPTIONS = _CSV_DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class UnsafeOutputError(ValueError):
    """Raised when writing to a path would delete something other than a previous output."""


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``UnsafeOutputError`` if any two input or output paths are equal or nested."""
    for first, second in combinations(paths, 2):
        if storage.paths_overlap(spark, first, second):
            raise UnsafeOutputError(f"{first} and {second} must be separate folders")


def write_parquet(rows: DataFrame, path: str, **options: object) -> None:
    """Overwrite a Parquet directory."""
    _get_overwrite_writer(rows, path).options(**options).parquet(path)


def write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and read it back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a CSV directory. Every file has a header, and file names follow partition order."""
    _get_overwrite_writer(rows, path).csv(path, **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV output back losslessly, preserving embedded newlines and empty strings."""
    return spark.read.csv(
        path, schema, multiLine="string" in schema, nullValue="\0", **_CSV_DIALECT
    )


def write_partitioned_csv(
    rows: DataFrame, path: str, column: str, values: Iterable[str]
) -> None:
    """Overwrite a CSV directory with one ``column=value`` partition for each of ``values``.

    Empty partitions get a header-only file, so readers can rely on their directories existing.
    """
    _get_overwrite_writer(rows, path, f"{column}=").partitionBy(column).csv(
        path, **_CSV_OPTIONS
    )
    written_names = storage.list_names(rows.sparkSession, path)
    for partition_name in (f"{column}={value}" for value in values):
        if partition_name not in written_names:
            write_csv(rows.drop(column).filter("false"), f"{path}/{partition_name}")


def write_text(lines: DataFrame, path: str) -> None:
    """Overwrite a directory of text files with the single string column of ``lines``."""
    _get_overwrite_writer(lines, path).text(path)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: Iterable,
    file_format: str = "parquet",
) -> None:
    """Overwrite the ``column=value`` partition for each of ``values``, leaving the others intact.

    Partitions without rows are overwritten with an empty output, so no stale data remains.
    """
    spark = rows.sparkSession
    options = _CSV_OPTIONS if file_format == "csv" else {}
    partition_dirs = [f"{path}/{column}={value}" for value in values]
    previous_listings = [
        _check_existing_output(spark, directory) for directory in partition_dirs
    ]
    rows.write.save(
        path,
        file_format,
        "overwrite",
        column,
        partitionOverwriteMode="dynamic",
        **options,
    )
    for directory, previous_names in zip(partition_dirs, previous_listings):
        # Each write generates new file names, so an unchanged listing means no rows were written.
        if storage.list_names(spark, directory) == previous_names:
            _get_overwrite_writer(rows.drop(column).filter("false"), directory).save(
                directory, file_format, **options
            )


def _get_overwrite_writer(
    rows: DataFrame, path: str, *allowed_prefixes: str
) -> DataFrameWriter:
    _check_existing_output(rows.sparkSession, path, *allowed_prefixes)
    return rows.write.mode("overwrite")


def _check_existing_output(
    spark: SparkSession, path: str, *allowed_prefixes: str
) -> list[str]:
    """Check that a directory is safe to overwrite and return the names of its entries."""
    names = storage.list_names(spark, path)
    for name in names:
        if not (_OUTPUT_NAME_RE.fullmatch(name) or name.startswith(allowed_prefixes)):
            raise UnsafeOutputError(
                f"{path} holds {name}, which is not from an earlier output"
            )
    return names
