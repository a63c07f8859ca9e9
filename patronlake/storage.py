"""File utilities for any file system that Spark supports: local, HDFS or object storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or [] if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, directory or Spark-style glob pattern."""
    fs, hadoop_path = _locate(spark, path)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a glob such as ``folder/*.parquet``."""
    fs, hadoop_path = _locate(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths, once fully qualified, are equal or one contains the other."""
    resolved = (_locate(spark, path) for path in (first, second))
    uris = (fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved)
    shorter, longer = sorted((f"{uri.rstrip('/')}/" for uri in uris), key=len)
    return longer.startswith(shorter)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark would and return an unescaped ``scheme://authority/path`` URI."""
    fs, hadoop_path = _locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def next_file_number(spark: SparkSession, folder: str) -> int:
    """Return the highest numeric file name in a directory plus one, or 0 if there is none."""
    return max(
        (int(name) + 1 for name in list_names(spark, folder) if name.isdigit()),
        default=0,
    )


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a completion marker."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
