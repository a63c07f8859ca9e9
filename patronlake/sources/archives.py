"""Extract password-protected zip archives on the executors.

The functions take a DataFrame with one row per file: its length in ``file_size``, and either its
content in ``file_bytes`` or its URI in ``file_path``. The other columns must identify the file and
are passed through as lineage. File type is detected from content, never from the name. A file's
content or size never fails the job; problems are reported in its status instead.

Spark has no zip reader, so this is the only ingestion step that runs in Python. A regular file is
extracted by a single task. A file that would cause a straggler or not fit in memory is
repartitioned by member and streamed, then repartitioned by text block for downstream processing.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    nullif,
    nvl,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlake.operators.joins import fits_broadcast, join_small
from patronlake.sources import archive_steps, stored_files, zip_cipher, zip_files
from patronlake.sources.archive_steps import Rows, ArchiveSteps
from patronlake.sources.zip_files import MEMBER_TYPE, OK
from patronlake.workspace import pin

# Pickle these modules by value so that executors do not need the package installed.
for _module in (
    sys.modules[__name__],
    archive_steps,
    stored_files,
    zip_files,
    zip_cipher,
):
    cloudpickle.register_pickle_by_value(_module)

# Target compressed bytes per task. Zip data costs far more to process per byte than Parquet.
BYTES_PER_TASK = 32 << 20
# Files below the first threshold are never split across tasks; those above the second always are.
MIN_OVERSIZED_BYTES = 1 << 20
MAX_ORDINARY_BYTES = 256 << 20

_MAX_TASKS = 200_000
_ROWS_PER_BATCH = 32
_CONTENT_COLUMNS = (
    "file_bytes",
    "file_path",
    "file_size",
    "status",
    "place",
    "members",
)
_PART_SCHEMA = (
    f"file_path string, status string, place int, members array<{MEMBER_TYPE}>"
)
_BLOCK_SCHEMA = (
    "status string, member_name string, first_line_no bigint, lines array<string>"
)
_SIZE_SCHEMA = "status string, member_count bigint, unpacked_bytes bigint"

Step = Callable[[Rows], Iterator[dict]]


def derive_password(passphrase: str) -> str:
    """Derive the export password as the lowercase SHA-256 hex digest of a shared passphrase."""
    return hashlib.sha256(passphrase.encode()).hexdigest()


def add_digests(files: DataFrame) -> DataFrame:
    """Add ``digest``, a SHA-256 content hash that is independent of the file name."""
    if "file_bytes" in files.columns:
        return files.withColumn("digest", sha2("file_bytes", 256))
    balanced = _repartition_by_size(
        files, _compute_num_tasks(files, files.agg(F.sum("file_size")).first()[0])
    )
    return _map_partitions(
        balanced,
        [ArchiveSteps().digest],
        "file_size bigint, file_path string, digest string",
    )


def find_first_copies(files: DataFrame) -> DataFrame:
    """Return the ``first_copy_id`` per ``digest``: the earliest file by arrival time, then id."""
    earliest_id = F.min(struct("received_at", "archive_id"))["archive_id"]
    return files.groupBy("digest").agg(earliest_id.alias("first_copy_id"))


def unpack_lines(
    files: DataFrame, password: str, *, min_oversized_bytes: int = MIN_OVERSIZED_BYTES
) -> DataFrame:
    """Return one row per line: ``status`` 'ok', ``member_name``, ``line_no`` and ``line_text``.

    Extraction is all-or-nothing per archive. An invalid file produces a single row with no line
    and a status of 'not_zip' or 'unreadable'.
    """
    lineage_cols = _get_lineage_columns(files)
    steps = ArchiveSteps(password)
    regular, oversized, num_tasks = _split_by_size(files, min_oversized_bytes)
    blocks = _map_partitions(
        regular, [steps.open, steps.decrypt, steps.inflate_whole], _BLOCK_SCHEMA
    )
    if oversized is not None:
        members = _repartition_by_member(oversized, steps, num_tasks)
        member_blocks = pin(
            _map_partitions(
                members, [steps.fetch, steps.decrypt, steps.inflate], _BLOCK_SCHEMA
            )
        )
        invalid_files = pin(
            member_blocks.where(col("status") != OK)
            .select(*lineage_cols, "status")
            .distinct()
        )
        join = join_small if fits_broadcast(invalid_files) else DataFrame.join
        valid_blocks = join(member_blocks, invalid_files, lineage_cols, "anti")
        balanced = valid_blocks.repartition(
            num_tasks, *lineage_cols, "member_name", "first_line_no"
        )
        blocks = blocks.unionByName(balanced).unionByName(
            invalid_files, allowMissingColumns=True
        )
    return blocks.selectExpr(
        "*", "posexplode_outer(lines) AS (place, line_text)"
    ).selectExpr(
        *lineage_cols,
        "status",
        "member_name",
        "first_line_no + place AS line_no",
        "line_text",
    )


def inspect_files(
    files: DataFrame, password: str, *, min_oversized_bytes: int = MIN_OVERSIZED_BYTES
) -> DataFrame:
    """Return each file's ``status`` and, if it is 'ok', ``member_count`` and ``unpacked_bytes``."""
    lineage_cols = _get_lineage_columns(files)
    steps = ArchiveSteps(password)
    regular, oversized, num_tasks = _split_by_size(files, min_oversized_bytes)
    file_stats = _map_partitions(
        regular, [steps.open, steps.decrypt, steps.measure], _SIZE_SCHEMA
    )
    if oversized is None:
        return file_stats
    members = _repartition_by_member(oversized, steps, num_tasks)
    member_stats = _map_partitions(
        members, [steps.fetch, steps.decrypt, steps.measure], _SIZE_SCHEMA
    )
    error_status = F.max(nullif("status", lit(OK)))
    totals = (
        when(error_status.isNull(), F.sum(name))
        for name in ("member_count", "unpacked_bytes")
    )
    return file_stats.union(
        member_stats.groupBy(*lineage_cols).agg(nvl(error_status, lit(OK)), *totals)
    )


def _get_lineage_columns(files: DataFrame) -> list[str]:
    """Return the columns that identify a file."""
    return [name for name in files.columns if name not in _CONTENT_COLUMNS]


def _compute_num_tasks(files: DataFrame, total_bytes: int | None) -> int:
    required_tasks = min(math.ceil((total_bytes or 0) / BYTES_PER_TASK), _MAX_TASKS)
    return max(files.sparkSession.sparkContext.defaultParallelism, required_tasks)


def _split_by_size(
    files: DataFrame, min_bytes: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the regular files, the oversized files (or None) and the number of tasks to use.

    A file is oversized if it exceeds half of one core's share of the bytes or is too large for a
    task's memory. Regular files are shuffled only if the input partitions are skewed.
    """
    total_bytes, max_partition_bytes, max_file_bytes = (
        files.groupBy(spark_partition_id())
        .agg(F.sum("file_size").alias("split"), F.max("file_size").alias("file"))
        .agg(F.sum("split"), F.max("split"), F.max("file"))
        .collect()[0]
    )
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = _compute_num_tasks(files, total_bytes)
    if not total_bytes:
        return files, None, num_tasks
    threshold = min(max(min_bytes, total_bytes / num_cores / 2), MAX_ORDINARY_BYTES)
    regular, oversized = files, None
    if max_file_bytes > threshold:
        is_oversized = col("file_size") > threshold
        regular = files.where(~is_oversized)
        oversized = files.where(is_oversized)
    if max_partition_bytes > 2 * total_bytes / num_tasks:
        regular = _repartition_by_size(regular, num_tasks)
    return regular, oversized, num_tasks


def _repartition_by_size(files: DataFrame, num_tasks: int) -> DataFrame:
    """Distribute files round-robin, largest first, to roughly balance bytes across tasks."""
    partition_id = pmod(
        monotonically_increasing_id() + spark_partition_id(), lit(num_tasks)
    )
    sorted_files = files.sortWithinPartitions(
        desc("file_size"), *_get_lineage_columns(files)
    )
    return (
        sorted_files.withColumn("turn", partition_id.cast("int"))
        .repartitionById(num_tasks, "turn")
        .drop("turn")
    )


def _repartition_by_member(
    oversized: DataFrame, steps: ArchiveSteps, num_tasks: int
) -> DataFrame:
    """Distribute one row per member across tasks; a file without members keeps a single row."""
    start_partition = pmod(F.hash(*_get_lineage_columns(oversized)), lit(num_tasks))
    members = _map_partitions(oversized, [steps.take_apart], _PART_SCHEMA)
    return members.repartitionById(num_tasks, start_partition + col("place"))


def _map_partitions(
    files: DataFrame, steps: Sequence[Step], output_ddl: str
) -> DataFrame:
    """Apply ``steps`` to each batch of rows as dictionaries, preserving the lineage columns."""
    fields = (
        files.select(*_get_lineage_columns(files)).schema.fields
        + StructType.fromDDL(output_ddl).fields
    )
    schema = StructType(fields)
    return files.mapInArrow(partial(_run_steps, steps, to_arrow_schema(schema)), schema)


def _run_steps(
    steps: Sequence[Step], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for step in steps:
            rows = step(rows)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield from pa.Table.from_pylist(chunk, schema).to_batches()
