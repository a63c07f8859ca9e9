"""Incrementally ingest new archives into bronze with exactly-once semantics.

Every run that finds new files writes a ``run=N`` partition to ``bronze``, ``quarantine`` and
``ledger``, followed by an empty commit marker in ``commits``. Only committed runs are read. A
failed run leaves no marker, so the next run reuses its number and overwrites its partial output.

New files are detected from the file listing alone, so processed files are never reopened.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp_ntz

from patronlake import storage
from patronlake.jobs.bronze import (
    TextIdsError,
    select_bronze_rows,
    needs_text_ids,
    flatten_parsed_lines,
    parse_archives,
    select_quarantine_rows,
    build_bronze_report,
)
from patronlake.operators.joins import MAX_BROADCAST_ROWS, join_small
from patronlake.operators.missing import report_missing_values
from patronlake.schema import build_ddl, get_layer_columns, require_record_fields
from patronlake.sinks.files import (
    require_disjoint_paths,
    write_and_read_parquet,
    write_parquet,
)
from patronlake.sources.archives import find_first_copies, add_digests
from patronlake.sources.folders import read_landing_folder
from patronlake.sources.tables import COMMITS_FOLDER
from patronlake.workspace import cached, pin, run_concurrently, create_small_df

log = logging.getLogger(__name__)

_FILE_KEY_COLUMNS = ["archive_id", "file_name", "received_at"]
_LEDGER_SCHEMA = (
    "archive_id bigint, file_name string, received_at timestamp_ntz, digest string"
)
_QUARANTINE_SCHEMA = (
    "archive_id bigint, file_name string, member_name string, line_no bigint, "
    "reason string, line_text string"
)


@dataclass(frozen=True)
class IncrementalBronze:
    """An incrementally loaded bronze layer stored under ``path``.

    ``extra_fields`` and ``text_ids`` work as in ``BronzeOptions`` and must not change between runs.
    A backlog larger than ``files_per_run`` is split across runs, so its ids are safe to broadcast.
    """

    spark: SparkSession
    path: str
    extra_fields: Sequence[str] = ()
    text_ids: bool = False
    files_per_run: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        require_record_fields(self.extra_fields)

    def rows(self) -> DataFrame:
        """Return the committed bronze rows, each with the ``archive_id`` of its source file."""
        id_type = "string" if self.text_ids else "bigint"
        fields = build_ddl(get_layer_columns(self.extra_fields), customer_id=id_type)
        return self._committed("bronze", f"archive_id bigint, {fields}")

    def quarantine(self) -> DataFrame:
        """Return the invalid lines and unusable files quarantined by committed runs."""
        return self._committed("quarantine", _QUARANTINE_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return every processed file with its content digest, including skipped duplicates."""
        return self._committed("ledger", _LEDGER_SCHEMA)

    def load_folder(self, input_path: str, password: str) -> int:
        """Ingest the new files in a landing folder; see ``load``."""
        require_disjoint_paths(self.spark, input_path, self.path)
        return self.load(read_landing_folder(self.spark, input_path), password)

    def load(self, files_df: DataFrame, password: str) -> int:
        """Ingest the files in ``files_df`` that are not in the ledger and return their count.

        A file with previously seen content is recorded in the ledger but not extracted.
        """
        file_counts = [self._load_earliest(files_df, password)]
        while file_counts[-1] == self.files_per_run:
            file_counts.append(self._load_earliest(files_df, password))
        return sum(file_counts)

    def _load_earliest(self, files_df: DataFrame, password: str) -> int:
        run_number = self._next_run()
        ledger_df = self.ledger()
        unprocessed_df = files_df.select(*_FILE_KEY_COLUMNS).join(
            ledger_df, _FILE_KEY_COLUMNS, "anti"
        )
        sort_keys_df = unprocessed_df.select("received_at", "archive_id")
        batch_df = pin(
            sort_keys_df.orderBy(*sort_keys_df.columns).limit(self.files_per_run)
        )
        file_count, *time_range = batch_df.selectExpr(
            "count(*)", "string(min(received_at))", "string(max(received_at))"
        ).first()
        if file_count == 0:
            return 0
        # When the source is a table, predicate pushdown can skip whole row groups.
        in_range_df = files_df.filter(
            col("received_at").between(*map(_timestamp_literal, time_range))
        )
        digests_df = add_digests(_filter_files(in_range_df, batch_df)).select(
            *_FILE_KEY_COLUMNS, "digest"
        )
        entries_df = write_and_read_parquet(
            digests_df, self._folder("ledger", run_number)
        )
        deduplicated_df = find_first_copies(entries_df).join(
            ledger_df.select("digest").distinct(), "digest", "anti"
        )
        archive_ids_df = pin(deduplicated_df.selectExpr("first_copy_id AS archive_id"))
        self._unpack(
            _filter_files(in_range_df, archive_ids_df).drop("received_at"),
            password,
            run_number,
        )
        storage.write_note(self.spark, f"{self.path}/{COMMITS_FOLDER}/{run_number}")
        return file_count

    def _unpack(self, files_df: DataFrame, password: str, run_number: int) -> None:
        parsed_df = parse_archives(files_df, password, text_ids=self.text_ids)
        with cached(
            flatten_parsed_lines(
                parsed_df, "archive_id", extra_fields=self.extra_fields
            )
        ) as flat_df:
            # Materialise the cache first, or each write might extract the files on its own executors.
            report = build_bronze_report(flat_df)
            if needs_text_ids(flat_df, report):
                # Fail only on the first run, so one file with text ids cannot block an existing layer.
                if run_number == 0:
                    raise TextIdsError
                log.warning("run %d: %s", run_number, TextIdsError())
            run_concurrently(
                self.spark,
                lambda: write_parquet(
                    select_bronze_rows(flat_df, "archive_id"),
                    self._folder("bronze", run_number),
                ),
                lambda: write_parquet(
                    select_quarantine_rows(flat_df),
                    self._folder("quarantine", run_number),
                ),
            )
        report_missing_values(report.null_counts)
        if report.quarantined:
            log.warning("run %d quarantined %s", run_number, report.quarantined)
        log.info("run %d wrote %d bronze rows", run_number, report.records)

    def _next_run(self) -> int:
        return storage.next_file_number(self.spark, f"{self.path}/{COMMITS_FOLDER}")

    def _folder(self, table: str, run_number: int) -> str:
        return f"{self.path}/{table}/run={run_number}"

    def _committed(self, table: str, schema: str) -> DataFrame:
        next_run = self._next_run()
        if next_run == 0:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, run int")
        return (
            reader.parquet(f"{self.path}/{table}")
            .filter(f"run < {next_run}")
            .drop("run")
        )


def _filter_files(files_df: DataFrame, archive_ids_df: DataFrame) -> DataFrame:
    """Filter files to one run's archive ids without shuffling the file contents."""
    return join_small(
        files_df, archive_ids_df.select("archive_id"), ["archive_id"], "semi"
    )


def _timestamp_literal(text: str) -> Column:
    return to_timestamp_ntz(lit(text))
