"""Upsert tables on plain Parquet, written incrementally in batches.

Each batch is written to its own folder and becomes visible only once its commit marker exists.
Committed folders are immutable, so an interrupted write leaves the table unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, lit

from patronlake import storage
from patronlake.operators.joins import fits_broadcast, join_small, apply_bloom_filter
from patronlake.sinks.files import COMMIT_MARKER, write_parquet
from patronlake.workspace import create_small_df

# Up to this many keys are pushed down to the Parquet reader, which reads one small page per key.
MAX_LOOKUP_KEYS = 500
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}

_PART_NAME_RE = re.compile(r"(\d{10})-(full|changes)(?:-from-(\d+))?")
# Compaction skips a part that is more than this many times the total size of all newer parts.
_COMPACTION_TIER_FACTOR = 4


@dataclass(frozen=True)
class TablePart:
    """A committed folder: a full snapshot, or the changes from ``first`` through ``version``."""

    first: int
    version: int
    is_full: bool
    path: str


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which newer rows replace older ones.

    An upsert writes only its batch, and reads apply ``resolve`` to select the current rows. Beyond
    ``max_changes`` parts, the newest are compacted to keep reads cheap; a large part is rewritten
    only once later changes reach a significant fraction of its size.

    ``resolve`` must not depend on row order or on whether some rows were already resolved. If it
    handles each key independently, setting ``keys`` avoids shuffling unchanged rows. Parts are
    sorted by the ``sorted_by`` column so that filters on it can skip most Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: str
    resolve: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()
    max_changes: int = 16
    sorted_by: str | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table has no commits."""
        return next((part.version for part in self._parts()), None)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        parts = self._live_parts()
        if len(parts) < 2:
            return self._scan(parts)
        if not (self.keys and self._are_few(parts[:-1], beside=parts[-1])):
            return self.resolve(self._scan(parts))
        changes = self._scan(parts[:-1])
        snapshot = self._scan(parts[-1:])
        changed_keys = changes.select(*self.keys).distinct()
        matched, unmatched = (
            join_small(snapshot, changed_keys, self.keys, how)
            for how in ("semi", "anti")
        )
        return unmatched.unionByName(self.resolve(matched.unionByName(changes)))

    def stored_rows(self, before: int | None = None) -> DataFrame:
        """Return all rows, or those ``before`` a version, unresolved so callers can filter."""
        return self._scan(self._live_parts(before))

    def look_up(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Filter ``stored_rows`` to the distinct ``sorted_by`` values in ``lookup_df``."""
        key = self.sorted_by
        stored_df = self.stored_rows(before)
        if not self._live_parts(before):
            return stored_df
        values = [
            value
            for (value,) in lookup_df.select(key).limit(MAX_LOOKUP_KEYS + 1).collect()
        ]
        if len(values) <= MAX_LOOKUP_KEYS:
            key_matches = _build_binary_search_filter(
                col(key), sorted(set(values) - {None})
            )
            return stored_df.filter(
                key_matches | isnull(key) if None in values else key_matches
            )
        keys_df = lookup_df.select(col(key).alias("sought"))
        key_matches = col(key).eqNullSafe(col("sought"))
        if fits_broadcast(keys_df):
            return stored_df.join(broadcast(keys_df), key_matches, "semi")
        return apply_bloom_filter(stored_df, lookup_df, key).join(
            keys_df, key_matches, "semi"
        )

    def upsert(self, batch_df: DataFrame, version: int | None = None) -> bool:
        """Upsert an already resolved batch and return whether it was written.

        Streams pass their batch id as ``version`` so that replayed batches are skipped.
        """
        parts = self._live_parts()
        next_version = parts[0].version + 1 if parts else 0
        version = next_version if version is None else version
        if version < next_version:
            return False
        if len(parts) > self.max_changes:
            parts_to_merge = self._newest_tier(parts)
            kind = (
                "full"
                if parts_to_merge == parts
                else f"changes-from-{parts_to_merge[-1].first}"
            )
            self._commit(
                self.resolve(self._scan(parts_to_merge).unionByName(batch_df)),
                version,
                kind,
            )
        else:
            self._commit(batch_df, version, "changes" if parts else "full")
        return True

    def compact(self) -> str:
        """Compact the table into a single Parquet folder if needed and return its path.

        The version does not change, so a stream writing to the table can continue afterwards.
        """
        parts = self._live_parts()
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if len(parts) == 1:
            return parts[0].path
        return self._commit(self.read(), parts[0].version, "full")

    def superseded_paths(self) -> list[str]:
        """List superseded folders, which can be deleted once no reader is using them."""
        live_parts = self._live_parts()
        return [part.path for part in self._parts() if part not in live_parts]

    def _parts(self) -> Iterator[TablePart]:
        """Yield committed parts, newest first; a compacted part precedes the changes it covers."""
        for name in reversed(storage.list_names(self.spark, self.path)):
            match = _PART_NAME_RE.fullmatch(name)
            if match and storage.exists(
                self.spark, f"{self.path}/{name}/{COMMIT_MARKER}"
            ):
                version, kind, first_version = match.groups(match[1])
                yield TablePart(
                    int(first_version),
                    int(version),
                    kind == "full",
                    f"{self.path}/{name}",
                )

    def _live_parts(self, before: int | None = None) -> list[TablePart]:
        live_parts = []
        for part in self._parts():
            if before is None or part.version < before:
                live_parts.append(part)
                before = part.first
                if part.is_full:
                    break
        return live_parts

    def _newest_tier(self, parts: list[TablePart]) -> list[TablePart]:
        """Select the newer half of the parts, plus older ones until one exceeds the tier factor."""
        sizes = [storage.size(self.spark, part.path) for part in parts]
        counts = range(len(parts) // 2 + 1, len(parts))
        return parts[
            : next(
                (
                    n
                    for n in counts
                    if sizes[n] > _COMPACTION_TIER_FACTOR * sum(sizes[:n])
                ),
                len(parts),
            )
        ]

    def _are_few(self, changes: list[TablePart], beside: TablePart) -> bool:
        """Check that changes are small relative to the snapshot and their keys fit a broadcast."""
        changed_bytes = sum(storage.size(self.spark, part.path) for part in changes)
        is_small = _COMPACTION_TIER_FACTOR * changed_bytes < storage.size(
            self.spark, beside.path
        )
        return is_small and fits_broadcast(self._scan(changes).select(*self.keys))

    def _scan(self, parts: list[TablePart]) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def _commit(self, df: DataFrame, version: int, kind: str) -> str:
        folder = f"{self.path}/{version:010d}-{kind}"
        if self.sorted_by:
            write_parquet(df.orderBy(self.sorted_by), folder, **_SMALL_PAGE_OPTIONS)
        else:
            write_parquet(df, folder)
        storage.write_note(self.spark, f"{folder}/{COMMIT_MARKER}")
        return folder


def _build_binary_search_filter(column: Column, values: Sequence) -> Column:
    """Match sorted values by binary search; an IN list skips Parquet pages only by its min/max."""
    if len(values) < 2:
        return column == values[0] if values else lit(False)
    low = values[: len(values) // 2]
    high = values[len(values) // 2 :]
    return (column < high[0]) & _build_binary_search_filter(column, low) | (
        column >= high[0]
    ) & _build_binary_search_filter(column, high)
