"""Base class and query startup logic for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronlake import storage
from patronlake.sinks.files import write_parquet
from patronlake.workspace import default_settings, create_small_df

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under ``path``.

    Restarting with the same path resumes from the checkpoint. Spark may then replay the last
    batch, so ``write_batch`` must be idempotent. Set ``text_ids`` when customer IDs are strings.
    """

    spark: SparkSession
    path: str
    text_ids: bool = field(default=False, kw_only=True)

    inputs: ClassVar[tuple[str, ...]] = ("*",)

    @property
    def id_type(self) -> str:
        """The SQL type of ``customer_id``."""
        return "string" if self.text_ids else "bigint"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the columns selected by ``inputs``."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the new or updated rows that ``transform`` emitted for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def append(self, df: DataFrame, folder: str, batch_id: int) -> None:
        """Append rows to an output directory. A replayed batch overwrites its own partition."""
        write_parquet(df, f"{self.path}/{folder}/batch={batch_id}")

    def appended(self, folder: str, schema: str) -> DataFrame:
        """Read all rows appended to one of the job's output directories."""
        if not storage.exists(self.spark, f"{self.path}/{folder}"):
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{folder}")
            .drop("batch")
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as '1 minute'.

        By default, process all available data and then stop.
        """
        writer = (
            self.transform(stream.selectExpr(*self.inputs))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.write_batch)
        )
        with default_settings(
            self.spark, _get_state_store_settings(keeps_running=bool(every))
        ):
            return writer.start()


def _get_state_store_settings(*, keeps_running: bool) -> dict[str, str]:
    """Return the RocksDB state store settings.

    Late rows must not be dropped, so state never expires and is kept off-heap. Changelog
    checkpointing makes frequent commits cheap, but a job that restarts for every batch would
    have to replay the changelog each time, so it uses snapshots instead.
    """
    return {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
            keeps_running
        ).lower(),
    }
