"""Run the bronze, silver and gold jobs in order as a resumable pipeline.

Each completed layer gets a completion marker that records its upstream build id (the run id for
bronze). A retry of the same run skips the layers whose markers still form an unbroken lineage
and rebuilds the rest, so partial or stale output is never read.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import SparkSession

from patronlake import storage
from patronlake.jobs import bronze, gold, silver
from patronlake.jobs.bronze import DEFAULT_OPTIONS, BronzeOptions
from patronlake.sinks.files import RECEIPT_FILE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LakePaths:
    """Output paths for one set of layers."""

    bronze: str
    quarantine: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> LakePaths:
        """Return the default layout of four sibling directories under ``root``."""
        return cls(
            f"{root}/bronze", f"{root}/quarantine", f"{root}/silver", f"{root}/gold"
        )


@dataclass(frozen=True)
class Layer:
    """A pipeline step. ``build`` overwrites ``path`` and returns its report."""

    name: str
    path: str
    build: Callable[[], object]


@dataclass(frozen=True)
class CompletionMarker:
    """Metadata that marks a layer as complete, stored in the layer's directory."""

    layer: str
    attempt: int
    build_id: str
    built_from: str
    report: dict


def standard_layers(
    spark: SparkSession,
    input_path: str,
    paths: LakePaths,
    password: str | None = None,
    options: BronzeOptions = DEFAULT_OPTIONS,
) -> list[Layer]:
    """Define bronze, silver and gold. Input is archives if a password is given, else JSON Lines."""
    ingest_paths = (input_path, paths.bronze, paths.quarantine)
    if password is None:
        ingest = partial(bronze.ingest_extracts, spark, *ingest_paths, options)
    else:
        ingest = partial(
            bronze.ingest_archives, spark, *ingest_paths, password, options
        )
    return [
        Layer("bronze", paths.bronze, ingest),
        Layer(
            "silver",
            paths.silver,
            partial(silver.refine, spark, paths.bronze, paths.silver),
        ),
        Layer(
            "gold", paths.gold, partial(gold.publish, spark, paths.silver, paths.gold)
        ),
    ]


def build_layers(
    spark: SparkSession, layers: Sequence[Layer], run_id: str, attempt: int = 1
) -> list[CompletionMarker]:
    """Build the layers in order, skipping those already completed for ``run_id``."""
    markers, upstream_id = [], run_id
    for layer in layers:
        marker_path = f"{layer.path}/{RECEIPT_FILE}"
        marker = _read_completion_marker(spark, marker_path)
        if marker is not None and marker.built_from == upstream_id:
            log.info("%s is complete since attempt %d", layer.name, marker.attempt)
        else:
            if marker is not None:
                # Invalidate the marker first: a rebuild may leave a mix of old and new files.
                storage.write_note(spark, marker_path, "")
            report = asdict(layer.build())
            marker = CompletionMarker(
                layer.name, attempt, uuid.uuid4().hex, upstream_id, report
            )
            storage.write_note(spark, marker_path, json.dumps(asdict(marker), indent=2))
        markers.append(marker)
        upstream_id = marker.build_id
    return markers


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    password: str | None = None,
    options: BronzeOptions = DEFAULT_OPTIONS,
    *,
    run_id: str | None = None,
    attempt: int = 1,
) -> list[CompletionMarker]:
    """Run the pipeline from raw export to gold. Pass an earlier ``run_id`` to resume that run."""
    layers = standard_layers(
        spark, input_path, LakePaths.under(output_path), password, options
    )
    return build_layers(spark, layers, run_id or uuid.uuid4().hex, attempt)


def _read_completion_marker(spark: SparkSession, path: str) -> CompletionMarker | None:
    try:
        return CompletionMarker(**json.loads(storage.read_text_file(spark, path) or ""))
    except json.JSONDecodeError:
        return None
