"""Command-line interface with one subcommand per job, so a scheduler can run each separately."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from patronlake.jobs import bronze, erasure, gold, layers, merge, series, silver
from patronlake.jobs.incremental import IncrementalBronze
from patronlake.operators.missing import MissingDataError
from patronlake.operators.partitions import ensure_parallelism
from patronlake.operators.repair import fit_unit_slope
from patronlake.plans.catalog import discover_queries
from patronlake.plans.common import PASSWORD_ENV_VAR
from patronlake.reports import raw_input
from patronlake.reports.gate import (
    QualityThresholds,
    ExportValidationError,
    run_export_checks,
)
from patronlake.schema import SERIES_SCHEMA, MissingFieldsError, build_update_schema
from patronlake.sinks.files import UnsafeOutputError, require_disjoint_paths
from patronlake.sources.archives import derive_password, unpack_lines
from patronlake.sources.folders import (
    read_json_folder,
    read_landing_folder,
    stream_json_folder,
    stream_parquet_folder,
)
from patronlake.sources.tables import read_layer
from patronlake.streaming.answers import CampaignList, HeadlineAnswers
from patronlake.streaming.layers import BronzeStream, DeduplicationStream, SilverStream
from patronlake.streaming.monitors import QualityMonitor, UnitSlopeMonitor
from patronlake.streaming.register import CustomerRegister
from patronlake.streaming.runner import StreamJob
from patronlake.workspace import pin, scale_shuffle_partitions

# Errors caused by bad input or arguments, where a message is more useful than a traceback.
_HANDLED_ERRORS = (
    MissingDataError,
    MissingFieldsError,
    ExportValidationError,
    UnsafeOutputError,
    bronze.TextIdsError,
)

_UPDATE_STREAMS = {
    "distinct": DeduplicationStream,
    "answers": HeadlineAnswers,
    "campaign": CampaignList,
    "quality": QualityMonitor,
    "slopes": UnitSlopeMonitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("patronlake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("patronlake")
    # Let Spark clean up unreferenced checkpoints; streaming jobs create some in every micro-batch.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    try:
        args.command(builder.getOrCreate(), args)
    except _HANDLED_ERRORS as error:
        raise SystemExit(f"patronlake: {error}") from error


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build bronze, silver and gold from a raw export."""
    password = None if args.extracted else _password(args)
    resume_kwargs = {"run_id": args.run_id, "attempt": args.attempt}
    layers.run(
        spark,
        args.input,
        args.output,
        password,
        _build_bronze_options(args),
        **resume_kwargs,
    )


def _run_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the bronze layer from a raw export."""
    paths = (args.input, args.bronze, args.quarantine)
    options = _build_bronze_options(args)
    if not args.extracted:
        bronze.ingest_archives(spark, *paths, _password(args), options, args.manifest)
    elif args.manifest:
        raise SystemExit("a manifest is for archives, not for --extracted files")
    else:
        bronze.ingest_extracts(spark, *paths, options)


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the silver layer from the bronze layer."""
    silver.refine(spark, args.bronze, args.silver)


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the four answers from the silver layer and show the first rows."""
    gold.publish(spark, args.silver, args.output)
    answers_df = gold.read_answers(spark, args.output, id_type="string")
    _show_rows(answers_df.orderBy("question", answers_df.answer.desc()), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query against the silver layer, registered as the 'customers' view."""
    with scale_shuffle_partitions(spark, args.silver):
        _show_rows(gold.query_silver(spark, args.silver, args.statement), args)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all layers for each export in a Parquet table of export_no and line_text."""
    require_disjoint_paths(spark, args.input, args.output)
    series.backfill_series(
        ensure_parallelism(spark.read.parquet(args.input)), args.output
    )


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the customers in a Parquet table of ids from the layers and the update log."""
    erasure.erase(
        spark,
        layers.LakePaths.under(args.lake),
        args.updates,
        spark.read.parquet(args.ids),
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the unusable or duplicate files in a landing folder."""
    files_df = read_landing_folder(spark, args.input)
    audit_df = raw_input.audit_archives(files_df, _password(args))
    flagged_df = audit_df.selectExpr(
        "archive_id", "status", "first_copy_id != archive_id AS is_copy"
    )
    bad_files_df = flagged_df.filter("status != 'ok' OR is_copy").join(
        files_df, "archive_id"
    )
    _show_rows(
        bad_files_df.select("file_name", "status", "is_copy").orderBy("file_name"), args
    )


def _fields(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the inferred fields and types of a raw export without ingesting it."""
    if args.extracted:
        lines_df = ensure_parallelism(read_json_folder(spark, args.input))
    else:
        files_df = read_landing_folder(spark, args.input)
        lines_df = unpack_lines(
            files_df.select("file_name", "file_size", "file_path"), _password(args)
        )
    build_report = (
        raw_input.schema_check_by_file if args.by_file else raw_input.infer_schema
    )
    report_df = build_report(lines_df.filter("line_text IS NOT NULL"))
    _show_rows(report_df.orderBy(*report_df.columns), args)


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a layer against an older version and fail if any quality check fails."""
    with scale_shuffle_partitions(spark, args.old, args.new):
        checks_df = pin(
            run_export_checks(read_layer(spark, args.old), read_layer(spark, args.new))
        )
    _show_rows(checks_df.orderBy("passed", "check_name", "column_name"), args)
    if not checks_df.filter("NOT passed").isEmpty():
        raise ExportValidationError(f"{args.new} differs too much from {args.old}")


def _run_incremental_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the archives that have landed since the last run into the bronze layer."""
    layer = IncrementalBronze(spark, args.output, args.keep, args.text_ids)
    layer.load_folder(args.input, _password(args))


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge re-sent records into a stored bronze table."""
    updates_df = spark.read.parquet(args.updates)
    table = merge.merged_bronze(
        spark, args.table, dict(updates_df.dtypes)["customer_id"]
    )
    if args.bronze:
        merge.initialise_from_export(table, read_layer(spark, args.bronze))
    with scale_shuffle_partitions(spark, args.table, args.updates):
        merge.merge_updates(table, updates_df)
        if args.compact:
            print(table.compact())


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job: bronze on JSON Lines files, the others on Parquet files."""
    if args.job == "bronze":
        job = BronzeStream(
            spark, args.output, "file_name", "string", text_ids=args.text_ids
        )
        stream_df = stream_json_folder(spark, args.input)
    elif args.job == "register":
        job = CustomerRegister(spark, args.output)
        stream_df = stream_parquet_folder(spark, args.input, SERIES_SCHEMA)
    else:
        job = _build_update_stream(spark, args)
        stream_df = stream_parquet_folder(
            spark, args.input, build_update_schema(job.id_type)
        )
    job.start(stream_df, args.every).awaitTermination()


def _build_update_stream(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if args.job in _UPDATE_STREAMS:
        return _UPDATE_STREAMS[args.job](spark, args.output, text_ids=args.text_ids)
    if not args.bronze:
        raise SystemExit(
            "the silver stream needs --bronze to learn the unit slope from"
        )
    with scale_shuffle_partitions(spark, args.bronze):
        slope = fit_unit_slope(read_layer(spark, args.bronze).distinct())
    return SilverStream(spark, args.output, slope, text_ids=args.text_ids)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder and show its first rows."""
    query = discover_queries()[args.name]
    query_params = inspect.signature(query).parameters
    kwargs = {}
    if "output_dir" in query_params:
        kwargs["output_dir"] = args.output
    if "password" in query_params:
        kwargs["password"] = _password(args)
    with scale_shuffle_partitions(spark, args.data):
        _show_rows(query(spark, args.data, **kwargs), args)


def _show_rows(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=False)


def _build_bronze_options(args: argparse.Namespace) -> bronze.BronzeOptions:
    thresholds = None if args.gate is None else QualityThresholds(**dict(args.gate))
    return bronze.BronzeOptions(
        args.keep, args.text_ids, args.fail_on_missing, thresholds
    )


def _parse_gate_limit(text: str) -> tuple[str, float]:
    check, _, limit = text.partition("=")
    valid_checks = [field.name for field in fields(QualityThresholds)]
    if check not in valid_checks:
        raise argparse.ArgumentTypeError(f"the checks are {', '.join(valid_checks)}")
    return check, float(limit)


def _password(args: argparse.Namespace) -> str:
    """Read the password from a file or the environment; arguments are visible to other users."""
    if args.password_file:
        secret = Path(args.password_file).read_text().rstrip("\r\n")
    elif PASSWORD_ENV_VAR in os.environ:
        secret = os.environ[PASSWORD_ENV_VAR]
    else:
        raise SystemExit(
            f"give the archive password in --password-file or ${PASSWORD_ENV_VAR}"
        )
    return derive_password(secret) if args.phrase else secret


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patronlake", description="Process customer exports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    password_opts, input_opts, field_opts, id_opts, quality_opts, display_opts = (
        parent_parsers
    )
    password_opts.add_argument(
        "--password-file", help=f"holds the password; else ${PASSWORD_ENV_VAR}"
    )
    password_opts.add_argument(
        "--phrase", action="store_true", help="use the SHA-256 of what is given"
    )
    input_opts.add_argument(
        "--extracted", action="store_true", help="the input is JSON Lines, not zips"
    )
    field_opts.add_argument(
        "--keep", nargs="+", default=(), metavar="FIELD", help="keep these too"
    )
    id_opts.add_argument(
        "--text-ids", action="store_true", help="customer ids are strings"
    )
    quality_opts.add_argument(
        "--fail-on-missing", action="store_true", help="make any null an error"
    )
    quality_opts.add_argument(
        "--gate",
        nargs="*",
        type=_parse_gate_limit,
        metavar="CHECK=LIMIT",
        help="refuse an export that differs too much from the present bronze layer",
    )
    display_opts.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )

    def add_command(name: str, handler: Callable, path_args: Sequence[str], *parents):
        description = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(command=handler)
        for arg in path_args:
            subparser.add_argument(
                f"--{arg}", f"--{arg}_path", required=True, metavar="FOLDER"
            )
        return subparser

    subparser = add_command(
        "run",
        _run_pipeline,
        ["input", "output"],
        password_opts,
        input_opts,
        field_opts,
        id_opts,
        quality_opts,
    )
    subparser.add_argument("--run-id", help="give the same id again to resume a run")
    subparser.add_argument(
        "--attempt", type=int, default=1, help="recorded with each finished layer"
    )

    path_args = ["input", "bronze", "quarantine"]
    subparser = add_command(
        "bronze",
        _run_bronze,
        path_args,
        password_opts,
        input_opts,
        field_opts,
        id_opts,
        quality_opts,
    )
    subparser.add_argument(
        "--manifest", metavar="FOLDER", help="account for every landed file here"
    )

    add_command("silver", _silver, ["bronze", "silver"])
    add_command("gold", _run_gold, ["silver", "output"], display_opts)
    add_command("sql", _sql, ["silver"], display_opts).add_argument("statement")
    add_command(
        "load-new",
        _run_incremental_load,
        ["input", "output"],
        password_opts,
        field_opts,
        id_opts,
    )
    add_command("backfill", _run_backfill, ["input", "output"])
    add_command("erase", _run_erase, ["lake", "updates", "ids"])
    add_command("audit", _run_audit, ["input"], password_opts, display_opts)
    add_command("compare", _run_compare, ["old", "new"], display_opts)

    subparser = add_command(
        "fields", _fields, ["input"], password_opts, input_opts, display_opts
    )
    subparser.add_argument(
        "--by-file", action="store_true", help="what each file lacks or adds instead"
    )

    subparser = add_command("merge", _run_merge, ["table", "updates"])
    subparser.add_argument(
        "--bronze", metavar="FOLDER", help="the layer that a new table starts from"
    )
    subparser.add_argument(
        "--compact", action="store_true", help="print a folder with the whole table"
    )

    subparser = add_command("stream", _run_stream, ["input", "output"], id_opts)
    subparser.add_argument(
        "job", choices=["bronze", "silver", "register", *_UPDATE_STREAMS]
    )
    subparser.add_argument(
        "--every", help="keep running, with a batch this often, like '1 minute'"
    )
    subparser.add_argument(
        "--bronze", metavar="FOLDER", help="where the silver job learns its slope"
    )

    subparser = add_command("query", _run_query, ["data"], password_opts, display_opts)
    subparser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    subparser.add_argument(
        "--output", metavar="FOLDER", help="for the files that the query writes"
    )
    return parser
