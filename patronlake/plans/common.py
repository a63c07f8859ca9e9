"""Shared input and output helpers for the named queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from patronlake.sources.tables import read_table
from patronlake.workspace import new_scratch_path

PASSWORD_ENV_VAR = "PATRONLAKE_PASSWORD"


def resolve_export_password(password: str | None) -> str:
    """Return ``password`` if provided, otherwise read it from the environment."""
    if password is None and PASSWORD_ENV_VAR not in os.environ:
        raise ValueError(f"give the archive password, or set ${PASSWORD_ENV_VAR}")
    return os.environ[PASSWORD_ENV_VAR] if password is None else password


def read_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze layer and drop exact duplicates."""
    return read_table(spark, data_dir, "bronze_customers").distinct()


def read_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with all columns and drop exact duplicates."""
    return read_table(spark, data_dir, "customer_profiles").distinct()


def read_old_and_new_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the current bronze export and the incoming export that will replace it."""
    old_df = read_table(spark, data_dir, "bronze_customers")
    return old_df, read_table(spark, data_dir, "customer_profiles")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path in the shared workspace."""
    return output_dir or new_scratch_path(spark, "output")
