"""Parquet readers for the customer tables in a data folder and for bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from patronlake import schema, storage
from patronlake.operators.partitions import ensure_parquet_parallelism

TABLE_SCHEMAS = {
    "export_archives": schema.ARCHIVE_SCHEMA,
    "export_lines": schema.LINE_SCHEMA,
    "bronze_customers": schema.BRONZE_SCHEMA,
    "customer_profiles": schema.RECORD_SCHEMA,
    "customer_updates": schema.UPDATE_SCHEMA,
    "partner_lines": schema.SERIES_SCHEMA,
}
# Sibling folder of an incremental layer, holding one marker per committed run.
COMMITS_FOLDER = "commits"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def has_layer(spark: SparkSession, path: str) -> bool:
    """Return whether a layer's folder contains any data files."""
    return storage.count_glob_matches(spark, f"{path}/*.parquet") > 0


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read the record fields of a bronze or silver layer; fail if a required column is missing.

    Lineage columns are dropped because they would mask duplicates. For an incremental layer, only
    committed runs are read.
    """
    df = spark.read.parquet(path)
    if "run" in df.columns:
        df = df.filter(
            col("run") < storage.next_file_number(spark, f"{path}/../{COMMITS_FOLDER}")
        )
    return schema.select_required_columns(df, schema.get_layer_columns(df.columns))


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archives table, adding ``file_size`` to match a landing folder listing."""
    files = read_table(spark, data_dir, "export_archives")
    return files.withColumn("file_size", octet_length("file_bytes"))


def read_lines(
    spark: SparkSession, data_dir: str, name: str = "export_lines"
) -> DataFrame:
    """Read a table of JSON lines, partitioned so that parsing uses all cores."""
    return ensure_parquet_parallelism(read_table(spark, data_dir, name), "line_id")
