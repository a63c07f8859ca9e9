"""Shared fixtures for the Spark session and sample tables."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlake.plans.common import PASSWORD_ENV_VAR
from patronlake.sources.tables import TABLE_SCHEMAS, get_table_path
from tests.builders import SAMPLE_PASSWORD
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("patronlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # AQE would coalesce small inputs into one partition, hiding partition boundary bugs.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        # Results must be unaffected by this zone's half-hour offset and DST change in the data's range.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def sample_password(monkeypatch):
    """Set the sample archive password in the environment, where the named queries read it."""
    monkeypatch.setenv(PASSWORD_ENV_VAR, SAMPLE_PASSWORD)


@pytest.fixture(scope="session")
def sample_root():
    """Return the parent directory of the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    """Return the path to a sample dataset with about 9,000 customers."""
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="session")
def make_data_dir(spark, tmp_path_factory):
    """Return a factory that writes lists of row dicts to a data directory; omitted tables are empty."""

    def write_tables(**tables):
        data_dir = str(tmp_path_factory.mktemp("data"))
        for name, table_schema in TABLE_SCHEMAS.items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(table_schema))
            table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
            pq.write_table(table, get_table_path(data_dir, name))
        return data_dir

    return write_tables


@pytest.fixture(scope="session")
def odd_dir(make_data_dir):
    return make_data_dir(**make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(make_data_dir):
    return make_data_dir()
