"""Tests for the silver job and unit repair."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import lit, monotonically_increasing_id

from patronlake.functions.units import repaired_age, is_fit_eligible
from patronlake.jobs import silver
from patronlake.operators.duplicates import duplicate_groups
from patronlake.operators.repair import fit_unit_slope, repair_units
from patronlake.plans.common import read_distinct_customers
from patronlake.schema import FIRST_AGE, LAST_AGE, MissingFieldsError
from tests.builders import record_with_order_ages, create_df
from tests.comparing import collect_rows


@pytest.fixture
def refine(spark, tmp_path):
    """Run the silver job on rows split across files and return its report and last-order ages."""

    def run(rows):
        source = str(tmp_path / "bronze")
        target = str(tmp_path / "silver")
        create_df(spark, rows).write.parquet(source, mode="overwrite")
        report = silver.refine(spark, source, target)
        output_rows = spark.read.parquet(target).orderBy("customer_id").collect()
        return report, [row[LAST_AGE] for row in output_rows]

    return run


def test_removes_duplicates_and_repairs_all_rows(refine):
    rows = [record_with_order_ages(10, 240, 1)] * 3 + [
        record_with_order_ages(100, 2400, 2)
    ] * 2
    rows += [
        record_with_order_ages(500, 1300, 3, orders=4),
        record_with_order_ages(5, None, 4),
        record_with_order_ages(None, 480, 5),
    ]
    report, ages = refine(rows)
    assert ages == [10.0, 100.0, 50.0, None, 20.0]
    assert report == silver.SilverReport(
        rows_in=8,
        rows_with_nulls=2,
        rows_out=5,
        duplicate_groups=2,
        anomalies=3,
        fit_rows=2,
        slope=pytest.approx(24),
        slope_status="ok",
    )


@pytest.mark.parametrize(
    ("points", "status"),
    [
        ([], "undefined"),
        ([(7, 3 * i) for i in range(49)], "undefined"),
        ([(3 * i, 7) for i in range(49)], "zero"),
        ([(i, 1001 * (i - 24) ** 2) for i in range(49)], "zero"),
    ],
    ids=["no rows", "one first-order age", "one last-order age", "symmetric"],
)
def test_ages_are_unchanged_when_slope_is_zero_or_undefined(refine, points, status):
    report, ages = refine(
        [
            record_with_order_ages(first_age, last_age, i)
            for i, (first_age, last_age) in enumerate(points)
        ]
    )
    assert report.slope_status == status
    assert ages == [float(last_age) for _, last_age in points]


def test_rejects_input_missing_required_column(spark, tmp_path):
    create_df(spark, [record_with_order_ages(1, 24)]).drop("items").write.parquet(
        str(tmp_path / "bronze")
    )
    with pytest.raises(MissingFieldsError, match="items"):
        silver.refine(spark, str(tmp_path / "bronze"), str(tmp_path / "silver"))


def test_deduplication_ignores_lineage_columns(spark, tmp_path):
    df = create_df(spark, [record_with_order_ages(1, 24)] * 2).withColumn(
        "line_id", monotonically_increasing_id()
    )
    df.write.parquet(str(tmp_path / "bronze"))
    assert (
        silver.refine(
            spark, str(tmp_path / "bronze"), str(tmp_path / "silver")
        ).rows_out
        == 1
    )


def test_rounds_half_away_from_zero(spark):
    df = create_df(
        spark,
        [
            record_with_order_ages(0, age)
            for age in (14_999, 15_000, 25_000, -15_000, -1)
        ],
    )
    ages = [repr(age) for (age,) in df.select(repaired_age(lit(1000.0))).collect()]
    assert ages == ["10.0", "20.0", "30.0", "-20.0", "0.0"]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_midpoint_rounding_is_independent_of_partitioning(spark, partitions):
    df = create_df(
        spark, [record_with_order_ages(days, 24 * days) for days in range(5, 2000, 10)]
    )
    repaired_df = repair_units(df.repartition(partitions))
    assert repaired_df.filter(f"{LAST_AGE} != {FIRST_AGE} + 5").isEmpty()


def test_slope_matches_mllib_linear_regression(spark, sample_dir):
    customers_df = read_distinct_customers(spark, sample_dir)
    assembler = VectorAssembler(inputCols=[FIRST_AGE], outputCol="features")
    training_df = assembler.transform(customers_df.filter(is_fit_eligible()))
    model = LinearRegression(labelCol=LAST_AGE).fit(training_df)
    assert fit_unit_slope(customers_df) == pytest.approx(
        model.coefficients[0], rel=1e-9
    )


def test_groups_null_nan_and_signed_zero_duplicates_in_column_named_count(spark):
    values = [None, None, float("nan"), float("nan"), 0.0, -0.0, 1.0]
    groups_df = duplicate_groups(
        create_df(spark, [{"count": v} for v in values], "count double")
    )
    assert sorted(map(repr, collect_rows(groups_df))) == [
        "(0.0, 2)",
        "(None, 2)",
        "(nan, 2)",
    ]
