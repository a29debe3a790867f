"""Helpers for building small test inputs and comparing results."""

from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchdex.sources.tables import SCHEMAS, create_dataframe
from tests.brute.tables import Tables

# Disable size-based optimizations so that small tables use the code paths for large ones.
LARGE_DATA_CONF = {
    "spark.pitchdex.broadcastBytes": "-1",
    "spark.pitchdex.directJoinRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_rows(path, table_name, rows):
    """Write tuples as a Parquet file with the schema of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to a directory. Tables are empty unless rows are provided."""
    for table_name in SCHEMAS:
        write_rows(
            f"{data_dir}/{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return Tables(data_dir)


def collect_rows(df):
    """Collect a DataFrame as tuples, converting timestamps to UTC."""
    return [tuple(map(_to_utc, row.values())) for row in df.toArrow().to_pylist()]


def _to_utc(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order and floating-point rounding errors."""

    def non_float_repr(row):
        return repr(
            [None if isinstance(value, float) else _to_utc(value) for value in row]
        )

    def get_floats(row):
        return [value for value in row if isinstance(value, float)]

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (non_float_repr(row), get_floats(row)))

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert non_float_repr(actual_row) == non_float_repr(expected_row)
        if get_floats(actual_row) or get_floats(expected_row):
            assert get_floats(actual_row) == pytest.approx(
                get_floats(expected_row), abs=1e-9
            ), expected_row
    assert len(actual) == len(expected)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from tuples with an input table's schema. Trailing values are optional."""
    return create_dataframe(spark, rows, SCHEMAS[table_name])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_with_stage_metrics(spark, action):
    """Run an action and return its result along with the Spark metrics for each stage."""
    sc, job_group = spark.sparkContext, str(uuid4())
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return result, list(map(status_store.lastStageAttempt, stage_ids))


def evaluate_column_function(spark, function, texts):
    """Apply a column function to each input string and return the results."""
    df = create_dataframe(spark, zip(texts), "text string").coalesce(1)
    return [
        value
        for (value,) in collect_rows(df.select(function(col("text")).alias("value")))
    ]
