import os
from pathlib import Path

import pytest

from pitchdex.queries.catalog import all_queries
from pitchdex.session import build_session
from pitchdex.sources.store import Store
from tests.awkward import generate_edge_case_rows
from tests.brute.tables import Tables
from tests.helpers import LARGE_DATA_CONF, collect_rows, settings, write_tables

DEFAULT_DATASETS = "awkward"
# Expected output schema (column names and types) that each query's consumers rely on.
RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default=DEFAULT_DATASETS,
        help="comma-separated inputs for the query tests: awkward, awkward-<seed>, empty, or a "
        "folder in TEST_DATA_DIR; add +huge to one to force the plans meant for huge tables",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--datasets", DEFAULT_DATASETS).split(",")
        metafunc.parametrize("dataset", datasets, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use an unusual session time zone to check that results don't depend on it.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def load_tables(spark, tmp_path_factory):
    cache = {}

    def load(name):
        if name not in cache:
            kind, _, seed = name.partition("-")
            if kind in ("awkward", "empty"):
                rows_by_table = (
                    generate_edge_case_rows(int(seed or 1)) if kind == "awkward" else {}
                )
                cache[name] = write_tables(
                    tmp_path_factory.mktemp(kind), **rows_by_table
                )
            else:
                cache[name] = Tables(Path(os.environ["TEST_DATA_DIR"]) / name)
        return cache[name]

    return load


@pytest.fixture
def tables(spark, load_tables, dataset):
    """Provide the input tables for each dataset listed in --datasets."""
    name, _, huge_suffix = dataset.partition("+")
    with settings(spark, LARGE_DATA_CONF if huge_suffix else {}):
        yield load_tables(name)


@pytest.fixture(scope="session")
def results():
    return {}


@pytest.fixture
def run(spark, tables, dataset, results):
    """Provide a function that runs a named query on the current dataset, cached across tests."""

    def run_query(name):
        if (dataset, name) not in results:
            result_df = all_queries()[name](spark, tables.folder)
            schema = ", ".join(map(" ".join, result_df.dtypes))
            assert schema == RESULT_COLUMNS.get(name, schema)
            results[dataset, name] = collect_rows(result_df)
        return results[dataset, name]

    return run_query


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield
