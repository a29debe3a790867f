import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def stored(data_dir):
    """Return a function that reads selected columns of a table in `data_dir` as row tuples."""

    def read_rows(table_name, *columns):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
        return [tuple(row.values()) for row in table.to_pylist()]

    return read_rows
