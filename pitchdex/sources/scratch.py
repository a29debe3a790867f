"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

Writing a table cuts its lineage, survives the loss of executors, and measures it on the way. The
measured size is what decides on a broadcast. Each application works in a folder of its own, which
is removed when it exits.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from pitchdex.sources.filesystem import Location, TemporaryFolder

BROADCAST_SETTING = "spark.pitchdex.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row overhead in a join's hash table, in bytes, excluding the values themselves.
_ROW_OVERHEAD = 40
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)

_temp_folders: dict[str, TemporaryFolder] = {}
_temp_folders_lock = Lock()
_cleanup_stack: ContextVar[ExitStack] = ContextVar("scratch_cleanup")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_or_create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = get_shared_folder(spark)
    with _temp_folders_lock:
        if shared_folder not in _temp_folders:
            _temp_folders[shared_folder] = Location(
                spark, shared_folder
            ).new_temporary_folder()
        return _temp_folders[shared_folder]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new path, valid until the `temporary_tables` block or the application exits."""
    folder = _get_or_create_temp_folder(spark)
    path = folder.new_path(name)
    if cleanup := _cleanup_stack.get(None):
        cleanup.callback(folder.release, path)
    return path


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Release the scratch tables created in a block or decorated function when it exits.

    Any data needed afterwards must first be written elsewhere or collected.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def _read_parquet(template_df: DataFrame, *paths: str) -> DataFrame:
    return template_df.sparkSession.read.schema(template_df.schema).parquet(*paths)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a scratch table and read it back, so it is computed only once."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return _read_parquet(df, path)


@dataclass(frozen=True)
class MaterializedTable:
    """A scratch table with its row count, estimated in-memory size and any additional metrics."""

    df: DataFrame
    paths: tuple[str, ...]
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        threshold = self.df.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.n_bytes <= int(threshold)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame for a join without skewed keys: broadcast if small, otherwise shuffled."""
        return broadcast(self.df) if self.is_small else self.df

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> MaterializedTable:
        """Apply a filter, projection or rename. The sizes remain valid as upper bounds."""
        return replace(self, df=transform(self.df))

    def union(self, other: MaterializedTable) -> MaterializedTable:
        """Return the union with another table of the same schema, read in a single scan."""
        paths = self.paths + other.paths
        return MaterializedTable(
            _read_parquet(self.df, *paths),
            paths,
            self.n_rows + other.n_rows,
            self.n_bytes + other.n_bytes,
        )

    def release(self) -> None:
        """Release the files early. Loops use this to clean up after completed iterations."""
        for path in self.paths:
            _get_or_create_temp_folder(self.df.sparkSession).release(path)


def measure(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize `df`, collecting its size and the given metrics in the same pass."""
    width_exprs = [
        f"coalesce(octet_length(cast(`{column.name}` AS string)), 0)"
        for column in df.schema
        if isinstance(column.dataType, _VARIABLE_WIDTH)
    ]
    row_width = " + ".join([f"{_ROW_OVERHEAD + 8 * len(df.columns)}L", *width_exprs])
    observation = Observation()
    path = new_scratch_path(df.sparkSession, "table")
    df.observe(
        observation,
        expr("count(*) AS _n_rows"),
        expr(f"coalesce(sum({row_width}), 0) AS _n_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).write.parquet(path)
    stats = dict(observation.get)
    return MaterializedTable(
        _read_parquet(df, path),
        (path,),
        stats.pop("_n_rows"),
        stats.pop("_n_bytes"),
        stats,
    )
