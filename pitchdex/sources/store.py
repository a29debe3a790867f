"""A table store with atomic multi-table commits, backed by plain Parquet or JSON folders.

    <store>/<table>/<part>/      immutable data, written once by Spark
    <store>/_commits/<n>.json    the parts that make up each table after commit n

Readers use the latest commit, so they never see partial writes from an interrupted job. A restarted
job recovers its progress from the commit metadata (`marks`). A store supports one writer at a time.
This module never deletes files; `Store.unused_parts` lists what a retention job can remove.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pitchdex.parallel import run_concurrently
from pitchdex.sources.filesystem import Location
from pitchdex.sources.json_lines import JSON_OPTIONS

Transform = Callable[[DataFrame], DataFrame]

# Size-tiered compaction: this many similarly sized parts are compacted into one, which keeps the
# part count low while rewriting each row only a logarithmic number of times.
PARTS_PER_TIER = 8
_LOWEST_TIER_BYTES = 8 * 1024 * 1024
_FILE_COLUMN = "_file"


def _deletes_table_name(name: str) -> str:
    """Return the name of the tombstone table, which tracks deleted rows by file and key."""
    return f"{name}.deleted"


def _size_tier(part: dict) -> int:
    """Return a part's size tier. Tier boundaries grow by a factor of eight."""
    return ((part["bytes"] // _LOWEST_TIER_BYTES).bit_length() + 2) // 3


class Snapshot:
    """A store's tables and metadata as of one commit. Version 0 is the empty store."""

    def __init__(self, store: Store, version: int):
        self.store, self.number = store, version
        manifest = json.loads(store.commit_file(version).read_text()) if version else {}
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self.tables: dict[str, dict] = manifest.get("tables", {})

    def read(self, name: str, combine: Transform | None = None) -> DataFrame:
        """Read a table. If it was written with `Draft.merge`, pass the same `combine`."""
        if name not in self.tables:
            raise FileNotFoundError(f"no committed table {name!r} in {self.store.path}")
        parts = self.tables[name]["parts"]
        df = self._scan(name, parts)
        return combine(df) if combine and len(parts) > 1 else df

    def _folder(self, name: str, part: dict) -> str:
        return f"{self.store.path}/{name}/{part['name']}"

    def _scan(self, name: str, parts: list[dict], located: bool = False) -> DataFrame:
        table = self.tables[name]
        df = self.store.spark.read.load(
            [self._folder(name, part) for part in parts],
            table["format"],
            StructType.fromJson(table["schema"]),
            **JSON_OPTIONS,
        )
        if not any(part.get("has_deletions") for part in parts):
            return (
                df.withColumn(_FILE_COLUMN, col("_metadata.file_name"))
                if located
                else df
            )
        deletes_df = self.read(_deletes_table_name(name))
        live_df = df.withColumn(_FILE_COLUMN, col("_metadata.file_name"))
        live_df = live_df.join(deletes_df, deletes_df.columns, "left_anti").select(
            live_df.columns
        )
        return live_df if located else live_df.drop(_FILE_COLUMN)


class Draft(Snapshot):
    """Changes staged on the latest commit, written immediately but visible only once committed."""

    def replace(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        self.tables.pop(name, None)
        self.tables.pop(_deletes_table_name(name), None)
        return self.append(name, df, format)

    def append(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        arrange: Transform | None = None,
    ) -> DataFrame:
        """Append `df` and read the new rows back. `arrange` is applied to every part written."""
        if name in self.tables:
            df = df.select(
                [field["name"] for field in self.tables[name]["schema"]["fields"]]
            )
        appended_part = self._add_part(name, df, format, arrange)
        parts, latest_part = self.tables[name]["parts"], appended_part
        while (
            len(
                tier_parts := [
                    p for p in parts if _size_tier(p) == _size_tier(latest_part)
                ]
            )
            >= PARTS_PER_TIER
        ):
            parts[:] = [part for part in parts if part not in tier_parts]
            latest_part = self._add_part(
                name, self._scan(name, tier_parts), format, arrange
            )
        return self._scan(name, [appended_part])

    def merge(self, name: str, df: DataFrame, combine: Transform) -> None:
        """Upsert rows using merge-on-read, so the cost scales with `df` rather than the table.

        `combine` reduces rows to one per key and preserves the schema. Its result must not depend
        on row order or batching, because readers apply it across parts.
        """
        self.append(name, df, arrange=combine)

    def delete(self, name: str, key: str, filter_fn: Transform) -> None:
        """Delete the rows whose keys `filter_fn` selects. Rows added later aren't affected.

        No files are rewritten: readers anti-join a tombstone table of deleted keys and their files.
        The rows are permanently dropped when their parts are compacted or the table is replaced.
        """
        parts = self.tables[name]["parts"]
        to_delete_df = filter_fn(self._scan(name, parts, located=True))
        self.append(
            _deletes_table_name(name), to_delete_df.select(_FILE_COLUMN, key).distinct()
        )
        for part in parts:
            part["has_deletions"] = True

    def commit(self, **marks: Any) -> Snapshot:
        """Publish all changes. `marks` carry over to later commits until they are overwritten."""
        manifest = {"marks": self.marks | marks, "tables": self.tables}
        self.store.commit_file(self.number + 1).publish_text(json.dumps(manifest))
        return Snapshot(self.store, self.number + 1)

    def _add_part(
        self, name: str, df: DataFrame, format: str, arrange: Transform | None
    ) -> dict:
        df = arrange(df) if arrange else df
        table = self.tables.setdefault(
            name, {"format": format, "schema": df.schema.jsonValue(), "parts": []}
        )
        part = {"name": uuid4().hex}
        df.write.save(self._folder(name, part), table["format"], **JSON_OPTIONS)
        part["bytes"] = Location(self.store.spark, self._folder(name, part)).size()
        table["parts"].append(part)
        return part


class Store:
    """A folder of tables with a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)

    def commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{version:010d}.json")

    def _last_number(self) -> int:
        """Find the latest version by exponential search; streams write too many commits to list."""
        low, high = 0, 1
        while self.commit_file(high).exists():
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            if self.commit_file(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def exists(self) -> bool:
        """Return whether the store has any commits."""
        return self.commit_file(1).exists()

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self, self._last_number())

    def history(self) -> list[Snapshot]:
        """Return the snapshot for each commit, oldest first."""
        return [Snapshot(self, i + 1) for i in range(self._last_number())]

    def draft(self) -> Draft:
        """Start a draft for the next commit."""
        return Draft(self, self._last_number())

    def publish(self, format: str = "parquet", **tables: DataFrame) -> Snapshot:
        """Overwrite the named tables in a single commit, writing them concurrently."""
        draft = self.draft()
        writes = (
            partial(draft.replace, name, df, format) for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)
        return draft.commit()

    def unused_parts(self) -> list[str]:
        """List part folders not in the latest commit: superseded, or orphaned by a stopped job."""
        tables = self.latest().tables
        referenced = {
            (name, part["name"]) for name in tables for part in tables[name]["parts"]
        }
        return [
            f"{self.path}/{name}/{part}"
            for name in tables
            for part in Location(self.spark, f"{self.path}/{name}").names()
            if (name, part) not in referenced
        ]
