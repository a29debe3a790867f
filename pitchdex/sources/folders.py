"""List and read folders of text files on the executors.

Spark's built-in text source skips empty and hidden files, fails the job on a single corrupt
compressed file, and doesn't report whether the last record was complete. This reader reads every
file regardless of name or size, and reports corruption as a row.
"""

from __future__ import annotations

import bz2
import gzip
import lzma
import math
import posixpath
import sys
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when

from pitchdex.sources.filesystem import Location
from pitchdex.sources.scratch import measure

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 64 << 20
_BLOCK_BYTES = 4 << 20
# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 16 << 10
_CODECS = {".gz": gzip.open, ".bz2": bz2.open, ".xz": lzma.open}
_CORRUPT_FILE_ERRORS = (EOFError, OSError, zlib.error, lzma.LZMAError)


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Location.qualified` URI to a PyArrow file system and path, for use in tasks."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _list_entries(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder's direct children. If `root` is a file, it is listed with an empty name."""
    fs, base_path = resolve_arrow_filesystem(root)
    for folder in (
        name for batch in batches for name in batch["file_name"].to_pylist()
    ):
        info = fs.get_file_info(
            posixpath.join(base_path, folder) if folder else base_path
        )
        entries = [info] if info.is_file else fs.get_file_info(FileSelector(info.path))
        yield pa.record_batch(
            {
                "file_name": pa.array(
                    [entry.path[len(base_path) + 1 :] for entry in entries], pa.string()
                ),
                "size": pa.array([entry.size or 0 for entry in entries], pa.int64()),
                "is_folder": pa.array(
                    [entry.type == FileType.Directory for entry in entries], pa.bool_()
                ),
            }
        )


def _split_stream(stream: BinaryIO, separator: bytes | None) -> Iterator[bytes]:
    """Split a stream after each separator. The remainder is always yielded, even if empty."""
    buffer = bytearray()
    while block := stream.read1(_BLOCK_BYTES):
        start, search_offset = 0, len(buffer)
        buffer += block
        if separator:
            search_offset = max(search_offset - len(separator) + 1, 0)
            while (
                match_offset := buffer.find(separator, max(start, search_offset))
            ) >= 0:
                yield bytes(buffer[start : match_offset + len(separator)])
                start = match_offset + len(separator)
            del buffer[:start]
    yield bytes(buffer)


def _read_split_records(
    fs: FileSystem, path: str, start: int, end: int, separator: bytes | None
) -> Iterator[bytes | None]:
    """Yield the records that start in a file's byte range. None marks a decompression failure."""
    codec = _CODECS.get(posixpath.splitext(path)[1])
    if codec and start:
        return
    with fs.open_input_file(path) as file:
        if codec:
            try:
                yield from _split_stream(codec(file), separator)
            except _CORRUPT_FILE_ERRORS:
                yield None
            return
        position = file.seek(max(start - len(separator or b""), 0))
        for record in _split_stream(file, separator):
            if position >= start:
                yield record
            position += len(record)
            if position >= end:
                return


def _read_splits(
    root: str, separator: bytes | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_filesystem(root)
    schema = pa.schema({"file_name": pa.string(), "raw": pa.binary()})
    rows, n_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        name = split["file_name"]
        path = posixpath.join(base_path, name) if name else base_path
        for record in _read_split_records(
            fs, path, split["start"], split["end"], separator
        ):
            rows.append({"file_name": name, "raw": record})
            n_bytes += len(name) + len(record or b"")
            if n_bytes >= _BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_folder(
    spark: SparkSession,
    folder: str,
    separator: str | None = None,
    ending: str = "",
    recursive: bool = True,
) -> DataFrame:
    """Read files with the suffix `ending` as (file_name, raw). `folder` may be a single file.

    Without a `separator`, each file is one row. Otherwise, files are split after each separator and
    read by one task per `RANGE_BYTES`. A compressed file (.gz, .bz2, .xz) is streamed by a single
    task; if it is corrupt, the complete records before the error are followed by a null `raw` row.
    """
    root = Location(spark, folder).qualified
    separator_bytes = separator and separator.encode()
    is_input_file = ~col("is_folder") & col("file_name").endswith(ending)
    cost = F.sum(when(is_input_file, col("size") + _FILE_OPEN_COST_BYTES))
    folders = spark.range(1, numPartitions=1).select(lit("").alias("file_name"))
    levels = []
    n_cores = spark.sparkContext.defaultParallelism
    while not levels or recursive and levels[-1].metrics["n_folders"]:
        schema = "file_name string, size long, is_folder boolean"
        entries = folders.mapInArrow(
            lambda batches: _list_entries(root, batches), schema
        )
        levels.append(measure(entries, n_folders=count_if("is_folder"), cost=cost))
        folders = levels[-1].df.where("is_folder").repartition(n_cores, "file_name")

    files = reduce(DataFrame.union, (level.df for level in levels)).where(is_input_file)
    split_size = lit(RANGE_BYTES) if separator else col("size") + 1
    splits = files.withColumn(
        "start", explode(sequence(lit(0), "size", split_size.cast("long")))
    )
    n_partitions = math.ceil(
        sum(level.metrics["cost"] or 0 for level in levels) / RANGE_BYTES
    )
    return (
        splits.select("file_name", "start", (col("start") + split_size).alias("end"))
        .repartition(max(n_partitions, n_cores), "file_name", "start")
        .mapInArrow(
            lambda batches: _read_splits(root, separator_bytes, batches),
            "file_name string, raw binary",
        )
        .withColumn("raw", col("raw").cast("string"))
    )
