"""File archives: (file_name, body) tables that store many small files efficiently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, sha2, when

from pitchdex.sources.filesystem import Location
from pitchdex.sources.folders import resolve_arrow_filesystem


def unpacked_name(file_name: Column) -> Column:
    """Return an archived file's name on disk, hashed so that it is always short and path-safe.

    Preserves the two properties readers rely on: a `.json` extension and being in a subfolder.
    """
    folder = when(file_name.contains("/"), "nested/")
    extension = when(file_name.endswith(".json"), ".json")
    return concat_ws("", folder, sha2(file_name, 224), extension)


def unpack(archive: DataFrame, folder: str) -> str:
    """Write each row to a file named by `unpacked_name`, on the executors, and return the folder.

    Writes are idempotent: a retried task overwrites the same files.
    """
    location = Location(archive.sparkSession, folder)
    location.make_folder()
    root = location.qualified

    def write_files(batches):
        fs, base_path = resolve_arrow_filesystem(root)
        for batch in batches:
            for name, body in zip(batch["name"], batch["body"]):
                path = f"{base_path}/{name}"
                fs.create_dir(path.rpartition("/")[0])
                with fs.open_output_stream(path, compression=None) as file:
                    file.write(body.as_buffer())
            yield batch.select(["name"])

    files = archive.select(unpacked_name(col("file_name")).alias("name"), "body")
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return folder
