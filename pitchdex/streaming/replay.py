"""Read tables as streams and backfill streaming jobs from existing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitchdex.parallel import run_concurrently
from pitchdex.sources.scratch import new_scratch_path
from pitchdex.sources.tables import SCHEMAS, read_table, read_texts
from pitchdex.streaming.job import StreamJob

# For each table, the column that increases monotonically in arrival order.
ARRIVAL_ORDER = {
    "page_fetches": "fetch_id",
    "wiki_edits": "edit_id",
    "corpus_docs": "doc_id",
    "search_log": "request_id",
}


def read_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = 64 * 1024**3
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(folder)


def deliveries(
    spark: SparkSession, data_dir: str, table: str, count: int
) -> list[DataFrame]:
    """Split a table into `count` consecutive batches in arrival order."""
    order_col = ARRIVAL_ORDER[table]
    probabilities = [i / count for i in range(1, count)]
    boundaries = read_table(spark, data_dir, table).approxQuantile(
        order_col, probabilities, 0.01
    )
    batch_index = sum(
        ((col(order_col) > int(boundary)).cast("int") for boundary in boundaries),
        lit(0),
    )
    df = read_texts(spark, data_dir, table)
    return [df.where(batch_index == i) for i in range(count)]


def replay(job: StreamJob, data_dir: str, *tables: str, count: int = 3) -> DataFrame:
    """Replay entire tables through a job in `count` batches and return its result.

    After each batch is written, the job resumes from its checkpoint and runs until it has caught
    up, like a scheduled incremental job.
    """
    spark = job.store.spark
    input_dirs = [new_scratch_path(spark, "inbox") for _ in tables]
    for batch_dfs in zip(
        *(deliveries(spark, data_dir, table, count) for table in tables)
    ):
        writes = (
            partial(df.write.parquet, path, "append")
            for df, path in zip(batch_dfs, input_dirs)
        )
        run_concurrently(spark, *writes)
        streams = (
            read_stream(spark, path, table) for path, table in zip(input_dirs, tables)
        )
        job.start(*streams).awaitTermination()
    return job.result()
