"""Test that stores commit atomically and temporary tables are written to the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from pitchdex.sources.scratch import (
    materialize,
    measure,
    get_shared_folder,
    temporary_tables,
)
from pitchdex.sources.store import PARTS_PER_TIER


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_readers_see_only_committed_data(spark, store):
    first_snapshot = store.publish(numbers=spark.range(2))
    uncommitted_draft = store.draft()
    uncommitted_draft.replace("numbers", spark.range(50))
    assert collect_sorted_ids(store.latest().read("numbers")) == [0, 1]

    draft = store.draft()
    draft.append("numbers", spark.range(2, 3))
    draft.commit(step="second")
    assert collect_sorted_ids(store.latest().read("numbers")) == [0, 1, 2]
    assert collect_sorted_ids(first_snapshot.read("numbers")) == [0, 1]
    assert [snapshot.marks for snapshot in store.history()] == [{}, {"step": "second"}]
    assert [spark.read.parquet(part).count() for part in store.unused_parts()] == [50]

    with pytest.raises(FileExistsError):
        uncommitted_draft.commit()


def test_empty_store_has_no_tables(store):
    with pytest.raises(FileNotFoundError):
        store.latest().read("numbers")


def test_merged_parts_are_compacted(spark, store):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    for _ in range(PARTS_PER_TIER + 1):
        draft = store.draft()
        draft.merge("totals", spark.range(3).withColumn("n", lit(1)), sum_by_id)
        snapshot = draft.commit()
    assert snapshot.number == store.latest().number == PARTS_PER_TIER + 1
    assert len(snapshot.tables["totals"]["parts"]) == 2
    assert [row.n for row in snapshot.read("totals", sum_by_id).collect()] == [
        PARTS_PER_TIER + 1
    ] * 3


def test_delete_does_not_rewrite_files_or_affect_later_appends(spark, store):
    before = store.publish(numbers=spark.range(0, 40, numPartitions=20))
    draft = store.draft()
    draft.delete("numbers", "id", lambda df: df.where("id > 1"))
    draft.append("numbers", spark.range(3, 4))
    after = draft.commit()
    assert (
        collect_sorted_ids(after.read("numbers")) == [0, 1, 3]
        and len(collect_sorted_ids(before.read("numbers"))) == 40
    )
    assert "part-" not in store.commit_file(after.number).read_text()
    assert store.unused_parts() == []


def test_measure_reports_uncompressed_size(spark):
    table = measure(spark.range(100).select(repeat(lit("é"), 500).alias("text")))
    assert table.n_rows == 100 and table.n_bytes >= 100_000
    assert spark.conf.get("spark.checkpoint.dir") in table.paths[0]


def test_temporary_tables_are_deleted_on_exit(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    retained_file = get_first_input_file(materialize(spark.range(1)))
    with temporary_tables():
        temp_file = get_first_input_file(materialize(spark.range(1)))
        assert temp_file.exists()
    assert retained_file.exists() and not temp_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
