from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import get_file_mtimes, create_df, values
from tripmart.errors import (
    ConcurrentWriteError,
    MissingTableError,
    ParameterError,
    SchemaError,
)
from tripmart.sources import warehouse as warehouse_module
from tripmart.sources.paths import SharedPath
from tripmart.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_checkpoint_dir,
    temporary_scratch,
)
from tripmart.sources.warehouse import Warehouse

FIRST, SECOND, THIRD = (date(2024, 4, day) for day in (1, 2, 3))


def test_distinguishes_missing_and_empty_tables(spark, warehouse):
    assert warehouse.read_if_exists("t") is None
    with pytest.raises(MissingTableError):
        warehouse.read("t")
    warehouse.table("t").append(spark.range(0))
    assert (
        warehouse.read("t").dtypes == [("id", "bigint")]
        and values(warehouse.read("t")) == []
    )


def test_append_lowercases_column_names_and_enforces_schema(spark, warehouse):
    for _ in range(2):
        warehouse.table("t").append(spark.range(3).toDF("rutaId"))
    assert (
        warehouse.read("t").columns == ["rutaid"] and warehouse.read("t").count() == 6
    )
    with pytest.raises(SchemaError):
        warehouse.table("t").append(spark.range(3).toDF("other"))
    assert warehouse.read("t").count() == 6


def test_labeled_append_is_idempotent_across_writers(spark, warehouse):
    warehouse.table("t").append(spark.range(3), "run 1")
    mtimes_before = get_file_mtimes(warehouse)
    Warehouse(spark, warehouse.folder.uri).table("t").append(spark.range(9), "run 1")
    assert get_file_mtimes(warehouse) == mtimes_before


def test_reader_keeps_snapshot_during_overwrite(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(6))
    snapshot_df = table.read()
    staged = table.stage(create_df(spark, "name", [("new",)]))
    assert table.read().count() == 6
    table.publish(staged, replaces_table=True)
    assert (snapshot_df.count(), values(table.read(), "name")) == (6, ["new"])


def test_partial_write_is_not_visible(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(2))
    failing_df = spark.range(0, 80, 1, 16).selectExpr(
        "if(id = 79, raise_error('disk full'), id) id"
    )
    with pytest.raises(Exception, match="disk full"):
        table.append(failing_df, "run 1")
    assert table.read().count() == 2 and not table.find("run 1")
    table.append(spark.range(80), "run 1")
    assert table.read().count() == 82


def test_publish_fails_after_concurrent_write(spark, warehouse):
    slow_writer = warehouse.table("t")
    fast_writer = Warehouse(spark, warehouse.folder.uri).table("t")
    staged = slow_writer.stage(spark.range(5))
    fast_writer.append(spark.range(1), "run 1")
    with pytest.raises(ConcurrentWriteError):
        slow_writer.publish(staged, label="run 1")
    assert slow_writer.read().count() == 1


def test_replace_days_overwrites_only_requested_partitions(spark, warehouse):
    table = warehouse.table("t")
    table.replace(
        create_df(
            spark, "day v", [(day, "old") for day in (None, FIRST, SECOND, THIRD)]
        ),
        "day",
    )
    table.replace_days(
        create_df(spark, "day v", [(FIRST, "new"), (THIRD, "stray")]),
        "day",
        [FIRST, SECOND],
    )
    assert values(table.read()) == [(None, "old"), (FIRST, "new"), (THIRD, "old")]
    assert list(Path(warehouse.folder.uri).glob("t/*/day=2024-04-03/*.parquet"))


def test_upserts_replace_rows_by_key_and_are_compacted(spark, warehouse):
    table = warehouse.table("t")
    table.upsert(create_df(spark, "k v", [(None, 0), (None, -1), (9, 0)]), ["k"])
    for step in range(1, 19):
        table.upsert(
            create_df(spark, "k v", [(None, step), (step % 2, step)]),
            ["k"],
            f"step {step}",
        )
    table.upsert(create_df(spark, "k v", [(9, 99)]), ["k"], "step 1")
    assert values(table.read()) == [(None, 18), (0, 18), (1, 17), (9, 0)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_append_does_not_restore_superseded_rows(spark, warehouse):
    table = warehouse.table("t")
    for version in ("old", "new"):
        table.upsert(create_df(spark, "k v", [(1, version)]), ["k"])
    table.append(create_df(spark, "k v", [(2, "appended")]))
    assert values(table.read()) == [(1, "new"), (2, "appended")]


def test_opening_table_with_many_loads_reads_few_metadata_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "_LOADS_PER_FOLD", 3)
    for i in range(19):
        warehouse.table("t").append(spark.range(i, i + 1, 1, 1), f"run {i}")
    read_paths = []
    original_read_text = SharedPath.read_text
    monkeypatch.setattr(
        SharedPath,
        "read_text",
        lambda path: read_paths.append(path) or original_read_text(path),
    )
    reopened_table = Warehouse(spark, warehouse.folder.uri).table("t")
    assert values(reopened_table.read(), "id") == list(range(19))
    assert values(reopened_table.read_load(reopened_table.find("run 4")), "id") == [4]
    assert not reopened_table.find("run 19") and len(read_paths) == 4


@pytest.mark.parametrize("kinds", ["aaauuu", "aaauau"])
def test_compacted_loads_still_supersede_older_rows(
    spark, warehouse, monkeypatch, kinds
):
    monkeypatch.setattr(warehouse_module, "_LOADS_PER_FOLD", 3)
    table, expected = warehouse.table("t"), []
    for step, write_mode in enumerate(kinds):
        df = create_df(spark, "k v", [(step % 3, step)])
        if write_mode == "u":
            table.upsert(df, ["k"])
            expected = [row for row in expected if row[0] != step % 3]
        else:
            table.append(df)
        expected.append((step % 3, step))
    assert values(table.read()) == sorted(expected) and len(table.live_loads()) <= 2


def test_temporary_scratch_deletes_intermediate_results_unless_retained(spark):
    with temporary_scratch(spark) as retain:
        intermediate_df = materialize(spark.range(3)).rows
        files = intermediate_df.inputFiles()
        retained_df = retain(intermediate_df)
    assert not any(SharedPath(spark, file).exists() for file in files)
    assert values(retained_df, "id") == [0, 1, 2]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(
        spark.range(10).withColumn("r", F.rand()), count_if="id < 3"
    )
    assert (materialized.row_count, materialized.matching) == (10, 3)
    checkpoint_dir = get_checkpoint_dir(spark).uri.removeprefix("file:")
    assert all(checkpoint_dir in file for file in materialized.rows.inputFiles())


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ParameterError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=cluster_context, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_spark).uri == "hdfs:///shared"
