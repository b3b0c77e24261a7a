"""Tests for output directories, incremental tables and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from railtally import Railway
from railtally.plans.timetable import absorb_delays
from railtally.sources import files
from railtally.sources.growing import AppendTable, KeyedTable
from railtally.sources.schemas import LONG, STRING, build_schema
from railtally.sources.scratch import (
    drop_materialized,
    materialize,
    scratch_path,
    temporary_steps,
)
from tests import railways
from tests.compare import assert_rows
from tests.plans import plan_of
from tests.stopping import run_until_crash

PAIR_SCHEMA = build_schema(id=LONG, value=STRING)


def test_interrupted_write_does_not_publish_table(spark, small_dir, out):
    assert (
        run_until_crash(lambda: absorb_delays(spark, small_dir, output_dir=out), 1)
        is None
    )
    assert "timetable" not in Railway(spark, out)


def test_output_dir_cannot_be_reused_with_different_arguments(spark, small_dir, out):
    absorb_delays(spark, small_dir, "2023-04-16", out)
    absorb_delays(spark, small_dir, "16.04.2023", out)
    with pytest.raises(FileExistsError, match="another run"):
        absorb_delays(spark, small_dir, "2023-04-17", out)


def test_input_dir_cannot_be_used_as_output_dir(spark, small_dir):
    original_paths = sorted(Path(small_dir).iterdir())
    with pytest.raises(FileExistsError, match="not empty"):
        absorb_delays(spark, small_dir, output_dir=small_dir)
    assert sorted(Path(small_dir).iterdir()) == original_paths


def test_append_table_ignores_replayed_batch(spark, out):
    table = AppendTable(spark, out, PAIR_SCHEMA)
    assert table.read().isEmpty()
    for batch_id, row in [(0, (1, "a")), (10**10, (2, "b")), (10**10, (3, "replay"))]:
        table.add(batch_id, spark.createDataFrame([row], PAIR_SCHEMA))
    assert_rows(table.read(), [(1, "a"), (2, "b")])
    assert_rows(table.read(before=1), [(1, "a")])
    assert_rows(table.unseen(spark.range(4), "id"), [(0,), (3,)])
    assert_rows(table.unseen(spark.range(7, 8), "id"), [(7,)])
    assert table.unseen(spark.range(0), "id").isEmpty()


def test_all_keyed_table_versions_remain_readable(spark, out):
    table = KeyedTable(spark, out, PAIR_SCHEMA, ["id"], snapshot_every=2)
    versions = [{1: "start", 2: "start"}]
    table.start_from(spark.createDataFrame(versions[0].items(), PAIR_SCHEMA))
    for batch_id, changes in enumerate(
        [{1: "a"}, {1: None, 3: "b"}, {}, {2: "c"}, {3: "d"}]
    ):
        for _ in range(2):
            table.merge(batch_id, spark.createDataFrame(changes.items(), PAIR_SCHEMA))
        versions.append(versions[-1] | changes)
    assert len(files.list_names(spark, f"{out}/snapshots")) == 3
    for before_batch_id, version in enumerate(versions):
        assert_rows(table.read(before_batch_id), version.items())

    filtered_df = table.read(having=spark.range(2, 4))
    plan = plan_of(filtered_df)
    assert_rows(filtered_df, [(2, "c"), (3, "d")])
    assert 0 < plan.find("LeftAnti") < plan.find("LeftSemi") < plan.find("/snapshots/")


def test_temporary_steps_deletes_only_data_materialized_in_context(spark):
    retained_df = materialize(spark.range(3))
    with temporary_steps(spark):
        temp_files = materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
    assert retained_df.count() == 3


def test_drop_materialized_ignores_source_and_derived_dataframes(spark, small):
    materialized_df = materialize(small.stations)
    drop_materialized(small.stations, materialized_df.select("id"))
    assert materialized_df.count() == small.stations.count() == 5
    drop_materialized(materialized_df)
    assert not any(files.exists(spark, path) for path in materialized_df.inputFiles())


def test_scratch_path_uses_shared_storage_on_cluster():
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    mock_spark = Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    assert scratch_path(mock_spark, "step").startswith("hdfs:///warehouse/railtally-")
    conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch_path(mock_spark, "step").startswith("hdfs:///shared/railtally-")


def test_output_dir_cannot_be_reused_after_input_changes(spark, tmp_path, out):
    input_dir = railways.write(tmp_path / "in", timetable=None)
    stops = railways.small()["timetable"]
    railways.write_file(
        Path(input_dir, "timetable.parquet", "1.parquet"), "timetable", stops[1:]
    )
    absorb_delays(spark, input_dir, output_dir=out)
    railways.write_file(
        Path(input_dir, "timetable.parquet", "2.parquet"), "timetable", stops[:1]
    )
    with pytest.raises(FileExistsError, match="another run"):
        absorb_delays(spark, input_dir, output_dir=out)
