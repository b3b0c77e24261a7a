"""Streaming results are independent of micro-batch boundaries, restarts and redelivery."""

from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import StreamingQuery

from railtally.plans import streams, streams_sql
from railtally.sources.outputs import OutputFolder
from railtally.sources.schemas import LONG
from railtally.streaming.ledger import BatchLog, bucket_by_range
from tests import brute_force, railways
from tests.compare import assert_matches_sql, assert_rows
from tests.stopping import run_with_restarts

STREAM_SOURCE_TABLES = {
    "stream_daily_traffic": ["tickets"],
    "stream_train_ticket_counts": ["tickets"],
    "stream_latest_stop_state": ["timetable_changes"],
    "stream_leg_totals": ["timetable_changes"],
    "stream_route_delay_windows": ["timetable_changes"],
    "stream_ticket_delay_alerts": ["tickets", "timetable_changes"],
}
STREAM_QUEUE_TABLES = {
    "stream_timetable_ingest": "timetable_changes",
    "stream_route_registration": "route_drafts",
}


@pytest.fixture(scope="module")
def tables() -> railways.Tables:
    return railways.messy(seed=2)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_batch_boundaries_and_restarts_do_not_change_result(
    spark, tables, tmp_path, out, name
):
    input_dir = tmp_path / "in"
    railways.write(input_dir, **tables | dict.fromkeys(STREAM_SOURCE_TABLES[name]))

    def write_chunk(chunk_index: int) -> None:
        for table in STREAM_SOURCE_TABLES[name]:
            path = input_dir / f"{table}.parquet" / f"{chunk_index}.parquet"
            railways.write_file(path, table, tables[table][chunk_index::3])

    job = partial(
        getattr(streams, name), spark, str(input_dir), output_dir=out, files_per_batch=1
    )
    write_chunk(0)
    job()
    write_chunk(1)
    write_chunk(2)
    assert_matches_sql(
        run_with_restarts(job), getattr(streams_sql, name.upper()), input_dir
    )


class QueueHarness:
    """Test harness that writes a queue table file by file and runs the stream that consumes it."""

    def __init__(
        self, spark, tables: railways.Tables, base_dir: Path, out: str, name: str
    ):
        self._table = STREAM_QUEUE_TABLES[name]
        self._path = base_dir / "in" / f"{self._table}.parquet"
        self._files = count()
        self.rows = tables.get(self._table, [])
        self.expected = getattr(brute_force, name)(
            railways.write(base_dir / "whole", **tables)
        )
        input_dir = railways.write(base_dir / "in", **tables | {self._table: None})
        self.run = partial(
            getattr(streams, name), spark, input_dir, out, files_per_batch=1
        )

    def half(self, batch_no: int, offset: int) -> list[tuple]:
        return [row for row in self.rows if row[1] == batch_no][offset::2]

    def deliver(self, *files: list[tuple]) -> None:
        for rows in files:
            railways.write_file(self._path / "_arriving", self._table, rows)
            (self._path / "_arriving").rename(
                self._path / f"{next(self._files)}.parquet"
            )


@pytest.mark.parametrize("name", STREAM_QUEUE_TABLES)
def test_source_batches_are_reassembled_across_files_and_runs(
    spark, tables, tmp_path, out, name
):
    queue = QueueHarness(spark, tables, tmp_path, out, name)
    queue.deliver(queue.half(2, 0) + queue.half(1, 1), queue.half(1, 0))
    run_with_restarts(partial(queue.run, close_newest=False))
    queue.deliver(
        queue.half(3, 0), queue.half(2, 1) + queue.half(3, 1) + queue.half(1, 0)
    )
    assert_rows(queue.run(), queue.expected)
    assert not list(Path(out).rglob("_retired-*"))


def test_late_timetable_changes_trigger_source_batch_reprocessing(
    spark, tables, tmp_path, out
):
    queue = QueueHarness(spark, tables, tmp_path, out, "stream_timetable_ingest")
    queue.deliver([row for row in queue.rows if row[1] != 2] + queue.half(2, 0))
    queue.run()
    queue.deliver(queue.half(2, 1))
    assert_rows(run_with_restarts(queue.run, tables=3), queue.expected)
    validated_ids = spark.read.parquet(f"{out}/judged_changes").select("change_id")
    assert_rows(validated_ids, {row[:1] for row in queue.rows})
    assert not list(Path(out).rglob("_retired-1-*"))


def test_late_drafts_are_reported_without_allocating_route_ids(spark, tmp_path, out):
    queue = QueueHarness(
        spark, railways.small(), tmp_path, out, "stream_route_registration"
    )
    queue.deliver([(2, 5, None)])
    queue.run()
    queue.deliver([(1, 5, 3), (2, 5, None), (3, 4, None), (4, 6, None)])
    late_rows = [(1, 5, 3, "late"), (3, 4, None, "late")]
    assert_rows(queue.run(), [(2, 5, 3, "assigned"), (4, 6, 5, "assigned"), *late_rows])
    assert spark.read.parquet(f"{out}/late_drafts").count() == 2


def test_polling_finalizes_source_batch_when_next_one_starts(spark, tmp_path, out):
    queue = QueueHarness(
        spark, railways.small(), tmp_path, out, "stream_route_registration"
    )
    queue.deliver([(2, 1, None)])

    def poll_then_stop(query: StreamingQuery) -> None:
        query.processAllAvailable()
        queue.deliver([(1, 1, 3), (3, 2, None)])
        query.processAllAvailable()
        query.stop()

    with patch.object(StreamingQuery, "awaitTermination", poll_then_stop):
        assert_rows(
            queue.run(poll_seconds=0), [(1, 1, 3, "kept"), (2, 1, 5, "assigned")]
        )


def test_batch_log_lookup_reads_only_matching_buckets(spark, out):
    batch_log = BatchLog(
        OutputFolder(spark, out, "ledger"), "seen", bucket_by_range("id", 100), id=LONG
    )
    for batch_id in range(17):
        batch_log.add(batch_id, spark.range(50 * batch_id, 50 * batch_id + 50))
    incoming_df = spark.createDataFrame([(7,), (7,), (849,), (850,)], "id long")
    matched_df = batch_log.near(incoming_df, before=17)
    assert len(matched_df.inputFiles()) == 2
    assert_rows(matched_df, [(7,), (849,)])
    assert_rows(batch_log.admit(incoming_df, 17), [(850,)])
    assert_rows(batch_log.read(), zip(range(851)))


def test_rejected_changes_include_batch_no_and_reason(spark, tmp_path, out):
    tables = railways.small()
    changed_at = tables["timetable"][0][2]
    null_times = [None] * 4
    changes = [
        (1, 7, changed_at, 1, 100, *null_times),
        (2, 8, changed_at, 1, 1, *null_times),
    ]
    input_dir = railways.write(tmp_path / "in", **tables, timetable_changes=changes)
    streams.stream_timetable_ingest(spark, input_dir, out)
    rejected_df = spark.read.parquet(f"{out}/rejected_changes")
    assert_rows(
        rejected_df.select("change_id", "batch_no", "reason"), [(1, 7, "off_route")]
    )
