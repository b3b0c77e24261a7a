"""Streaming jobs.

Each job processes the files that have arrived since its last run with the same output folder, and
returns the cumulative result. ``files_per_batch`` limits the micro-batch size. If ``poll_seconds``
is set, the job runs continuously and polls for new files at that interval.
"""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators.timetable import get_latest_changes
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway
from railtally.sources.streams import read_stream
from railtally.streaming.legs import LiveLegTotals
from railtally.streaming.routes import LiveRouteRegister
from railtally.streaming.runner import run_micro_batch_stream, run_delivery_stream
from railtally.streaming.tickets import (
    LiveDailyTraffic,
    LiveDelayAlerts,
    LiveTrainTicketCounts,
)
from railtally.streaming.timetable import LiveRouteDelays, LiveStopState, LiveTimetable


def _open_stream_output(
    spark: SparkSession, path: str | None, job: str, **arguments: object
) -> OutputFolder:
    return OutputFolder(spark, path, job, growing=True, **arguments)


def stream_timetable_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    close_newest: bool = True,
) -> DataFrame:
    """Validate, repair and upsert timetable changes, one delivery at a time.

    A delivery may span multiple files and micro-batches. When polling, or if ``close_newest`` is
    false, the latest delivery is buffered until a later one starts. Late-arriving rows trigger
    reprocessing of their delivery and all subsequent ones.
    """
    out = _open_stream_output(
        spark, output_dir, "stream_timetable_ingest", data_dir=data_dir
    )
    changes_df = read_stream(spark, data_dir, "timetable_changes", files_per_batch)
    processor = LiveTimetable(Railway(spark, data_dir), out)
    return run_delivery_stream(processor, changes_df, out, poll_seconds, close_newest)


def stream_route_registration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    close_newest: bool = True,
) -> DataFrame:
    """Assign unique route IDs to drafts and register them, one delivery at a time.

    A delivery may span multiple files and micro-batches. When polling, or if ``close_newest`` is
    false, the latest delivery is buffered until a later one starts. Drafts that arrive after their
    delivery has been finalised get the status ``late``.
    """
    out = _open_stream_output(
        spark, output_dir, "stream_route_registration", data_dir=data_dir
    )
    drafts_df = read_stream(spark, data_dir, "route_drafts", files_per_batch)
    processor = LiveRouteRegister(Railway(spark, data_dir), out)
    return run_delivery_stream(processor, drafts_df, out, poll_seconds, close_newest)


def stream_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update daily ride, passenger and passenger-km totals as tickets arrive."""
    out = _open_stream_output(
        spark, output_dir, "stream_daily_traffic", data_dir=data_dir
    )
    tickets_df = read_stream(spark, data_dir, "tickets", files_per_batch)
    return run_micro_batch_stream(
        LiveDailyTraffic(Railway(spark, data_dir), out), tickets_df, out, poll_seconds
    )


def stream_train_ticket_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ticket counts per train, flagging trains whose deletion would have to be logged."""
    out = _open_stream_output(
        spark, output_dir, "stream_train_ticket_counts", data_dir=data_dir
    )
    tickets_df = read_stream(spark, data_dir, "tickets", files_per_batch)
    processor = LiveTrainTicketCounts(Railway(spark, data_dir), out)
    return run_micro_batch_stream(processor, tickets_df, out, poll_seconds)


def stream_latest_stop_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the latest reported times for each stop, even when changes arrive out of order."""
    out = _open_stream_output(
        spark, output_dir, "stream_latest_stop_state", data_dir=data_dir
    )
    changes_df = read_stream(spark, data_dir, "timetable_changes", files_per_batch)
    return run_micro_batch_stream(
        LiveStopState(out), get_latest_changes(changes_df), out, poll_seconds
    )


def stream_leg_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update travel time totals per leg, recomputing only the changed rides.

    Totals are initialised from the stored timetable. The latest change to each stop is applied
    without validation or repair, so out-of-order, late and duplicate changes do not affect the
    result.
    """
    out = _open_stream_output(spark, output_dir, "stream_leg_totals", data_dir=data_dir)
    changes_df = read_stream(spark, data_dir, "timetable_changes", files_per_batch)
    return run_micro_batch_stream(
        LiveLegTotals(Railway(spark, data_dir), out), changes_df, out, poll_seconds
    )


def stream_route_delay_windows(
    spark: SparkSession,
    data_dir: str,
    length: str = "6 hours",
    slide: str = "3 hours",
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate reported delays per route over sliding time windows."""
    window_options = {"length": length, "slide": slide}
    out = _open_stream_output(
        spark,
        output_dir,
        "stream_route_delay_windows",
        data_dir=data_dir,
        **window_options
    )
    changes_df = read_stream(spark, data_dir, "timetable_changes", files_per_batch)
    processor = LiveRouteDelays(Railway(spark, data_dir), out, **window_options)
    return run_micro_batch_stream(processor, changes_df, out, poll_seconds)


def stream_ticket_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Emit alerts for tickets with a reported delay of at least 15 minutes at their destination."""
    out = _open_stream_output(
        spark, output_dir, "stream_ticket_delay_alerts", data_dir=data_dir
    )
    events_df = LiveDelayAlerts.both(
        read_stream(spark, data_dir, "tickets", files_per_batch),
        read_stream(spark, data_dir, "timetable_changes", files_per_batch),
    )
    return run_micro_batch_stream(
        LiveDelayAlerts(Railway(spark, data_dir), out), events_df, out, poll_seconds
    )
