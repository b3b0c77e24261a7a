"""Run streaming queries that update output tables."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame

from railtally.sources.outputs import OutputFolder
from railtally.sources.scratch import temporary_steps
from railtally.streaming.inbox import Inbox


class LiveTable(Protocol):
    """A result table that is updated incrementally with each micro-batch."""

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Spark may replay the last one after a restart."""

    def read(self) -> DataFrame:
        """Return the current result."""


class DeliveryTable(Protocol):
    """A result table that processes each numbered delivery as a whole."""

    inbox: Inbox

    def settle(self, deliveries: list[int]) -> None:
        """Update the result with the given deliveries, most of which may already be processed."""

    def read(self) -> DataFrame:
        """Return the current result."""


def run_micro_batch_stream(
    table: LiveTable,
    stream: DataFrame,
    out: OutputFolder,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Process all data that has arrived since the last run and return the table's result.

    If ``poll_seconds`` is set, the query polls for new files until it is stopped.
    """
    _run(table.apply, stream, out, poll_seconds)
    return table.read()


def run_delivery_stream(
    table: DeliveryTable,
    stream: DataFrame,
    out: OutputFolder,
    poll_seconds: int | None = None,
    close_newest: bool = True,
) -> DataFrame:
    """Like :func:`run_micro_batch_stream`, but buffer each delivery in the inbox until complete.

    When polling, a delivery is complete once a later one begins. Otherwise all files are ingested
    first, and ``close_newest`` controls whether the newest delivery is treated as complete.
    """

    def ingest_batch(df: DataFrame, batch_id: int) -> None:
        table.inbox.receive(df, batch_id)
        if poll_seconds is not None:
            table.settle(table.inbox.complete(with_newest=False))

    _run(ingest_batch, stream, out, poll_seconds)
    with temporary_steps(out.spark):
        table.settle(
            table.inbox.complete(with_newest=close_newest and poll_seconds is None)
        )
    return table.read()


def _run(
    process_batch: Callable[[DataFrame, int], None],
    stream: DataFrame,
    out: OutputFolder,
    poll_seconds: int | None,
) -> None:
    def process_batch_with_cleanup(df: DataFrame, batch_id: int) -> None:
        with temporary_steps(out.spark):
            process_batch(df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch_with_cleanup).outputMode(
        "update"
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    writer.option(
        "checkpointLocation", out.below("checkpoint")
    ).start().awaitTermination()
