"""Stopping a job between any two of the tables that it publishes."""

from collections.abc import Callable
from threading import Semaphore
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from railtally.sources import files


class Stopped(Exception):
    """Stands for a crash after a table was written but before it was published."""


def run_until_crash(job: Callable[[], DataFrame], tables: int) -> DataFrame | None:
    """Let a job publish that many tables. Return its result, or ``None`` if it needed more."""
    rename = files.rename
    allowance = Semaphore(tables)

    def rationed(*arguments: object) -> None:
        if not allowance.acquire(blocking=False):
            raise Stopped
        rename(*arguments)

    with patch.object(files, "rename", rationed):
        try:
            return job()
        except Stopped:
            return None
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
            return None


def run_with_restarts(job: Callable[[], DataFrame], tables: int = 1) -> DataFrame:
    """Restart a job until it ends, stopping it each time it has published that many more tables."""
    assert run_until_crash(job, tables) is None, "the job ended before its first stop"
    for _ in range(100):
        if (result := run_until_crash(job, tables)) is not None:
            return result
    raise AssertionError("restarts make no progress")
