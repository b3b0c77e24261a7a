"""Atomic, idempotent writes that make an interrupted job safe to rerun.

Nothing is ever overwritten or deleted. A table is written to a hidden staging path and renamed on
completion, so it either exists in full or not at all, and a rerun skips existing tables.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, struct, to_json, xxhash64

from railtally.session import run_concurrently
from railtally.sources import files, layout
from railtally.sources.railway import read_table, table_path
from railtally.sources.scratch import scratch_path

# Data to write. A callable is invoked only if the output is missing, which saves work on a rerun.
DataFrameSource = DataFrame | Callable[[], DataFrame]

_log = logging.getLogger(__name__)

_RUN_METADATA_FILE = "_run.json"
_STAGING_PREFIX = "_staging-"


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a staging path and rename it to ``path``. Do nothing if ``path`` exists."""
    if files.exists(spark, path):
        return
    staging_path = files.join(
        posixpath.dirname(path), _STAGING_PREFIX + uuid.uuid4().hex
    )
    write(staging_path)
    files.rename(spark, staging_path, path)
    _log.info("published %s", path)


def publish_table(spark: SparkSession, path: str, source: DataFrameSource) -> DataFrame:
    """Publish ``source`` as a Parquet table unless it exists, and return the stored table."""
    if files.exists(spark, path):
        _log.info("kept %s from an earlier run", path)
        return spark.read.parquet(path)
    df = source if isinstance(source, DataFrame) else source()
    publish(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def _fingerprint_tables(spark: SparkSession, data_dir: str) -> str:
    """Hash the path, size and modification time of every table file, without opening any."""
    tables = [
        name for name in files.list_names(spark, data_dir) if name.endswith(".parquet")
    ]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.load([files.join(data_dir, name) for name in tables])
    digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    return "{} files, {}".format(*listing.agg(count("*"), digest).first())


def fingerprint_dataframe(df: DataFrame) -> str:
    """Hash a DataFrame's content so that an output folder can record it as a run argument."""
    digest = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
    return "{} rows, {}".format(*df.agg(count("*"), digest).first())


class OutputFolder:
    """A job's output directory, or a new scratch directory if ``path`` is ``None``.

    The run metadata records the job, its arguments and a fingerprint of the files in the
    ``data_dir`` argument. Reopening the directory with identical metadata resumes the run. Any
    mismatch raises an error, because existing tables would be mistaken for the new run's results.
    Set ``growing`` for incremental jobs, whose input files may change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        job: str,
        growing: bool = False,
        **arguments: object,
    ):
        self.spark = spark
        self.path = scratch_path(spark, job) if path is None else str(path)
        if path is not None:
            if "data_dir" in arguments and not growing:
                arguments["input_files"] = _fingerprint_tables(
                    spark, arguments["data_dir"]
                )
            self._claim(
                json.dumps({"job": job, **arguments}, sort_keys=True, default=str)
            )

    def _claim(self, metadata: str) -> None:
        metadata_path = self.below(_RUN_METADATA_FILE)
        names = files.list_names(self.spark, self.path)
        if _RUN_METADATA_FILE in names:
            if (
                existing_metadata := files.read_text(self.spark, metadata_path)
            ) != metadata:
                raise FileExistsError(
                    f"{self.path} holds the output of another run: {existing_metadata}; this one is {metadata}"
                )
        elif any(not name.startswith(_STAGING_PREFIX) for name in names):
            raise FileExistsError(
                f"{self.path} is not empty; choose a new output folder"
            )
        publish(
            self.spark,
            metadata_path,
            lambda staging_path: files.write_text(self.spark, staging_path, metadata),
        )

    def below(self, name: str) -> str:
        """Return the path of a file or subdirectory in this directory."""
        return files.join(self.path, name)

    def table(self, name: str, source: DataFrameSource) -> DataFrame:
        """Publish a table unless it exists, and return the stored table."""
        return publish_table(self.spark, table_path(self.path, name), source)

    def railway_table(
        self, name: str, source: DataFrameSource, ordered: bool = False
    ) -> DataFrame:
        """Publish a railway table in its read-optimized storage layout."""

        def write(staging_path: str) -> None:
            df = source if isinstance(source, DataFrame) else source()
            layout.write_table(name, df, staging_path, ordered)

        publish(self.spark, table_path(self.path, name), write)
        return read_table(self.spark, self.path, name)

    def tables(self, **tables: DataFrameSource) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        steps = {
            name: partial(self.table, name, source) for name, source in tables.items()
        }
        return run_concurrently(self.spark, steps)

    def text(self, name: str, lines: DataFrame) -> None:
        """Publish a single string column as a directory of text files."""
        publish(self.spark, self.below(name), lines.write.text)
