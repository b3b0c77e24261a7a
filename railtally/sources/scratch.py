"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage and lets it survive executor loss. It is written as
Parquet rather than with ``DataFrame.checkpoint`` so that the next step is planned with accurate
size statistics and benefits from column pruning.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from railtally.sources import files

COMPRESSION = "zstd"

_materialize_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process, as with ``local[8]``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, or else the warehouse (cluster) or a temp dir (local)."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        return spark.conf.get("spark.sql.warehouse.dir")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="railtally-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"railtally-{spark.sparkContext.applicationId}"
    return files.join(_get_shared_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it on exit."""
    temp_dir = scratch_path(spark, "steps")
    try:
        yield temp_dir
    finally:
        _delete_path(spark, temp_dir)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`materialize` output to a temporary directory that is deleted on exit."""
    with temporary_folder(spark) as temp_dir:
        token = _materialize_dir.set(temp_dir)
        try:
            yield
        finally:
            _materialize_dir.reset(token)


def _delete_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    recursive = True
    file_system.delete(hadoop_path, recursive)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to the shared directory and read it back."""
    spark = rows.sparkSession
    temp_dir = _materialize_dir.get()
    path = (
        files.join(temp_dir, uuid.uuid4().hex)
        if temp_dir
        else scratch_path(spark, "step")
    )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, compression=COMPRESSION)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind results of :func:`materialize` that will not be read again.

    Other DataFrames are ignored, including those derived from a materialized one.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            _delete_path(df.sparkSession, path)


def materialize_measuring(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized_df, observation.get["measure"]
