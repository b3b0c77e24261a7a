"""Read railway tables as Structured Streaming file sources."""

import re

from pyspark.sql import DataFrame, SparkSession

from railtally.sources.railway import table_path
from railtally.sources.schemas import SCHEMAS


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a table, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob pattern also matches a single-file table.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))
