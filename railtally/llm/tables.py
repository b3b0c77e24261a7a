"""Read corpus tables from a data directory and define the train/evaluation split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from railtally.llm.batches import set_default_arrow_batch_size
from railtally.sources.railway import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``.

    Also sets the Arrow batch size to 8 MB for the rest of the session, unless already configured.
    """
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def held_out(key: str = "doc_id") -> Column:
    """Flag the held-out third of documents, whose labels must not be used for training."""
    return (crc32(col(key).cast("string").cast("binary")) % 3).eqNullSafe(1)
