"""Count rows with observed metrics during a write, to avoid an extra scan."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit


class RowCounter:
    """Tracks the row count of one table."""

    def __init__(self):
        self._observation: Observation | None = None

    def watch(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        """Attach an observation counting all rows, or those matching ``where``, in the next write.

        There must be no shuffle between this call and the write: range sampling or recomputing
        lost shuffle files would double-count rows.
        """
        self._observation = Observation()
        count = F.count("*") if where is None else count_if(where)
        return df.observe(self._observation, count.alias("rows"))

    def total(self, df: DataFrame) -> DataFrame:
        """Return one row with the count in ``rows``. Scan ``df`` only if nothing was observed."""
        if self._observation is None:
            return df.agg(F.count("*").alias("rows"))
        row_count = lit(self._observation.get["rows"]).cast("long").alias("rows")
        return df.sparkSession.sql("SELECT 1").select(row_count)
