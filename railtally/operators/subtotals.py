"""Rollup aggregations with labelled subtotals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, get, grouping_id, lit, quarter, year

TOTAL = "total"

# Maps each rollup level to its grouping column, from coarsest to finest.
CALENDAR_LEVELS = {"year": "year", "quarter": "quarter", "day": "date"}


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``quarter`` and ``year`` columns derived from ``date``."""
    return df.withColumns({"quarter": quarter("date"), "year": year("date")})


def rollup_with_subtotals(
    df: DataFrame, levels: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Aggregate at every level in one pass, adding a ``level`` column and exactly one grand total.

    ``level`` distinguishes a subtotal from a group with a null key. Spark's rollup returns no total
    for empty input, so an all-null placeholder row is added first; the measures must ignore nulls.
    """
    placeholder_row = df.sparkSession.range(0, 1, numPartitions=1).select()
    level_names = lit([*reversed(list(levels)), TOTAL])
    return (
        df.withColumn("_real", lit(True))
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*levels.values())
        .agg(
            get(level_names, bit_count(grouping_id())).alias("level"),
            F.max("_real").alias("_real"),
            *measures,
        )
        .where(col("_real") | (col("level") == TOTAL))
        .drop("_real")
    )
