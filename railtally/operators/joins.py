"""Join helpers for skewed data, where one key holds a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)


def splittable_join(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup that was aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle and nothing downstream relies on its partitioning. By default, Spark
    would preserve the lookup's partitioning through the join. Wrapping the key in an identity
    expression before and after the join prevents that, at the cost of one extra shuffle of the
    small side.
    """
    key_columns = [key] if isinstance(key, str) else key
    identity_exprs = {name: greatest(name, name) for name in key_columns}
    return df.join(lookup.withColumns(identity_exprs), key_columns, how).withColumns(
        identity_exprs
    )


def skew_safe_semi_join(df: DataFrame, other_df: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``other_df``. Either side may be skewed."""
    return splittable_join(df, other_df.select(*key).distinct(), list(key), "left_semi")


def skew_safe_anti_join(df: DataFrame, distinct_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows, including duplicates, whose key is null or not in ``distinct_keys``.

    Duplicate rows compress so well that AQE does not detect their skew, so up to 100 of the most
    frequent keys are looked up in advance. Rows with those keys are either filtered out before the
    join, or are known to have no match and can be salted arbitrarily.
    """
    hot_keys = [
        value for value in df.freqItems([key], 0.01).first()[0] if value is not None
    ]
    matched_keys = [
        value
        for (value,) in distinct_keys.select(key)
        .where(col(key).isin(hot_keys))
        .collect()
    ]
    salt = when(~col(key).isin(hot_keys), F.hash(key)).otherwise(spark_partition_id())
    salted_df = df.where(isnull(key) | ~col(key).isin(matched_keys)).withColumn(
        "_salt", salt
    )
    lookup = distinct_keys.select(key, F.hash(key).alias("_salt"))
    return salted_df.join(lookup, [key, "_salt"], "left_anti").select(*df.columns)


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: list, salt_column: str
) -> DataFrame:
    """Left join to a lookup, salting a few known ``hot_keys`` to spread them over all partitions.

    Unlike :func:`splittable_join`, this also handles skew in partitions below AQE's size threshold
    of hundreds of MB.
    """
    if not hot_keys:
        return splittable_join(df, lookup, key, "left")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(col(key).isin(hot_keys), num_partitions).otherwise(1)
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(salt_column), num_salts).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")
