"""Mix data sources to target weights using weighted sampling (Efraimidis and Spirakis 2006).

Each source is first repeated for as many full epochs as fit in its target. To fill the remainder,
every document gets a sampling key, an exponential variate divided by its quality, and documents are
selected in key order until the target is met. Running totals are computed over range partitions, so
no source is sorted in a single task.

The resulting plan has one row per source: its full epochs and its cutoff key. Applying it to the
documents takes a single join to a small table. Only native DataFrame operations are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnan,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from railtally.functions.columns import coalesce_zero
from railtally.llm.expressions import unique_column_name
from railtally.operators.ordering import SplitWindow, number_rows, total
from railtally.sources.scratch import materialize


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources ordered by code point, nulls last."""
    sources_df = docs.select(
        col(source).isNull().alias("last"), col(source).alias("source")
    )
    numbered_df = number_rows(
        sources_df.distinct(), ["last", "source"], "turn", start=0
    ).rows
    weight = get(lit(list(map(float, cycle))), (col("turn") % len(cycle)).cast("int"))
    return numbered_df.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    key: str = "doc_id",
    source: str = "source",
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, and its source's ``source_size`` and ``target``.

    The budget, ``budget_share`` times the total size, is allocated according to ``weights``, a table
    of ``source`` and ``weight``. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed to the other sources. Documents are never split, so a source misses
    its target by at most half a document. The random draw depends only on ``seed`` and ``key``.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Rows
    with a null or zero size are never selected. Rows whose quality is not a positive number are
    sampled last. Rows with the same key and quality are sampled together as one document. Existing
    columns named like the three outputs are replaced, and other columns are preserved. Very long
    documents are not truncated, and empty input gives empty output.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col(source).alias("name"))
    doc_size = greatest(size.cast("long"), lit(0))
    sampling_key = _lot(col(key), quality.cast("double"), seed)
    sizes_df = materialize(
        docs.select(
            source_key.alias("group"), sampling_key.alias("lot"), doc_size.alias("size")
        )
    )
    targets_df = _compute_source_targets(sizes_df, weights, budget_share, max_epochs)
    plan_df = materialize(
        targets_df.join(_compute_hash_cutoffs(sizes_df, targets_df), "group", "left")
    )

    temp_col = unique_column_name(docs, "plan")
    source_plan = col(temp_col)
    extra_copy = coalesce(sampling_key <= source_plan["last_lot"], lit(False)).cast(
        "int"
    )
    output_cols = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": when(doc_size > 0, source_plan["epochs"] + extra_copy).otherwise(0),
    }
    joined_df = docs.join(
        plan_df.select(struct("*").alias(temp_col)), source_key == source_plan["group"]
    )
    return joined_df.withColumns(output_cols).drop(temp_col)


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row the number of times given by its ``copies`` column."""
    temp_col = unique_column_name(mixed_df, "copy")
    return mixed_df.withColumn(temp_col, explode(array_repeat(lit(0), "copies"))).drop(
        temp_col
    )


def _lot(key: Column, quality: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2**52
    has_valid_quality = (quality > 0) & ~isnan(quality)
    exponential = when(has_valid_quality, -log(uniform) / quality).otherwise(
        float("inf")
    )
    return struct(exponential.alias("wait"), key.alias("key"))


def _compute_source_targets(
    sizes_df: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, split into full ``epochs`` and a remainder ``rest``."""
    positive_weights_df = weights.where((col("weight") > 0) & ~isnan("weight")).select(
        struct(col("source").alias("name")).alias("group"), col("weight").cast("double")
    )
    sources_df = materialize(
        sizes_df.select("group", "size")
        .unionByName(positive_weights_df, allowMissingColumns=True)
        .groupBy("group")
        .agg(
            coalesce_zero(F.sum("size")).alias("source_size"),
            coalesce_zero(F.max("weight")).alias("weight"),
        )
    )
    size = col("source_size")
    weight = col("weight")
    cap = (size * max_epochs).cast("double")
    # Water-filling: raise the allocation per unit of weight until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = (
            F.sum(size) * budget_share
            - coalesce_zero(F.sum(when(is_capped, size))) * max_epochs
        )
        next_level = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(cap, weight * level)
    epochs = coalesce_zero(floor(try_divide(target, size))).cast("int")
    return sources_df.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _compute_hash_cutoffs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find each source's last sampling key whose document fits at least halfway in the remainder."""
    window = SplitWindow(["group"], ["lot"])
    key_sizes_df = window.split(
        sizes_df.groupBy("group", "lot").agg(F.sum("size").alias("size"))
    )
    return (
        window.before(key_sizes_df, ahead=total("size"))
        .join(targets_df.where(col("rest") > 0), "group")
        .where(col("ahead") + col("size") / 2 <= col("rest"))
        .groupBy("group")
        .agg(F.max("lot").alias("last_lot"))
    )
