"""Data quality checks that return constraint violations as rows.

Each violation identifies its source row by ``key_value``, the key columns joined with colons.
Deduplication is applied to the violations, which are few, rather than to the input tables.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from railtally.operators import conversion
from railtally.operators.constraints import (
    PRIMARY_KEYS,
    RULES,
    UNIQUE_KEYS,
    ForeignKey,
    Rule,
    get_active_foreign_keys,
    rejected,
    get_active_tables,
)
from railtally.operators.joins import splittable_join
from railtally.operators.wagon_types import validate_wagon_types
from railtally.sources.railway import Railway
from railtally.sources.schemas import AT_LEAST_ONCE_TABLES, SCHEMAS
from railtally.sources.scratch import materialize_measuring


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def get_distinct_keys(db: Railway, table: str, column_name: str) -> DataFrame:
    """Return a table's distinct primary keys in a column with the given name."""
    keys = db[table].select(*PRIMARY_KEYS[table]).toDF(column_name)
    return keys.distinct() if table in AT_LEAST_ONCE_TABLES else keys


def key_value(key: Sequence[str]) -> Column:
    """Build the colon-separated key that identifies a violation's source row."""
    return concat_ws(":", *[col(name).cast("string") for name in key]).alias(
        "key_value"
    )


def _find_duplicate_keys(table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(count("*").alias("row_count"))
        .where(col("row_count") > 1)
        .select(lit(table).alias("table_name"), key_value(key), "row_count")
    )


def _with_distinct_row_count(
    duplicate_keys: DataFrame, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    return (
        df.dropna(subset=list(key))
        .select(key_value(key), struct("*").alias("row"))
        .join(duplicate_keys, "key_value")
        .groupBy(*duplicate_keys.columns)
        .agg(count_distinct("row").alias("distinct_rows"))
    )


def check_unique_keys(db: Railway) -> DataFrame:
    """Find duplicate non-null keys and names shared by multiple wagon types.

    The first pass counts keys only. Full rows are compared only for the few duplicate keys.
    """
    check_inputs = {
        name: (db[name], UNIQUE_KEYS[name]) for name in get_active_tables(db)
    }
    check_inputs["wagon_types"] = (db.wagons.drop("id").distinct(), ["type_name"])
    duplicate_keys, affected_tables = materialize_measuring(
        union_all(
            _find_duplicate_keys(name, *check_inputs[name]) for name in check_inputs
        ),
        array_join(collect_set("table_name"), " "),
    )
    count_dfs = [
        _with_distinct_row_count(
            duplicate_keys.where(col("table_name") == name), *check_inputs[name]
        )
        for name in affected_tables.split()
    ]
    return union_all(
        count_dfs or [duplicate_keys.withColumn("distinct_rows", col("row_count"))]
    )


def _find_table_violations(db: Railway, table: str, rules: Sequence[Rule]) -> DataFrame:
    violation_cols = [
        when(
            rule.broken(),
            struct(
                lit(rule.subject).alias("subject"), lit(rule.kind.value).alias("kind")
            ),
        )
        for rule in rules
    ]
    return (
        db[table]
        .where(coalesce(*violation_cols).isNotNull())
        .select(
            key_value(PRIMARY_KEYS[table]),
            explode(array(*violation_cols)).alias("finding"),
        )
        .where(col("finding").isNotNull())
        .select(
            lit(table).alias("table_name"),
            "finding.subject",
            "key_value",
            "finding.kind",
        )
    )


def find_violations(db: Railway, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per input row and violated rule, scanning each table once."""
    rules_by_table = {
        table: [r for r in rules if r.table == table] for table in get_active_tables(db)
    }
    violation_dfs = (
        _find_table_violations(db, table, table_rules)
        for table, table_rules in rules_by_table.items()
        if table_rules
    )
    return union_all(violation_dfs).distinct()


def convert_tables(db: Railway) -> tuple[Railway, list[DataFrame]]:
    """Cast all tables to their declared schemas and report the rows that fail conversion.

    Failures use the :func:`find_violations` format and name each row's first failing column.
    Values that fail conversion are null in the returned database.
    """
    converted_tables, violation_dfs = {}, []
    for name in get_active_tables(db):
        if conversion.needs_conversion(raw_df := db.as_delivered(name), SCHEMAS[name]):
            converted_df = conversion.convert_to_schema(raw_df, SCHEMAS[name])
            converted_tables[name] = converted_df.select(*SCHEMAS[name].names)
            columns = [
                lit(name),
                "column_name",
                key_value(PRIMARY_KEYS[name]),
                "status",
            ]
            failed_df = (
                conversion.get_unconverted_rows(converted_df)
                .select(*columns)
                .distinct()
            )
            violation_dfs.append(
                failed_df.toDF("table_name", "subject", "key_value", "kind")
            )
    return db.replace(**converted_tables), violation_dfs


def find_orphans(db: Railway, key: ForeignKey) -> DataFrame:
    """Find rows whose foreign key has no matching parent. Null foreign keys pass the check."""
    child_df = db[key.table].where(col(key.column).isNotNull())
    parent_keys = get_distinct_keys(db, key.parent, key.column)
    return splittable_join(child_df, parent_keys, key.column, "left_anti").select(
        lit(key.table).alias("table_name"),
        lit(key.column).alias("column_name"),
        key_value(PRIMARY_KEYS[key.table]),
        col(key.column).alias("missing_id"),
    )


def find_wagons_with_invalid_type(wagons: DataFrame) -> DataFrame:
    """Find wagons whose type has no valid name and so cannot be stored.

    The result uses the :func:`find_orphans` format.
    """
    return wagons.join(
        rejected(validate_wagon_types(wagons)), "wagon_type_id", "left_semi"
    ).select(
        lit("wagons").alias("table_name"),
        lit("wagon_type_id").alias("column_name"),
        key_value(["id"]),
        col("wagon_type_id").alias("missing_id"),
    )


def check_references(db: Railway) -> DataFrame:
    """Run :func:`find_orphans` for every active foreign key and deduplicate the results."""
    return (
        union_all(find_orphans(db, key) for key in get_active_foreign_keys(db))
        .groupBy("table_name", "column_name", "key_value")
        .agg(F.max("missing_id").alias("missing_id"))
    )
