"""Delete rows from any table while preserving referential integrity.

A requested row is deleted unless a retained row references it. Tables are processed in topological
order, children first, so the retained referencing rows are known before their parent is processed.
In a self-referencing table, a blocked row also blocks its ancestors, and a cycle with no blocked
rows is deleted in full.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from railtally.operators.checks import key_value, union_all
from railtally.operators.constraints import (
    PRIMARY_KEYS,
    ForeignKey,
    get_active_foreign_keys,
)
from railtally.operators.fleet import DELETED, REFUSED
from railtally.operators.graphs import mark_ancestors
from railtally.operators.joins import skew_safe_semi_join, splittable_join
from railtally.session import run_concurrently
from railtally.sources.railway import Railway, empty_table
from railtally.sources.schemas import (
    AT_LEAST_ONCE_TABLES,
    SCHEMAS,
    STRING,
    build_schema,
)
from railtally.sources.scratch import materialize, materialize_measuring

# Selects rows by a SQL predicate or by a DataFrame of primary keys.
RowSelector = str | DataFrame

_BLOCKER_COLUMNS = ["blocker_table", "blocker_column", "blocker_key"]
_REPORT_SCHEMA = build_schema(
    **dict.fromkeys(["table_name", "key_value", "status", *_BLOCKER_COLUMNS], STRING)
)


class DeletionResult(NamedTuple):
    """The result for one table: deleted row count (``losses``), remaining rows and a report."""

    losses: int
    remaining: DataFrame
    report: DataFrame


def select_keys(db: Railway, table: str, selector: RowSelector) -> DataFrame:
    """Return the distinct primary keys of the existing rows that match ``selector``.

    A SQL predicate may query other tables.
    """
    key = PRIMARY_KEYS[table]
    if isinstance(selector, DataFrame):
        return skew_safe_semi_join(db[table].select(*key).distinct(), selector, *key)
    tokens = {table, *re.findall(r"\w+", selector.lower())}
    tables = {name: db[name] for name in SCHEMAS if name in tokens and name in db}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    condition = selector.replace("{", "{{").replace("}", "}}")
    query = (
        f"WITH {ctes} SELECT DISTINCT {', '.join(key)} FROM {table} WHERE {condition}"
    )
    return db.spark.sql(query, **tables)


def delete_rows(
    db: Railway, requests: Mapping[str, RowSelector]
) -> Iterator[dict[str, DeletionResult]]:
    """Delete the largest subset of the requested rows that no remaining row references.

    Yields per-table results in stages, children before parents. Overwriting the tables in that
    order never leaves a dangling reference. Null foreign keys are ignored, and duplicate rows are
    counted once.
    """
    if unknown_tables := requests.keys() - SCHEMAS.keys():
        raise ValueError(f"not railway tables: {sorted(unknown_tables)}")
    foreign_keys, remaining_db = get_active_foreign_keys(db), db
    inbound_fks = {
        table: [fk for fk in foreign_keys if fk.parent == table] for table in requests
    }
    sorter = TopologicalSorter(
        {
            table: {fk.table for fk in inbound_fks[table]} & requests.keys() - {table}
            for table in inbound_fks
        }
    )
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        selected_keys = {
            table: select_keys(db, table, requests[table]) for table in ready_tables
        }
        tasks = {
            table: partial(
                _resolve_table_deletion,
                remaining_db,
                table,
                selected_keys[table],
                inbound_fks[table],
            )
            for table in ready_tables
        }
        results = run_concurrently(db.spark, tasks)
        remaining_db = remaining_db.replace(
            **{table: result.remaining for table, result in results.items()}
        )
        sorter.done(*ready_tables)
        yield results


def build_deletion_report(db: Railway, results: list[DeletionResult]) -> DataFrame:
    """Return one row per deleted row and one per pair of refused row and blocking row.

    A blocking row is any other remaining row that references the refused row.
    """
    return union_all(
        [empty_table(db.spark, _REPORT_SCHEMA), *(result.report for result in results)]
    )


def _resolve_table_deletion(
    db: Railway, table: str, chosen: DataFrame, into: list[ForeignKey]
) -> DeletionResult:
    """Resolve the deletes for one table. ``db`` must already reflect its child tables' deletes."""
    key = PRIMARY_KEYS[table]
    requested_keys = materialize(chosen)
    external_refs = [
        _find_referencing_rows(db[fk.table], fk, requested_keys)
        for fk in into
        if fk.table != table
    ]
    blockers = [materialize(union_all(external_refs))] if external_refs else []
    deletable_keys = (
        _anti_join(requested_keys, blockers[0], key) if blockers else requested_keys
    )
    self_referencing_fks = [fk for fk in into if fk.table == table]
    for fk in self_referencing_fks:
        deletable_keys = _exclude_ancestors_of_retained_rows(
            db[table], fk, deletable_keys
        )
    deleted_keys, deleted_count = materialize_measuring(deletable_keys, count("*"))

    table_df = db[table].distinct() if table in AT_LEAST_ONCE_TABLES else db[table]
    remaining_df = table_df.join(deleted_keys, key, "left_anti").select(
        *table_df.columns
    )
    blockers += [
        _find_referencing_rows(remaining_df, fk, requested_keys)
        for fk in self_referencing_fks
    ]
    report_parts = [(DELETED, deleted_keys), *((REFUSED, df) for df in blockers)]
    report = union_all(
        df.withColumns(
            {
                "table_name": lit(table),
                "key_value": key_value(key),
                "status": lit(status),
            }
        ).to(_REPORT_SCHEMA)
        for status, df in report_parts
    )
    return DeletionResult(deleted_count, remaining_df, report)


def _anti_join(left_df: DataFrame, right_df: DataFrame, key: list[str]) -> DataFrame:
    return left_df.join(right_df.select(*key).distinct(), key, "left_anti")


def _find_referencing_rows(
    child_df: DataFrame, fk: ForeignKey, requested_keys: DataFrame
) -> DataFrame:
    """Pair each requested key with every other row that references it. The key may be skewed."""
    (parent_key,) = PRIMARY_KEYS[fk.parent]
    child_key = PRIMARY_KEYS[fk.table]
    referencing_df = child_df.select(*dict.fromkeys([*child_key, fk.column])).dropna(
        subset=fk.column
    )
    if fk.table == fk.parent:
        referencing_df = referencing_df.where(col(fk.column) != col(parent_key))
    if fk.table in AT_LEAST_ONCE_TABLES:
        referencing_df = referencing_df.distinct()
    projected_df = referencing_df.select(
        fk.column, lit(fk.table), lit(fk.column), key_value(child_key)
    )
    blockers = projected_df.toDF(parent_key, *_BLOCKER_COLUMNS)
    return splittable_join(blockers, requested_keys, parent_key, "left_semi")


def _exclude_ancestors_of_retained_rows(
    df: DataFrame, fk: ForeignKey, deletable_keys: DataFrame
) -> DataFrame:
    """Drop the deletable keys that a retained row of the same table references transitively."""
    (key,) = PRIMARY_KEYS[fk.table]
    edges = materialize(
        df.join(deletable_keys.withColumn("free", lit(True)), key, "left").select(
            key, fk.column, "free"
        )
    ).toDF("node", "parent", "free")
    blocked_nodes = edges.where(isnull("free")).select(col("parent").alias("node"))
    marked_nodes = mark_ancestors(edges.where("free").drop("free"), blocked_nodes)
    return marked_nodes.where(~col("marked")).select(col("node").alias(key))
