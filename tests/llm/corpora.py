"""Helpers for building test corpus tables. All texts, pages and labels are synthetic."""

from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345 !?",
    "I'm sure  they'll've said 'tis\r\n\r\n  so\x0b\x1c.\x00 ",
    "Ünï\u00a0\u00a0çödé\u3000日本語のテキスト 😀👩\u200d👩\u200d👧 ١٢٣ \U00011f04a",
    "again and " * 40_000,
    "z" * 5000 + "é" * 300,
]


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing trailing values with nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a corpus as Parquet files. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read(data_dir: str | Path, table_name: str, column: str) -> dict:
    """Read ``column`` into a dict keyed by the table's first column."""
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def run_query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
