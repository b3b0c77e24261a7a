"""Load raw data, enforce the railway's constraints, and quarantine invalid rows."""

from collections.abc import Collection
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from railtally.functions.columns import coalesce_zero
from railtally.operators import conversion, loading, wagon_types
from railtally.operators.checks import union_all
from railtally.operators.constraints import accepted, rejected, get_active_tables
from railtally.session import run_concurrently
from railtally.sources.growing import AppendTable
from railtally.sources.layout import deduplicate_and_sort_tickets
from railtally.sources.outputs import OutputFolder, fingerprint_dataframe
from railtally.sources.railway import Railway, empty_table, read_raw_table, table_path
from railtally.sources.schemas import QUEUE_TABLES, SCHEMAS
from railtally.sources.scratch import materialize, temporary_steps
from railtally.sources.tally import RowCounter

# Foreign keys reference only the same table or an earlier wave, so each wave loads concurrently.
LOAD_WAVES = (
    ("stations", "routes_info", "wagons", "passengers", "positions", "categories"),
    ("routes", "trains", "crews"),
    ("ride_info",),
    ("employees", "timetable", "tickets"),
)


class LoadResult(NamedTuple):
    """The loaded tables, with per-table counts of read, duplicate, rejected and loaded rows."""

    db: Railway
    summary: DataFrame


class _TableLoadResult(NamedTuple):
    """A loaded table, with its read, rejected and loaded counts, each in a ``rows`` column."""

    loaded: DataFrame
    totals: dict[str, DataFrame]


def _build_load_summary(results: dict[str, _TableLoadResult]) -> DataFrame:
    counts_df = union_all(
        count_df.withColumns({"table_name": lit(table), "outcome": lit(outcome)})
        for table, result in results.items()
        for outcome, count_df in result.totals.items()
    )
    rows_read, rows_rejected, rows_loaded = (
        coalesce_zero(F.sum(when(col("outcome") == outcome, col("rows"))))
        for outcome in ("read", "rejected", "loaded")
    )
    return counts_df.groupBy("table_name").agg(
        rows_read.alias("rows_read"),
        (rows_read - rows_rejected - rows_loaded).alias("rows_repeated"),
        rows_rejected.alias("rows_rejected"),
        rows_loaded.alias("rows_loaded"),
    )


def _load_table(
    table: str, rows: DataFrame, parents: Railway, out: OutputFolder, name: str
) -> _TableLoadResult:
    """Validate the rows, write the rejected ones, then write the valid ones as ``name``.

    Stops and tickets are validated within their existing partitions and shuffled only for the
    output layout. Row counts are collected during the writes; a separate scan is needed only for
    rows that no write in this run has processed.
    """
    typed_df, unconverted_dfs = rows, []
    if conversion.needs_conversion(rows, SCHEMAS[table]):
        converted_df = conversion.convert_to_schema(rows, SCHEMAS[table])
        typed_df = conversion.fitting(converted_df)
        unconverted_dfs = [
            out.table(
                f"unconverted/{table}",
                conversion.get_unconverted_rows(converted_df).distinct(),
            )
        ]
    needs_dedup = name == "tickets"
    read_counter = RowCounter()
    rejected_counter = RowCounter()
    loaded_counter = RowCounter()

    @cache
    def get_source_rows() -> DataFrame:
        if unconverted_dfs:
            return materialize(typed_df)
        return materialize(read_counter.watch(rows)) if needs_dedup else rows

    @cache
    def get_validated_rows() -> DataFrame:
        if table != "timetable" and not needs_dedup:
            return materialize(loading.validate_table(table, typed_df, parents))
        return loading.validate_table(table, get_source_rows(), parents, in_place=True)

    def get_rejected_rows() -> DataFrame:
        validated_df = get_validated_rows()
        if table == "timetable":
            # Count here: this is the only write that scans all stops with no downstream shuffle.
            validated_df = (
                validated_df if unconverted_dfs else read_counter.watch(validated_df)
            )
            validated_df = loaded_counter.watch(validated_df, where=isnull("reason"))
        invalid_df = (
            rejected(validated_df).distinct() if needs_dedup else rejected(validated_df)
        )
        return rejected_counter.watch(invalid_df.withColumn("table_name", lit(table)))

    def get_valid_rows() -> DataFrame:
        valid_df = accepted(get_validated_rows())
        if table == "timetable":
            return valid_df
        return loaded_counter.watch(
            deduplicate_and_sort_tickets(valid_df, get_source_rows())
            if needs_dedup
            else valid_df
        )

    write_table = (
        partial(out.railway_table, ordered=needs_dedup) if name == table else out.table
    )
    with temporary_steps(out.spark):
        rejected_df = out.table(f"rejected/{table}", get_rejected_rows)
        loaded_df = write_table(name, get_valid_rows)
    unconverted_counts = [df.agg(count("*").alias("rows")) for df in unconverted_dfs]
    totals = {
        "read": read_counter.total(rows),
        "rejected": union_all(
            [rejected_counter.total(rejected_df), *unconverted_counts]
        ),
        "loaded": loaded_counter.total(loaded_df),
    }
    return _TableLoadResult(loaded_df, totals)


def publish_load(
    raw_db: Railway, out: OutputFolder, interim: Collection[str] = ()
) -> LoadResult:
    """Write each table's valid rows under its name and its invalid rows under ``rejected``.

    Rows with a value that cannot be cast to its declared type go to ``unconverted`` unchanged.
    The audit log is copied or created, and the queue tables are initialized empty.
    Tables listed in ``interim`` go under ``loaded``, so a later step can write the final table.
    """
    queues = {name: empty_table(raw_db.spark, SCHEMAS[name]) for name in QUEUE_TABLES}
    db = Railway(
        raw_db.spark, **out.tables(log_trains=raw_db.or_empty("log_trains"), **queues)
    )
    output_names = {
        name: f"loaded/{name}" if name in interim else name
        for name in get_active_tables(raw_db)
    }
    results = {}
    for wave in LOAD_WAVES:
        load_tasks = {
            table: partial(
                _load_table,
                table,
                raw_db.as_delivered(table),
                db,
                out,
                output_names[table],
            )
            for table in wave
            if table in output_names
        }
        results |= run_concurrently(raw_db.spark, load_tasks)
        db = db.replace(**{table: results[table].loaded for table in load_tasks})
    return LoadResult(db, _build_load_summary(results))


def load_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a clean database from raw tables, enforcing all constraints in dependency order.

    The output folder can be used as the input of the other jobs.
    """
    out = OutputFolder(spark, output_dir, "load_database", data_dir=data_dir)
    return publish_load(Railway(spark, data_dir), out).summary


def _append_new_rows(out: OutputFolder, name: str, rows: DataFrame) -> None:
    table = AppendTable(
        out.spark, table_path(out.path, name), rows.schema, rows.columns[0]
    )
    table.append(table.unseen(rows, rows.columns[0]))


def _append_unconverted(out: OutputFolder, converted_df: DataFrame) -> DataFrame:
    """Append rows that failed type conversion, and return them with their duplicate counts.

    Values are stored as strings so that one table can hold batches with different column types.
    """
    unconverted_df = conversion.get_unconverted_rows(converted_df)
    string_df = unconverted_df.select(
        *[col(name).cast("string") for name in unconverted_df.columns]
    )
    counts_df = materialize(
        string_df.groupBy(*string_df.columns).agg(count("*").alias("copies"))
    )
    row_hash = xxhash64(to_json(struct(*string_df.columns))).alias("digest")
    _append_new_rows(out, "unconverted", counts_df.select(row_hash, *string_df.columns))
    return counts_df


def load_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a batch's valid tickets to ``tickets`` and the rest to ``quarantine``.

    Any number of batches can be loaded into one output folder, and no ticket is appended to either
    table twice. A batch may use wider types or strings; rows that fail type conversion go to
    ``unconverted``.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(spark, output_dir, "load_tickets")
    tickets_df, unconverted_dfs = db.as_delivered("tickets"), []
    if conversion.needs_conversion(tickets_df, SCHEMAS["tickets"]):
        converted_df = conversion.convert_to_schema(
            tickets_df, SCHEMAS["tickets"], required=["id"]
        )
        tickets_df, unconverted_dfs = conversion.fitting(converted_df), [
            _append_unconverted(out, converted_df)
        ]
    validated_df = materialize(loading.validate_tickets(tickets_df, db))
    is_valid = col("status") == loading.LOADED
    _append_new_rows(
        out, "tickets", validated_df.where(is_valid).drop("copies", "status")
    )
    _append_new_rows(out, "quarantine", validated_df.where(~is_valid).drop("copies"))
    ticket_id = col("id").try_cast("long").alias("ticket_id")
    return union_all(
        df.select(ticket_id, "copies", "status")
        for df in [validated_df, *unconverted_dfs]
    )


def convert_ticket_delivery(
    spark: SparkSession,
    data_dir: str,
    delivery: DataFrame | str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Cast tickets that arrive with wider types or as strings to the declared schema.

    ``delivery`` is a DataFrame or a Parquet path, and defaults to the tickets in ``data_dir``. Rows
    that convert successfully are written to ``tickets``. The rest, and any without an id or a
    price, go to ``quarantine`` unchanged. Returns each ticket's original price, converted price
    and status.
    """
    run_params = {"data_dir": data_dir}
    if isinstance(delivery, str):
        delivery = read_raw_table(spark, delivery, "tickets")
    if delivery is None:
        delivery = Railway(spark, data_dir).as_delivered("tickets")
    elif output_dir is not None:
        run_params["delivery"] = fingerprint_dataframe(delivery)
    out = OutputFolder(spark, output_dir, "convert_ticket_delivery", **run_params)
    converted_df = materialize(
        conversion.convert_to_schema(
            delivery.distinct(), SCHEMAS["tickets"], required=["id", "price"]
        )
    )
    out.tables(
        tickets=conversion.fitting(converted_df),
        quarantine=conversion.get_unconverted_rows(converted_df),
    )
    return converted_df.select(
        col("id").alias("ticket_id"),
        col("delivered.price").alias("delivered_price"),
        when(col("status") == conversion.CONVERTED, col("price")).alias("price"),
        "status",
    )


def load_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a batch's valid passengers to ``passengers`` and the rest to ``quarantine``.

    The passport JSON is kept as a string and also parsed into ``full_name`` and ``passport``.
    """
    out = OutputFolder(spark, output_dir, "load_passengers")
    validated_df = materialize(
        loading.validate_passengers(Railway(spark, data_dir).passengers)
    )
    is_valid = col("status") == loading.LOADED
    _append_new_rows(out, "passengers", validated_df.where(is_valid).drop("status"))
    _append_new_rows(out, "quarantine", validated_df.where(~is_valid))
    return validated_df.select("passenger_id", "status", "full_name", "passport")


def split_wagon_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the raw wagons into ``wagon_types`` and a ``wagons`` table that references it.

    Each type must have a unique name, and each wagon's attributes must match its type. Invalid rows
    go under ``quarantine`` with a reason. Returns every wagon with its type attributes and status.
    """
    raw_wagons_df = Railway(spark, data_dir).wagons
    out = OutputFolder(spark, output_dir, "split_wagon_types", data_dir=data_dir)
    types_df = materialize(wagon_types.validate_wagon_types(raw_wagons_df))
    wagons_df = materialize(wagon_types.validate_wagons(raw_wagons_df, types_df))
    types_df = types_df.withColumnRenamed("wagon_type_id", "id")
    quarantine_tables = {
        "quarantine/wagon_types": rejected(types_df),
        "quarantine/wagons": rejected(wagons_df),
    }
    out.tables(wagon_types=accepted(types_df), **quarantine_tables)
    out.table("wagons", accepted(wagons_df).select("id", "wagon_type_id"))
    status = coalesce("reason", lit(loading.LOADED))
    return (
        wagons_df.withColumnRenamed("id", "wagon_id")
        .withColumn("status", status)
        .drop("reason")
    )
