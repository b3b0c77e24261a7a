"""Jobs that append tickets and passengers with new sequential ids.

The output table is initialized as a copy of the source table. Each appended row stores its request
id, so appends are idempotent and an output directory can be reused across any number of runs.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from railtally.operators.constraints import rejected
from railtally.operators.loading import normalize_spans, with_passport_document
from railtally.operators.ordering import assign_ids
from railtally.sources.growing import AppendTable
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway, table_path
from railtally.sources.schemas import LONG, STRING, extend_schema


def _read_requests(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def _append_with_ids(
    db: Railway,
    out: OutputFolder,
    table_name: str,
    requests: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    order_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate requests and append the new ones for which ``validate`` gives a null ``reason``.

    Returns the stored rows for the given requests, including those from earlier runs, and the
    rejected requests. The last column of ``order_by`` is the request key.
    """
    request_key = order_by[-1]
    schema = extend_schema(table_name, **{request_key: LONG})
    table = AppendTable(db.spark, table_path(out.path, table_name), schema, request_key)
    table.start_from(db[table_name])
    existing = table.matching(requests.select(request_key), request_key)
    existing_keys = existing.select(request_key, lit(True).alias("known"))
    validated = validate(requests.distinct()).join(existing_keys, request_key, "left")
    # Rows to append sort first, so one materialized table both assigns their ids and lists the rest.
    validated = validated.withColumn(
        "skipped", isnotnull("reason") | isnotnull("known")
    )
    id_column = table.schema.names[0]
    numbered = assign_ids(
        validated.drop("known"), table.read(), id_column, ["skipped", *order_by]
    )
    appended = table.append(numbered.where(~col("skipped")))
    return appended.unionByName(existing), rejected(numbered).drop(id_column, "skipped")


def append_bookings(
    spark: SparkSession,
    data_dir: str,
    bookings: DataFrame | str,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert bookings to tickets, quarantining those that are invalid for their ride.

    ``bookings``, a DataFrame or a Parquet path, has one row per ``booking_id`` with a ``ride_id``
    and a ``from_position`` and ``to_position`` counted in the direction of travel. Wagon, seat,
    passenger and price are copied if present. Identical rows are deduplicated.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(
        spark, output_dir, "append_bookings", growing=True, data_dir=data_dir
    )
    requests = _read_requests(spark, bookings)
    validate = partial(normalize_spans, db=db)
    order_by = ["ride_id", "booking_id"]
    tickets, invalid = _append_with_ids(
        db, out, "tickets", requests, validate, order_by
    )
    quarantine_path = table_path(out.path, "invalid_bookings")
    quarantine_table = AppendTable(spark, quarantine_path, invalid.schema, "booking_id")
    quarantine_table.append(quarantine_table.unseen(invalid, "booking_id"))
    return tickets.withColumnRenamed("id", "ticket_id").select(
        "booking_id", "ticket_id", "ride_id", "start_station_order", "end_station_order"
    )


def append_passengers(
    spark: SparkSession,
    data_dir: str,
    people: DataFrame | str,
    output_dir: str | None = None,
) -> DataFrame:
    """Append people to the passengers table, building a passport document for each.

    ``people``, a DataFrame or a Parquet path, has one row per ``person_id`` with ``first_name``,
    ``last_name``, ``passport``, ``email`` and ``phone_number``.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(
        spark, output_dir, "append_passengers", growing=True, data_dir=data_dir
    )

    def prepare_passengers(df: DataFrame) -> DataFrame:
        return with_passport_document(df).withColumn("reason", lit(None).cast(STRING))

    requests = _read_requests(spark, people)
    return _append_with_ids(
        db, out, "passengers", requests, prepare_passengers, ["person_id"]
    )[0]
