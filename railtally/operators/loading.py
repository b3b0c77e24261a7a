"""Validation of incoming rows before they are loaded into the railway tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from railtally.functions.columns import first_matching_reason, holds
from railtally.functions.passports import (
    is_valid_json,
    build_passport_json,
    get_json_string_field,
)
from railtally.functions.travel import covers_any_leg, is_reverse, reverse_station_order
from railtally.operators.checks import get_distinct_keys
from railtally.operators.constraints import (
    EMAIL_LENGTH,
    PHONE_LENGTH,
    PRIMARY_KEYS,
    ForeignKey,
    get_active_foreign_keys,
    rejection_reason,
)
from railtally.operators.graphs import trace_to_root
from railtally.operators.joins import splittable_join
from railtally.operators.rides import rides_with_station_count
from railtally.sources.railway import Railway
from railtally.sources.schemas import AT_LEAST_ONCE_TABLES, SPAN_COLUMNS
from railtally.sources.scratch import materialize

LOADED = "loaded"


def _join_parent_keys(
    rows: DataFrame, column: str, db: Railway, parent: str
) -> tuple[DataFrame, Column]:
    """Left join rows to a parent table's keys; also return a predicate that flags orphan rows."""
    found_column = f"_found_{column}"
    parent_keys = get_distinct_keys(db, parent, column).withColumn(
        found_column, lit(True)
    )
    joined_df = splittable_join(rows, parent_keys, column, "left")
    return joined_df, col(column).isNotNull() & col(found_column).isNull()


def _join_orphan_keys(
    rows: DataFrame, column: str, db: Railway, parent: str, stored: DataFrame
) -> tuple[DataFrame, Column]:
    """Like :func:`_join_parent_keys`, but join only the orphan keys found in ``stored``.

    These are usually few enough to broadcast, however large the parent is, so the rows are not
    shuffled.
    """
    orphan_column = f"_orphan_{column}"
    child_keys = stored.select(column).dropna().distinct()
    orphan_keys = materialize(
        child_keys.join(get_distinct_keys(db, parent, column), column, "left_anti")
    )
    joined_df = splittable_join(
        rows, orphan_keys.withColumn(orphan_column, lit(True)), column, "left"
    )
    return joined_df, isnotnull(orphan_column)


def _reject_broken_chains(validated_df: DataFrame, key: ForeignKey) -> DataFrame:
    """Reject rows that transitively reference a missing or rejected row of the same table."""
    (id_column,) = PRIMARY_KEYS[key.table]
    valid_df = validated_df.where(col("reason").isNull()).select(id_column, key.column)
    chains = trace_to_root(valid_df.toDF("node", "parent")).select("node", "status")
    broken_reason = when(col("status") == "broken", f"{key.column}_unknown")
    return (
        validated_df.join(chains.toDF(id_column, "status"), id_column, "left")
        .withColumn("reason", coalesce("reason", broken_reason))
        .drop("status")
    )


def validate_table(
    table: str, rows: DataFrame, loaded_db: Railway, in_place: bool = False
) -> DataFrame:
    """Return each distinct raw row with its rejection ``reason``, or null if it is valid.

    ``loaded_db`` must hold the parent tables as they were loaded, so that rejections cascade from
    parents to children. Stored rows can be validated ``in_place``: only their distinct foreign key
    values are shuffled, and deduplication is left to the caller.
    """
    columns = rows.columns
    join_keys = (
        partial(_join_orphan_keys, stored=rows) if in_place else _join_parent_keys
    )
    if table in AT_LEAST_ONCE_TABLES and not in_place:
        rows = rows.distinct()
    foreign_keys = [
        key
        for key in get_active_foreign_keys(loaded_db.replace(**{table: rows}))
        if key.table == table
    ]
    reasons = [rejection_reason(table)]
    for key in foreign_keys:
        if key.parent != table:
            rows, is_orphan = join_keys(rows, key.column, loaded_db, key.parent)
            reasons.append(when(is_orphan, f"{key.column}_unknown"))
    validated_df = rows.select(*columns, coalesce(*reasons).alias("reason"))
    for key in foreign_keys:
        if key.parent == table:
            validated_df = _reject_broken_chains(validated_df, key)
    return validated_df


def validate_tickets(tickets: DataFrame, db: Railway) -> DataFrame:
    """Deduplicate incoming tickets, adding their number of ``copies`` and load ``status``."""
    rows = tickets.groupBy(*tickets.columns).agg(count("*").alias("copies"))
    rows, is_unknown_ride = _join_parent_keys(rows, "ride_id", db, "ride_info")
    rows, is_unknown_passenger = _join_parent_keys(
        rows, "passenger_id", db, "passengers"
    )
    reason = first_matching_reason(
        missing_value=covers_any_leg().isNull() | isnull("price"),
        bad_span=~covers_any_leg(),
        unknown_ride=is_unknown_ride,
        unknown_passenger=is_unknown_passenger,
    )
    return rows.select(
        *tickets.columns, "copies", coalesce(reason, lit(LOADED)).alias("status")
    )


def validate_passengers(passengers: DataFrame) -> DataFrame:
    """Deduplicate passengers, adding a load ``status`` and the fields of the passport JSON."""
    reason = first_matching_reason(
        bad_json=~is_valid_json("passport_info"),
        long_email=length("email") > EMAIL_LENGTH,
        long_phone=length("phone_number") > PHONE_LENGTH,
    )
    return passengers.distinct().select(
        *passengers.columns,
        coalesce(reason, lit(LOADED)).alias("status"),
        get_json_string_field("passport_info", "fullName").alias("full_name"),
        get_json_string_field("passport_info", "passport").alias("passport"),
    )


def normalize_spans(bookings: DataFrame, db: Railway) -> DataFrame:
    """Add the route station orders matching each booking's ``from_position`` and ``to_position``.

    The start order is less than the end order in both directions of travel. A booking that does not
    fit its ride gets null orders and a ``reason``.
    """
    from_pos = col("from_position")
    to_pos = col("to_position")
    reason = first_matching_reason(
        unknown_route=isnull("count_stations"),
        bad_span=~holds(
            (from_pos >= 1) & (from_pos < to_pos) & (to_pos <= col("count_stations"))
        ),
    )
    orders = [
        when(is_reverse(), reverse_station_order("to_position")).otherwise(from_pos),
        when(is_reverse(), reverse_station_order("from_position")).otherwise(to_pos),
    ]
    rides = rides_with_station_count(db).select(
        "ride_id", "direction", "count_stations"
    )
    return bookings.join(rides, "ride_id", "left").select(
        *bookings.columns,
        *[
            when(reason.isNull(), order).alias(name)
            for name, order in zip(SPAN_COLUMNS, orders)
        ],
        reason.alias("reason"),
    )


def with_passport_document(passengers: DataFrame) -> DataFrame:
    """Add ``passport_info``, built from ``first_name``, ``last_name`` and ``passport``."""
    full_name = concat_ws(" ", "first_name", "last_name")
    return passengers.withColumn(
        "passport_info", build_passport_json(full_name, "passport")
    )
