"""Derive the wagon type table from denormalized wagon rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnull,
    length,
    max_by,
    struct,
)

from railtally.functions.columns import first_matching_reason
from railtally.operators.constraints import TYPE_NAME_LENGTH
from railtally.operators.joins import splittable_join

_TYPE_COLUMNS = ["type_name", "max_seat_number"]


def validate_wagon_types(wagons: DataFrame) -> DataFrame:
    """Return each ``wagon_type_id`` with its name, capacity and rejection ``reason``, if any.

    Each type takes the most common attributes among its wagons. The lowest wagon id breaks ties.
    """
    priority = struct(
        count("*").alias("wagons"), bitwise_not(F.min("id")).alias("seniority")
    )
    wagon_types = (
        wagons.dropna(subset="wagon_type_id")
        .groupBy("wagon_type_id", *_TYPE_COLUMNS)
        .agg(priority.alias("support"))
        .groupBy("wagon_type_id")
        .agg(*(max_by(column, "support").alias(column) for column in _TYPE_COLUMNS))
    )
    min_id_per_name = wagon_types.groupBy("type_name").agg(
        F.min("wagon_type_id").alias("owner")
    )
    reason = first_matching_reason(
        missing_name=isnull("type_name"),
        long_name=length("type_name") > TYPE_NAME_LENGTH,
        repeated_name=col("owner") < col("wagon_type_id"),
    )
    return splittable_join(wagon_types, min_id_per_name, "type_name", "left").select(
        "wagon_type_id", *_TYPE_COLUMNS, reason.alias("reason")
    )


def validate_wagons(wagons: DataFrame, wagon_types: DataFrame) -> DataFrame:
    """Join wagons to their types from :func:`validate_wagon_types`, adding a per-wagon ``reason``."""
    source_wagons = wagons.select(
        "id", "wagon_type_id", struct(*_TYPE_COLUMNS).alias("stated")
    )
    reason = coalesce(
        first_matching_reason(no_type=isnull("wagon_type_id")),
        "reason",
        first_matching_reason(conflict=col("stated") != struct(*_TYPE_COLUMNS)),
    )
    return source_wagons.join(wagon_types, "wagon_type_id", "left").select(
        "id", "wagon_type_id", *_TYPE_COLUMNS, reason.alias("reason")
    )
