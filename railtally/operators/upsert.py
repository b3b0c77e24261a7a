"""Timetable write path: validate incoming rows, repair them and upsert them by key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from railtally.functions.columns import first_matching_reason, holds
from railtally.operators.constraints import accepted, rejected, rejection_reason
from railtally.operators.joins import splittable_join
from railtally.operators.repair import LegTotalsCache, repair_times
from railtally.sources.railway import Railway
from railtally.sources.schemas import LONG, STOP_KEY, STOP_TIME_COLUMNS
from railtally.sources.scratch import materialize

_PLANNED_TIME_COLUMNS = ("planned_arrival_time", "planned_departure_time")


def validate_stops(incoming: DataFrame, db: Railway) -> DataFrame:
    """Add a rejection ``reason``, which is null if the row matches a stop on its ride's route."""
    rides = db.ride_info.select("ride_id", "route_id", lit(True).alias("known_ride"))
    reason = first_matching_reason(
        unknown_ride=isnull("known_ride"),
        unknown_route=isnull("count_stations"),
        off_route=~holds(col("station_order").between(1, col("count_stations"))),
    )
    return (
        incoming.join(rides, "ride_id", "left")
        .join(db.routes_info, "route_id", "left")
        .select(*incoming.columns, reason.alias("reason"))
    )


def validate_changes(
    incoming: DataFrame, db: Railway, cache: LegTotalsCache | None = None
) -> DataFrame:
    """Validate a batch, returning one row per ``change_id`` with ``reason`` and ``repaired``.

    Off-route rows and all rows with a duplicate stop key are rejected first, so they cannot shift
    the times of adjacent stops. The rest are repaired and must then depart after they arrive.
    Accepted rows have their repaired times; rejected rows keep their original times.
    """
    has_conflict = (F.min("change_id") < F.max("change_id")).alias("contested")
    duplicate_keys = incoming.groupBy(*STOP_KEY).agg(has_conflict).where("contested")
    route_checked = validate_stops(incoming.distinct(), db)
    duplicate_reason = first_matching_reason(duplicate_key=col("contested"))
    prevalidated = materialize(
        splittable_join(route_checked, duplicate_keys, STOP_KEY, "left").select(
            *incoming.columns, coalesce("reason", duplicate_reason).alias("reason")
        )
    )
    candidates = accepted(prevalidated).withColumn(
        "delivered", struct(*_PLANNED_TIME_COLUMNS)
    )
    is_valid = col("reason").isNull()
    final_times = {
        name: when(is_valid, col(name)).otherwise(col("delivered")[name])
        for name in _PLANNED_TIME_COLUMNS
    }
    validated = (
        repair_times(candidates, db, kept=cache)
        .withColumn("reason", rejection_reason("timetable"))
        .withColumns({**final_times, "repaired": is_valid & col("repaired")})
        .drop("delivered")
    )
    return validated.unionByName(
        rejected(prevalidated).withColumn("repaired", lit(False))
    )


def get_accepted_stops(validated: DataFrame) -> DataFrame:
    """Return the accepted changes as timetable rows, each with its ``change_id``."""
    return accepted(validated).select(*STOP_KEY, *STOP_TIME_COLUMNS, "change_id")


def with_null_change_id(timetable: DataFrame) -> DataFrame:
    """Add a null ``change_id`` to match the schema of :func:`get_accepted_stops`."""
    return timetable.withColumn("change_id", lit(None).cast(LONG))


def upsert_stops(timetable: DataFrame, stops: DataFrame) -> DataFrame:
    """Upsert stops into the timetable by key, replacing matched rows in full."""
    return timetable.join(stops, STOP_KEY, "left_anti").unionByName(stops)


def apply_changes(timetable: DataFrame, validated: DataFrame) -> DataFrame:
    """Upsert the accepted changes into the timetable, recording each row's source ``change_id``."""
    return upsert_stops(with_null_change_id(timetable), get_accepted_stops(validated))


def apply_edits(timetable: DataFrame, validated: DataFrame) -> DataFrame:
    """Apply validated rows from :func:`build_edited_stops` and add a ``status`` to each stop."""
    status = when(col("repaired"), "repaired").otherwise("updated").alias("status")
    rejected_stops = timetable.join(rejected(validated), STOP_KEY, "left_semi")
    updated_stops = accepted(validated).select(*timetable.columns, status)
    return upsert_stops(
        timetable.withColumn("status", lit("unmatched")),
        updated_stops.unionByName(rejected_stops.withColumn("status", lit("rejected"))),
    )


def build_edited_stops(
    timetable: DataFrame, where: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Build the new rows of an ``UPDATE ... SET ... WHERE`` on stop times, ready for validation."""
    if invalid_columns := values.keys() - set(STOP_TIME_COLUMNS):
        raise ValueError(
            f"only the times of a stop can be edited, not {sorted(invalid_columns)}"
        )
    cast_values = {
        name: value.cast(timetable.schema[name].dataType)
        for name, value in values.items()
    }
    return timetable.where(where).withColumns(cast_values)
