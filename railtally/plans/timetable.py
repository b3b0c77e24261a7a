"""Timetable maintenance jobs. Input is read-only; updates are written to the output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from railtally.functions.times import DateLike, parse_date
from railtally.operators import repair, timetable, upsert
from railtally.operators.constraints import accepted, rejected
from railtally.plans.defaults import SERVICE_DAY
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway
from railtally.sources.schemas import STOP_KEY, STOP_TIME_COLUMNS
from railtally.sources.scratch import materialize

SECOND_STOP_FILTER = "station_order = 2"
OPENING_DAY_ARRIVAL = {"planned_arrival_time": "'2022-04-01 12:15:00'"}


def build_timetable(
    spark: SparkSession,
    data_dir: str,
    base_time: str = "2022-04-01 00:00:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Schedule every ride's stops at a fixed headway and write them as a new ``timetable``."""
    out = OutputFolder(
        spark, output_dir, "build_timetable", data_dir=data_dir, base_time=base_time
    )
    db = Railway(spark, data_dir)
    timetable_df = out.table(
        "timetable", lambda: timetable.build_timetable(db, base_time)
    )
    return timetable_df.drop("actual_arrival_time", "actual_departure_time")


def absorb_delays(
    spark: SparkSession,
    data_dir: str,
    date: DateLike = SERVICE_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply one day's delays to the schedule and write the updated ``timetable``."""
    out = OutputFolder(
        spark, output_dir, "absorb_delays", data_dir=data_dir, date=parse_date(date)
    )
    return out.table(
        "timetable", timetable.absorb_delays(Railway(spark, data_dir).timetable, date)
    )


def validate_stops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that each incoming change references a stop on its ride's route.

    Writes ``accepted_changes`` and ``rejected_changes``, and returns the validation result for each
    change.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(spark, output_dir, "validate_stops", data_dir=data_dir)
    validated_df = materialize(
        upsert.validate_stops(db.timetable_changes.distinct(), db)
    )
    out.tables(
        accepted_changes=accepted(validated_df), rejected_changes=rejected(validated_df)
    )
    return validated_df.select(
        "change_id", *STOP_KEY, isnull("reason").alias("accepted"), "reason"
    )


def leg_times_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean planned travel time per route, leg and direction."""
    return repair.leg_travel_times(Railway(spark, data_dir), by="route")


def leg_times_by_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean planned travel time between adjacent stations, across all routes."""
    return repair.leg_travel_times(Railway(spark, data_dir), by="stations")


def _repair_latest_changes(db: Railway, by: repair.LegKind) -> DataFrame:
    latest_df = timetable.get_latest_changes(db.timetable_changes).select(
        *STOP_KEY, *STOP_TIME_COLUMNS
    )
    return repair.repair_times(materialize(latest_df), db, by)


def repair_times_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each stop's latest change using travel times of other rides on the same route."""
    return _repair_latest_changes(Railway(spark, data_dir), by="route")


def repair_times_by_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each stop's latest change using other rides' travel times for the same station pair."""
    return _repair_latest_changes(Railway(spark, data_dir), by="stations")


def repair_stored_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections to the stored timetable so no arrival precedes the previous departure."""
    return repair.repair_stored_stops(Railway(spark, data_dir))


def repair_timetable_in_place(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full ``timetable``, repaired so that no known ride arrives before it departs.

    Also writes ``repaired_stops``, which lists the corrected stops with their new times.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(
        spark, output_dir, "repair_timetable_in_place", data_dir=data_dir
    )
    repaired_df = out.table("repaired_stops", lambda: repair.repair_stored_stops(db))
    merged_df = upsert.upsert_stops(
        db.timetable.withColumn("repaired", lit(False)),
        repaired_df.withColumn("repaired", lit(True)),
    )
    return out.table("timetable", merged_df)


def publish_validation_results(
    changes_df: DataFrame, db: Railway, out: OutputFolder, strict: bool = False
) -> DataFrame:
    """Validate changes, write ``judged_changes`` and ``rejected_changes``, and return the former.

    If ``strict`` is set, any rejected change fails the whole batch with a ``ValueError``.
    """
    validated_df = out.table(
        "judged_changes", lambda: upsert.validate_changes(changes_df, db)
    )
    rejected_df = out.table("rejected_changes", rejected(validated_df))
    if strict and not rejected_df.isEmpty():
        raise ValueError(
            f"some changes were rejected; see rejected_changes in {out.path}"
        )
    return validated_df


def upsert_timetable(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate, repair and upsert all timetable changes as one batch, quarantining rejected rows.

    If ``strict`` is set, nothing is merged unless every change is accepted.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(spark, output_dir, "upsert_timetable", data_dir=data_dir)
    validated_df = publish_validation_results(db.timetable_changes, db, out, strict)
    return out.table("timetable", upsert.apply_changes(db.timetable, validated_df))


def update_timetable(
    spark: SparkSession,
    data_dir: str,
    where: str = SECOND_STOP_FILTER,
    values: dict[str, str] = OPENING_DAY_ARRIVAL,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Update times on matching stops, applying the same validation and repair as for any change.

    ``where`` is a SQL predicate, and ``values`` maps time columns to SQL expressions. Writes the
    full ``timetable`` with each stop's status: unmatched, rejected, repaired or updated.
    """
    db = Railway(spark, data_dir)
    assignments = {name: expr(value) for name, value in values.items()}
    edits_df = upsert.with_null_change_id(
        upsert.build_edited_stops(db.timetable, expr(where), assignments)
    )
    out = OutputFolder(
        spark,
        output_dir,
        "update_timetable",
        data_dir=data_dir,
        where=where,
        values=values,
    )
    validated_df = publish_validation_results(edits_df, db, out, strict)
    return out.table("timetable", upsert.apply_edits(db.timetable, validated_df))


def timetable_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides with missing stops, off-route stops or out-of-order times in the timetable."""
    return timetable.timetable_completeness(Railway(spark, data_dir))


def timetable_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each stop's times with its validity period (SCD Type 2)."""
    db = Railway(spark, data_dir)
    out = OutputFolder(spark, output_dir, "timetable_history", data_dir=data_dir)
    return out.table(
        "timetable_history",
        lambda: timetable.timetable_history(db.timetable, db.timetable_changes),
    )
