"""Incremental updates to a timetable partitioned by month.

The table is stored as ``timetable`` in an output folder. Jobs that use that folder as their input
read its latest version.
"""

from calendar import monthrange
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from railtally.functions.times import (
    DateLike,
    truncate_to_day,
    parse_date,
    is_in_date_range,
)
from railtally.operators import timetable, upsert
from railtally.operators.checks import union_all
from railtally.operators.constraints import accepted, rejected
from railtally.operators.joins import skew_safe_semi_join
from railtally.plans.defaults import SERVICE_DAY
from railtally.session import run_concurrently
from railtally.sources import files
from railtally.sources.layout import MONTH_COLUMN
from railtally.sources.lookup import BatchKeyFilter
from railtally.sources.monthly import ChangeSet, MonthlyTimetable
from railtally.sources.outputs import OutputFolder, fingerprint_dataframe
from railtally.sources.railway import Railway, table_path
from railtally.sources.schemas import STOP_KEY
from railtally.sources.scratch import materialize
from railtally.streaming.legs import MonthlyLegTotals

# Special ``dates`` value: the last day of every calendar quarter covered by the stored timetable.
QUARTER_ENDS = "quarter-ends"

_LEG_TOTALS_TABLE = "leg_totals"


def _resolve_dates(dates: str | Iterable[DateLike], months: list[date]) -> list[date]:
    if dates == QUARTER_ENDS:
        quarter_end_months = (month for month in months if month.month % 3 == 0)
        return [
            month.replace(day=monthrange(month.year, month.month)[1])
            for month in quarter_end_months
        ]
    return sorted(
        set(map(parse_date, dates.split(",") if isinstance(dates, str) else dates))
    )


def _to_absorption_summary(summary_df: DataFrame) -> DataFrame:
    return summary_df.withColumnRenamed("changed", "absorbed").drop("added")


def _judged(
    incoming: DataFrame, db: Railway, data_dir: str, after: int, strict: bool = False
) -> ChangeSet:
    """Validate and repair incoming rows against the stored stops of the affected rides only."""
    monthly_table = MonthlyTimetable(db.spark, table_path(data_dir, "timetable"))
    incoming = materialize(incoming)
    candidate_rides_df = BatchKeyFilter(incoming, "ride_id").narrow(db.ride_info)
    tasks = {
        "old": lambda: materialize(monthly_table.stops_of(incoming, after)),
        "rides": lambda: materialize(
            skew_safe_semi_join(candidate_rides_df, incoming, "ride_id")
        ),
        "totals": lambda: MonthlyLegTotals(
            monthly_table, db.ride_info, files.join(data_dir, _LEG_TOTALS_TABLE)
        ),
    }
    existing_df, rides_df, leg_totals = run_concurrently(db.spark, tasks).values()
    stops_df = existing_df.drop(MONTH_COLUMN)
    affected_db = db.replace(ride_info=rides_df, timetable=stops_df)
    validated_df = materialize(
        upsert.validate_changes(
            incoming, affected_db, leg_totals.kept(after, rides_df, existing_df)
        )
    )
    if strict and (
        rejected_row := rejected(validated_df).select(*STOP_KEY, "reason").first()
    ):
        raise ValueError(
            "the change to ride {}, stop {} is rejected: {}".format(*rejected_row)
        )
    valid_df = accepted(validated_df).select(*stops_df.columns)
    return ChangeSet(
        replaced=valid_df.join(existing_df.select(*STOP_KEY, MONTH_COLUMN), STOP_KEY),
        added=valid_df.join(existing_df, STOP_KEY, "left_anti"),
        rejected=rejected(validated_df).drop("repaired"),
        afterwards=partial(
            leg_totals.replace,
            after + 1,
            rides_df,
            stops_df,
            upsert.upsert_stops(stops_df, valid_df),
        ),
    )


def absorb_stored_delays(
    spark: SparkSession,
    data_dir: str,
    dates: str | Sequence[DateLike],
    update_no: int | None = None,
) -> DataFrame:
    """Absorb the given dates' delays into the stored timetable and return a per-month summary.

    ``data_dir`` is the output folder of ``maintain_monthly_timetable``; one update is committed to
    it. ``dates`` is a comma-separated list or ``quarter-ends``. Only the month partitions for those
    dates are read, plus any that a stop moves into.
    """
    monthly_table = MonthlyTimetable(spark, table_path(data_dir, "timetable"))

    def build_changes(after: int) -> ChangeSet:
        days = _resolve_dates(dates, monthly_table.months(after))
        stops_df = monthly_table.read(after, days).where(
            truncate_to_day("planned_arrival_time").isin(days)
        )
        return ChangeSet(timetable.absorb_delays(stops_df).where("absorbed"))

    dates_label = (
        dates
        if dates == QUARTER_ENDS
        else ",".join(map(str, _resolve_dates(dates, [])))
    )
    return _to_absorption_summary(
        monthly_table.update(f"absorb {dates_label}", build_changes, update_no)
    )


def edit_stored_stops(
    spark: SparkSession,
    data_dir: str,
    railway_dir: str,
    day: DateLike,
    where: str,
    values: dict[str, str],
    update_no: int | None = None,
) -> DataFrame:
    """Update the times of one day's stops in the stored timetable and return a per-month summary.

    ``where`` is a SQL predicate, and ``values`` maps time columns to SQL expressions. The updated
    rows are validated and repaired like any other change, using the rides and routes in
    ``railway_dir``; see ``upsert_stored_stops`` for the read cost. A single rejected row fails the
    whole update.
    """
    monthly_table, day = MonthlyTimetable(
        spark, table_path(data_dir, "timetable")
    ), parse_date(day)

    def build_changes(after: int) -> ChangeSet:
        predicate = is_in_date_range("planned_arrival_time", day, day) & expr(where)
        assignments = {name: expr(value) for name, value in values.items()}
        edited_df = upsert.build_edited_stops(
            monthly_table.read(after, [day]), predicate, assignments
        )
        incoming = upsert.with_null_change_id(edited_df.drop(MONTH_COLUMN))
        return _judged(
            incoming, Railway(spark, railway_dir), data_dir, after, strict=True
        )

    return monthly_table.update(
        f"set {sorted(values.items())} on {day} where {where}", build_changes, update_no
    )


def upsert_stored_stops(
    spark: SparkSession,
    data_dir: str,
    railway_dir: str,
    delivery: int,
    strict: bool = False,
    update_no: int | None = None,
) -> DataFrame:
    """Validate, repair and upsert one batch into the stored timetable, and return a summary.

    ``delivery`` is a ``batch_no`` of the timetable changes in ``railway_dir``. Rejected rows are
    stored with the update; with ``strict``, any rejected row fails the update instead.

    Reads the month partitions that contain the batch's rides or receive a stop, plus those of any
    rides whose delays were absorbed since the previous batch. Running times for other rides come
    from ``leg_totals``, which needs a full table scan only on first use and when ``ride_info`` has
    changed.
    """
    monthly_table = MonthlyTimetable(spark, table_path(data_dir, "timetable"))
    db = Railway(spark, railway_dir)
    incoming = db.timetable_changes.where(col("batch_no") == delivery)
    build_changes = partial(_judged, incoming, db, data_dir, strict=strict)
    return monthly_table.update(
        f"delivery {delivery}: {fingerprint_dataframe(incoming)}",
        build_changes,
        update_no,
    )


def rejected_stored_changes(
    spark: SparkSession, data_dir: str, delivery: int
) -> DataFrame:
    """Return a batch's rejected rows from the stored timetable, each with its ``reason``."""
    monthly_table = MonthlyTimetable(spark, table_path(data_dir, "timetable"))
    return monthly_table.rejected().where(col("batch_no") == delivery)


def maintain_monthly_timetable(
    spark: SparkSession,
    data_dir: str,
    updates: str = f"{SERVICE_DAY} {QUARTER_ENDS}",
    output_dir: str | None = None,
) -> DataFrame:
    """Partition the timetable by month and absorb delays, rewriting only the affected partitions.

    ``updates`` is a space-separated list of ``dates`` arguments, each passed in order to
    ``absorb_stored_delays``. Returns the update summaries, or the summary of the initial table if
    there are no updates. A later run may append to the list.
    """
    out = OutputFolder(
        spark, output_dir, "maintain_monthly_timetable", data_dir=data_dir
    )
    monthly_table = MonthlyTimetable(spark, table_path(out.path, "timetable"))
    monthly_table.start_from(Railway(spark, data_dir).timetable)
    summaries = [
        absorb_stored_delays(spark, out.path, dates, update_no)
        for update_no, dates in enumerate(updates.split(), start=1)
    ]
    return union_all(summaries or [_to_absorption_summary(monthly_table.account(0))])


def upsert_monthly_timetable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the timetable by month and upsert each batch of changes as a separate update.

    Batches are applied with ``upsert_stored_stops`` in ascending ``batch_no`` order. Returns the
    full updated timetable, including each stop's ``month`` partition.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(spark, output_dir, "upsert_monthly_timetable", data_dir=data_dir)
    monthly_table = MonthlyTimetable(spark, table_path(out.path, "timetable"))
    monthly_table.start_from(db.timetable)
    (batch_numbers,) = db.timetable_changes.agg(collect_set("batch_no")).first()
    for update_no, batch_no in enumerate(sorted(batch_numbers), start=1):
        upsert_stored_stops(spark, out.path, data_dir, batch_no, update_no=update_no)
    return monthly_table.read(len(batch_numbers))
