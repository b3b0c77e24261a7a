"""Tables maintained from the stream of timetable changes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from railtally.functions.times import HOUR_US, epoch_micros
from railtally.functions.travel import ON_TIME_SECONDS, arrival_delay
from railtally.operators.constraints import rejected
from railtally.operators.repair import LegTotalsCache, compute_leg_times
from railtally.operators.upsert import get_accepted_stops, validate_changes
from railtally.session import run_concurrently
from railtally.sources.growing import AppendTable, KeyedTable
from railtally.sources.lookup import BatchKeyFilter
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway
from railtally.sources.schemas import (
    DOUBLE,
    BOOLEAN,
    LONG,
    STOP_KEY,
    STOP_TIME_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    extend_schema,
)
from railtally.sources.scratch import materialize
from railtally.streaming.inbox import MIN_DELIVERY_SENTINEL, Inbox
from railtally.streaming.ledger import BatchLog, bucket_by_id, bucket_by_range
from railtally.streaming.legs import TimetableWithLegTotals

_WINDOW_KEY = ["route_id", "window_start"]


class LiveTimetable:
    """Maintains the timetable by validating, repairing and merging each delivery in order.

    A delivery reads only its own rides and uses stored totals for other rides' running times.
    If late rows arrive for a processed delivery, the timetable is recomputed from that delivery on.
    """

    def __init__(self, db: Railway, out: OutputFolder):
        self.inbox = Inbox(out, "timetable_changes")
        self._db = db
        validated_schema = extend_schema(
            "timetable_changes", reason=STRING, repaired=BOOLEAN
        )
        self._judged = AppendTable(
            db.spark, out.below("judged_changes"), validated_schema
        )
        self._rejected = AppendTable(
            db.spark, out.below("rejected_changes"), validated_schema
        )
        self._timetable = TimetableWithLegTotals(
            db, out, MIN_DELIVERY_SENTINEL, change_id=LONG
        )

    def settle(self, deliveries: list[int]) -> None:
        """Validate and apply each delivery against the timetable produced by the preceding ones."""
        if unsealed := [
            delivery for delivery in deliveries if self.inbox.loose_parts(delivery)
        ]:
            for table in (self._timetable, self._rejected, self._judged):
                table.retire(since=unsealed[0])
            for delivery in unsealed:
                self.inbox.seal(delivery)
        processed = set(self._timetable.batches()) & set(self._rejected.batches())
        for delivery in sorted(set(deliveries) - processed):
            self._apply_delivery(delivery)

    def _apply_delivery(self, delivery: int) -> None:
        changes = self.inbox.read(self.inbox.sealed_parts(delivery))
        rides, old_stops = self._timetable.fetch(changes, before=delivery)

        def validate() -> DataFrame:
            delivery_db = self._db.replace(
                ride_info=rides,
                routes_info=BatchKeyFilter(rides, "route_id").narrow(
                    self._db.routes_info
                ),
                timetable=old_stops.drop("route_id", "direction", "change_id"),
            )
            totals_cache = LegTotalsCache(
                partial(self._timetable.totals, delivery), compute_leg_times(old_stops)
            )
            return validate_changes(changes, delivery_db, totals_cache)

        validated = self._judged.add(delivery, validate)
        steps = {
            "reject": partial(self._rejected.add, delivery, rejected(validated)),
            "merge": partial(
                self._timetable.replace,
                delivery,
                rides,
                old_stops,
                get_accepted_stops(validated),
            ),
        }
        run_concurrently(self._db.spark, steps)

    def read(self) -> DataFrame:
        """Return the current timetable; ``change_id`` is the last change applied to each stop."""
        return self._timetable.stops()


class LiveStopState:
    """The latest reported times of each stop, fed by a streaming aggregation in update mode."""

    def __init__(self, out: OutputFolder):
        schema = extend_schema("timetable", change_id=LONG, changed_at=TIMESTAMP_NTZ)
        self._state = KeyedTable(out.spark, out.below("stop_state"), schema, STOP_KEY)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the stops updated in this batch."""
        if batch_id in self._state.batches():
            # Consume a replayed batch anyway: Spark commits aggregation state only when it is read.
            df.write.format("noop").mode("append").save()
        self._state.merge(batch_id, df)

    def read(self) -> DataFrame:
        """Return the latest state, with one row per stop."""
        return self._state.read().select(
            *STOP_KEY, "change_id", "changed_at", *STOP_TIME_COLUMNS
        )


class LiveRouteDelays:
    """Reported delays per route in sliding windows. Late-arriving reports update past windows."""

    def __init__(self, db: Railway, out: OutputFolder, length: str, slide: str):
        self._db = db
        self._length = length
        self._slide = slide
        report_columns = {
            "change_id": LONG,
            "changed_at": TIMESTAMP_NTZ,
            "ride_id": LONG,
            "delay": DOUBLE,
        }
        self._reports = BatchLog(
            out, "seen_reports", bucket_by_id("change_id"), **report_columns
        )
        self._windows = BatchLog(
            out,
            "route_delay_windows",
            bucket_by_range(epoch_micros("window_start"), 30 * 24 * HOUR_US),
            route_id=LONG,
            window_start=TIMESTAMP_NTZ,
            reports=LONG,
            late_reports=LONG,
            max_delay=DOUBLE,
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Write updated totals for the windows that contain new reports."""
        reports = df.withColumn("delay", arrival_delay()).where(
            col("delay").isNotNull()
        )
        new_reports = self._reports.admit(reports, batch_id)
        rides = BatchKeyFilter(new_reports, "ride_id").narrow(self._db.ride_info)
        batch_totals = materialize(
            new_reports.join(rides.where(col("route_id").isNotNull()), "ride_id")
            .select(
                "route_id",
                window("changed_at", self._length, self._slide)["start"].alias(
                    "window_start"
                ),
                "delay",
            )
            .groupBy(*_WINDOW_KEY)
            .agg(
                count("*").alias("reports"),
                count_if(col("delay") > ON_TIME_SECONDS).alias("late_reports"),
                F.max("delay").alias("max_delay"),
            )
        )
        previous_totals = self._windows.near(batch_totals, before=batch_id).join(
            batch_totals, _WINDOW_KEY, "left_semi"
        )
        totals = (
            batch_totals.unionByName(_get_latest_totals(previous_totals))
            .groupBy(*_WINDOW_KEY)
            .agg(
                F.sum("reports").alias("reports"),
                F.sum("late_reports").alias("late_reports"),
                F.max("max_delay").alias("max_delay"),
            )
        )
        self._windows.add(batch_id, totals)

    def read(self) -> DataFrame:
        """Return one row per route and window that has at least one report."""
        return _get_latest_totals(self._windows.read())


def _get_latest_totals(versions: DataFrame) -> DataFrame:
    """Return each window's latest totals. Metrics never decrease, so the maximum is the latest."""
    metrics = [
        F.max(name).alias(name) for name in ("reports", "late_reports", "max_delay")
    ]
    return versions.groupBy(*_WINDOW_KEY).agg(*metrics)
