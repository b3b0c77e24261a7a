"""Incremental maintenance of a timetable and its running time totals per leg.

The totals are computed in full once. After that, each batch reads only the rides that it changes,
subtracts their old legs from the totals and adds their new ones.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DataType

from railtally.functions.columns import coalesce_zero
from railtally.operators.joins import skew_safe_semi_join
from railtally.operators.repair import (
    LEG_KEYS,
    LegTotalsCache,
    compute_leg_times,
    with_mean_running_time,
)
from railtally.operators.timetable import get_latest_changes
from railtally.operators.upsert import upsert_stops
from railtally.sources import files
from railtally.sources.growing import KeyedTable
from railtally.sources.lookup import BatchKeyFilter
from railtally.sources.monthly import MonthlyTimetable
from railtally.sources.outputs import OutputFolder, fingerprint_dataframe
from railtally.sources.partitions import (
    aggregate_by_key,
    repartition_by_key,
    estimate_task_count,
)
from railtally.sources.railway import Railway
from railtally.sources.schemas import (
    INT,
    LONG,
    STOP_KEY,
    STRING,
    TIMESTAMP_NTZ,
    extend_schema,
    build_schema,
)
from railtally.sources.scratch import materialize

_LEG_KEY = LEG_KEYS["route"]
_TOTALS_SCHEMA = build_schema(
    route_id=LONG, from_order=INT, to_order=INT, n=LONG, total_us=LONG
)


def _join_ride_routes(stops: DataFrame, rides: DataFrame) -> DataFrame:
    ride_routes = rides.select("ride_id", "route_id", "direction")
    return stops.drop("route_id", "direction").join(ride_routes, "ride_id", "left")


def _find_rerouted_stops(stops: DataFrame, rides: DataFrame) -> DataFrame:
    """Return the stops whose stored route or direction differs from their ride's current one."""
    route = struct("route_id", "direction")
    joined = _join_ride_routes(stops.withColumn("stored_way", route), rides)
    return joined.where(col("stored_way") != route).drop(
        "stored_way", "route_id", "direction"
    )


def _compute_leg_deltas(
    stops: DataFrame, sign: int, num_tasks: int | None
) -> DataFrame:
    """Return each leg's signed contribution to the count and total running time."""
    metrics = [lit(sign).alias("n"), (sign * col("leg_us")).alias("total_us")]
    return compute_leg_times(repartition_by_key(stops, num_tasks, "ride_id")).select(
        *_LEG_KEY, *metrics
    )


def _sum_by_leg(deltas: DataFrame, num_tasks: int | None) -> DataFrame:
    metrics = [name for name in deltas.columns if name not in _LEG_KEY]
    return aggregate_by_key(
        deltas, _LEG_KEY, [F.sum(name).alias(name) for name in metrics], num_tasks
    )


def _read_active_totals(
    totals: KeyedTable, before: int | None, of: DataFrame | None
) -> DataFrame:
    route_ids = None if of is None else of.select("route_id").distinct()
    return totals.read(before, having=route_ids).where(col("n") > 0)


def _update_leg_totals(
    totals: KeyedTable,
    batch_id: int,
    old: DataFrame,
    new: DataFrame,
    num_tasks: int | None,
) -> None:
    """Upsert the totals affected by replacing some rides' ``old`` stops with ``new`` ones.

    Most old and new legs cancel out, so totals are looked up only for legs with a nonzero delta.
    """

    def compute_updated_totals() -> DataFrame:
        net = _sum_by_leg(
            _compute_leg_deltas(new, 1, num_tasks).union(
                _compute_leg_deltas(old, -1, num_tasks)
            ),
            num_tasks,
        )
        net = net.withColumnsRenamed({"n": "more", "total_us": "longer"})
        deltas = materialize(net.where((col("more") != 0) | (col("longer") != 0)))
        return deltas.join(
            _read_active_totals(totals, batch_id, deltas), _LEG_KEY, "left"
        ).withColumns(
            {
                "n": coalesce_zero("n") + col("more"),
                "total_us": coalesce_zero("total_us") + col("longer"),
            }
        )

    totals.merge(batch_id, compute_updated_totals)


class TimetableWithLegTotals:
    """The output tables ``timetable``, clustered by ride, and ``leg_totals``, clustered by route.

    Each stop is stored with the route and direction under which its legs were aggregated, so the
    values subtracted from the totals match those added, even if the ride has since been rerouted.
    """

    def __init__(
        self, db: Railway, out: OutputFolder, start: int = -1, **columns: DataType
    ):
        self._ride_info = db.ride_info
        schema = extend_schema("timetable", **columns, route_id=LONG, direction=STRING)
        self._stops = KeyedTable(db.spark, out.below("timetable"), schema, STOP_KEY)
        self._totals = KeyedTable(
            db.spark, out.below("leg_totals"), _TOTALS_SCHEMA, _LEG_KEY
        )
        num_tasks = estimate_task_count(db.timetable)
        initial_stops = self._stops.start_from(
            _join_ride_routes(db.timetable, db.ride_info), start, num_tasks
        )
        self._totals.start_from(
            _sum_by_leg(_compute_leg_deltas(initial_stops, 1, num_tasks), num_tasks),
            start,
            num_tasks,
        )

    def batches(self) -> list[int]:
        """Return the ids of the batches committed to both tables."""
        return self._totals.batches()

    def retire(self, since: int) -> None:
        """Roll back both tables to their state before batch ``since``."""
        self._totals.retire(since)
        self._stops.retire(since)

    def fetch(self, changes: DataFrame, before: int) -> tuple[DataFrame, DataFrame]:
        """Return the rides referenced by ``changes`` and all their stops before the given batch."""
        ride_ids = materialize(changes.select("ride_id").distinct())
        ride_filter = BatchKeyFilter(ride_ids, "ride_id")
        stops = materialize(self._stops.read(before, having=ride_ids, near=ride_filter))
        return (
            materialize(
                skew_safe_semi_join(
                    ride_filter.narrow(self._ride_info), ride_ids, "ride_id"
                )
            ),
            stops,
        )

    def replace(
        self, batch_id: int, rides: DataFrame, old: DataFrame, changed: DataFrame
    ) -> None:
        """Upsert the ``changed`` stops of the fetched rides and update the totals.

        A ride's other stops are rewritten only if it has been rerouted.
        """
        updates = upsert_stops(_find_rerouted_stops(old, rides), changed)
        stored = self._stops.merge(batch_id, _join_ride_routes(updates, rides))
        _update_leg_totals(
            self._totals,
            batch_id,
            old,
            upsert_stops(old, stored),
            estimate_task_count(old, stored),
        )

    def stops(self) -> DataFrame:
        """Return the current timetable."""
        return self._stops.read().drop("route_id", "direction")

    def totals(
        self, before: int | None = None, of: DataFrame | None = None
    ) -> DataFrame:
        """Return ``n`` and ``total_us`` per active leg, optionally only for routes in ``of``."""
        return _read_active_totals(self._totals, before, of)


class MonthlyLegTotals:
    """Running time totals for a timetable partitioned by month.

    An update that has already loaded whole rides applies them directly. Other updates are applied
    lazily from the table's log of changed rides when the totals are next needed. The totals are
    valid for one set of rides: adding or rerouting a ride triggers a full recomputation.
    """

    def __init__(self, timetable: MonthlyTimetable, ride_info: DataFrame, folder: str):
        self._timetable = timetable
        self._ways = ride_info.select("ride_id", "route_id", "direction")
        fingerprint = hashlib.sha256(
            fingerprint_dataframe(self._ways).encode()
        ).hexdigest()[:16]
        self._totals = KeyedTable(
            timetable.spark, files.join(folder, fingerprint), _TOTALS_SCHEMA, _LEG_KEY
        )

    def kept(
        self, latest_update_id: int, rides: DataFrame, stops: DataFrame
    ) -> LegTotalsCache:
        """Return cached totals as of the latest update, for repairing the given rides and stops."""
        if self._totals.newest() is None:
            all_stops = self._timetable.read(latest_update_id)
            num_tasks = estimate_task_count(all_stops)
            legs = _compute_leg_deltas(
                _join_ride_routes(all_stops, self._ways), 1, num_tasks
            )
            self._totals.start_from(
                _sum_by_leg(legs, num_tasks), latest_update_id, num_tasks
            )
        for update_id in range(self._totals.newest() + 1, latest_update_id + 1):
            self._follow(update_id)
        ride_legs = compute_leg_times(_join_ride_routes(stops, rides))
        return LegTotalsCache(
            partial(_read_active_totals, self._totals, latest_update_id + 1), ride_legs
        )

    def replace(
        self, update_id: int, rides: DataFrame, old: DataFrame, new: DataFrame
    ) -> None:
        """Apply the next update, given all stops of its rides before and after the update."""
        new_stops = materialize(_join_ride_routes(new, rides))
        _update_leg_totals(
            self._totals,
            update_id,
            _join_ride_routes(old, rides),
            new_stops,
            estimate_task_count(new_stops),
        )

    def _follow(self, update_id: int) -> None:
        changed_rides = self._timetable.changed_rides(update_id)
        candidate_rides = BatchKeyFilter(changed_rides, "ride_id").narrow(self._ways)
        rides = materialize(
            skew_safe_semi_join(candidate_rides, changed_rides, "ride_id")
        )
        old, new = (
            self._timetable.stops_of(rides, version)
            for version in (update_id - 1, update_id)
        )
        self.replace(update_id, rides, materialize(old), new)


class LiveLegTotals:
    """Running times of all legs, using the latest change to each stop without validation."""

    def __init__(self, db: Railway, out: OutputFolder):
        self._timetable = TimetableWithLegTotals(
            db, out, change_id=LONG, changed_at=TIMESTAMP_NTZ
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Recompute the legs of changed rides, ignoring changes older than a stop's latest one."""
        latest_changes = materialize(get_latest_changes(df))
        rides, old_stops = self._timetable.fetch(latest_changes, batch_id)
        combined = old_stops.unionByName(latest_changes, allowMissingColumns=True)
        new_stops = get_latest_changes(
            repartition_by_key(combined, estimate_task_count(combined), "ride_id")
        )
        changed_stops = materialize(
            new_stops.join(latest_changes, STOP_KEY, "left_semi")
        )
        self._timetable.replace(batch_id, rides, old_stops, changed_stops)

    def read(self) -> DataFrame:
        """Return the count, total and mean running time for each directed leg of each route."""
        return with_mean_running_time(self._timetable.totals())
