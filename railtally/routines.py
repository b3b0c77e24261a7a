"""Read-only railway routines, implemented as Spark SQL table functions.

    SELECT * FROM delayed_trains(DATE'2023-04-16') ORDER BY max_delay_us DESC

Calls are inlined into the calling query, so their arguments are pushed down to the Parquet scans as
filters and enable partition pruning when the timetable is partitioned by month.
"""

import uuid
from collections.abc import Callable
from string import Formatter
from typing import NamedTuple

from pyspark.sql import DataFrame

from railtally.functions.travel import arrival_delay_us
from railtally.operators.repair import leg_travel_times
from railtally.operators.tickets import count_tickets_per_ride
from railtally.operators.upsert import validate_stops
from railtally.sources.railway import Railway


class Routine(NamedTuple):
    """A SQL table function definition. ``query`` references views as ``{name}`` placeholders."""

    parameters: str
    purpose: str
    query: str


_VIEWS: dict[str, Callable[[Railway], DataFrame]] = {
    "stops": lambda db: db.stops_by_month().withColumn("delay_us", arrival_delay_us()),
    "rides": lambda db: db.ride_info,
    "trains": lambda db: db.trains,
    "legs": leg_travel_times,
    "sales": lambda db: count_tickets_per_ride(db.tickets),
    "verdicts": lambda db: validate_stops(db.timetable_changes.distinct(), db),
}

_OFF_SCHEDULE_QUERY = """
    SELECT date, ride_id, train_id, train_number, late_stops, early_stops, max_delay_us, worst_order
    FROM (
        SELECT date(planned_arrival_time) AS date, ride_id,
               count_if(delay_us > 0) AS late_stops, count_if(delay_us < 0) AS early_stops,
               max(delay_us) AS max_delay_us,
               min_by(station_order, struct(-delay_us, station_order)) AS worst_order
        FROM {stops}
        WHERE delay_us <> 0 AND %s
        GROUP BY date(planned_arrival_time), ride_id
    )
    LEFT JOIN {rides} USING (ride_id)
    LEFT JOIN {trains} ON id = train_id
"""

ROUTINES = {
    "delayed_trains": Routine(
        "on_day DATE",
        "The rides that reached a stop planned for that day late or early, with their worst stop",
        _OFF_SCHEDULE_QUERY
        % "month = trunc(on_day, 'month') AND date(planned_arrival_time) = on_day",
    ),
    "delayed_trains_between": Routine(
        "first_day DATE DEFAULT NULL, last_day DATE DEFAULT NULL",
        "The delayed trains of every day in an inclusive range, of which a null end is open",
        _OFF_SCHEDULE_QUERY % """
        (first_day IS NULL
         OR month >= trunc(first_day, 'month') AND date(planned_arrival_time) >= first_day)
        AND (last_day IS NULL OR month <= last_day AND date(planned_arrival_time) <= last_day)
        """,
    ),
    "absorbed_timetable": Routine(
        "on_day DATE",
        "The whole timetable, with the actual times as the plan wherever that day was off schedule",
        """
        SELECT ride_id, station_order,
               if(absorbed, actual_arrival_time, planned_arrival_time) AS planned_arrival_time,
               if(absorbed, actual_departure_time, planned_departure_time)
                   AS planned_departure_time,
               actual_arrival_time, actual_departure_time, absorbed
        FROM (
            SELECT *, (delay_us <> 0 AND date(planned_arrival_time) = on_day) IS TRUE AS absorbed
            FROM {stops}
        )
        """,
    ),
    "leg_times": Routine(
        "of_route BIGINT",
        "The mean planned running time of each leg of a route, which repairs are based on",
        "SELECT * FROM {legs} WHERE route_id = of_route",
    ),
    "misplaced_changes": Routine(
        "delivery INT",
        "The timetable changes of a delivery that name no stop of their route, with the reason",
        "SELECT * FROM {verdicts} WHERE batch_no = delivery AND reason IS NOT NULL",
    ),
    "train_sales": Routine(
        "of_train BIGINT",
        "The tickets sold on each ride of a train, which a deletion of the train would have to log",
        """
        SELECT ride_id, coalesce(tickets, 0) AS tickets
        FROM {rides} LEFT JOIN {sales} USING (ride_id)
        WHERE train_id = of_train
        """,
    ),
}


def create_routines(db: Railway, *names: str) -> None:
    """Register the named :data:`ROUTINES` (all by default) as temporary functions over ``db``.

    Existing definitions are replaced. The backing temp views get a unique prefix to avoid colliding
    with the session's views. ``DESCRIBE FUNCTION EXTENDED`` shows a routine's purpose.
    """
    prefix = f"railtally_{uuid.uuid4().hex}"
    view_names = {}
    for name in names or ROUTINES:
        parameters, purpose, query = ROUTINES[name]
        for _, view, *_ in Formatter().parse(query):
            if view and view not in view_names:
                view_names[view] = f"{prefix}_{view}"
                _VIEWS[view](db).createTempView(view_names[view])
        db.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE "
            f"COMMENT '{purpose}' RETURN {query.format(**view_names)}"
        )
