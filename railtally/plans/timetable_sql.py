"""DuckDB SQL reference queries for the timetable jobs."""

from railtally.plans.defaults import SERVICE_DAY
from railtally.plans.shared_sql import (
    LATEST_CHANGES_CTE,
    RIDES_CTE,
    STOP_TIME_COLUMNS,
    STOPS_CTE,
)

_LEGS_CTE = f"""{STOPS_CTE},
leg AS (
    SELECT a.ride_id, a.route_id, a.station_order AS from_order, b.station_order AS to_order,
           a.station_id AS from_station_id, b.station_id AS to_station_id,
           epoch_us(b.planned_arrival_time) - epoch_us(a.planned_departure_time) AS leg_us
    FROM stop a
    JOIN stop b ON b.ride_id = a.ride_id AND b.station_order = a.station_order::BIGINT + a.step
    WHERE leg_us IS NOT NULL
)"""

_ROUTE_LEG_KEY = ("route_id", "from_order", "to_order")
_STATION_PAIR_KEY = ("from_station_id", "to_station_id")


def _build_leg_times_query(key: tuple[str, ...]) -> str:
    return f"""
WITH {_LEGS_CTE}
SELECT {", ".join(key)}, count(*) AS n, sum(leg_us)::BIGINT AS total_us, total_us // n AS avg_us
FROM leg
WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key)}
GROUP BY {", ".join(key)}
"""


def _build_repair_cte(
    source_table: str, key: tuple[str, ...], counted: str = "true"
) -> str:
    """Build the ``mended`` CTE, which recursively repairs ``source_table`` in stop order."""
    repaired_arrival = "left_at + to_microseconds(running_us)"
    repaired_departure = f"""if(
        planned_arrival_time < left_at AND planned_departure_time <= {repaired_arrival},
        {repaired_arrival} + INTERVAL 3 MINUTE, planned_departure_time)"""
    return f"""
placed AS (
    SELECT i.*, r.route_id, i.station_order::BIGINT - coalesce(r.step, 1) AS from_order,
           i.station_order AS to_order, a.station_id AS from_station_id,
           b.station_id AS to_station_id
    FROM {source_table} i
    LEFT JOIN ride r ON r.ride_id = i.ride_id
    LEFT JOIN routes a
      ON a.route_id = r.route_id AND a.station_order = i.station_order::BIGINT - r.step
    LEFT JOIN routes b ON b.route_id = r.route_id AND b.station_order = i.station_order
),
timed AS MATERIALIZED (
    SELECT *, coalesce((
        SELECT sum(leg_us)::BIGINT // count(*) FROM leg
        WHERE leg.ride_id <> placed.ride_id AND {counted}
          AND {" AND ".join(f"leg.{column} = placed.{column}" for column in key)}
    ), 600000000) AS running_us
    FROM placed
),
walk AS (
    SELECT t.*, s.planned_departure_time AS left_at
    FROM timed t
    LEFT JOIN timetable s ON s.ride_id = t.ride_id AND s.station_order = t.from_order
    ANTI JOIN timed p ON p.ride_id = t.ride_id AND p.station_order = t.from_order
    UNION ALL
    SELECT t.*, p.leaves
    FROM (SELECT ride_id, station_order, {repaired_departure} AS leaves FROM walk) p
    JOIN timed t ON t.ride_id = p.ride_id AND t.from_order = p.station_order
),
mended(ride_id, station_order, {STOP_TIME_COLUMNS}, repaired, change_id) AS (
    SELECT ride_id, station_order,
           if(planned_arrival_time < left_at, {repaired_arrival}, planned_arrival_time), {repaired_departure},
           actual_arrival_time, actual_departure_time,
           coalesce(planned_arrival_time < left_at, false), change_id
    FROM walk
)"""


LEG_TIMES_BY_ROUTE = _build_leg_times_query(_ROUTE_LEG_KEY)

LEG_TIMES_BY_STATIONS = _build_leg_times_query(_STATION_PAIR_KEY)

REPAIR_TIMES_BY_ROUTE = f"""
WITH RECURSIVE {_LEGS_CTE}, {LATEST_CHANGES_CTE}, {_build_repair_cte("latest", _ROUTE_LEG_KEY)}
SELECT * EXCLUDE (change_id) FROM mended
"""

REPAIR_TIMES_BY_STATIONS = f"""
WITH RECURSIVE {_LEGS_CTE}, {LATEST_CHANGES_CTE}, {_build_repair_cte("latest", _STATION_PAIR_KEY)}
SELECT * EXCLUDE (change_id) FROM mended
"""

REPAIR_TIMETABLE_IN_PLACE = f"""
WITH RECURSIVE {_LEGS_CTE},
known AS (SELECT *, NULL::BIGINT AS change_id FROM timetable SEMI JOIN ride_info USING (ride_id)),
{_build_repair_cte("known", _ROUTE_LEG_KEY, counted="leg_us >= 0")}
SELECT * EXCLUDE (change_id) FROM mended
UNION ALL SELECT *, false FROM timetable ANTI JOIN ride_info USING (ride_id)
"""

REPAIR_STORED_TIMETABLE = f"""
SELECT * EXCLUDE (repaired) FROM ({REPAIR_TIMETABLE_IN_PLACE}) WHERE repaired
"""

_DEPARTS_AFTER_ARRIVAL = """(planned_departure_time > planned_arrival_time) IS NOT FALSE
    AND (actual_departure_time > actual_arrival_time) IS NOT FALSE"""

UPDATE_TIMETABLE = f"""
WITH RECURSIVE {_LEGS_CTE},
edit AS (
    SELECT t.* REPLACE (TIMESTAMP '2022-04-01 12:15:00' AS planned_arrival_time),
           NULL::BIGINT AS change_id
    FROM timetable t JOIN ride_info USING (ride_id) JOIN routes_info USING (route_id)
    WHERE station_order = 2 AND count_stations >= 2
),
{_build_repair_cte("edit", _ROUTE_LEG_KEY)},
applied AS (
    SELECT * EXCLUDE (repaired, change_id), if(repaired, 'repaired', 'updated') AS status
    FROM mended WHERE {_DEPARTS_AFTER_ARRIVAL}
)
SELECT * FROM applied
UNION ALL
SELECT *, if(station_order = 2, 'rejected', 'unmatched')
FROM timetable ANTI JOIN applied USING (ride_id, station_order)
"""

UPSERT_TIMETABLE = f"""
WITH RECURSIVE {_LEGS_CTE},
candidate AS (
    SELECT c.* FROM (SELECT DISTINCT * FROM timetable_changes) c
    JOIN ride_info USING (ride_id) JOIN routes_info USING (route_id)
    WHERE station_order BETWEEN 1 AND count_stations
    QUALIFY count(*) OVER (PARTITION BY ride_id, station_order) = 1
),
{_build_repair_cte("candidate", _ROUTE_LEG_KEY)},
applied AS (SELECT * EXCLUDE (repaired) FROM mended WHERE {_DEPARTS_AFTER_ARRIVAL})
SELECT * FROM applied
UNION ALL SELECT *, NULL FROM timetable ANTI JOIN applied USING (ride_id, station_order)
"""

VALIDATE_STOPS = """
SELECT change_id, ride_id, station_order, reason IS NULL AS accepted, reason
FROM (
    SELECT DISTINCT c.change_id, c.ride_id, c.station_order,
           CASE WHEN r.ride_id IS NULL THEN 'unknown_ride'
                WHEN count_stations IS NULL THEN 'unknown_route'
                WHEN (station_order BETWEEN 1 AND count_stations) IS NOT TRUE THEN 'off_route'
           END AS reason
    FROM timetable_changes c
    LEFT JOIN ride_info r ON r.ride_id = c.ride_id
    LEFT JOIN routes_info USING (route_id)
)
"""

ABSORB_DELAYS = f"""
SELECT * REPLACE (
    if(absorbed, actual_arrival_time, planned_arrival_time) AS planned_arrival_time,
    if(absorbed, actual_departure_time, planned_departure_time) AS planned_departure_time
)
FROM (
    SELECT *, (planned_arrival_time::DATE = '{SERVICE_DAY}'
               AND actual_arrival_time <> planned_arrival_time) IS TRUE AS absorbed
    FROM timetable
)
"""

BUILD_TIMETABLE = """
SELECT ride_id, if(direction = 'reverse', count_stations - p + 1, p)::INT AS station_order,
       TIMESTAMP '2022-04-01' + to_minutes(90 * slot + 30 * p) AS planned_arrival_time,
       planned_arrival_time + INTERVAL 5 MINUTE AS planned_departure_time
FROM (
    SELECT *, unnest(generate_series(1, count_stations)) AS p
    FROM (SELECT *, row_number() OVER (ORDER BY ride_id) - 1 AS slot FROM ride_info)
    JOIN routes_info USING (route_id)
)
"""

TIMETABLE_COMPLETENESS = f"""
WITH {RIDES_CTE},
audit AS (
    SELECT r.ride_id, generate_series(1, count_stations)::INT[] AS due,
           coalesce(list(s.station_order ORDER BY s.station_order)
                    FILTER (s.ride_id IS NOT NULL), []) AS held,
           count(*) FILTER (s.planned_arrival_time < p.planned_departure_time) AS backward_legs
    FROM ride r
    JOIN routes_info USING (route_id)
    LEFT JOIN timetable s ON s.ride_id = r.ride_id
    LEFT JOIN timetable p
      ON p.ride_id = r.ride_id AND p.station_order = s.station_order::BIGINT - r.step
    WHERE count_stations >= 1
    GROUP BY r.ride_id, count_stations
)
SELECT ride_id, [o FOR o IN due IF NOT list_contains(held, o)] AS missing_orders,
       [o FOR o IN held IF NOT list_contains(due, o)] AS extra_orders, backward_legs
FROM audit WHERE due <> held OR backward_legs > 0
"""

TIMETABLE_HISTORY = f"""
WITH entry AS (
    SELECT *, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id FROM timetable
    UNION
    SELECT ride_id, station_order, {STOP_TIME_COLUMNS}, changed_at, change_id FROM timetable_changes
    WHERE ride_id IS NOT NULL AND station_order IS NOT NULL
),
kept AS (
    SELECT * FROM entry
    QUALIFY [{STOP_TIME_COLUMNS}] IS DISTINCT FROM lag([{STOP_TIME_COLUMNS}]) OVER (
        PARTITION BY ride_id, station_order ORDER BY changed_at NULLS FIRST, change_id
    )
)
SELECT ride_id, station_order, (row_number() OVER in_turn)::INT AS version, {STOP_TIME_COLUMNS},
       changed_at AS valid_from, lead(changed_at) OVER in_turn AS valid_to
FROM kept
WINDOW in_turn AS (PARTITION BY ride_id, station_order ORDER BY changed_at NULLS FIRST, change_id)
"""
