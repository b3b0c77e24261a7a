"""DuckDB reference queries for the final results of the streaming jobs."""

from railtally.plans.shared_sql import (
    DAILY_TRAFFIC_CTE,
    DELAY_US,
    DIRECTED_TICKETS_CTE,
    LATEST_CHANGES_CTE,
    RIDES_CTE,
    STOP_TIME_COLUMNS,
)

_REPORTS = (
    f"report AS (SELECT DISTINCT *, {DELAY_US} AS delay_us FROM timetable_changes)"
)

STREAM_DAILY_TRAFFIC = (
    f"WITH {DAILY_TRAFFIC_CTE} SELECT date, rides, passengers, distance FROM daily"
)

STREAM_TRAIN_TICKET_COUNTS = """
SELECT train_id, train_number, count(DISTINCT tickets.id) AS tickets,
       count(DISTINCT tickets.id) > 300 AS over_threshold
FROM tickets JOIN ride_info USING (ride_id) JOIN trains ON trains.id = train_id
GROUP BY train_id, train_number
"""

STREAM_LATEST_STOP_STATE = f"""
WITH {LATEST_CHANGES_CTE} SELECT ride_id, station_order, change_id, changed_at, {STOP_TIME_COLUMNS} FROM latest
"""

STREAM_ROUTE_DELAY_WINDOWS = f"""
WITH {_REPORTS}
SELECT route_id, window_start, count(*) AS reports,
       count(*) FILTER (delay_us > 300000000) AS late_reports, max(delay_us) / 1e6 AS max_delay
FROM (
    SELECT route_id, delay_us,
           time_bucket(INTERVAL 3 HOUR, changed_at) - to_hours(unnest([0, 3])) AS window_start
    FROM report JOIN ride_info USING (ride_id)
    WHERE route_id IS NOT NULL AND delay_us IS NOT NULL
)
GROUP BY ALL
"""

STREAM_TICKET_DELAY_ALERTS = f"""
WITH {DIRECTED_TICKETS_CTE}, {_REPORTS}
SELECT t.id AS ticket_id, r.change_id, t.passenger_id, t.ride_id, r.delay_us
FROM directed t JOIN report r ON r.ride_id = t.ride_id AND r.station_order = t.alights
WHERE r.delay_us >= 900000000
"""

STREAM_LEG_TOTALS = f"""
WITH {LATEST_CHANGES_CTE}, {RIDES_CTE},
stop AS (
    SELECT ride_id, station_order, {STOP_TIME_COLUMNS} FROM latest
    UNION ALL FROM timetable ANTI JOIN latest USING (ride_id, station_order)
),
leg AS (
    SELECT route_id, a.station_order AS from_order, b.station_order AS to_order,
           epoch_us(b.planned_arrival_time) - epoch_us(a.planned_departure_time) AS time
    FROM ride
    JOIN stop a ON a.ride_id = ride.ride_id
    JOIN stop b ON b.ride_id = ride.ride_id AND b.station_order = a.station_order::BIGINT + step
    WHERE route_id IS NOT NULL AND time IS NOT NULL
)
SELECT route_id, from_order, to_order, count(*) AS n, sum(time)::BIGINT AS total_us,
       (sum(time) // count(*))::BIGINT AS avg_us
FROM leg
GROUP BY ALL
"""
