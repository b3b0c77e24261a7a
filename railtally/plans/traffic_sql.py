"""DuckDB SQL reference queries for the traffic jobs."""

from railtally.plans.defaults import STATEMENT_START_DATE, STATEMENT_END_DATE
from railtally.plans.shared_sql import (
    DAILY_TRAFFIC_CTE,
    DATED_TICKETS_CTE,
    TICKETS_CTE,
    TRIPS_CTE,
)

_PERIOD_FILTER = f"date BETWEEN '{STATEMENT_START_DATE}' AND '{STATEMENT_END_DATE}'"

_SUMS = """sum(rides)::BIGINT AS rides, sum(passengers)::BIGINT AS passengers,
    sum(distance)::BIGINT AS distance"""

_RUNNING_SUMS = """(sum(rides) OVER so_far)::BIGINT AS rides,
    (sum(passengers) OVER so_far)::BIGINT AS passengers,
    (sum(distance) OVER so_far)::BIGINT AS distance"""

TICKET_TRIPS = (
    f"WITH {TRIPS_CTE} SELECT id AS ticket_id, ride_id, date, distance FROM trip"
)

DAILY_TRAFFIC = f"WITH {DAILY_TRAFFIC_CTE} SELECT * FROM daily"

PERIOD_TOTALS = f"""
WITH {DAILY_TRAFFIC_CTE}
SELECT 'quarter' AS level, quarter, year, {_SUMS} FROM daily GROUP BY quarter, year
UNION ALL SELECT 'year', NULL, year, {_SUMS} FROM daily GROUP BY year
UNION ALL SELECT 'total', NULL, NULL, {_SUMS} FROM daily
"""

TRAFFIC_REPORT = f"""
WITH {DAILY_TRAFFIC_CTE}
SELECT 'day' AS level, date, quarter, year, {_RUNNING_SUMS}
FROM daily WINDOW so_far AS (PARTITION BY year, quarter ORDER BY date)
UNION ALL SELECT 'quarter', NULL, quarter, year, {_SUMS} FROM daily GROUP BY quarter, year
UNION ALL SELECT 'year', NULL, NULL, year, {_SUMS} FROM daily GROUP BY year
UNION ALL SELECT 'total', NULL, NULL, NULL, {_SUMS} FROM daily
"""

DAILY_TICKET_COUNTS = f"""
WITH {DATED_TICKETS_CTE}
SELECT date, count(DISTINCT ride_id) AS rides, count(*) AS passengers
FROM dated
WHERE date BETWEEN '2022-10-14' AND '{STATEMENT_END_DATE}'
GROUP BY date
ORDER BY date
"""

RUNNING_TOTALS_SINCE_START = f"""
WITH {DAILY_TRAFFIC_CTE}
SELECT date, {_RUNNING_SUMS} FROM daily WHERE {_PERIOD_FILTER} WINDOW so_far AS (ORDER BY date)
"""


def _build_statement_query(dates_query: str) -> str:
    return f"""
WITH {DAILY_TRAFFIC_CTE},
shown AS (
    SELECT date, quarter(date) AS quarter, year(date) AS year, coalesce(rides, 0) AS rides,
           coalesce(passengers, 0) AS passengers, coalesce(distance, 0) AS distance
    FROM ({dates_query}) LEFT JOIN daily USING (date)
),
entry AS (
    SELECT 'day' AS level, date::VARCHAR AS label, year, quarter, date, {_RUNNING_SUMS}
    FROM shown WINDOW so_far AS (PARTITION BY year, quarter ORDER BY date)
    UNION ALL
    SELECT 'quarter', 'Q' || quarter, year, quarter, NULL, {_SUMS} FROM shown GROUP BY year, quarter
    UNION ALL
    SELECT 'year', 'Y' || year, year, NULL, NULL, {_SUMS} FROM shown GROUP BY year
)
SELECT (row_number() OVER (ORDER BY year, quarter NULLS LAST, date NULLS LAST))::INT AS line_no,
       level, label, passengers, rides, distance,
       if(level = 'day', lpad(label, 15, ' '), rpad(label, 10, ' '))
       || ' | ' || lpad(passengers::VARCHAR, if(level = 'quarter', 10, 15), ' ')
       || ' | ' || lpad(rides::VARCHAR, if(level = 'year', 10, 15), ' ')
       || ' | ' || lpad(distance::VARCHAR, 15, ' ') AS line
FROM entry
"""


TRAFFIC_STATEMENT_CALENDAR = _build_statement_query(
    f"""SELECT unnest(generate_series(
        DATE '{STATEMENT_START_DATE}', DATE '{STATEMENT_END_DATE}', INTERVAL 1 DAY))::DATE AS date"""
)

TRAFFIC_STATEMENT_ACTIVE_DAYS = _build_statement_query(
    f"SELECT date FROM daily WHERE {_PERIOD_FILTER}"
)

TOP_ROUTES_PER_QUARTER = f"""
WITH {TRIPS_CTE},
per_route AS (
    SELECT year(date)::INT AS year, quarter(date)::INT AS quarter, route_id,
           count(*) AS passengers, sum(distance)::BIGINT AS distance
    FROM trip WHERE date IS NOT NULL GROUP BY ALL
)
SELECT year, quarter,
       (row_number() OVER (PARTITION BY year, quarter ORDER BY distance DESC, route_id))::INT
           AS place,
       route_id, passengers, distance,
       distance / nullif(sum(distance) OVER (PARTITION BY year, quarter), 0) AS share
FROM per_route
QUALIFY place <= 10
"""

REPORT_RECONCILIATION = f"""
WITH {TICKETS_CTE}
SELECT s.planned_arrival_time::DATE AS date,
       CASE WHEN r.ride_id IS NULL THEN 'no_ride'
            WHEN s.ride_id IS NULL THEN 'no_timetable_stop'
            WHEN a.route_id IS NULL OR b.route_id IS NULL THEN 'no_route_stop'
            ELSE 'counted' END AS outcome,
       count(*) AS tickets, sum(coalesce(price, 0))::DECIMAL(20, 2) AS revenue
FROM ticket t
LEFT JOIN ride_info r ON r.ride_id = t.ride_id
LEFT JOIN timetable s ON s.ride_id = r.ride_id AND s.station_order = t.start_station_order
LEFT JOIN routes a ON a.route_id = r.route_id AND a.station_order = t.start_station_order
LEFT JOIN routes b ON b.route_id = r.route_id AND b.station_order = t.end_station_order
GROUP BY ALL
"""

REFRESH_TRAFFIC_AFTER_DELAYS = f"""
WITH {DAILY_TRAFFIC_CTE},
redated AS (
    SELECT coalesce(s.actual_arrival_time::DATE, t.date) AS date,
           count(DISTINCT t.ride_id) AS rides, count(*) AS passengers,
           sum(distance)::BIGINT AS distance
    FROM trip t
    JOIN timetable s ON s.ride_id = t.ride_id AND s.station_order = t.start_station_order
    WHERE t.date IS NOT NULL
    GROUP BY 1
)
SELECT * FROM (
    SELECT date, coalesce(o.rides, 0) AS old_rides, coalesce(o.passengers, 0) AS old_passengers,
           coalesce(o.distance, 0) AS old_distance, coalesce(n.rides, 0) AS new_rides,
           coalesce(n.passengers, 0) AS new_passengers, coalesce(n.distance, 0) AS new_distance
    FROM daily o FULL JOIN redated n USING (date)
)
WHERE date IS NOT NULL
  AND (old_rides, old_passengers, old_distance) <> (new_rides, new_passengers, new_distance)
"""
