"""DuckDB reference queries for the catalog jobs."""

from railtally.plans.shared_sql import DIRECTED_TICKETS_CTE, TICKETS_CTE

RIDE_ACCOUNTS = f"""
WITH {DIRECTED_TICKETS_CTE},
timed AS (
    SELECT t.id,
           epoch_us(b.planned_arrival_time) - epoch_us(a.planned_departure_time) AS planned,
           epoch_us(b.actual_arrival_time) - epoch_us(a.actual_departure_time) AS actual
    FROM directed t
    JOIN timetable a ON a.ride_id = t.ride_id AND a.station_order = t.boards
    JOIN timetable b ON b.ride_id = t.ride_id AND b.station_order = t.alights
    WHERE planned IS NOT NULL AND actual IS NOT NULL
)
SELECT ride_id, route_id, train_id, count(ticket.id) AS tickets,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue, count(timed.id) AS timed_tickets,
       coalesce(sum(planned), 0) / 3.6e9 AS planned_hours,
       coalesce(sum(actual), 0) / 3.6e9 AS actual_hours
FROM ride_info LEFT JOIN ticket USING (ride_id) LEFT JOIN timed ON timed.id = ticket.id
GROUP BY ALL
"""

PREVIEW_TRAIN_DELETION = f"""
WITH {TICKETS_CTE}
SELECT t.id AS train_id, train_number,
       (SELECT count(*) FROM ride_info r WHERE r.train_id = t.id) AS deleted_rides,
       (SELECT count(*) FROM ride_info r JOIN timetable USING (ride_id) WHERE r.train_id = t.id)
           AS deleted_stops,
       (SELECT count(*) FROM ride_info r JOIN ticket USING (ride_id) WHERE r.train_id = t.id)
           AS count_deleted_tickets,
       (SELECT count(*) > 300 FROM ride_info r JOIN ticket USING (ride_id) WHERE r.train_id = t.id)
           AS logged
FROM trains t
WHERE category_id = 3
"""
