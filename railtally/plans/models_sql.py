"""DuckDB reference queries for the model jobs, excluding the prediction columns."""

from railtally.plans.defaults import CUTOFF
from railtally.plans.shared_sql import STOPS_CTE, TICKETS_CTE, TRIPS_CTE

_HELD_OUT_RIDES = f"""{STOPS_CTE},
later AS (
    SELECT ride_id, bool_or(delay > 900) AS late
    FROM stop GROUP BY ride_id HAVING min(planned_arrival_time) >= '{CUTOFF}'
)"""

HELD_OUT_DELAYS = f"""
WITH {STOPS_CTE}
SELECT s.ride_id, s.station_order, s.delay
FROM stop s
JOIN stop p ON p.ride_id = s.ride_id AND p.station_order = s.station_order::BIGINT - s.step
WHERE s.delay IS NOT NULL AND s.planned_arrival_time >= '{CUTOFF}'
  AND p.planned_departure_time IS NOT NULL AND p.actual_departure_time IS NOT NULL
"""

HELD_OUT_LATENESS = f"WITH {_HELD_OUT_RIDES} SELECT * FROM later"

HELD_OUT_DEMAND = f"""
WITH {_HELD_OUT_RIDES}
SELECT ride_id, count(DISTINCT id) AS tickets
FROM later LEFT JOIN tickets USING (ride_id) GROUP BY ride_id
"""

HELD_OUT_FARES = f"""
WITH {TRIPS_CTE}
SELECT id AS ticket_id, price FROM trip
WHERE date >= '{CUTOFF}' AND start_station_order < end_station_order AND price BETWEEN 500 AND 30500
"""

PASSENGER_FEATURES = f"""
WITH {TICKETS_CTE}
SELECT passenger_id, count(*) AS tickets, avg(price) AS mean_price,
       avg(end_station_order::BIGINT - start_station_order) AS mean_legs
FROM ticket
WHERE passenger_id IS NOT NULL AND price > 0 AND start_station_order < end_station_order
GROUP BY passenger_id
"""
