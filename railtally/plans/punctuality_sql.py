"""DuckDB reference queries for the punctuality jobs."""

from railtally.plans.shared_sql import DELAY_US, DIRECTED_TICKETS_CTE, STOPS_CTE

ROUTE_PUNCTUALITY = f"""
WITH {STOPS_CTE}
SELECT route_id, date_trunc('month', planned_arrival_time)::DATE AS month, count(*) AS stops,
       count(delay) AS measured, avg((delay <= 300)::INT) AS on_time_share,
       avg(delay) AS mean_delay, median(delay) AS median_delay, max(delay) AS max_delay
FROM stop
WHERE route_id IS NOT NULL AND planned_arrival_time IS NOT NULL
GROUP BY ALL
"""

DELAY_EPISODES = f"""
WITH {STOPS_CTE},
late AS (
    SELECT *, station_order - row_number() OVER (PARTITION BY ride_id ORDER BY station_order) AS run
    FROM stop WHERE delay > 300
),
episode AS (
    SELECT ride_id, step, if(step = 1, min(station_order), max(station_order)) AS first_order,
           if(step = 1, max(station_order), min(station_order)) AS last_order,
           count(*) AS stops, max(delay) AS max_delay
    FROM late GROUP BY ride_id, step, run
)
SELECT e.* EXCLUDE (step), (s.delay <= 300) IS TRUE AS recovered
FROM episode e
LEFT JOIN stop s ON s.ride_id = e.ride_id AND s.station_order = e.last_order::BIGINT + e.step
"""

# The sorted delays per station, whose quantiles approx_delay_percentiles estimates.
STATION_DELAYS = f"""
WITH {STOPS_CTE}
SELECT station_id, list(delay ORDER BY delay) AS delays
FROM stop WHERE station_id IS NOT NULL AND delay IS NOT NULL GROUP BY station_id
"""

PASSENGER_DELAY_TOTALS = f"""
WITH {DIRECTED_TICKETS_CTE}, {STOPS_CTE}
SELECT planned_arrival_time::DATE AS date, count(*) AS passengers,
       count(*) FILTER (delay > 300) AS late_passengers, sum(greatest(delay, 0)) AS lost_seconds,
       coalesce(sum(price) FILTER (delay > 300), 0)::DECIMAL(20, 2) AS late_revenue
FROM directed t JOIN stop s ON s.ride_id = t.ride_id AND s.station_order = t.alights
WHERE delay IS NOT NULL
GROUP BY ALL
"""

TRANSFER_CONNECTIONS = f"""
WITH {STOPS_CTE},
connection AS (
    SELECT a.station_id,
           b.actual_departure_time < a.actual_arrival_time + INTERVAL 5 MINUTE AS is_missed
    FROM stop a JOIN stop b ON b.station_id = a.station_id AND b.route_id <> a.route_id
    WHERE b.planned_departure_time BETWEEN a.planned_arrival_time + INTERVAL 5 MINUTE
                                       AND a.planned_arrival_time + INTERVAL 60 MINUTE
)
SELECT station_id, count(*) AS connections, count(*) FILTER (is_missed) AS missed,
       count(*) FILTER (is_missed IS NULL) AS unmeasured
FROM connection GROUP BY station_id
"""

STATION_PEAK_TRAINS = f"""
WITH {STOPS_CTE},
visit AS (SELECT * FROM stop WHERE planned_departure_time > planned_arrival_time),
crowd AS (
    SELECT a.station_id, a.ride_id, a.station_order, a.planned_arrival_time, count(*) AS trains
    FROM visit a JOIN visit b ON b.station_id = a.station_id
    WHERE b.planned_arrival_time <= a.planned_arrival_time
      AND a.planned_arrival_time < b.planned_departure_time
    GROUP BY ALL
)
SELECT station_id, count(*) AS calls, max(trains) AS peak_trains,
       first(planned_arrival_time ORDER BY trains DESC, planned_arrival_time) AS first_peak_time
FROM crowd GROUP BY station_id
"""

DELAYED_TRAINS = f"""
SELECT planned_arrival_time::DATE AS date, ride_id, train_id, train_number,
       count(*) FILTER (delay_us > 0) AS late_stops, count(*) FILTER (delay_us < 0) AS early_stops,
       max(delay_us) AS max_delay_us,
       first(station_order ORDER BY delay_us DESC, station_order) AS worst_order
FROM (SELECT *, {DELAY_US} AS delay_us FROM timetable)
LEFT JOIN ride_info USING (ride_id)
LEFT JOIN trains ON trains.id = train_id
WHERE actual_arrival_time <> planned_arrival_time
GROUP BY ALL
"""
