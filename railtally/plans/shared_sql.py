"""Common table expressions shared by the DuckDB reference queries.

They deliberately use naive implementations, such as range sums and all-pairs joins, so that they
share no optimisations with the Spark plans they validate.
"""

TICKETS_CTE = "ticket AS (SELECT DISTINCT * FROM tickets)"

RIDES_CTE = """ride AS (
    SELECT *, CASE WHEN direction = 'reverse' THEN -1 ELSE 1 END AS step FROM ride_info
)"""

DISTANCES_CTE = """km AS (
    SELECT here.route_id, here.station_order,
           sum(coalesce(behind.distance, 0))::BIGINT AS sum_distance
    FROM routes here
    JOIN routes behind
      ON behind.route_id = here.route_id AND behind.station_order <= here.station_order
    GROUP BY ALL
)"""

ROUTE_LENGTHS_CTE = """route_length AS (
    SELECT route_id, coalesce(sum(distance) FILTER (NOT is_first), 0)::BIGINT AS length
    FROM (
        SELECT *, station_order = min(station_order) OVER (PARTITION BY route_id) AS is_first
        FROM routes
    )
    GROUP BY route_id
)"""

DATED_TICKETS_CTE = f"""{TICKETS_CTE},
dated AS (
    SELECT t.*, r.route_id, r.train_id, s.planned_arrival_time::DATE AS date
    FROM ticket t
    JOIN ride_info r ON r.ride_id = t.ride_id
    JOIN timetable s ON s.ride_id = t.ride_id AND s.station_order = t.start_station_order
)"""

TRIPS_CTE = f"""{DATED_TICKETS_CTE}, {DISTANCES_CTE},
trip AS (
    SELECT t.*, b.sum_distance - a.sum_distance AS distance
    FROM dated t
    JOIN km a ON a.route_id = t.route_id AND a.station_order = t.start_station_order
    JOIN km b ON b.route_id = t.route_id AND b.station_order = t.end_station_order
)"""

DAILY_TRAFFIC_CTE = f"""{TRIPS_CTE},
daily AS (
    SELECT date, quarter(date)::INT AS quarter, year(date)::INT AS year,
           count(DISTINCT ride_id) AS rides, count(*) AS passengers,
           sum(distance)::BIGINT AS distance
    FROM trip
    GROUP BY date
)"""

DIRECTED_TICKETS_CTE = f"""{TICKETS_CTE},
directed AS (
    SELECT t.*, r.route_id,
           if(r.direction = 'reverse', end_station_order, start_station_order) AS boards,
           if(r.direction = 'reverse', start_station_order, end_station_order) AS alights
    FROM ticket t
    JOIN ride_info r ON r.ride_id = t.ride_id
    WHERE start_station_order < end_station_order
)"""

STATION_TICKETS_CTE = f"""{DIRECTED_TICKETS_CTE},
flow AS (
    SELECT t.*, a.station_id AS from_station_id, b.station_id AS to_station_id
    FROM directed t
    JOIN routes a ON a.route_id = t.route_id AND a.station_order = t.boards
    JOIN routes b ON b.route_id = t.route_id AND b.station_order = t.alights
    WHERE a.station_id IS NOT NULL AND b.station_id IS NOT NULL
)"""

DELAY_US = "(epoch_us(actual_arrival_time) - epoch_us(planned_arrival_time))"

STOPS_CTE = f"""{RIDES_CTE},
stop AS (
    SELECT s.*, r.route_id, r.step, p.station_id, {DELAY_US} / 1e6 AS delay
    FROM timetable s
    JOIN ride r ON r.ride_id = s.ride_id
    LEFT JOIN routes p ON p.route_id = r.route_id AND p.station_order = s.station_order
)"""

LINKS_CTE = """link AS (
    SELECT a.route_id, a.station_order AS leg_no, a.station_id AS one, b.station_id AS other,
           b.distance
    FROM routes a
    JOIN routes b ON b.route_id = a.route_id AND b.station_order = a.station_order::BIGINT + 1
    WHERE a.station_id IS NOT NULL AND b.station_id IS NOT NULL
)"""

CONSISTS_CTE = """consist AS (
    SELECT t.train_id, t.wagon_number::INT AS wagon_number, t.wagon_id, w.type_name,
           w.max_seat_number
    FROM (
        SELECT id AS train_id, generate_subscripts(wagons_ids, 1) AS wagon_number,
               unnest(wagons_ids) AS wagon_id
        FROM trains
    ) t
    LEFT JOIN wagons w ON w.id = t.wagon_id
)"""

STOP_TIME_COLUMNS = "planned_arrival_time, planned_departure_time, actual_arrival_time, actual_departure_time"

LATEST_CHANGES_CTE = """latest AS (
    SELECT * FROM timetable_changes
    WHERE ride_id IS NOT NULL AND station_order IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ride_id, station_order ORDER BY changed_at DESC, change_id DESC
    ) = 1
)"""
