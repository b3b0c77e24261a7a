"""DuckDB reference queries for the listing jobs."""

from railtally.plans.loading_sql import PASSPORT_DOCUMENTS
from railtally.plans.shared_sql import DIRECTED_TICKETS_CTE, STOPS_CTE

STATION_DEPARTURE_BOARDS = f"""
WITH {STOPS_CTE},
call AS (SELECT *, station_order::BIGINT * step AS turn FROM stop WHERE station_id IS NOT NULL),
departure AS (
    SELECT a.ride_id, a.station_order, a.station_id, a.planned_departure_time AS departure_time,
           list(b.station_id ORDER BY b.turn) AS calls_at,
           arg_max_null(b.planned_arrival_time, b.turn) AS destination_time
    FROM call a JOIN call b ON b.ride_id = a.ride_id AND b.turn > a.turn
    WHERE a.planned_departure_time IS NOT NULL
    GROUP BY ALL
)
SELECT ride_id, station_order, station_id, departure_time::DATE AS date,
       (row_number() OVER (
           PARTITION BY station_id, departure_time::DATE
           ORDER BY departure_time, ride_id, station_order
       ))::INT AS line_no,
       departure_time, train_number, calls_at, station_name AS destination_name, destination_time
FROM departure
JOIN ride_info USING (ride_id)
LEFT JOIN trains ON trains.id = train_id
LEFT JOIN stations ON stations.id = calls_at[-1]
"""


def _station_name_sql(order_column: str) -> str:
    return f"""(
        SELECT station_name FROM routes JOIN stations ON stations.id = station_id
        WHERE routes.route_id = t.route_id AND station_order = t.{order_column}
    )"""


def _stop_time_sql(order_column: str, time_column: str) -> str:
    return f"(SELECT {time_column} FROM timetable WHERE ride_id = t.ride_id AND station_order = t.{order_column})"


PASSENGER_MANIFESTS = f"""
WITH {DIRECTED_TICKETS_CTE}, {PASSPORT_DOCUMENTS}
SELECT t.id AS ticket_id, t.ride_id,
       (row_number() OVER (
           PARTITION BY t.ride_id
           ORDER BY wagon_number NULLS LAST, seat_number NULLS LAST,
                    if(boards < alights, boards::BIGINT, -(boards::BIGINT)), t.id
       ))::INT AS line_no,
       wagon_number, seat_number, t.passenger_id, full_name, passport,
       {_station_name_sql("boards")} AS from_station, {_station_name_sql("alights")} AS to_station,
       {_stop_time_sql("boards", "planned_departure_time")} AS departure_time,
       {_stop_time_sql("alights", "planned_arrival_time")} AS arrival_time
FROM directed t LEFT JOIN document ON document.passenger_id = t.passenger_id
"""

RIDE_DIRECTORY = """
WITH stops AS (
    SELECT ride_id,
           list_distinct(list(date_trunc('month', planned_arrival_time)::DATE)) AS months,
           min(planned_arrival_time) AS first_arrival, max(planned_arrival_time) AS last_arrival,
           count(*) AS stops, count(*) FILTER (planned_arrival_time IS NULL) AS undated_stops
    FROM timetable GROUP BY ride_id
),
sold AS (SELECT ride_id, count(DISTINCT id) AS tickets FROM tickets GROUP BY ride_id)
SELECT ride_id, list_sort(coalesce(months, [])) AS months, first_arrival, last_arrival,
       coalesce(stops, 0) AS stops, coalesce(undated_stops, 0) AS undated_stops,
       coalesce(tickets, 0) AS tickets
FROM stops FULL JOIN sold USING (ride_id)
"""
