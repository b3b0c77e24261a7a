"""DuckDB reference queries for the ridership jobs."""

from railtally.plans.loading_sql import PASSPORT_DOCUMENTS
from railtally.plans.shared_sql import (
    DATED_TICKETS_CTE,
    DIRECTED_TICKETS_CTE,
    LINKS_CTE,
    STATION_TICKETS_CTE,
    STOPS_CTE,
    TRIPS_CTE,
)

_REVENUE_AGGREGATES = """count(*) AS tickets, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
    avg(price) AS mean_price"""

REVENUE_ROLLUP = f"""
WITH {DATED_TICKETS_CTE},
sale AS (
    SELECT year(date)::INT AS year, quarter(date)::INT AS quarter, category_id, price
    FROM dated LEFT JOIN trains ON trains.id = dated.train_id
    WHERE date IS NOT NULL
)
SELECT 'category' AS level, year, quarter, category_id, {_REVENUE_AGGREGATES} FROM sale GROUP BY 2, 3, 4
UNION ALL SELECT 'quarter', year, quarter, NULL, {_REVENUE_AGGREGATES} FROM sale GROUP BY 2, 3
UNION ALL SELECT 'year', year, NULL, NULL, {_REVENUE_AGGREGATES} FROM sale GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, NULL, {_REVENUE_AGGREGATES} FROM sale
"""

STATION_BOARDINGS = f"""
WITH {DIRECTED_TICKETS_CTE}, {STOPS_CTE},
movement AS (
    SELECT station_id, planned_departure_time AS time, true AS gets_on
    FROM directed t JOIN stop s ON s.ride_id = t.ride_id AND s.station_order = t.boards
    UNION ALL
    SELECT station_id, planned_arrival_time, false
    FROM directed t JOIN stop s ON s.ride_id = t.ride_id AND s.station_order = t.alights
)
SELECT station_id, date_trunc('month', time)::DATE AS month,
       count(*) FILTER (gets_on) AS boardings, count(*) FILTER (NOT gets_on) AS alightings
FROM movement
WHERE station_id IS NOT NULL AND time IS NOT NULL
GROUP BY ALL
"""

ORIGIN_DESTINATION_MATRIX = f"""
WITH {STATION_TICKETS_CTE}
SELECT from_station_id, to_station_id, count(*) AS tickets,
       count(DISTINCT passenger_id) AS travellers,
       sum(coalesce(price, 0))::DECIMAL(20, 2) AS revenue
FROM flow GROUP BY ALL
"""

FREQUENT_STATION_PAIRS = f"""
WITH {STATION_TICKETS_CTE}
SELECT from_station_id, to_station_id, count(*) AS tickets
FROM flow GROUP BY ALL HAVING count(*) * 1000 > (SELECT count(*) FROM flow)
"""

# Exact distinct counts, used as the baseline for the approx_distinct_travellers estimates.
DISTINCT_TRAVELLERS = f"""
WITH {DATED_TICKETS_CTE}
SELECT CASE grouping(year, quarter, date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       date, quarter, year, count(DISTINCT passenger_id) AS travellers
FROM (
    SELECT date, quarter(date)::INT AS quarter, year(date)::INT AS year, passenger_id
    FROM dated WHERE date IS NOT NULL AND passenger_id IS NOT NULL
)
GROUP BY ROLLUP (year, quarter, date)
"""

TRACK_SECTION_TRAFFIC = f"""
WITH {DIRECTED_TICKETS_CTE}, {LINKS_CTE}
SELECT least(one, other) AS low_station_id, greatest(one, other) AS high_station_id,
       count(DISTINCT route_id) AS route_count,
       sum((SELECT count(*) FROM ride_info r WHERE r.route_id = link.route_id))::BIGINT
           AS ride_passes,
       sum((
           SELECT count(*) FROM directed t
           WHERE t.route_id = link.route_id
             AND t.start_station_order <= leg_no AND t.end_station_order > leg_no
       ))::BIGINT AS passenger_passes
FROM link GROUP BY 1, 2
"""

PASSENGER_TRAVEL_SUMMARY = f"""
WITH {TRIPS_CTE},
favourite AS (
    SELECT passenger_id, route_id FROM trip GROUP BY passenger_id, route_id
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY count(*) DESC, route_id) = 1
)
SELECT p.passenger_id, p.email, count(t.id) AS tickets, count(DISTINCT t.ride_id) AS rides,
       coalesce(sum(t.distance), 0)::BIGINT AS distance,
       coalesce(sum(t.price), 0)::DECIMAL(20, 2) AS spent,
       min(t.date) AS first_date, max(t.date) AS last_date, min(f.route_id) AS top_route_id
FROM (SELECT DISTINCT passenger_id, email FROM passengers) p
LEFT JOIN trip t ON t.passenger_id = p.passenger_id
LEFT JOIN favourite f ON f.passenger_id = p.passenger_id
GROUP BY p.passenger_id, p.email
"""

PASSENGER_JOURNEYS = f"""
WITH {STATION_TICKETS_CTE},
timed AS (
    SELECT t.*, a.planned_departure_time AS leaves, b.planned_arrival_time AS arrives
    FROM flow t
    JOIN timetable a ON a.ride_id = t.ride_id AND a.station_order = t.boards
    JOIN timetable b ON b.ride_id = t.ride_id AND b.station_order = t.alights
    WHERE passenger_id IS NOT NULL AND leaves IS NOT NULL AND arrives IS NOT NULL
),
marked AS (
    SELECT *, coalesce(
        ride_id <> lag(ride_id) OVER in_turn
        AND from_station_id = lag(to_station_id) OVER in_turn
        AND leaves BETWEEN lag(arrives) OVER in_turn
                       AND lag(arrives) OVER in_turn + INTERVAL 120 MINUTE, false) AS continues
    FROM timed WINDOW in_turn AS (PARTITION BY passenger_id ORDER BY leaves, id)
),
chained AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY passenger_id ORDER BY leaves, id)
        AS journey
    FROM marked
)
SELECT first(id ORDER BY leaves, id) AS first_ticket_id, passenger_id,
       first(from_station_id ORDER BY leaves, id) AS from_station_id,
       last(to_station_id ORDER BY leaves, id) AS to_station_id,
       min(leaves) AS departure_time, last(arrives ORDER BY leaves, id) AS arrival_time,
       count(*) AS tickets
FROM chained GROUP BY passenger_id, journey
"""

DUPLICATE_PASSENGERS = f"""
WITH RECURSIVE {PASSPORT_DOCUMENTS},
mark AS (
    SELECT passenger_id, kind,
           translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS mark
    FROM (
        SELECT passenger_id, 'passport' AS kind, passport AS text FROM document
        UNION ALL SELECT passenger_id, 'email', email FROM document
    )
),
alike AS (
    SELECT a.passenger_id AS one, b.passenger_id AS other
    FROM mark a JOIN mark b ON a.kind = b.kind AND a.mark = b.mark AND a.mark <> ''
),
reach(passenger_id, reached) AS (
    SELECT passenger_id, passenger_id FROM document
    UNION SELECT passenger_id, other FROM reach JOIN alike ON one = reached
)
SELECT passenger_id, min(reached) AS person_id, count(*) OVER (PARTITION BY min(reached)) AS records
FROM reach GROUP BY passenger_id
"""
