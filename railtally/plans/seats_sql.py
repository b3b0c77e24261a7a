"""DuckDB reference queries for the seat jobs."""

from railtally.plans.shared_sql import (
    CONSISTS_CTE,
    DISTANCES_CTE,
    ROUTE_LENGTHS_CTE,
    TICKETS_CTE,
)

_RIDE_SEATS_CTE = f"""{CONSISTS_CTE},
seated_ride AS (
    SELECT r.ride_id, r.route_id,
           coalesce(sum(max_seat_number) FILTER (max_seat_number > 0), 0)::BIGINT AS seats
    FROM ride_info r LEFT JOIN consist USING (train_id)
    GROUP BY ALL
)"""

_INVENTORY_CTE = f"""{CONSISTS_CTE},
seat AS (
    SELECT ride_id, route_id, wagon_number,
           unnest(generate_series(1, max_seat_number))::INT AS seat_number
    FROM ride_info JOIN consist USING (train_id)
)"""

_ROUTE_LEGS_CTE = """leg AS (
    SELECT route_id, unnest(range(1, count_stations))::INT AS leg_no FROM routes_info
)"""

TRAIN_CONSIST = f"WITH {CONSISTS_CTE} SELECT * FROM consist"

CONSIST_FAULTS = f"""
WITH {CONSISTS_CTE}
SELECT train_id, wagon_number, wagon_id,
       CASE WHEN wagon_id IS NULL THEN 'missing_wagon'
            WHEN wagon_id NOT IN (SELECT id FROM wagons) THEN 'unknown_wagon'
            WHEN wagon_number > min(wagon_number) OVER (PARTITION BY train_id, wagon_id)
                THEN 'repeated_wagon' END AS reason
FROM consist QUALIFY reason IS NOT NULL
"""

SEAT_INVENTORY = (
    f"WITH {_INVENTORY_CTE} SELECT ride_id, wagon_number, seat_number FROM seat"
)

LEG_OCCUPANCY = f"""
WITH {TICKETS_CTE}, {_RIDE_SEATS_CTE}, {_ROUTE_LEGS_CTE}
SELECT r.ride_id, leg_no, count(t.id) AS on_board, seats,
       count(t.id) / nullif(seats, 0) AS load_factor
FROM seated_ride r
JOIN leg USING (route_id)
LEFT JOIN ticket t
  ON t.ride_id = r.ride_id AND t.start_station_order <= leg_no AND t.end_station_order > leg_no
GROUP BY r.ride_id, leg_no, seats
"""

ROUTE_LOAD_FACTOR = f"""
WITH {TICKETS_CTE}, {_RIDE_SEATS_CTE}, {DISTANCES_CTE}, {ROUTE_LENGTHS_CTE},
sold AS (
    SELECT r.route_id, sum(b.sum_distance - a.sum_distance) AS sold_km
    FROM ticket t
    JOIN ride_info r USING (ride_id)
    JOIN km a ON a.route_id = r.route_id AND a.station_order = t.start_station_order
    JOIN km b ON b.route_id = r.route_id AND b.station_order = t.end_station_order
    WHERE start_station_order < end_station_order
    GROUP BY ALL
)
SELECT route_id, count(*) AS rides, sum(seats * length)::BIGINT AS seat_km,
       coalesce(min(sold_km), 0)::BIGINT AS passenger_km,
       passenger_km / nullif(seat_km, 0) AS load_factor
FROM seated_ride JOIN route_length USING (route_id) LEFT JOIN sold USING (route_id)
GROUP BY route_id
"""

FREE_SEAT_STRETCHES = f"""
WITH {_INVENTORY_CTE}, {_ROUTE_LEGS_CTE},
unsold AS (
    SELECT ride_id, wagon_number, seat_number, leg_no,
           leg_no - row_number() OVER (
               PARTITION BY ride_id, wagon_number, seat_number ORDER BY leg_no
           ) AS stretch
    FROM seat s JOIN leg USING (route_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM tickets t
        WHERE t.ride_id = s.ride_id AND t.wagon_number = s.wagon_number
          AND t.seat_number = s.seat_number
          AND t.start_station_order <= leg_no AND t.end_station_order > leg_no
    )
)
SELECT ride_id, wagon_number, seat_number, min(leg_no) AS from_order, max(leg_no) + 1 AS to_order
FROM unsold GROUP BY ride_id, wagon_number, seat_number, stretch
"""

TICKET_SEAT_CHECK = f"""
WITH {TICKETS_CTE}, {CONSISTS_CTE}
SELECT t.id AS ticket_id, t.ride_id, t.wagon_number, t.seat_number,
       CASE WHEN trains.id IS NULL THEN 'unknown_train'
            WHEN c.train_id IS NULL THEN 'no_such_wagon'
            WHEN c.max_seat_number IS NULL THEN 'unknown_capacity'
            WHEN t.seat_number NOT BETWEEN 1 AND c.max_seat_number THEN 'no_such_seat' END AS reason
FROM ticket t
LEFT JOIN ride_info r ON r.ride_id = t.ride_id
LEFT JOIN trains ON trains.id = r.train_id
LEFT JOIN consist c ON c.train_id = trains.id AND c.wagon_number = t.wagon_number
WHERE t.wagon_number IS NOT NULL AND reason IS NOT NULL
"""

DOUBLE_BOOKED_SEATS = f"""
WITH {TICKETS_CTE}
SELECT a.id AS first_ticket_id, b.id AS second_ticket_id, ride_id, wagon_number, seat_number,
       greatest(a.start_station_order, b.start_station_order) AS overlap_start,
       least(a.end_station_order, b.end_station_order) AS overlap_end
FROM ticket a JOIN ticket b USING (ride_id, wagon_number, seat_number)
WHERE a.id < b.id
  AND a.start_station_order < a.end_station_order AND b.start_station_order < b.end_station_order
  AND overlap_start < overlap_end
"""
