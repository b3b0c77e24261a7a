"""DuckDB reference queries for the fleet and staff jobs."""

from railtally.plans.shared_sql import CONSISTS_CTE, ROUTE_LENGTHS_CTE

_RIDE_PERIODS = """period AS (
    SELECT ride_id, train_id, crew_id, min(planned_arrival_time) AS starts,
           max(planned_departure_time) AS ends
    FROM ride_info JOIN timetable USING (ride_id)
    GROUP BY ALL HAVING starts < ends
)"""

DELETE_TRAINS_RESTRICT = """
SELECT id AS train_id, train_number,
       (SELECT count(*) FROM ride_info WHERE ride_info.train_id = trains.id) AS rides,
       if(EXISTS (SELECT 1 FROM ride_info WHERE ride_info.train_id = trains.id),
          'refused', 'deleted') AS status
FROM trains WHERE category_id = 3
"""

DELETE_TRAINS_CASCADE = """
SELECT *, if(count_deleted_tickets > 300,
             count(*) FILTER (count_deleted_tickets > 300) OVER (ORDER BY train_id), NULL) AS log_id
FROM (
    SELECT t.id AS train_id, train_number,
           (SELECT count(*) FROM ride_info r WHERE r.train_id = t.id) AS deleted_rides,
           (SELECT count(*) FROM ride_info r JOIN timetable USING (ride_id)
            WHERE r.train_id = t.id) AS deleted_stops,
           (SELECT count(DISTINCT tickets.id) FROM ride_info r JOIN tickets USING (ride_id)
            WHERE r.train_id = t.id) AS count_deleted_tickets
    FROM trains t WHERE category_id = 3
)
"""

WAGON_MILEAGE = f"""
WITH {CONSISTS_CTE}, {ROUTE_LENGTHS_CTE}
SELECT w.id AS wagon_id, count(DISTINCT c.train_id) AS train_count, count(r.ride_id) AS rides,
       coalesce(sum(length), 0)::BIGINT AS distance
FROM wagons w
LEFT JOIN (SELECT DISTINCT train_id, wagon_id FROM consist) c ON c.wagon_id = w.id
LEFT JOIN ride_info r ON r.train_id = c.train_id
LEFT JOIN route_length l ON l.route_id = r.route_id
GROUP BY w.id
"""

SCHEDULE_CONFLICTS = f"""
WITH {_RIDE_PERIODS},
duty AS (
    SELECT 'train' AS resource, train_id AS resource_id, * FROM period
    UNION ALL SELECT 'crew', crew_id, * FROM period
)
SELECT resource, resource_id, a.ride_id AS first_ride_id, b.ride_id AS second_ride_id,
       greatest(a.starts, b.starts) AS overlap_start, least(a.ends, b.ends) AS overlap_end
FROM duty a JOIN duty b USING (resource, resource_id)
WHERE a.ride_id < b.ride_id AND overlap_start < overlap_end
"""

CREW_WORKLOAD = f"""
WITH {_RIDE_PERIODS},
rested AS (
    SELECT *, epoch_us(starts) - (
        SELECT epoch_us(max(b.ends)) FROM period b
        WHERE b.crew_id = a.crew_id AND (b.starts, b.ride_id) < (a.starts, a.ride_id)
    ) AS rest_us
    FROM period a WHERE crew_id IS NOT NULL
)
SELECT crew_id, date_trunc('month', starts)::DATE AS month, count(*) AS rides,
       sum(epoch_us(ends) - epoch_us(starts))::BIGINT AS duty_us, min(rest_us) AS min_rest_us,
       (SELECT count(*) FROM employees e WHERE e.crew_id = rested.crew_id) AS members
FROM rested GROUP BY 1, 2
"""

MANAGEMENT_CHAIN = """
WITH RECURSIVE chain AS (
    SELECT id, if(manager_id IS NULL, 'rooted', 'broken') AS status, [id] AS path
    FROM employees e WHERE NOT EXISTS (SELECT 1 FROM employees m WHERE m.id = e.manager_id)
    UNION ALL
    SELECT e.id, status, list_append(path, e.id)
    FROM chain JOIN employees e ON e.manager_id = chain.id
),
staff AS (
    SELECT id, count(*) - 1 AS subordinates FROM (SELECT unnest(path) AS id FROM chain) GROUP BY id
)
SELECT id AS employee_id, coalesce(status, 'cycle') AS status, path[1] AS top_id,
       (len(path) - 1)::INT AS depth, subordinates
FROM employees LEFT JOIN chain USING (id) LEFT JOIN staff USING (id)
"""
