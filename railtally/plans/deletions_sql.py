"""DuckDB reference query for deleting unreferenced rows, as one recursive foreign key traversal."""

DELETED_AND_BLOCKED_ROWS = """
WITH RECURSIVE
stop AS (SELECT *, route_id || ':' || station_order AS key FROM routes),
requested(name, key) AS (
    SELECT 'stations', id::VARCHAR FROM stations
    UNION SELECT 'routes_info', route_id::VARCHAR FROM routes_info
    UNION SELECT 'passengers', passenger_id::VARCHAR FROM passengers
    UNION SELECT 'employees', id::VARCHAR FROM employees WHERE crew_id IS NULL
    UNION SELECT 'routes', key FROM stop ANTI JOIN ride_info USING (route_id)
),
link(child, child_key, via, name, key) AS (
    SELECT 'routes', key, 'station_id', 'stations', station_id::VARCHAR FROM stop
    UNION SELECT 'routes', key, 'route_id', 'routes_info', route_id::VARCHAR FROM stop
    UNION SELECT 'trains', id::VARCHAR, 'head_station_id', 'stations', head_station_id::VARCHAR
          FROM trains
    UNION SELECT 'employees', id::VARCHAR, 'assigned_station_id', 'stations',
                 assigned_station_id::VARCHAR FROM employees
    UNION SELECT 'employees', id::VARCHAR, 'manager_id', 'employees', manager_id::VARCHAR
          FROM employees
    UNION SELECT 'ride_info', ride_id::VARCHAR, 'route_id', 'routes_info', route_id::VARCHAR
          FROM ride_info
    UNION SELECT 'tickets', id::VARCHAR, 'passenger_id', 'passengers', passenger_id::VARCHAR
          FROM tickets
),
remaining(child, child_key) AS (
    SELECT child, child_key FROM link ANTI JOIN requested r ON r.name = child AND r.key = child_key
    UNION SELECT name, key FROM link JOIN remaining USING (child, child_key) WHERE key IS NOT NULL
),
blocker AS (
    FROM link SEMI JOIN remaining USING (child, child_key) WHERE child <> name OR child_key <> key
)
SELECT name AS table_name, key AS key_value, if(child IS NULL, 'deleted', 'refused') AS status,
       child AS blocker_table, via AS blocker_column, child_key AS blocker_key
FROM requested LEFT JOIN blocker USING (name, key)
"""
