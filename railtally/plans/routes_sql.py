"""DuckDB reference queries for the route jobs."""

from railtally.plans.shared_sql import DISTANCES_CTE, ROUTE_LENGTHS_CTE

ROUTE_DISTANCES = f"WITH {DISTANCES_CTE} SELECT * FROM km"

ROUTE_STOP_LISTS = f"""
WITH {ROUTE_LENGTHS_CTE}
SELECT route_id, list(station_id ORDER BY station_order) AS station_ids,
       list(station_name ORDER BY station_order) AS station_names,
       station_names[1] AS origin_name, station_names[-1] AS terminus_name,
       length AS total_distance
FROM routes JOIN route_length USING (route_id) LEFT JOIN stations ON stations.id = station_id
GROUP BY route_id, length
"""

EXPAND_ROUTES = """
SELECT draft_id, station_order::INT AS station_order, station_ids[station_order] AS station_id,
       if(station_order = 1, 0, distances[station_order]) AS distance
FROM (SELECT *, generate_subscripts(station_ids, 1) AS station_order FROM route_drafts)
"""

REGISTER_ROUTES = """
WITH taken AS (
    SELECT route_id FROM routes_info
    UNION ALL SELECT route_id FROM ride_info
    UNION ALL SELECT route_id FROM route_drafts
),
free AS (
    SELECT route_id, row_number() OVER (ORDER BY route_id) AS turn
    FROM (SELECT row_number() OVER () AS route_id FROM taken) ANTI JOIN taken USING (route_id)
),
waiting AS (
    SELECT draft_id, count_stations, row_number() OVER (ORDER BY draft_id) AS turn
    FROM route_drafts WHERE route_id IS NULL
)
SELECT draft_id, route_id, count_stations, 'assigned' AS status FROM waiting JOIN free USING (turn)
UNION ALL
SELECT draft_id, route_id, count_stations,
       if(route_id IN (SELECT route_id FROM routes_info)
          OR draft_id > min(draft_id) OVER (PARTITION BY route_id), 'rejected', 'kept')
FROM route_drafts WHERE route_id IS NOT NULL
"""

FREE_ROUTE_RANGES = """
WITH used AS (
    SELECT route_id::HUGEINT AS id FROM routes_info UNION SELECT route_id FROM ride_info
    UNION SELECT route_id FROM route_drafts UNION SELECT 0
),
gap AS (
    SELECT id + 1 AS first_id, lead(id) OVER (ORDER BY id) - 1 AS last_id,
           id + 1 - row_number() OVER (ORDER BY id) AS free_before
    FROM used WHERE id >= 0
),
run AS (
    SELECT *, coalesce(last_id, 9223372036854775807) - first_id + 1 AS size,
           (SELECT count(*) FROM route_drafts WHERE route_id IS NULL) - free_before AS wanted
    FROM gap
)
SELECT first_id::BIGINT AS first_id, last_id::BIGINT AS last_id, free_before::BIGINT AS free_before,
       least(size, greatest(wanted, 0))::BIGINT AS taken,
       if(wanted < size, first_id + greatest(wanted, 0), NULL)::BIGINT AS next_id
FROM run WHERE size > 0
"""
