"""DuckDB reference queries for the loading jobs."""

from railtally.plans.checks_sql import IS_STANDARD_JSON


def _last_json_value_sql(field_name: str) -> str:
    return f"""(
        SELECT arg_max_null(if(type = 'VARCHAR', value ->> '$', NULL), id)
        FROM json_each(if(valid, passport_info, NULL)) WHERE key = '{field_name}'
    )"""


PASSPORT_DOCUMENTS = f"""document AS (
    SELECT *, {_last_json_value_sql("fullName")} AS full_name, {_last_json_value_sql("passport")} AS passport
    FROM (SELECT DISTINCT *, {IS_STANDARD_JSON} AS valid FROM passengers)
)"""

LOAD_PASSENGERS = f"""
WITH {PASSPORT_DOCUMENTS}
SELECT passenger_id,
       CASE WHEN NOT valid THEN 'bad_json'
            WHEN length(email) > 50 THEN 'long_email'
            WHEN length(phone_number) > 15 THEN 'long_phone'
            ELSE 'loaded' END AS status,
       full_name, passport
FROM document
"""

LOAD_TICKETS = """
SELECT id AS ticket_id, count(*) AS copies,
       CASE WHEN start_station_order IS NULL OR end_station_order IS NULL OR price IS NULL
                THEN 'missing_value'
            WHEN start_station_order >= end_station_order THEN 'bad_span'
            WHEN ride_id IS NOT NULL AND ride_id NOT IN (SELECT ride_id FROM ride_info)
                THEN 'unknown_ride'
            WHEN passenger_id IS NOT NULL
                 AND passenger_id NOT IN (SELECT passenger_id FROM passengers)
                THEN 'unknown_passenger'
            ELSE 'loaded' END AS status
FROM tickets GROUP BY 1, 3
"""


def _foreign_key_condition(column: str, parent_table: str, key: str) -> str:
    return f"({column} IS NULL OR {column} IN (SELECT {key} FROM good_{parent_table}))"


_VALID_CONTACTS_CONDITION = (
    "(length(email) <= 50 AND length(phone_number) <= 15) IS NOT FALSE"
)

_VALID_EMPLOYEE_CONDITION = f"""length(first_name) <= 50 AND length(last_name) <= 50 AND {_VALID_CONTACTS_CONDITION}
    AND {_foreign_key_condition("assigned_station_id", "stations", "id")}"""

_VALID_ROW_CONDITIONS = {
    "routes_info": "true",
    "wagons": "wagon_type_id IS NOT NULL AND length(type_name) <= 50",
    "passengers": f"{IS_STANDARD_JSON} IS NOT FALSE AND {_VALID_CONTACTS_CONDITION}",
    "routes": f"""distance IS NOT NULL AND station_order >= 1
        AND {_foreign_key_condition("station_id", "stations", "id")}
        AND {_foreign_key_condition("route_id", "routes_info", "route_id")}""",
    "trains": f"length(train_number) <= 50 AND {_foreign_key_condition('head_station_id', 'stations', 'id')}",
    "employees": "id NOT IN (SELECT id FROM unfit)",
    "ride_info": f"""(direction IN ('forward', 'reverse')) IS NOT FALSE
        AND {_foreign_key_condition("route_id", "routes_info", "route_id")}
        AND {_foreign_key_condition("train_id", "trains", "id")}""",
    "timetable": f"""(planned_departure_time > planned_arrival_time
        AND actual_departure_time > actual_arrival_time) IS NOT FALSE
        AND {_foreign_key_condition("ride_id", "ride_info", "ride_id")}""",
    "tickets": f"""price IS NOT NULL AND start_station_order < end_station_order
        AND {_foreign_key_condition("ride_id", "ride_info", "ride_id")}
        AND {_foreign_key_condition("passenger_id", "passengers", "passenger_id")}""",
}

_VALID_TABLE_CTES = ",\n".join(
    f"good_{table} AS (SELECT DISTINCT * FROM {table} WHERE {condition})"
    for table, condition in _VALID_ROW_CONDITIONS.items()
)

_ROW_COUNTS = "\nUNION ALL ".join(
    f"""SELECT '{table}', (SELECT count(*) FROM {table}),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})),
        (SELECT count(*) FROM good_{table})"""
    for table in ("stations", *_VALID_ROW_CONDITIONS)
)

LOAD_DATABASE = f"""
WITH RECURSIVE good_stations AS (SELECT DISTINCT * FROM stations WHERE length(station_name) <= 100),
unfit AS (
    SELECT id FROM employees
    WHERE ({_VALID_EMPLOYEE_CONDITION}) IS NOT TRUE OR manager_id NOT IN (SELECT id FROM employees)
    UNION SELECT employees.id FROM employees JOIN unfit ON unfit.id = manager_id
),
{_VALID_TABLE_CTES},
counted(table_name, rows_read, different, rows_loaded) AS ({_ROW_COUNTS})
SELECT table_name, rows_read, rows_read - different AS rows_repeated,
       different - rows_loaded AS rows_rejected, rows_loaded
FROM counted
"""

SPLIT_WAGON_TYPES = """
WITH type AS (
    SELECT wagon_type_id, type_name, max_seat_number FROM wagons
    WHERE wagon_type_id IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY wagon_type_id ORDER BY count(*) DESC, min(id)) = 1
)
SELECT w.id AS wagon_id, w.wagon_type_id, t.type_name, t.max_seat_number,
       CASE WHEN w.wagon_type_id IS NULL THEN 'no_type'
            WHEN t.type_name IS NULL THEN 'missing_name'
            WHEN length(t.type_name) > 50 THEN 'long_name'
            WHEN EXISTS (
                FROM type o WHERE o.type_name = t.type_name AND o.wagon_type_id < t.wagon_type_id
            ) THEN 'repeated_name'
            WHEN w.type_name IS DISTINCT FROM t.type_name
                 OR w.max_seat_number IS DISTINCT FROM t.max_seat_number THEN 'conflict'
            ELSE 'loaded' END AS status
FROM wagons w LEFT JOIN type t ON t.wagon_type_id = w.wagon_type_id
"""
