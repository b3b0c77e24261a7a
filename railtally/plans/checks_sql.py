"""DuckDB reference queries for the data quality checks."""

from collections.abc import Iterable

# json_valid accepts trailing commas, NaN and Infinity, so check for those outside string literals.
IS_STANDARD_JSON = r"""(json_valid(passport_info) AND NOT regexp_matches(
    regexp_replace(passport_info, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'))"""

_ROUTE_STOP_KEY = "route_id || ':' || station_order"
_RIDE_STOP_KEY = "ride_id || ':' || station_order"

_PRIMARY_KEYS = {
    "stations": "id",
    "routes_info": "route_id",
    "routes": _ROUTE_STOP_KEY,
    "wagons": "id",
    "trains": "id",
    "employees": "id",
    "passengers": "passenger_id",
    "ride_info": "ride_id",
    "timetable": _RIDE_STOP_KEY,
    "tickets": "id",
    "timetable_changes": "change_id",
}

_UNIQUE_KEYS = _PRIMARY_KEYS | {
    "timetable_changes": _RIDE_STOP_KEY,
    "route_drafts": "route_id",
    "wagon_types": "type_name",
}

_REQUIRED_COLUMNS = {
    "stations": ["station_name"],
    "employees": ["first_name", "last_name"],
    "routes": ["distance"],
    "wagons": ["wagon_type_id"],
    "trains": ["train_number"],
    "tickets": ["start_station_order", "end_station_order", "price"],
    "timetable_changes": ["ride_id", "station_order"],
}

_FOREIGN_KEYS = [
    ("routes", "station_id", "stations"),
    ("trains", "head_station_id", "stations"),
    ("employees", "assigned_station_id", "stations"),
    ("employees", "manager_id", "employees"),
    ("routes", "route_id", "routes_info"),
    ("ride_info", "route_id", "routes_info"),
    ("ride_info", "train_id", "trains"),
    ("timetable", "ride_id", "ride_info"),
    ("tickets", "ride_id", "ride_info"),
    ("tickets", "passenger_id", "passengers"),
]

_ROW_VIOLATIONS = [
    ("routes", "order_positive", "station_order <= 0"),
    ("tickets", "start_before_end", "start_station_order >= end_station_order"),
    ("timetable", "planned_dwell", "planned_departure_time <= planned_arrival_time"),
    ("timetable", "actual_dwell", "actual_departure_time <= actual_arrival_time"),
]

_MAX_LENGTHS = [
    ("stations", "station_name", 100),
    ("employees", "first_name", 50),
    ("employees", "last_name", 50),
    ("employees", "email", 50),
    ("employees", "phone_number", 15),
    ("wagons", "type_name", 50),
    ("trains", "train_number", 50),
    ("passengers", "email", 50),
    ("passengers", "phone_number", 15),
]

_DOMAIN_VIOLATIONS = [
    *[
        (table, column, "length", f"length({column}) > {max_length}")
        for table, column, max_length in _MAX_LENGTHS
    ],
    ("ride_info", "direction", "label", "direction NOT IN ('forward', 'reverse')"),
    ("passengers", "passport_info", "json", f"NOT {IS_STANDARD_JSON}"),
]


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def _key_value(table: str) -> str:
    return f"({_PRIMARY_KEYS[table]})::VARCHAR AS key_value"


CHECK_UNIQUE_KEYS = """
WITH wagon_types AS (SELECT DISTINCT wagon_type_id, type_name, max_seat_number FROM wagons)
""" + _union_all(
    f"""SELECT '{table}' AS table_name, ({key})::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT whole_row) AS distinct_rows
    FROM {table} whole_row WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1"""
    for table, key in _UNIQUE_KEYS.items()
)

CHECK_REQUIRED_VALUES = _union_all(
    f"""SELECT DISTINCT '{table}' AS table_name, '{column}' AS column_name, {_key_value(table)}
    FROM {table} WHERE {column} IS NULL"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

CHECK_REFERENCES = _union_all(
    f"""SELECT DISTINCT '{table}' AS table_name, '{column}' AS column_name, {_key_value(table)},
           {column} AS missing_id
    FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {_PRIMARY_KEYS[parent]} FROM {parent})"""
    for table, column, parent in _FOREIGN_KEYS
)

CHECK_ROW_RULES = _union_all(
    f"""SELECT DISTINCT '{table}' AS table_name, '{rule}' AS rule_name, {_key_value(table)}
    FROM {table} WHERE {predicate}"""
    for table, rule, predicate in _ROW_VIOLATIONS
)

CHECK_VALUE_DOMAINS = _union_all(
    f"""SELECT DISTINCT '{table}' AS table_name, '{column}' AS column_name, {_key_value(table)},
           '{rule}' AS rule_name
    FROM {table} WHERE {predicate}"""
    for table, column, rule, predicate in _DOMAIN_VIOLATIONS
)
