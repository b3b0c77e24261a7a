"""Declared schemas of the railway tables. Nothing is inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

STOP_KEY = ["ride_id", "station_order"]
STOP_TIME_COLUMNS = [
    "planned_arrival_time",
    "planned_departure_time",
    "actual_arrival_time",
    "actual_departure_time",
]
SPAN_COLUMNS = ["start_station_order", "end_station_order"]
SEAT_KEY = ["ride_id", "wagon_number", "seat_number"]


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


STOP_COLUMNS = {
    "ride_id": LONG,
    "station_order": INT,
    **dict.fromkeys(STOP_TIME_COLUMNS, TIMESTAMP_NTZ),
}

SCHEMAS = {
    "stations": build_schema(id=LONG, station_name=STRING),
    "routes_info": build_schema(route_id=LONG, count_stations=INT),
    "routes": build_schema(
        route_id=LONG, station_id=LONG, distance=INT, station_order=INT
    ),
    "route_drafts": build_schema(
        draft_id=LONG,
        batch_no=INT,
        route_id=LONG,
        count_stations=INT,
        station_ids=ArrayType(LONG),
        distances=ArrayType(INT),
    ),
    "wagons": build_schema(
        id=LONG, wagon_type_id=LONG, type_name=STRING, max_seat_number=INT
    ),
    "trains": build_schema(
        id=LONG,
        train_number=STRING,
        category_id=LONG,
        head_station_id=LONG,
        wagons_ids=ArrayType(LONG),
    ),
    "employees": build_schema(
        id=LONG,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        phone_number=STRING,
        position_id=LONG,
        manager_id=LONG,
        assigned_station_id=LONG,
        crew_id=LONG,
    ),
    "passengers": build_schema(
        passenger_id=LONG, passport_info=STRING, email=STRING, phone_number=STRING
    ),
    "ride_info": build_schema(
        ride_id=LONG, route_id=LONG, crew_id=LONG, train_id=LONG, direction=STRING
    ),
    "timetable": build_schema(**STOP_COLUMNS),
    "timetable_changes": build_schema(
        change_id=LONG, batch_no=INT, changed_at=TIMESTAMP_NTZ, **STOP_COLUMNS
    ),
    "tickets": build_schema(
        id=LONG,
        wagon_number=INT,
        seat_number=INT,
        ride_id=LONG,
        start_station_order=INT,
        end_station_order=INT,
        passenger_id=LONG,
        price=DecimalType(10, 2),
    ),
    "positions": build_schema(id=LONG, name=STRING),
    "crews": build_schema(id=LONG, head_station_id=LONG),
    "categories": build_schema(category_id=LONG, category_name=STRING),
    "log_trains": build_schema(
        id=LONG,
        train_id=LONG,
        train_number=STRING,
        count_deleted_tickets=LONG,
        author=STRING,
        data_of_change=TIMESTAMP_NTZ,
    ),
}

# Positions, crews and categories may be ids with no lookup table; the audit log may not exist yet.
OPTIONAL_TABLES = frozenset({"positions", "crews", "categories", "log_trains"})

# Queues of pending rows to be applied to the other tables.
QUEUE_TABLES = frozenset({"route_drafts", "timetable_changes"})

# Tables fed by at-least-once delivery, which may contain duplicate rows.
AT_LEAST_ONCE_TABLES = frozenset({"passengers", "tickets", "timetable_changes"})


def extend_schema(table: str, **columns: DataType) -> StructType:
    """Return a railway table's schema with the given columns appended."""
    return StructType([*SCHEMAS[table], *build_schema(**columns)])
