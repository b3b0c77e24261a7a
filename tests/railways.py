"""Railway test datasets. All names, passports and addresses are synthetic."""

import random
from collections import namedtuple
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from railtally.sources.schemas import OPTIONAL_TABLES, SCHEMAS

Tables = dict[str, list[tuple]]

MINUTE = timedelta(minutes=1)
INT_MAX = 2**31 - 1


def write_file(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows of a railway table as one Parquet file."""
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write(data_dir: Path, **tables: list[tuple] | None) -> str:
    """Write a railway dataset. Required tables default to empty; pass ``None`` to omit one."""
    for name in (SCHEMAS.keys() - OPTIONAL_TABLES) | tables.keys():
        if (rows := tables.get(name, [])) is not None:
            write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read(data_dir: str | Path, table: str) -> list[tuple]:
    """Read the rows of a table as named tuples."""
    columns = SCHEMAS[table].names
    row_type = namedtuple(table, columns)
    arrow_table = pq.read_table(Path(data_dir) / f"{table}.parquet", columns=columns)
    return [row_type(**values) for values in arrow_table.to_pylist()]


def small() -> Tables:
    """Build a clean dataset that is small enough to verify by hand.

    Arrivals are 30 minutes apart with a 5-minute dwell time. Ride 1 crosses midnight, ride 2 runs
    in reverse, ride 3 is 7 minutes late at its second stop and has no actual times at its third,
    and ride 5 has no tickets.
    """
    stops = {
        1: [(1, 0), (2, 100), (3, 50), (4, 30)],
        2: [(2, 0), (3, 50), (5, 70)],
        4: [(5, 0), (1, 40)],
    }
    rides = [
        (1, 1, 1, "forward", datetime(2022, 12, 30, 23)),
        (2, 1, 1, "reverse", datetime(2023, 1, 2, 10)),
        (3, 2, 2, "forward", datetime(2023, 4, 16, 8)),
        (4, 1, 2, "forward", datetime(2024, 4, 1, 9)),
        (5, 4, 3, "forward", datetime(2024, 5, 1, 12)),
    ]
    delays = {(3, 2): 7 * MINUTE, (3, 3): None}
    timetable = []
    for ride, route, _, direction, start in rides:
        orders = sorted(range(1, len(stops[route]) + 1), reverse=direction == "reverse")
        for index, order in enumerate(orders):
            planned = [start + (30 * index + dwell) * MINUTE for dwell in (0, 5)]
            delay = delays.get((ride, order), timedelta())
            actual = [None if delay is None else time + delay for time in planned]
            timetable.append((ride, order, *planned, *actual))
    trips = [
        (1, 1, 4),
        (1, 2, 3),
        (1, 3, 4),
        (2, 1, 3),
        (3, 1, 3),
        (3, 2, 3),
        (4, 1, 2),
    ]
    return {
        "stations": [(station, f"Station {station}") for station in range(1, 6)],
        "routes_info": [(route, len(stations)) for route, stations in stops.items()],
        "routes": [
            (route, station, distance, order)
            for route, stations in stops.items()
            for order, (station, distance) in enumerate(stations, start=1)
        ],
        "wagons": [(1, 1, "coach", 10)],
        "trains": [(train, f"T{train}", 3, 1, [1]) for train in range(1, 5)],
        "employees": [(1, "Ada", "Example", None, None, 1, None, 1, 1)],
        "passengers": [
            (1, '{"fullName":"Bo Example","passport":"X1"}', "bo@mail.test", None)
        ],
        "ride_info": [
            (ride, route, 1, train, direction)
            for ride, route, train, direction, _ in rides
        ],
        "timetable": timetable,
        "tickets": [
            (ticket, 1, ticket, *trip, 1, Decimal(1000))
            for ticket, trip in enumerate(trips, 1)
        ],
    }


# Synthetic JSON documents that deliberately cover edge cases and malformed input.
DOCUMENTS = [
    '{"fullName":"Ann \\"A\\" \\\\ Example","passport":"P1"}',
    ' { "passport" : " p1 ", "fullName" : "\\u0416\\ud83d\\ude00" }\n',
    '{"passport":"P2","passport":"P3","fullName":"Twice"}',
    '{"passport":"P2","passport":7}',
    '{"passport":"p3","former":{"passport":"P9"},"fullName":null}',
    '{"Passport":"P1","fullname":"Wrong case"}',
    '{"passport":"Ж1","fullName":["x"]}',
    '{"passport":"ж1","fullName":{"a":1}}',
    '{"passport":"a@mail.test"}',
    '{"passport":"","fullName":true}',
    '[{"passport":"P1"}]',
    '"P1"',
    "17",
    "null",
    "",
    " ",
    "NaN",
    "1,2",
    "{'passport':'P1'}",
    '{"passport":"P1",}',
    '{"passport":"P1"} and more',
    '{"passport":"P1"}]',
    '{"passport":"P1","fullName":"Cut',
    '{"passport":"a\tb"}',
]

# Start times near midnight, year and quarter ends, both DST transitions and the Unix epoch.
_EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23),
    datetime(2022, 10, 10, 23),
    datetime(2022, 12, 31, 22),
    datetime(2023, 3, 26, 1),
    datetime(2023, 4, 15, 23),
    datetime(2023, 4, 16, 1),
    datetime(2023, 4, 16, 22),
    datetime(2023, 10, 29, 1),
    datetime(2024, 9, 30, 22),
    datetime(2025, 5, 20, 22),
]


class _DirtyDataGenerator(random.Random):
    """Generates random nulls and low-cardinality values, so ties and collisions are common."""

    def maybe(self, value: object, missing: float = 0.05) -> object:
        return None if self.random() < missing else value

    def usually(self, value: object, *edge_cases: object) -> object:
        return self.choice([None, *edge_cases]) if self.random() < 0.1 else value

    def id_up_to(self, max_id: int) -> int | None:
        return self.usually(self.randint(1, max_id), 999, -1)

    def text(self, limit: int) -> str | None:
        return self.usually(
            "name", "", " ", "😀" * limit, "ж" * (limit + 1), "x" + " " * limit
        )

    def times(self, arrival: datetime) -> tuple:
        departure = arrival + self.choice([5, 5, 5, 5, 10, 40, 1500, 0, -5]) * MINUTE
        delay = timedelta(
            seconds=self.choice([0, 0, -60, 300, 300.000001, 600, 900, 901, 7200])
        )
        extra_dwell = self.choice([0, 0, 5, -5]) * MINUTE
        times = (arrival, departure, arrival + delay, departure + delay + extra_dwell)
        return tuple(map(self.maybe, times))

    def redelivered(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))


def _generate_dirty_schedule(rng: _DirtyDataGenerator, rides: list[tuple]) -> Tables:
    timetable, changes = [], []
    for ride, *_, direction in [*rides, (999, None)]:
        start = rng.choice(_EDGE_CASE_TIMESTAMPS) + 5 * rng.randrange(24) * MINUTE
        early_offset = rng.choice([0, 0, 20, 180]) * MINUTE
        orders = sorted(
            [*range(1, 8), rng.choice([0, 9])], reverse=direction == "reverse"
        )
        for index, order in enumerate(orders):
            jitter = timedelta(
                minutes=rng.choice([0, 0, 5, -45]), microseconds=rng.random() < 0.1
            )
            arrival = start + 20 * index * MINUTE + jitter
            base_times = rng.times(arrival)
            if rng.random() < 0.9:
                timetable.append((ride, order, *base_times))
            for _ in range(
                rng.choice([0, 1, 1, 1, 2]) if (ride, order) != (1, 2) else 150
            ):
                new_times = (
                    base_times
                    if rng.random() < 0.3
                    else rng.times(arrival - early_offset)
                )
                changed_at = start + 60 * rng.randrange(4) * MINUTE
                key = (rng.maybe(ride), rng.usually(order, INT_MAX, -INT_MAX - 1))
                changes.append((rng.randint(1, 3), changed_at, *key, *new_times))
    rng.shuffle(changes)
    return {
        "timetable": timetable + [(2, INT_MAX, *rng.times(start))],
        "timetable_changes": rng.redelivered(
            [(i, *c) for i, c in enumerate(changes, start=-3)]
        ),
    }


def _generate_dirty_tickets(rng: _DirtyDataGenerator) -> list[tuple]:
    edge_case_prices = [Decimal("-5.50"), Decimal(0), Decimal("99999999.99")]
    tickets = []
    for ticket in range(3_000_000_000, 3_000_003_000):
        start = rng.randint(1, 6)
        tickets.append(
            (
                ticket,
                rng.usually(rng.randint(1, 3), 0, -1, 77),
                rng.usually(rng.randint(1, 6), 0, 77),
                1 if rng.random() < 0.3 else rng.id_up_to(60),
                rng.usually(start, 0, 7, 70, -INT_MAX - 1),
                rng.usually(start + rng.randint(1, 2), 1, 74, INT_MAX),
                rng.choice([1, rng.id_up_to(80), rng.id_up_to(80)]),
                rng.usually(
                    Decimal(rng.randint(50_000, 900_000)) / 100, *edge_case_prices
                ),
            )
        )
    return rng.redelivered(tickets)


def messy(seed: int) -> Tables:
    """Generate a dataset with every kind of data quality issue, hot keys, ties and outliers."""
    rng = _DirtyDataGenerator(seed)

    def random_list(make_item, max_size: int) -> list | None:
        return rng.maybe([make_item() for _ in range(rng.randint(0, max_size))])

    def random_email() -> str | None:
        return rng.usually(
            f"{rng.randrange(150)}@mail.test", "", " A@MAIL.test ", "e" * 51
        )

    def random_direction() -> str | None:
        return rng.usually(
            rng.choice(["forward", "reverse"]), "", "Reverse", "reverse "
        )

    rides = [(1, 1, 1, 1, "reverse")] + [
        (ride, rng.id_up_to(9), rng.id_up_to(3), rng.id_up_to(8), random_direction())
        for ride in [-1, *range(2, 60)]
    ]
    return _generate_dirty_schedule(rng, rides) | {
        "ride_info": rides,
        "tickets": _generate_dirty_tickets(rng),
        "stations": [(station, rng.text(100)) for station in range(-1, 30)],
        "routes_info": [(1, 7), (-1, 2)]
        + [
            (route, rng.usually(rng.randint(5, 8), 0, 1, -3))
            for route in (2, 3, 5, 6, 7, 8, 20)
        ],
        "routes": [
            (
                route,
                rng.maybe(route + rng.randrange(4)),
                rng.usually(order % 3 * 10, -4),
                order,
            )
            for route in (1, 2, 3, 4, 5, 6, 8, 9, 11, 13, 20)
            for order in range(0, 9)
            if rng.random() < 0.93
        ],
        "route_drafts": [
            (
                draft,
                rng.randint(1, 3),
                rng.maybe(rng.randint(-2, 25), missing=0.5),
                rng.maybe(3),
                random_list(lambda: rng.id_up_to(20), 5),
                random_list(lambda: rng.maybe(rng.randint(0, 50)), 5),
            )
            for draft in rng.sample(range(-5, 200), 50)
        ],
        "wagons": [
            (
                wagon,
                rng.maybe(wagon % 4),
                rng.text(50),
                rng.usually(wagon % 4 + 3, 0, -2),
            )
            for wagon in range(1, 30)
        ],
        "trains": [(1, None, 3, 1, [1, 1, 2])]
        + [
            (train, rng.text(50), rng.id_up_to(3), rng.id_up_to(20), consist)
            for train in range(2, 14)
            for consist in [random_list(lambda: rng.id_up_to(20), 4)]
        ],
        "employees": [
            (
                person,
                *map(rng.text, (50, 50, 50, 15)),
                1,
                manager,
                *map(rng.id_up_to, (20, 2)),
            )
            for person in range(1, 70)
            for manager in [
                rng.usually(person - rng.randint(1, 2), person, person + 3, 999)
            ]
        ],
        "passengers": rng.redelivered(
            [
                (
                    person,
                    rng.maybe(DOCUMENTS[person % len(DOCUMENTS)]),
                    random_email(),
                    rng.text(15),
                )
                for person in range(1, 75)
            ]
        ),
    }
