"""Row-by-row Python reference implementations of jobs that are hard to express in SQL."""

import heapq
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import count

from tests.railways import MINUTE, read

MICROSECOND = timedelta(microseconds=1)


def _load_route_stations(data_dir: str) -> dict[tuple[int, int], int]:
    stops = read(data_dir, "routes")
    return {
        (s.route_id, s.station_order): s.station_id
        for s in stops
        if s.station_id is not None
    }


def _rides(data_dir: str) -> dict[int, tuple[int | None, int]]:
    """Map each ride ID to its route ID and station order step (-1 for reverse rides, else 1)."""
    rides = read(data_dir, "ride_info")
    return {
        r.ride_id: (r.route_id, -1 if r.direction == "reverse" else 1) for r in rides
    }


def _build_adjacency_list(data_dir: str) -> dict[int, list[tuple[int, int | None]]]:
    stations = _load_route_stations(data_dir)
    neighbours = defaultdict(list)
    for stop in read(data_dir, "routes"):
        prev_station = stations.get((stop.route_id, stop.station_order - 1))
        if prev_station is not None and stop.station_id is not None:
            neighbours[prev_station].append((stop.station_id, stop.distance))
            neighbours[stop.station_id].append((prev_station, stop.distance))
    return neighbours


def _find_hubs(data_dir: str) -> list[int]:
    """Return a list containing the station served by the most routes, or an empty list."""
    route_stations = {
        (route, station)
        for (route, _), station in _load_route_stations(data_dir).items()
    }
    route_counts = Counter(station for _, station in route_stations)
    return sorted(route_counts, key=lambda station: (-route_counts[station], station))[
        :1
    ]


def network_components(data_dir: str) -> list[tuple]:
    neighbours = _build_adjacency_list(data_dir)
    component_ids = {}
    for root in sorted(
        {s.id for s in read(data_dir, "stations")}
        | {*_load_route_stations(data_dir).values()}
    ):
        stack = [root]
        while stack:
            if (station := stack.pop()) not in component_ids:
                component_ids[station] = root
                stack += [neighbour for neighbour, _ in neighbours[station]]
    sizes = Counter(component_ids.values())
    return [(station, root, sizes[root]) for station, root in component_ids.items()]


def shortest_distances(data_dir: str) -> list[tuple]:
    neighbours = _build_adjacency_list(data_dir)
    shortest = {}
    queue = [(0, 0, hub) for hub in _find_hubs(data_dir)]
    while queue:
        distance, legs, station = heapq.heappop(queue)
        if station not in shortest:
            shortest[station] = (station, distance, legs)
            for neighbour, length in neighbours[station]:
                if length is not None and length >= 0:
                    heapq.heappush(queue, (distance + length, legs + 1, neighbour))
    return list(shortest.values())


def fewest_transfers(data_dir: str) -> list[tuple]:
    stations_by_route = defaultdict(set)
    for (route, _), station in _load_route_stations(data_dir).items():
        stations_by_route[route].add(station)
    visited, rows = set(_find_hubs(data_dir)), []
    for transfers in range(len(stations_by_route)):
        for route in sorted(
            route for route in stations_by_route if stations_by_route[route] & visited
        ):
            rows += [
                (station, transfers, route)
                for station in stations_by_route[route] - visited
            ]
            visited |= stations_by_route[route]
    return rows


def earliest_arrivals(data_dir: str) -> list[tuple]:
    stations = _load_route_stations(data_dir)
    rides = _rides(data_dir)
    stops_by_ride = defaultdict(list)
    for stop in read(data_dir, "timetable"):
        route, step = rides.get(stop.ride_id, (None, 1))
        if (station := stations.get((route, stop.station_order))) is not None:
            stops_by_ride[stop.ride_id].append(
                (stop.station_order * step, station, *stop[2:4])
            )
    connections = [
        (origin, departure, destination, arrival)
        for ride_stops in stops_by_ride.values()
        for origin_order, origin, _, departure in ride_stops
        for destination_order, destination, arrival, _ in ride_stops
        if destination_order > origin_order
        and departure
        and arrival
        and arrival > departure
    ]
    hubs = _find_hubs(data_dir)
    ready_times = dict.fromkeys(hubs, datetime(2023, 4, 16))
    prev_ready_times = None
    while ready_times != prev_ready_times:
        prev_ready_times = dict(ready_times)
        for origin, departure, destination, arrival in connections:
            if ready_times.get(origin, datetime.max) <= departure:
                ready_times[destination] = min(
                    ready_times.get(destination, datetime.max), arrival + 5 * MINUTE
                )
    return [
        (station, time - 5 * MINUTE)
        for station, time in ready_times.items()
        if station not in hubs
    ]


def station_importance(data_dir: str) -> list[tuple]:
    stations = _load_route_stations(data_dir)
    rides = _rides(data_dir)
    edges = []
    for ticket in set(read(data_dir, "tickets")):
        route, step = rides.get(ticket.ride_id, (None, 1))
        span = [ticket.start_station_order, ticket.end_station_order]
        endpoints = [stations.get((route, order)) for order in span]
        if None not in endpoints and span[0] < span[1]:
            edges.append(endpoints[::step])
    nodes = {station for edge in edges for station in edge}
    out_degrees = Counter(source for source, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes - out_degrees.keys())
        next_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degrees[source]
        scores = next_scores
    return list(scores.items())


def stream_route_registration(data_dir: str) -> list[tuple]:
    registered_ids = {route.route_id for route in read(data_dir, "routes_info")}
    used_ids = {ride.route_id for ride in read(data_dir, "ride_info")}
    drafts, rows = read(data_dir, "route_drafts"), []
    for batch_no in sorted({draft.batch_no for draft in drafts}):
        batch = sorted(draft[:3] for draft in drafts if draft.batch_no == batch_no)
        reserved_ids = registered_ids | used_ids | {route for *_, route in batch}
        available_ids = (route for route in count(1) if route not in reserved_ids)
        for draft, _, route in batch:
            if route is None:
                route, status = next(available_ids), "assigned"
            else:
                status = "rejected" if route in registered_ids else "kept"
            registered_ids.add(route)
            rows.append((draft, batch_no, route, status))
    return rows


def _mean_leg_time(stored: dict, rides: dict, ride: int, order: int) -> timedelta:
    step, durations = rides[ride][1], []
    for other_ride in rides:
        stop = stored.get((other_ride, order))
        prev_stop = stored.get((other_ride, order - step))
        if (
            other_ride != ride
            and rides[other_ride] == rides[ride]
            and stop
            and prev_stop
        ):
            if stop[0] and prev_stop[1]:
                durations.append((stop[0] - prev_stop[1]) // MICROSECOND)
    return (
        int(Fraction(sum(durations), len(durations))) * MICROSECOND
        if durations
        else 10 * MINUTE
    )


def _departs_after_arrival(
    arrival: datetime | None, departure: datetime | None
) -> bool:
    return not (arrival and departure) or departure > arrival


def stream_timetable_ingest(data_dir: str) -> list[tuple]:
    rides = _rides(data_dir)
    station_counts = dict(read(data_dir, "routes_info"))
    last_order = {
        ride: station_counts.get(route) or 0 for ride, (route, _) in rides.items()
    }
    stored = {stop[:2]: (*stop[2:], None) for stop in read(data_dir, "timetable")}
    changes = set(read(data_dir, "timetable_changes"))
    for batch_no in sorted({change.batch_no for change in changes}):
        batch = [change for change in changes if change.batch_no == batch_no]
        key_counts = Counter(change[3:5] for change in batch)
        valid_changes = [
            change
            for change in batch
            if key_counts[change[3:5]] == 1
            and 1 <= (change.station_order or 0) <= last_order.get(change.ride_id, 0)
        ]
        upserts = {}
        for change in sorted(
            valid_changes, key=lambda c: c.station_order * rides[c.ride_id][1]
        ):
            ride, order, arrival, departure, *actual_times = change[3:]
            prev_key = (ride, order - rides[ride][1])
            prev_departure = upserts.get(prev_key, stored.get(prev_key, (None, None)))[
                1
            ]
            if arrival and prev_departure and arrival < prev_departure:
                arrival = prev_departure + _mean_leg_time(stored, rides, ride, order)
                if not _departs_after_arrival(arrival, departure):
                    departure = arrival + 3 * MINUTE
            upserts[ride, order] = (arrival, departure, *actual_times, change.change_id)
        stored |= {
            stop: row
            for stop, row in upserts.items()
            if _departs_after_arrival(*row[:2]) and _departs_after_arrival(*row[2:4])
        }
    return [(*stop, *row) for stop, row in stored.items()]


def upsert_monthly_timetable(data_dir: str) -> list[tuple]:
    stops = stream_timetable_ingest(data_dir)
    return [(*stop[:-1], stop[2] and stop[2].date().replace(day=1)) for stop in stops]


def assign_seats(data_dir: str) -> list[tuple]:
    capacities = {
        wagon.id: wagon.max_seat_number or 0 for wagon in read(data_dir, "wagons")
    }
    train_wagons = {
        train.id: train.wagons_ids or [] for train in read(data_dir, "trains")
    }
    ride_wagons = {
        ride.ride_id: train_wagons.get(ride.train_id, [])
        for ride in read(data_dir, "ride_info")
    }
    tickets = sorted(
        t[:6] for t in set(read(data_dir, "tickets")) if None not in t[4:6]
    )
    tickets = [ticket for ticket in tickets if ticket[4] < ticket[5]]
    reservations, assignments = defaultdict(list), []
    for _, wagon, seat, ride, start, end in tickets:
        reservations[ride, wagon, seat].append((start, end))
    for ticket, requested_wagon, _, ride, start, end in (
        ticket for ticket in tickets if ticket[2] is None
    ):
        free_seats = (
            (wagon, seat)
            for wagon, wagon_id in enumerate(ride_wagons.get(ride, []), start=1)
            for seat in range(
                1,
                (
                    capacities.get(wagon_id, 0) + 1
                    if requested_wagon in (None, wagon)
                    else 0
                ),
            )
            if all(
                booked_to <= start or end <= booked_from
                for booked_from, booked_to in reservations[ride, wagon, seat]
            )
        )
        if free_seat := next(free_seats, None):
            reservations[ride, *free_seat].append((start, end))
        assignments.append(
            (
                ticket,
                ride,
                *(free_seat or (requested_wagon, None)),
                "seated" if free_seat else "no_seat",
            )
        )
    return assignments
