"""Station metrics: peak concurrent trains and transfer connections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from railtally.functions.columns import coalesce_zero, explode_rows
from railtally.functions.times import MINUTE_US, truncate_to_day, epoch_micros
from railtally.operators.rides import station_stops
from railtally.sources.railway import Railway

# Sweep-line event types: a departure, or an arrival that queries earlier or later departures.
_LOOK_BACK, _DEPARTURE, _LOOK_AHEAD = -1, 0, 1


def station_peak_trains(db: Railway) -> DataFrame:
    """Return each station's peak number of concurrent trains and when that peak first occurs.

    A sweep line runs over arrivals and departures per station and day. Only each day's net change
    and local peak are combined across days, so a hub station is split over one task per day.
    """
    events = explode_rows(["planned_arrival_time", 1], ["planned_departure_time", -1])
    # The default range frame includes ties, so a simultaneous departure and arrival do not overlap.
    station_day_window = Window.partitionBy("station_id", "day").orderBy("at")
    daily_peaks = (
        station_stops(db)
        .where(col("planned_departure_time") > col("planned_arrival_time"))
        .select("station_id", events.alias("at", "change"))
        .withColumn("day", truncate_to_day("at"))
        .withColumn("rise", F.sum("change").over(station_day_window))
        .groupBy("station_id", "day")
        .agg(
            count_if(col("change") > 0).alias("calls"),
            F.sum("change").alias("net"),
            F.max("rise").alias("rise"),
            min_by("at", struct(-col("rise"), "at")).alias("at"),
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("day")
    trains_at_day_start = F.sum("net").over(station_window) - col("net")
    return (
        daily_peaks.withColumn("trains", trains_at_day_start + col("rise"))
        .groupBy("station_id")
        .agg(
            F.sum("calls").alias("calls"),
            F.max("trains").alias("peak_trains"),
            min_by("at", struct(-col("trains"), "at")).alias("first_peak_time"),
        )
    )


def _count_departures_in_window(
    events: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """For each arrival event, count the earlier or later departures in its partition, per ``side``.

    ``seen`` counts all of them, ``timed`` those with an ``actual`` time, and ``gone`` those whose
    actual time is before the event's. This is a 2D dominance count over planned and actual time:

    1. Departures are ranked by planned time and assigned to blocks of 1, 2, 4, ... ranks.
    2. The ranks on one side of an event are covered by at most one block of each size, as in a
       Fenwick tree, and the event is assigned to those blocks.
    3. Running counts are computed within each block, ordered by actual time.

    A partition of n events therefore produces O(n log n) rows instead of O(n^2).
    """
    is_departure = col("side") == _DEPARTURE
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    running_frame = (Window.unboundedPreceding, Window.currentRow)

    planned_window = Window.partitionBy(*partition_cols).orderBy(
        "planned", is_departure
    )
    running_departures = count_if(is_departure).over(
        planned_window.rowsBetween(*running_frame)
    )
    ranked = events.withColumns(
        {
            "rank": running_departures + (col("side") == _LOOK_BACK).cast("int"),
            "departures": count_if(is_departure).over(
                planned_window.rowsBetween(*full_frame)
            ),
        }
    ).where((col("rank") + col("side")).between(1, col("departures")))

    levels = sequence(lit(0), length(F.bin(col("departures") + 1)) - 1)
    # At each level, an arrival queries the adjacent block only if both share a parent block.
    block_events = (
        ranked.withColumn("level", explode(levels))
        .withColumn("block", expr("shiftright(rank, level) + side"))
        .where("shiftright(block, 1) = shiftright(rank, level + 1)")
    )

    actual_window = Window.partitionBy(*partition_cols, "level", "block").orderBy(
        "actual", is_departure
    )
    has_actual_departure = is_departure & col("actual").isNotNull()
    return block_events.withColumns(
        {
            "seen": count_if(is_departure).over(actual_window.rowsBetween(*full_frame)),
            "timed": count_if(has_actual_departure).over(
                actual_window.rowsBetween(*full_frame)
            ),
            "gone": count_if(has_actual_departure).over(
                actual_window.rowsBetween(*running_frame)
            ),
        }
    ).where(~is_departure)


def _build_transfer_events(
    db: Railway, min_minutes: int, max_minutes: int
) -> DataFrame:
    """Build departure and transfer window events, bucketed by time (``cell``) in microseconds.

    Buckets are as wide as a transfer window, so a window covers the rest of the bucket it opens in
    plus the start of the next. Its ``actual`` time is the actual arrival plus ``min_minutes``.
    """
    bucket_width_us = (max_minutes - min_minutes) * MINUTE_US + 1
    events = explode_rows(
        [_DEPARTURE, "leaves", "left"],
        [_LOOK_AHEAD, "opens", "ready"],
        [_LOOK_BACK, col("opens") + bucket_width_us, "ready"],
    )
    time_columns = {
        "leaves": epoch_micros("planned_departure_time"),
        "left": epoch_micros("actual_departure_time"),
        "opens": epoch_micros("planned_arrival_time") + min_minutes * MINUTE_US,
        "ready": epoch_micros("actual_arrival_time") + min_minutes * MINUTE_US,
    }
    return (
        station_stops(db)
        .withColumns(time_columns)
        .select("station_id", "route_id", events.alias("side", "planned", "actual"))
        .where(col("planned").isNotNull())
        .withColumn("cell", col("planned") - pmod("planned", lit(bucket_width_us)))
    )


def transfer_connections(
    db: Railway, min_minutes: int = 5, max_minutes: int = 60
) -> DataFrame:
    """Count each station's connections, including how many were missed or lack actual times.

    A connection is an arrival and a departure on another route planned ``min_minutes`` to
    ``max_minutes`` later. It is missed if the actual transfer time was under ``min_minutes``.

    Pairs are counted without being materialized: same-route counts are subtracted from the count
    over all routes. Time buckets with only one route would cancel out, so they are skipped.
    """
    if max_minutes < min_minutes:
        raise ValueError("the longest transfer must not be shorter than the shortest")
    bucket_key = ["station_id", "cell"]
    bucket_window = Window.partitionBy(*bucket_key)
    has_multiple_routes = F.min("route_id").over(bucket_window) < F.max(
        "route_id"
    ).over(bucket_window)
    events = (
        _build_transfer_events(db, min_minutes, max_minutes)
        .withColumn("mixed", has_multiple_routes)
        .where("mixed")
        .withColumn("only_route", explode(array(lit(None), "route_id")))
    )
    sign = when(col("only_route").isNull(), 1).otherwise(-1)
    measured_count = coalesce_zero(when(col("actual").isNotNull(), col("timed")))
    return (
        _count_departures_in_window(events, [*bucket_key, "only_route"])
        .groupBy("station_id")
        .agg(
            F.sum(sign * col("seen")).alias("connections"),
            F.sum(sign * col("gone")).alias("missed"),
            F.sum(sign * (col("seen") - measured_count)).alias("unmeasured"),
        )
        .where(col("connections") > 0)
    )
