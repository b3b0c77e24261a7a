"""Counts and alerts derived from the ticket stream.

A duplicate ticket must never be counted, however late it arrives, so no watermark can bound the
deduplication state. Seen ids are therefore kept in a Parquet log rather than in the state store.
This also lets each micro-batch run as an ordinary batch job, which drops duplicates before the
shuffle and splits skewed ride keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from railtally.functions.times import SECOND_US
from railtally.functions.travel import SERIOUS_DELAY_SECONDS, arrival_delay_us
from railtally.operators.fleet import AUDIT_THRESHOLD
from railtally.operators.joins import skew_safe_semi_join
from railtally.operators.tickets import directed_tickets
from railtally.operators.traffic import ride_day_traffic, sum_metrics
from railtally.sources.growing import BATCH_COLUMN, AppendTable, KeyedTable
from railtally.sources.lookup import BatchKeyFilter
from railtally.sources.outputs import OutputFolder
from railtally.sources.partitions import estimate_task_count
from railtally.sources.railway import Railway
from railtally.sources.schemas import (
    DATE,
    INT,
    LONG,
    SPAN_COLUMNS,
    STOP_KEY,
    build_schema,
)
from railtally.sources.scratch import materialize
from railtally.streaming.ledger import BatchLog, bucket_by_id, by_ride


class LiveDailyTraffic:
    """Rides, passengers and passenger-km per date."""

    def __init__(self, db: Railway, out: OutputFolder):
        self._db = db
        ticket_columns = {
            "id": LONG,
            "ride_id": LONG,
            **dict.fromkeys(SPAN_COLUMNS, INT),
        }
        self._tickets = BatchLog(
            out, "seen_tickets", bucket_by_id("id"), **ticket_columns
        )
        self._ride_days = BatchLog(
            out, "seen_ride_days", by_ride(), ride_id=LONG, date=DATE
        )
        # With one row per date, the table is small enough to write a full snapshot every batch.
        self._versions = AppendTable(
            db.spark,
            out.below("daily_traffic"),
            build_schema(date=DATE, rides=LONG, passengers=LONG, distance=LONG),
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Add new tickets to the daily totals, counting each ride only once per date."""
        tickets = self._tickets.admit(df, batch_id)
        ride_filter = BatchKeyFilter(tickets, "ride_id")
        rides = materialize(
            skew_safe_semi_join(
                ride_filter.narrow(self._db.ride_info), tickets, "ride_id"
            )
        )
        routes = BatchKeyFilter(rides, "route_id").narrow(self._db.routes)
        batch_db = self._db.replace(
            tickets=tickets,
            ride_info=rides,
            timetable=ride_filter.narrow(self._db.timetable).join(
                rides, "ride_id", "left_semi"
            ),
            routes=skew_safe_semi_join(routes, rides, "route_id"),
        )
        batch_traffic = materialize(ride_day_traffic(batch_db))
        new_ride_days = self._ride_days.admit(batch_traffic, batch_id)
        totals = (
            self.read(before=batch_id)
            .unionByName(batch_traffic, allowMissingColumns=True)
            .unionByName(
                new_ride_days.withColumn("rides", lit(1)), allowMissingColumns=True
            )
            .groupBy("date")
            .agg(*sum_metrics())
        )
        self._versions.add(batch_id, totals)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest daily totals, or the snapshot preceding the given batch."""
        return self._versions.read_batches(self._versions.batches(before)[-1:]).drop(
            BATCH_COLUMN
        )


class LiveTrainTicketCounts:
    """Ticket counts per train, flagging trains whose deletion would require an audit log entry."""

    def __init__(
        self, db: Railway, out: OutputFolder, threshold: int = AUDIT_THRESHOLD
    ):
        self._db = db
        self._threshold = threshold
        self._tickets = BatchLog(
            out, "seen_tickets", bucket_by_id("id"), id=LONG, ride_id=LONG
        )
        self._counts = KeyedTable(
            db.spark,
            out.below("train_tickets"),
            build_schema(train_id=LONG, tickets=LONG),
            ["train_id"],
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Increment the counts of trains that have new tickets."""
        tickets = self._tickets.admit(df, batch_id)
        batch_counts = materialize(
            tickets.groupBy("ride_id")
            .agg(count("*").alias("tickets"))
            .join(
                BatchKeyFilter(tickets, "ride_id").narrow(self._db.ride_info), "ride_id"
            )
            .where(col("train_id").isNotNull())
            .groupBy("train_id")
            .agg(F.sum("tickets").alias("tickets"))
        )
        previous_counts = self._counts.read(
            before=batch_id, having=batch_counts.select("train_id")
        )
        totals = (
            batch_counts.union(previous_counts)
            .groupBy("train_id")
            .agg(F.sum("tickets").alias("tickets"))
        )
        self._counts.merge(batch_id, totals)

    def read(self) -> DataFrame:
        """Return the ticket counts of trains present in the ``trains`` table."""
        trains = self._db.trains.select(col("id").alias("train_id"), "train_number")
        counts = trains.join(self._counts.read(), "train_id")
        return counts.withColumn("over_threshold", col("tickets") > self._threshold)


class LiveDelayAlerts:
    """Emits one alert per ticket and serious delay report at the ticket's alighting stop."""

    def __init__(
        self,
        db: Railway,
        out: OutputFolder,
        min_delay_seconds: int = SERIOUS_DELAY_SECONDS,
    ):
        self._db = db
        self._min_delay_us = min_delay_seconds * SECOND_US
        log_kwargs = {"shelf": by_ride(), "ride_id": LONG, "station_order": INT}
        self._tickets = BatchLog(
            out, "seen_tickets", **log_kwargs, ticket_id=LONG, passenger_id=LONG
        )
        self._reports = BatchLog(
            out, "seen_reports", **log_kwargs, change_id=LONG, delay_us=LONG
        )
        self._alerts = AppendTable(
            db.spark,
            out.below("alerts"),
            build_schema(
                ticket_id=LONG,
                change_id=LONG,
                passenger_id=LONG,
                ride_id=LONG,
                delay_us=LONG,
            ),
        )

    @staticmethod
    def both(tickets: DataFrame, changes: DataFrame) -> DataFrame:
        """Union the ticket and change streams, filling missing columns with nulls."""
        return tickets.unionByName(changes, allowMissingColumns=True)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Join new tickets with all reports, and earlier tickets with new reports."""
        rides = BatchKeyFilter(df, "ride_id").narrow(self._db.ride_info)
        tickets = directed_tickets(
            self._db.replace(tickets=df, ride_info=rides), "passenger_id"
        )
        tickets = tickets.withColumnRenamed("alighting_order", "station_order")
        reports = df.withColumn("delay_us", arrival_delay_us())
        new_tickets = self._tickets.admit(tickets, batch_id, estimate_task_count(df))
        new_reports = self._reports.admit(
            reports.where(col("delay_us") >= self._min_delay_us), batch_id
        )
        all_reports = self._reports.near(new_tickets, before=batch_id).unionByName(
            new_reports
        )
        old_tickets = self._tickets.near(new_reports, before=batch_id)
        alerts = new_tickets.join(all_reports, STOP_KEY).unionByName(
            old_tickets.join(new_reports, STOP_KEY)
        )
        self._alerts.add(batch_id, alerts)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()
