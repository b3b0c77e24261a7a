"""Ridership report and statement jobs.

Tickets are deduplicated and counted only if the ride exists, the start stop is in the timetable and
both stops are on the route. The travel date is the date of the planned arrival at the start stop.
"""

from pyspark.sql import DataFrame, SparkSession

from railtally.functions.times import DateLike, truncate_to_day, parse_date
from railtally.operators import statements, tickets, traffic
from railtally.operators.timetable import absorb_delays
from railtally.plans.defaults import STATEMENT_START_DATE, STATEMENT_END_DATE
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-to-date traffic metrics per day, with subtotals and a grand total."""
    return traffic.traffic_report(daily_traffic(spark, data_dir))


def daily_traffic(
    spark: SparkSession,
    data_dir: str,
    first: DateLike | None = None,
    last: DateLike | None = None,
) -> DataFrame:
    """Aggregate rides, passengers and passenger-km by day, as the base table for all reports."""
    return traffic.daily_traffic(Railway(spark, data_dir), first, last)


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, passengers and passenger-km by quarter, by year and overall."""
    return traffic.period_totals(daily_traffic(spark, data_dir))


def ticket_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel date and distance of every ticket included in the reports."""
    trips_df = tickets.ticket_trips(Railway(spark, data_dir))
    return trips_df.select("ticket_id", "ride_id", "date", "distance")


def daily_ticket_counts(
    spark: SparkSession,
    data_dir: str,
    first: DateLike = "2022-10-14",
    last: DateLike = STATEMENT_END_DATE,
) -> DataFrame:
    """Count rides and passengers per day without joining routes, to cross-check the statements."""
    return traffic.daily_ticket_counts(Railway(spark, data_dir), first, last)


def running_totals_since_start(
    spark: SparkSession,
    data_dir: str,
    first: DateLike = STATEMENT_START_DATE,
    last: DateLike = STATEMENT_END_DATE,
) -> DataFrame:
    """Return running totals of rides, passengers and passenger-km from ``first``, with no reset."""
    daily_df = daily_traffic(spark, data_dir, first, last)
    return traffic.running_totals(daily_df, reset=None).select("date", *traffic.METRICS)


def top_routes_per_quarter(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top routes by passenger-km in each quarter."""
    return traffic.top_routes_per_quarter(Railway(spark, data_dir), places)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets included in or excluded from the reports, by day and reason."""
    return traffic.report_reconciliation(Railway(spark, data_dir))


def publish_statement(statement_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write a statement as the table ``statement`` and as text in ``statement.txt``."""
    published_df = output.table("statement", statements.format_statement(statement_df))
    output.text("statement.txt", statements.to_text_lines(published_df))
    return published_df


def _run_traffic_statement(
    spark: SparkSession,
    data_dir: str,
    first: DateLike,
    last: DateLike,
    output_dir: str | None,
    every_day: bool,
) -> DataFrame:
    period = {
        "first": parse_date(first),
        "last": parse_date(last),
        "every_day": every_day,
    }
    output = OutputFolder(
        spark, output_dir, "traffic_statement", data_dir=data_dir, **period
    )
    daily_df = daily_traffic(spark, data_dir, first, last)
    return publish_statement(statements.traffic_statement(daily_df, **period), output)


def traffic_statement_calendar(
    spark: SparkSession,
    data_dir: str,
    first: DateLike = STATEMENT_START_DATE,
    last: DateLike = STATEMENT_END_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the running-total statement with a line for every calendar day."""
    return _run_traffic_statement(
        spark, data_dir, first, last, output_dir, every_day=True
    )


def traffic_statement_active_days(
    spark: SparkSession,
    data_dir: str,
    first: DateLike = STATEMENT_START_DATE,
    last: DateLike = STATEMENT_END_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the running-total statement for only the days that have tickets."""
    return _run_traffic_statement(
        spark, data_dir, first, last, output_dir, every_day=False
    )


def refresh_traffic_after_delays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all delays to the timetable and correct daily traffic where travel dates change.

    Writes ``daily_traffic_before``, the updated ``timetable``, ``corrections`` and the corrected
    ``daily_traffic``. Returns the corrections.
    """
    db = Railway(spark, data_dir)
    output = OutputFolder(
        spark, output_dir, "refresh_traffic_after_delays", data_dir=data_dir
    )
    daily_df = output.table("daily_traffic_before", traffic.daily_traffic(db))
    timetable_df = output.table(
        "timetable", absorb_delays(db.timetable).drop("absorbed")
    )
    date_changed_df = db.timetable.where(
        truncate_to_day("planned_arrival_time")
        != truncate_to_day("actual_arrival_time")
    )
    corrections_df = output.table(
        "corrections",
        lambda: traffic.traffic_corrections(
            daily_df, db, timetable_df, date_changed_df
        ),
    )
    output.table("daily_traffic", traffic.apply_corrections(daily_df, corrections_df))
    return corrections_df
