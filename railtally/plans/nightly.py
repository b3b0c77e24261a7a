"""The nightly close: all maintenance steps in one restartable batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtally.functions.times import DateLike, parse_date
from railtally.operators import routes, statements, traffic
from railtally.operators.constraints import accepted, rejected
from railtally.operators.loading import validate_table
from railtally.operators.timetable import absorb_delays, timetable_completeness
from railtally.operators.upsert import apply_changes
from railtally.plans.defaults import (
    SERVICE_DAY,
    STATEMENT_START_DATE,
    STATEMENT_END_DATE,
)
from railtally.plans.loading import publish_load
from railtally.plans.routes import publish_registration
from railtally.plans.timetable import publish_validation_results
from railtally.plans.traffic import publish_statement
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway


def _register_new_routes(db: Railway, out: OutputFolder) -> Railway:
    """Register draft routes and append their stops, applying the same constraints as the load."""
    drafts_df, routes_info_df = publish_registration(db, out)
    db = db.replace(routes_info=routes_info_df)
    accepted_drafts_df = drafts_df.where(col("status") != routes.REJECTED)
    stops_df = routes.expand_routes(accepted_drafts_df, "route_id").select(
        *db.routes.columns
    )
    validated_df = validate_table("routes", stops_df, db)
    out.table("rejected_draft_stops", rejected(validated_df))
    return db.replace(
        routes=out.table("routes", db.routes.unionByName(accepted(validated_df)))
    )


def nightly_close(
    spark: SparkSession,
    data_dir: str,
    date: DateLike = SERVICE_DAY,
    first: DateLike = STATEMENT_START_DATE,
    last: DateLike = STATEMENT_END_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load, register routes, merge timetable changes, absorb a day's delays, and publish reports.

    The output folder receives a complete, validated database, all rejected rows, the rides that
    still have timetable errors, the statement from ``first`` to ``last``, and the traffic report,
    which is also returned. An interrupted run resumes from the first missing table.
    """
    date_params = {
        "date": parse_date(date),
        "first": parse_date(first),
        "last": parse_date(last),
    }
    out = OutputFolder(
        spark, output_dir, "nightly_close", data_dir=data_dir, **date_params
    )
    raw_db = Railway(spark, data_dir)

    load_result = publish_load(
        raw_db, out, interim={"routes_info", "routes", "timetable"}
    )
    out.table("load_summary", load_result.summary)
    db = _register_new_routes(
        load_result.db.replace(route_drafts=raw_db.route_drafts), out
    )

    merged_df = apply_changes(
        db.timetable, publish_validation_results(raw_db.timetable_changes, db, out)
    )
    final_timetable_df = absorb_delays(merged_df, date).select(*db.timetable.columns)
    db = db.replace(timetable=out.railway_table("timetable", final_timetable_df))
    out.table("timetable_faults", timetable_completeness(db))

    daily_traffic_df = out.table("daily_traffic", traffic.daily_traffic(db))
    publish_statement(
        statements.traffic_statement(daily_traffic_df, first, last, every_day=True), out
    )
    return out.table("traffic_report", traffic.traffic_report(daily_traffic_df))
