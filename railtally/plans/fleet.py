"""Jobs for trains, wagons, crews and employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtally.operators import fleet, staff
from railtally.session import run_concurrently
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway

SLOW_TRAINS_FILTER = "category_id = 3"


def delete_trains_restrict(
    spark: SparkSession,
    data_dir: str,
    trains: str | list[int] = SLOW_TRAINS_FILTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete the requested trains that no ride references, reject the rest, and write ``trains``.

    ``trains`` is a SQL condition on the train table, or a list of ids.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(
        spark, output_dir, "delete_trains_restrict", data_dir=data_dir, trains=trains
    )
    requests = out.table(
        "requests",
        fleet.check_restricted_deletion(db, fleet.select_trains(db.trains, trains)),
    )
    deleted = requests.where(col("status") == fleet.DELETED)
    out.table("trains", fleet.exclude_trains(db.trains, deleted))
    return requests


def delete_trains_cascade(
    spark: SparkSession,
    data_dir: str,
    trains: str | list[int] = SLOW_TRAINS_FILTER,
    author: str | None = None,
    at: str | None = None,
    threshold: int = fleet.AUDIT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete trains with their rides, stops and tickets, logging those over ``threshold`` tickets.

    The ``log_trains`` audit log (any existing entries plus the new ones) is published before any
    table that reflects a deletion. ``author`` and ``at`` default to the current user and time.
    """
    db = Railway(spark, data_dir)
    run_params = {"trains": trains, "author": author, "at": at, "threshold": threshold}
    out = OutputFolder(
        spark, output_dir, "delete_trains_cascade", data_dir=data_dir, **run_params
    )
    selected_trains = fleet.select_trains(db.trains, trains)
    rides = out.table("deleted_rides", fleet.get_train_rides(db, selected_trains))
    steps = {
        "losses": lambda: out.table(
            "losses", fleet.compute_cascade_impact(db, selected_trains, rides)
        ),
        "survivors": lambda: fleet.apply_cascade_delete(db, selected_trains, rides),
    }
    delete_counts, updated_tables = run_concurrently(spark, steps).values()
    audit_log = db.or_empty("log_trains")
    new_entries = out.table(
        "new_log_entries",
        lambda: fleet.build_audit_entries(
            delete_counts, audit_log, author, at, threshold
        ),
    )
    out.table("log_trains", audit_log.unionByName(new_entries))
    out.tables(**updated_tables)
    return delete_counts.join(
        new_entries.select("train_id", col("id").alias("log_id")), "train_id", "left"
    )


def wagon_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wagon's ride count and kilometres across all the trains it belongs to."""
    return fleet.wagon_mileage(Railway(spark, data_dir))


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping rides that use the same train or crew."""
    return fleet.schedule_conflicts(Railway(spark, data_dir))


def crew_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crew's ride count, duty time and shortest rest per month."""
    return staff.crew_workload(Railway(spark, data_dir))


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's management chain to its root, flagging broken chains and cycles."""
    return staff.management_chain(Railway(spark, data_dir).employees)
