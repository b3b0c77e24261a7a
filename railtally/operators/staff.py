"""Management hierarchy and crew workload."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from railtally.functions.columns import coalesce_zero
from railtally.functions.times import truncate_to_day, micros_between, truncate_to_month
from railtally.operators.graphs import trace_to_root
from railtally.operators.rides import ride_periods
from railtally.sources.railway import Railway


def management_chain(employees: DataFrame) -> DataFrame:
    """Return each employee's top-level manager, hierarchy depth and subordinate count."""
    return trace_to_root(
        employees.select("id", "manager_id").toDF("node", "parent")
    ).select(
        col("node").alias("employee_id"),
        "status",
        col("top").alias("top_id"),
        col("depth").cast("int"),
        col("descendants").alias("subordinates"),
    )


def _rest_us(duty_window: WindowSpec) -> Column:
    """Return the microseconds from the latest ``end`` of preceding duties to this ``start``."""
    preceding_window = duty_window.rowsBetween(Window.unboundedPreceding, -1)
    return micros_between(F.max("end").over(preceding_window), "start")


def crew_workload(db: Railway) -> DataFrame:
    """Return each crew's monthly ride count, duty time and shortest rest, plus its member count.

    Rest is measured from the latest end of the crew's earlier rides. It is computed within each day
    and then across days, so no single task has to sort all of a crew's rides.
    """
    crew_day_window = Window.partitionBy("crew_id", "day").orderBy("start", "ride_id")
    crew_window = Window.partitionBy("crew_id").orderBy("day")
    daily_workload = (
        ride_periods(db)
        .where(col("crew_id").isNotNull())
        .withColumn("day", truncate_to_day("start"))
        .withColumn("rest_us", _rest_us(crew_day_window))
        .groupBy("crew_id", "day")
        .agg(
            count("*").alias("rides"),
            F.sum(micros_between("start", "end")).alias("duty_us"),
            F.min("rest_us").alias("rest_us"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    member_counts = db.employees.groupBy("crew_id").agg(count("*").alias("members"))
    return (
        daily_workload.withColumn("overnight_us", _rest_us(crew_window))
        .groupBy("crew_id", truncate_to_month("day").alias("month"))
        .agg(
            F.sum("rides").alias("rides"),
            F.sum("duty_us").alias("duty_us"),
            F.min(least("rest_us", "overnight_us")).alias("min_rest_us"),
        )
        .join(member_counts, "crew_id", "left")
        .withColumn("members", coalesce_zero("members"))
    )
