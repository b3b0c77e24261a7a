"""SQL routines match the DataFrame operators and push their arguments down as scan filters."""

import pytest
from pyspark.sql.functions import count_distinct, lit

from railtally import Railway
from railtally.operators import repair, timetable, upsert
from railtally.plans import monthly
from railtally.routines import create_routines
from tests.compare import assert_rows
from tests.plans import scanned

DAY = "DATE'2023-04-16'"


@pytest.fixture
def db(spark, messy_dir) -> Railway:
    create_routines(railway := Railway(spark, messy_dir))
    return railway


def test_routines_match_dataframe_operators(spark, db):
    validated_df = upsert.validate_stops(db.timetable_changes.distinct(), db)
    sales = db.ride_info.where("train_id = 1").join(db.tickets, "ride_id", "left")
    expected_by_call = {
        f"absorbed_timetable({DAY})": timetable.absorb_delays(
            db.timetable, "2023-04-16"
        ),
        "absorbed_timetable(NULL)": db.timetable.withColumn("absorbed", lit(False)),
        "leg_times(of_route => 1)": repair.leg_travel_times(db).where("route_id = 1"),
        "misplaced_changes(2)": validated_df.where(
            "batch_no = 2 AND reason IS NOT NULL"
        ),
        "train_sales(1)": sales.groupBy("ride_id").agg(count_distinct("id")),
    }
    for call, expected_df in expected_by_call.items():
        assert_rows(spark.sql(f"SELECT * FROM {call}"), expected_df)


def test_routine_scans_only_matching_month_partition(spark, small, small_dir, out):
    monthly.maintain_monthly_timetable(spark, small_dir, "", out)
    partitioned_db = Railway(spark, out, ride_info=small.ride_info, trains=small.trains)
    create_routines(partitioned_db, "delayed_trains")
    result_df = spark.sql(
        f"SELECT ride_id, max_delay_us, worst_order FROM delayed_trains({DAY})"
    )
    assert scanned(result_df, "timetable", "numPartitions") == 1
    assert_rows(result_df, [(3, 420_000_000, 2)])
