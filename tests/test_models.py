"""Test that models beat a naive baseline on held-out rows and have no target leakage."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from railtally import Railway
from railtally.models.delays import ArrivalDelayForecast
from railtally.models.fares import FareForecast
from railtally.models.rides import RideDemandForecast
from railtally.models.segments import SEGMENT_FEATURES
from railtally.plans import models, models_sql
from tests import railways
from tests.compare import assert_matches_sql, assert_rows

FORECAST_QUERIES = {
    "arrival_delay_model": models_sql.HELD_OUT_DELAYS,
    "late_ride_model": models_sql.HELD_OUT_LATENESS,
    "ride_demand_model": models_sql.HELD_OUT_DEMAND,
    "fare_model": models_sql.HELD_OUT_FARES,
}
REFERENCE_QUERIES = FORECAST_QUERIES | {
    "passenger_segments": models_sql.PASSENGER_FEATURES
}


@pytest.fixture(scope="module")
def medium_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_every_expected_row_has_finite_prediction(results, data_dir, name):
    result = results[name].result()
    prediction_col = result.column_names[-1]
    assert_matches_sql(
        result.drop_columns(prediction_col), REFERENCE_QUERIES[name], data_dir
    )
    assert np.isfinite(result[prediction_col].to_numpy()).all()


@pytest.mark.parametrize(
    ("job", "forecast", "power", "limit"),
    [
        (models.arrival_delay_model, ArrivalDelayForecast(), 2, 0.65),
        (models.ride_demand_model, RideDemandForecast(), 1, 0.8),
        (models.fare_model, FareForecast(), 1, 0.45),
    ],
)
def test_model_outperforms_mean_baseline(
    spark, medium_dir, job, forecast, power, limit
):
    train_df = forecast.examples(Railway(spark, medium_dir)).where(
        col("date") < models.CUTOFF
    )
    mean = train_df.agg(avg("label")).first()[0]
    actual, predicted = (
        job(spark, medium_dir).toPandas().iloc[:, -2:].astype(float).T.to_numpy()
    )
    assert np.linalg.norm(actual - predicted, power) <= limit * np.linalg.norm(
        actual - mean, power
    )


def test_late_ride_model_meets_auc_threshold(spark, medium_dir):
    rides = models.late_ride_model(spark, medium_dir).collect()
    assert all(0 <= ride.late_probability <= 1 for ride in rides)
    late_scores = np.array([ride.late_probability for ride in rides if ride.late])
    on_time_scores = np.array(
        [ride.late_probability for ride in rides if ride.late is False]
    )
    assert (late_scores[:, None] > on_time_scores).mean() >= 0.7


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    passengers_pdf = models.passenger_segments(spark, medium_dir).toPandas()
    log_features = np.log(passengers_pdf[list(SEGMENT_FEATURES)])
    scaled = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled - scaled.groupby(passengers_pdf.segment).transform("mean")
    assert set(passengers_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.45 * (scaled**2).to_numpy().sum()


def test_segmentation_handles_single_passenger(spark, small_dir):
    assert_rows(
        models.passenger_segments(spark, small_dir), [(1, 7, 1000.0, 11 / 7, 0)]
    )


@pytest.mark.parametrize("name", FORECAST_QUERIES)
def test_held_out_labels_do_not_affect_predictions(
    spark, small_dir, tmp_path, out, name
):
    job = getattr(models, name)
    tables = railways.small()
    cutoff = "2024-01-01"
    tables["timetable"] = [
        (*stop[:4], datetime(2025, 1, 1), None) if stop[:2] == (4, 4) else stop
        for stop in tables["timetable"]
    ]
    tables["tickets"][-1] = (*tables["tickets"][-1][:-1], Decimal(9000))
    tables["tickets"].append((8, 1, 1, 5, 1, 2, 1, Decimal(0)))

    original_df = job(spark, small_dir, cutoff)
    altered_df = job(spark, railways.write(tmp_path / "altered", **tables), cutoff, out)
    label_col = original_df.columns[-2]
    assert not altered_df.exceptAll(original_df).isEmpty()
    assert_rows(altered_df.drop(label_col), original_df.drop(label_col))

    forecast_name = name.removesuffix("_model")
    rescored_df = models.score_saved_model(
        spark, small_dir, forecast_name, f"{out}/model", cutoff
    )
    assert_rows(rescored_df, original_df)
