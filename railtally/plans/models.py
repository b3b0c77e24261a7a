"""Model training and scoring jobs.

Each forecast trains on the examples dated before ``cutoff``, saves the fitted pipeline as ``model``
in the output folder, and scores the held-out examples with the saved model.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from railtally.functions.times import DateLike, parse_date, is_in_date_range
from railtally.models import segments
from railtally.models.delays import ArrivalDelayForecast
from railtally.models.fares import FareForecast
from railtally.models.forecast import Forecast
from railtally.models.rides import LateRideForecast, RideDemandForecast
from railtally.plans.defaults import CUTOFF, SEED
from railtally.sources.outputs import OutputFolder, publish
from railtally.sources.railway import Railway
from railtally.sources.scratch import materialize

FORECASTS: dict[str, Forecast] = {
    "arrival_delay": ArrivalDelayForecast(),
    "late_ride": LateRideForecast(),
    "ride_demand": RideDemandForecast(),
    "fare": FareForecast(),
}


def _train_and_score(
    name: str,
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike,
    output_dir: str | None,
) -> DataFrame:
    forecaster = FORECASTS[name]
    cutoff = parse_date(cutoff)
    out = OutputFolder(
        spark, output_dir, f"{name}_model", data_dir=data_dir, cutoff=cutoff
    )
    examples_df = materialize(forecaster.examples(Railway(spark, data_dir)))
    is_train = col("date") < lit(cutoff)
    model_path = out.below("model")
    publish(
        spark,
        model_path,
        lambda staging_path: forecaster.fit(examples_df.where(is_train)).save(
            staging_path
        ),
    )
    return forecaster.score(
        PipelineModel.load(model_path), examples_df.where(~is_train)
    )


def arrival_delay_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict a ride's delay at each stop from features known when it leaves the previous stop."""
    return _train_and_score("arrival_delay", spark, data_dir, cutoff, output_dir)


def late_ride_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict, before departure, the probability that a ride runs more than 15 minutes late."""
    return _train_and_score("late_ride", spark, data_dir, cutoff, output_dir)


def ride_demand_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast how many tickets each ride will sell."""
    return _train_and_score("ride_demand", spark, data_dir, cutoff, output_dir)


def fare_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the typical fare from distance, wagon type and train category."""
    return _train_and_score("fare", spark, data_dir, cutoff, output_dir)


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    forecast: str,
    model_dir: str,
    first: DateLike = CUTOFF,
) -> DataFrame:
    """Score the examples dated on or after ``first`` with a ``model`` folder from an earlier run.

    ``forecast`` is ``arrival_delay``, ``late_ride``, ``ride_demand`` or ``fare``.
    """
    forecaster = FORECASTS[forecast]
    examples_df = forecaster.examples(Railway(spark, data_dir)).where(
        is_in_date_range("date", first, None)
    )
    return forecaster.score(PipelineModel.load(model_dir), examples_df)


def passenger_segments(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster passengers by travel frequency, trip length and ticket price."""
    return segments.passenger_segments(Railway(spark, data_dir).tickets, count, seed)
