"""Model for predicting the arrival delay at a ride's next stop."""

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month

from railtally.functions.times import truncate_to_day
from railtally.functions.travel import arrival_delay, departure_delay_seconds
from railtally.models.forecast import (
    CATEGORIES,
    Forecast,
    one_hot_encode,
    with_category,
)
from railtally.operators.rides import at_previous_stop, ride_stops
from railtally.sources.railway import Railway

# Delays in seconds at which the propagation rate can change, since trains recover from small delays.
_DELAY_KNOTS = (0, 300, 900)


class ArrivalDelayForecast(Forecast):
    """Piecewise linear regression on the previous departure delay, with category and month effects."""

    inputs = ("carried", "category_id", "month")

    def examples(self, db: Railway) -> DataFrame:
        stops = ride_stops(db).select(
            "ride_id",
            "station_order",
            "train_id",
            truncate_to_day("planned_arrival_time").alias("date"),
            month("planned_arrival_time").alias("month"),
            arrival_delay().alias("label"),
            at_previous_stop(departure_delay_seconds()).alias("carried"),
        )
        return with_category(stops.dropna(subset=["label", "carried"]), db)

    def features(self) -> list[str]:
        return [
            *[f"greatest(carried - {knot}, 0)" for knot in _DELAY_KNOTS],
            *one_hot_encode("category_id", CATEGORIES),
            *one_hot_encode("month", range(2, 13)),
        ]

    def estimator(self) -> Estimator:
        return LinearRegression(solver="normal", weightCol="weight", regParam=0.1)

    def report(self, predictions: DataFrame) -> DataFrame:
        return predictions.select(
            "ride_id",
            "station_order",
            col("label").alias("delay"),
            col("prediction").alias("predicted_delay"),
        )
