"""Ride-level forecasts based on planning data available before departure."""

from pyspark.ml import Estimator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from railtally.functions.times import truncate_to_day
from railtally.functions.travel import SERIOUS_DELAY_SECONDS, arrival_delay
from railtally.models.forecast import (
    CATEGORIES,
    Forecast,
    one_hot_encode,
    with_category,
)
from railtally.operators.seats import with_seat_count
from railtally.operators.tickets import count_tickets_per_ride
from railtally.sources.railway import Railway

_SEASONAL_FEATURES = [
    "sin(2 * pi() * dayofyear(date) / 365.25)",
    "cos(2 * pi() * dayofyear(date) / 365.25)",
]


def _build_ride_examples(db: Railway) -> DataFrame:
    """Return rides with their start ``date``, number of planned ``stops`` and a ``late`` flag."""
    return (
        db.timetable.where(col("planned_arrival_time").isNotNull())
        .groupBy("ride_id")
        .agg(
            truncate_to_day(F.min("planned_arrival_time")).alias("date"),
            count("*").alias("stops"),
            F.max(arrival_delay() > SERIOUS_DELAY_SECONDS).alias("late"),
        )
        .join(db.ride_info, "ride_id")
    )


class LateRideForecast(Forecast):
    """Logistic regression for serious delays, using train category, season and stop count."""

    inputs = ("category_id", "date", "stops")
    fallback = 0.5

    def examples(self, db: Railway) -> DataFrame:
        rides = with_category(_build_ride_examples(db), db)
        return rides.withColumn("label", col("late").cast("double"))

    def features(self) -> list[str]:
        return [
            *one_hot_encode("category_id", CATEGORIES),
            *_SEASONAL_FEATURES,
            "ln(stops)",
        ]

    def estimator(self) -> Estimator:
        return GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=1e-2, tol=1e-3
        )

    def report(self, predictions: DataFrame) -> DataFrame:
        return predictions.select(
            "ride_id", "late", col("prediction").alias("late_probability")
        )


class RideDemandForecast(Forecast):
    """Poisson regression for tickets sold; seats, weekday, season and stop count act multiplicatively."""

    inputs = ("seats", "date", "stops")

    def examples(self, db: Railway) -> DataFrame:
        return (
            with_seat_count(_build_ride_examples(db), db)
            .join(count_tickets_per_ride(db.tickets), "ride_id", "left")
            .fillna({"tickets": 0})
            .withColumn("label", col("tickets").cast("double"))
        )

    def features(self) -> list[str]:
        return [
            "ln(seats)",
            *one_hot_encode("seats", [0]),
            *one_hot_encode("dayofweek(date)", range(2, 8)),
            *_SEASONAL_FEATURES,
            "ln(stops)",
        ]

    def estimator(self) -> Estimator:
        return GeneralizedLinearRegression(
            family="poisson", weightCol="weight", regParam=1e-3, tol=1e-3
        )

    def report(self, predictions: DataFrame) -> DataFrame:
        return predictions.select(
            "ride_id", "tickets", col("prediction").alias("predicted_tickets")
        )
