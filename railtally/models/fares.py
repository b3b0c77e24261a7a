"""Model for predicting the expected fare of a trip."""

from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from railtally.functions.travel import covers_any_leg
from railtally.models.forecast import (
    CATEGORIES,
    WAGON_TYPES,
    Forecast,
    one_hot_encode,
    with_category,
)
from railtally.operators.seats import train_consist
from railtally.operators.tickets import ticket_trips
from railtally.sources.railway import Railway

# Prices outside this range are refunds, placeholders or data errors.
VALID_PRICE_RANGE = (500, 30_500)


class FareForecast(Forecast):
    """Linear regression with a base fare per train category and a per-km rate per category and wagon type.

    Each rate is a shared baseline plus main effects and an interaction term, so rare combinations
    shrink towards the rates of their category and wagon type.
    """

    inputs = ("distance", "category_id", "wagon_type_id")
    fallback = float(VALID_PRICE_RANGE[0])

    def examples(self, db: Railway) -> DataFrame:
        valid_tickets = db.tickets.where(
            covers_any_leg() & col("price").between(*VALID_PRICE_RANGE)
        )
        trips = ticket_trips(db.replace(tickets=valid_tickets), "wagon_number", "price")
        return (
            with_category(trips.where(col("date").isNotNull()), db)
            .join(train_consist(db), ["train_id", "wagon_number"], "left")
            .select(
                "ticket_id", "date", "distance", "category_id", "wagon_type_id", "price"
            )
            .withColumn("label", col("price").cast("double"))
        )

    def features(self) -> list[str]:
        categories = one_hot_encode("category_id", CATEGORIES)
        wagon_types = one_hot_encode("wagon_type_id", WAGON_TYPES)
        rate_terms = product(["1", *categories], ["1", *wagon_types])
        return [
            *categories,
            *[
                f"distance * {category} * {wagon_type}"
                for category, wagon_type in rate_terms
            ],
        ]

    def estimator(self) -> Estimator:
        return LinearRegression(solver="normal", weightCol="weight", regParam=1.0)

    def report(self, predictions: DataFrame) -> DataFrame:
        return predictions.select(
            "ticket_id", "price", col("prediction").alias("predicted_price")
        )
