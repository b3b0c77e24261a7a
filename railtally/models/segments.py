"""Passenger segmentation by travel frequency, trip length and ticket price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, ln, struct

from railtally.functions.travel import covers_any_leg
from railtally.operators.tickets import deduplicate_tickets
from railtally.sources.schemas import SPAN_COLUMNS
from railtally.sources.scratch import materialize_measuring

SEGMENT_FEATURES = ("tickets", "mean_price", "mean_legs")


def build_passenger_features(tickets: DataFrame) -> DataFrame:
    """Aggregate paid tickets per passenger into a count, mean price and mean number of legs."""
    paid_tickets = tickets.where(
        covers_any_leg() & (col("price") > 0) & col("passenger_id").isNotNull()
    )
    leg_count = col("end_station_order").cast("long") - col("start_station_order")
    return (
        deduplicate_tickets(paid_tickets, "passenger_id", "price", *SPAN_COLUMNS)
        .groupBy("passenger_id")
        .agg(
            count("*").alias("tickets"),
            (F.sum("price").cast("double") / count("*")).alias("mean_price"),
            avg(leg_count).alias("mean_legs"),
        )
    )


def passenger_segments(tickets: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a k-means ``segment`` to :func:`build_passenger_features`, using standardised log features."""
    features_differ = F.min(struct(*SEGMENT_FEATURES)) < F.max(
        struct(*SEGMENT_FEATURES)
    )
    features, has_variance = materialize_measuring(
        build_passenger_features(tickets), features_differ
    )
    if not has_variance:
        return features.withColumn("segment", lit(0))
    log_features = features.withColumn(
        "logs", array_to_vector(array(*map(ln, SEGMENT_FEATURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_features = scaler.fit(log_features).transform(log_features)
    kmeans = KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment")
    return (
        kmeans.fit(scaled_features)
        .transform(scaled_features)
        .select(*features.columns, "segment")
    )
