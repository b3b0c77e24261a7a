"""Base class and helpers for forecasts: dated examples, SQL features and a persistable pipeline."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from railtally.sources.railway import Railway
from railtally.sources.scratch import materialize_measuring

# Fixed IDs of train categories and wagon types.
CATEGORIES = range(1, 4)
WAGON_TYPES = range(1, 8)


def one_hot_encode(expression: str, values: Iterable[int]) -> list[str]:
    """Return one 0/1 SQL expression per value. Null and unlisted values encode as all zeros."""
    return [f"CAST({expression} <=> {value} AS INT)" for value in values]


def with_category(df: DataFrame, db: Railway) -> DataFrame:
    """Add the ``category_id`` of the row's train; null if the train is unknown."""
    trains = db.trains.select(col("id").alias("train_id"), "category_id")
    return df.join(trains, "train_id", "left")


class Forecast(ABC):
    """Base class for supervised models over railway data.

    Features are SQL expressions over the columns of an example. They are saved inside the fitted
    pipeline, and none of them needs a vocabulary, so a model's size does not grow with the data.
    """

    # Input columns referenced by the feature expressions.
    inputs: tuple[str, ...]
    # Constant prediction used when there is no training data.
    fallback: float = 0.0

    @abstractmethod
    def examples(self, db: Railway) -> DataFrame:
        """Return one row per example, with its ``date``, ``inputs`` and, if known, ``label``."""

    @abstractmethod
    def features(self) -> list[str]:
        """Return the features as numeric SQL expressions. Nulls are treated as 0."""

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return an estimator that uses ``features``, ``label`` and ``weight`` and outputs ``prediction``."""

    @abstractmethod
    def report(self, predictions: DataFrame) -> DataFrame:
        """Select the output columns from examples that have a ``prediction`` column."""

    def fit(self, examples: DataFrame) -> PipelineModel:
        """Fit the pipeline on the labelled examples.

        Examples with identical inputs are aggregated into one weighted row with their mean label.
        This does not change a generalised linear fit and makes each solver iteration much faster.
        """
        training_df, row_count = materialize_measuring(
            examples.where(col("label").isNotNull())
            .groupBy(*self.inputs)
            .agg(avg("label").alias("label"), count("*").alias("weight")),
            count("*"),
        )
        if not row_count:
            fallback_sql = (
                f"SELECT *, DOUBLE({self.fallback}) AS prediction FROM __THIS__"
            )
            return PipelineModel([SQLTransformer(statement=fallback_sql)])
        features = {
            f"feature_{index}": sql for index, sql in enumerate(self.features())
        }
        select_list = ", ".join(
            f"DOUBLE(nvl({sql}, 0)) AS {name}" for name, sql in features.items()
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(features), outputCol="features"),
            self.estimator(),
        ]
        return Pipeline(stages=stages).fit(training_df)

    def score(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Apply a fitted model to the examples and return the report columns."""
        return self.report(model.transform(examples))
