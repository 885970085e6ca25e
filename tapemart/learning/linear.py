"""Linear models evaluated as Spark column expressions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

# Round weights so that scores do not depend on floating-point summation order across tasks.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
    ) -> "LinearModel":
        """Fit an MLlib linear estimator on all ``examples``."""
        train_df = examples.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            col(label_col).cast("double").alias("label"),
        )
        fitted_model = estimator.fit(train_df)
        return cls.rounded(
            fitted_model.intercept, feature_cols, fitted_model.coefficients
        )

    @classmethod
    def rounded(
        cls, intercept: float, feature_cols: Sequence[str], weights: Iterable[float]
    ) -> "LinearModel":
        """Create a model with the intercept and weights rounded to a fixed precision."""
        rounded_weights = {
            name: round(float(weight), _WEIGHT_DECIMALS)
            for name, weight in zip(feature_cols, weights)
        }
        return cls(round(intercept, _WEIGHT_DECIMALS), rounded_weights)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a single-row Parquet table. ``folder`` must not already exist."""
        coefficients = {"intercept": self.intercept, **self.weights}
        model_df = spark.range(1, numPartitions=1).select(
            *[lit(value).alias(name) for name, value in coefficients.items()]
        )
        model_df.write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load a saved model."""
        coefficients = spark.read.parquet(folder).first().asDict()
        return cls(coefficients.pop("intercept"), coefficients)

    def prediction(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
