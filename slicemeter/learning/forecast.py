"""Forecast a metric's mean in the next window from the preceding windows.

A linear model predicts the change from the previous mean. Its features are the offsets of the older
lags and the one-hour rolling mean from that value. Without a trained model, it predicts no change.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, col, transform, when

from slicemeter.functions.grid import WindowGrid
from slicemeter.functions.statistics import is_finite
from slicemeter.operators.ordering import Timeline
from slicemeter.operators.records import metric_value
from slicemeter.operators.windows import window_means
from slicemeter.schemas import SERIES
from slicemeter.sources import folders

LAGS = 3

_LEVEL_SECONDS = 3600


def build_forecast_examples(
    records: DataFrame, grid: WindowGrid, metric: str
) -> DataFrame:
    """Build lag features for windows with ``metric`` and ``LAGS`` consecutive prior values."""
    timeline = Timeline(SERIES, back=max(_LEVEL_SECONDS, LAGS * grid.slide))
    window_spec = timeline.order
    previous, *older = (
        F.lag("actual_mean", lag).over(window_spec) for lag in range(1, LAGS + 1)
    )
    rolling_mean = avg("actual_mean").over(window_spec.rangeBetween(-timeline.back, -1))
    features = {
        "previous_mean": previous,
        "offsets": array(*(mean - previous for mean in (*older, rolling_mean))),
    }
    return (
        window_means(records.filter(metric_value(metric).isNotNull()), grid, [metric])
        .withColumnRenamed(metric, "actual_mean")
        .transform(timeline.split)
        .withColumns(
            features | {"oldest_end": F.lag("window_end", LAGS).over(window_spec)}
        )
        .transform(timeline.trim)
        .filter(col("oldest_end") == col("window_end") - LAGS * grid.slide)
        .select(*SERIES, "window_end", "actual_mean", *features)
    )


def train_forecast(examples: DataFrame, model_path: str) -> None:
    """Fit the model in one pass and save it. Nothing is saved if there are no usable examples.

    Examples are weighted by inverse squared feature magnitude so that high-throughput links and
    spikes do not dominate the loss.
    """
    magnitude = 1 + F.abs("previous_mean") + array_max(transform("offsets", F.abs))
    training_df = examples.select(
        array_to_vector(col("offsets")).alias("features"),
        (col("actual_mean") - col("previous_mean")).alias("label"),
        F.pow(magnitude, -2).alias("weight"),
    ).filter(is_finite(col("label")) & is_finite(col("weight")) & (col("weight") > 0))
    if not training_df.isEmpty():
        LinearRegression(weightCol="weight", fitIntercept=False).fit(training_df).save(
            model_path
        )


def predict(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_mean`` using the saved model.

    Falls back to the previous mean if no model exists or the prediction is not finite.
    """
    previous = col("previous_mean")
    weights = []
    if folders.exists(examples.sparkSession, model_path):
        weights = LinearRegressionModel.load(model_path).coefficients.toArray().tolist()
    estimate = sum(
        (col("offsets")[i] * weight for i, weight in enumerate(weights)), previous
    )
    prediction = when(is_finite(estimate), estimate).otherwise(previous)
    return examples.withColumn("predicted_mean", prediction).drop("offsets")
