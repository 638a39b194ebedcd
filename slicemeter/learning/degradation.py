"""Detect service degradation using logistic regression on labelled link windows."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, lit, log1p, signum

from slicemeter.functions.grid import WindowGrid
from slicemeter.operators.ordering import Timeline
from slicemeter.operators.records import default_optional_tags
from slicemeter.operators.windows import window_means
from slicemeter.schemas import SERIES
from slicemeter.sources import folders

LINK_METRICS = ("down_mbps", "up_mbps", "delay_ms", "loss_pct", "jitter_ms")

_BASELINE_SECONDS = 3600
_REGULARIZATION = 0.02
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4


def build_window_features(records: DataFrame, grid: WindowGrid) -> DataFrame:
    """Build the ``inputs`` feature array for each window, without leakage from later windows.

    Each link metric yields three features: a presence indicator, its log-scaled mean, and the
    difference between that value and its average over the preceding hour in the same series.
    """
    timeline = Timeline(SERIES, back=_BASELINE_SECONDS)
    lookback = timeline.order.rangeBetween(-_BASELINE_SECONDS, -1)
    log_means = {name: signum(name) * log1p(F.abs(name)) for name in LINK_METRICS}
    features = []
    for col in map(F.col, LINK_METRICS):
        features += [col.isNotNull().cast("double"), col, col - avg(col).over(lookback)]
    return (
        window_means(records, grid, LINK_METRICS)
        .withColumns(log_means)
        .transform(timeline.split)
        .withColumn("inputs", array(*(coalesce(value, lit(0.0)) for value in features)))
        .transform(timeline.trim)
        .select(*SERIES, "window_end", "sample_count", "inputs")
    )


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join features to non-null labels. A window is ``degraded`` if any label is true."""
    join_keys = [*SERIES, "window_end"]
    valid_labels = default_optional_tags(labels.filter(F.col("degraded").isNotNull()))
    return features.join(
        valid_labels.groupBy(*join_keys).agg(F.max("degraded").alias("degraded")),
        join_keys,
    )


def train_classifier(labelled_windows: DataFrame, model_path: str) -> None:
    """Fit and save the classifier. Nothing is saved if there are no labelled windows."""
    training_df = labelled_windows.select(
        array_to_vector(F.col("inputs")).alias("features"),
        F.col("degraded").cast("double").alias("label"),
    )
    if not training_df.isEmpty():
        estimator = LogisticRegression(
            family="binomial",
            regParam=_REGULARIZATION,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        estimator.fit(training_df).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Add the degradation ``probability`` from the saved model, or 0.5 if no model exists."""
    if not folders.exists(features.sparkSession, model_path):
        return features.drop("inputs").withColumn("probability", lit(0.5))
    vectors = features.withColumn("features", array_to_vector(F.col("inputs")))
    predictions = LogisticRegressionModel.load(model_path).transform(vectors)
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return predictions.select(*features.drop("inputs").columns, probability)
