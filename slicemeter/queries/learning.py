"""Jobs that train, save and apply models on one-minute windows.

Models evaluated on held-out data are trained on windows ending at or before ``train_until``
(epoch seconds) and applied to later windows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from slicemeter.functions.grid import WindowGrid
from slicemeter.functions.times import seconds_to_timestamp
from slicemeter.learning import degradation, forecast, link_states, unusual
from slicemeter.operators.windows import metric_stats
from slicemeter.queries.inputs import (
    MIDNIGHT,
    MINUTE_PROCESSOR,
    MINUTES,
    read_records,
    read_table,
)
from slicemeter.queries.streams import stream_measurements
from slicemeter.session import materialize, staged, work_folder
from slicemeter.sources.store import read_deliveries, save_table
from slicemeter.streaming.clock import get_watermarked_valid_records
from slicemeter.streaming.runner import StreamRunner


def _split_at(windows: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    examples = materialize(windows, "examples")
    is_train = col("window_end") <= cutoff
    return examples.filter(is_train), examples.filter(~is_train)


def cluster_link_states(
    spark: SparkSession, data_dir: str, *, states: int = 5
) -> DataFrame:
    """Fit link state clusters (five by default) and assign each link window to a cluster."""
    features = materialize(
        link_states.build_link_features(read_records(spark, data_dir), MINUTES),
        "points",
    )
    centroids = link_states.fit_centroids(features, states)
    save_table(
        link_states.centroids_to_dataframe(spark, centroids),
        work_folder(spark, "link-states"),
    )
    return link_states.assign_states(features, centroids)


def forecast_next_window(
    spark: SparkSession, data_dir: str, *, train_until: int = MIDNIGHT
) -> DataFrame:
    """Predict each series' mean download rate one minute ahead."""
    examples = forecast.build_forecast_examples(
        read_records(spark, data_dir), MINUTES, "down_mbps"
    )
    train_df, test_df = _split_at(examples, train_until)
    model_path = work_folder(spark, "forecast-model")
    forecast.train_forecast(train_df, model_path)
    return forecast.predict(test_df, model_path)


def classify_degraded_windows(
    spark: SparkSession, data_dir: str, *, train_until: int = MIDNIGHT
) -> DataFrame:
    """Predict the probability of service degradation for each held-out labelled window."""
    features = degradation.build_window_features(read_records(spark, data_dir), MINUTES)
    labelled = degradation.attach_labels(
        features, read_table(spark, data_dir, "window_labels")
    )
    train_df, test_df = _split_at(labelled, train_until)
    model_path = work_folder(spark, "degradation-model")
    degradation.train_classifier(train_df, model_path)
    return degradation.score(test_df, model_path)


def learn_unusual_windows(
    spark: SparkSession, data_dir: str, *, train_until: int = MIDNIGHT
) -> DataFrame:
    """Fit a baseline profile per series, then score later windows for anomalies as they close."""
    cutoff = train_until - train_until % MINUTES.size
    is_train = (col("arrived_at") < seconds_to_timestamp(cutoff)) & (col("ts") < cutoff)
    history = metric_stats(read_records(spark, data_dir).filter(is_train), MINUTES)
    with staged(history) as stats:
        profiles = save_table(
            unusual.fit_profiles(stats), work_folder(spark, "profiles")
        )

    def start_query(
        measurements: DataFrame, path: str, runner: StreamRunner
    ) -> StreamingQuery:
        grid = WindowGrid(MINUTES.size, origin=cutoff)
        lateness = MINUTE_PROCESSOR.lateness
        records = get_watermarked_valid_records(measurements)
        return unusual.start_window_scoring(
            records, grid, lateness, profiles, path, runner
        )

    scores_path = stream_measurements(spark, data_dir, start_query)
    return read_deliveries(spark, scores_path, unusual.SCORES_SCHEMA).drop("delivery")
