"""Tests for the ML models, including evaluation on held-out windows."""

import math
import random

import numpy as np
import pytest

from slicemeter.learning.link_states import FEATURE_METRICS
from slicemeter.queries import learning
from slicemeter.queries.inputs import MIDNIGHT
from tests.builders import TAGS, collect_dicts, record, collect_tuples, write_table


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def test_link_state_clusters_are_compact_and_converged(spark, sample_dir):
    windows_pdf = learning.cluster_link_states(spark, sample_dir).toPandas()
    features = windows_pdf[list(FEATURE_METRICS)].to_numpy()
    cluster_ids = windows_pdf.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    quantile_buckets = np.array_split(features[features[:, 0].argsort()], 5)
    baseline_sse = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in quantile_buckets
    )
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.8 * baseline_sse


def test_clusters_only_windows_with_three_positive_means(spark, tmp_path):
    valid_metrics = {"down_mbps": math.e, "up_mbps": 1.0, "delay_ms": 1.0}
    metric_maps = [
        valid_metrics,
        valid_metrics,
        valid_metrics | {"up_mbps": 0.0},
        valid_metrics | {"delay_ms": None},
        None,
    ]
    rows = [record(60 * n, metrics) for n, metrics in enumerate(metric_maps)]
    write_table(
        tmp_path, "measurements", [*rows, record(0, valid_metrics, event="NODE_LOAD")]
    )
    clustered_df = learning.cluster_link_states(spark, str(tmp_path))
    assert collect_tuples(clustered_df, "window_end", "log_down", "cluster_id") == [
        (60, 1, 0),
        (120, 1, 0),
    ]


def test_forecast_outperforms_previous_mean_baseline(spark, sample_dir):
    forecasts_pdf = learning.forecast_next_window(spark, sample_dir).toPandas()
    mse = {
        column: ((forecasts_pdf[column] - forecasts_pdf.actual_mean) ** 2).mean()
        for column in ("predicted_mean", "previous_mean")
    }
    assert len(forecasts_pdf) >= 300 and forecasts_pdf.window_end.min() > MIDNIGHT
    assert mse["predicted_mean"] < 0.9 * mse["previous_mean"]


def test_forecast_has_no_leakage_from_target_or_future_windows(spark, tmp_path):
    def run_forecast(last_value):
        values = [*(float(n * n % 17) for n in range(44)), last_value]
        rows = (
            record(MIDNIGHT + 60 * (n - 40), {"down_mbps": x})
            for n, x in enumerate(values)
        )
        write_table(tmp_path, "measurements", rows)
        forecasts = collect_dicts(
            learning.forecast_next_window(spark, str(tmp_path)), "window_end"
        )
        return [forecast["predicted_mean"] for forecast in forecasts]

    assert run_forecast(1.0) == pytest.approx(run_forecast(9000.0))


def test_forecast_falls_back_to_previous_mean_without_training_data(spark, tmp_path):
    values = [1.0, 2.0, 3.0, 4.0, float("nan"), 6.0, 7.0, 8.0]
    rows = (record(MIDNIGHT + 60 * n, {"down_mbps": x}) for n, x in enumerate(values))
    write_table(tmp_path, "measurements", rows)
    forecasts_df = learning.forecast_next_window(spark, str(tmp_path))
    assert collect_tuples(
        forecasts_df, "actual_mean", "previous_mean", "predicted_mean"
    ) == [(4, 3, 3)]


def test_degradation_classifier_meets_minimum_roc_auc(spark, sample_dir):
    windows_pdf = learning.classify_degraded_windows(spark, sample_dir).toPandas()
    assert (
        windows_pdf.probability.between(0, 1).all()
        and windows_pdf.window_end.min() > MIDNIGHT
    )
    ranks = windows_pdf.probability.rank()
    is_degraded = windows_pdf.degraded
    assert (ranks[is_degraded].mean() - (is_degraded.sum() + 1) / 2) / (
        ~is_degraded
    ).sum() >= 0.85


@pytest.mark.parametrize("training_label", [None, True, False])
def test_classifier_resolves_label_conflicts_as_degraded_and_handles_minimal_training_data(
    spark, tmp_path, training_label
):
    rows = [record(MIDNIGHT + 60 * n, snssai_sd="") for n in (-1, 0, 1, 2)]
    labels = [
        (0, training_label),
        (1, True),
        (1, False),
        (2, False),
        (2, None),
        (3, None),
        (9, True),
    ]
    label_rows = (
        TAGS
        | {
            "label_id": n,
            "snssai_sd": None,
            "window_end": MIDNIGHT + 60 * minute,
            "degraded": label,
        }
        for n, (minute, label) in enumerate(labels)
    )
    write_table(tmp_path, "measurements", rows)
    write_table(tmp_path, "window_labels", label_rows)
    predictions = collect_dicts(
        learning.classify_degraded_windows(spark, str(tmp_path)), "window_end"
    )
    assert [window["degraded"] for window in predictions] == [True, False]
    assert all(0 <= window["probability"] <= 1 for window in predictions)


def test_anomaly_detection_flags_spikes_and_correlation_breaks_but_not_counters_or_new_metrics(
    spark, tmp_path
):
    rng, metrics_by_minute = random.Random(1), {}
    for minute in range(-200, 100):
        load = rng.gauss(50, 10)
        metrics_by_minute[minute] = {
            "load": load,
            "heat": 2 * load + rng.gauss(0, 1),
            "band": 700.0,
        }
        metrics_by_minute[minute]["counter"] = (
            1e12 + 1e6 * minute if minute > -30 else None
        )
    metrics_by_minute[10] |= {"load": 500.0}
    metrics_by_minute[20] |= {"load": 62.0, "heat": 76.0}
    metrics_by_minute[30] |= {"band": 800.0}
    metrics_by_minute[40] = {"load": 55.0, "fan": 1e9}
    metrics_by_minute[50] = None
    rows = [
        record(MIDNIGHT + 60 * minute, metrics)
        for minute, metrics in metrics_by_minute.items()
    ]
    write_table(
        tmp_path, "measurements", [*rows, record(MIDNIGHT, {"load": 1.0}, dnn="new")]
    )

    scores = collect_dicts(
        learning.learn_unusual_windows(spark, str(tmp_path)), "dnn", "window_end"
    )
    assert [minute for minute, score in enumerate(scores) if score["unusual"]] == [
        10,
        20,
        30,
    ]
    assert (scores[30]["top_metric"], scores[40]["new_metrics"]) == ("band", 1)
    assert scores[50]["score"] is None and scores[-1]["score"] is None
