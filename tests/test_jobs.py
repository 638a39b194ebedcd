"""Tests that compare the built-in jobs with independent reference SQL over the same tables."""

import json
import random
import re
import shutil

import pyarrow as pa
import pytest
from pyspark.sql.functions import percentile_approx

from slicemeter.functions.times import arrival_second
from slicemeter.queries import (
    analysis,
    analysis_sql,
    archive,
    archive_sql,
    ingest,
    ingest_sql,
    policy,
    policy_sql,
    service,
    service_sql,
    silence,
    silence_sql,
    streams,
    streams_sql,
    windows,
    windows_sql,
)
from slicemeter.schemas import STAT_MEMBERS
from slicemeter.sources.tables import DELIVERY_BYTES_PER_CORE, StoredTable
from tests.builders import make_message, record, make_payload, write_table
from tests.comparison import assert_same_rows, run_sql

SQL_BY_JOB = {
    service.live_window_service: service_sql.LIVE_WINDOWS,
    service.live_fill_service: service_sql.LIVE_FILLED_WINDOWS,
    service.live_custom_strategy: service_sql.LIVE_WINDOWS_WITH_USAGE_ZEROS,
    service.live_two_size_service: service_sql.LIVE_WINDOWS_OF_TWO_SIZES,
    service.restart_after_stop: service_sql.LIVE_WINDOWS_WITH_DEFAULT_LATENESS,
    service.live_policy_service: service_sql.LIVE_WINDOWS_UNDER_POLICY,
    service.external_policy_decisions: service_sql.LIVE_WINDOWS_UNDER_POLICY,
    service.policy_decision_log: service_sql.POLICY_DECISIONS,
    service.live_service_journal: service_sql.SUMMARIES_AND_LATE_COUNTS,
    service.broker_topic_service: service_sql.WINDOWS_DUE_BY_WALL_CLOCK,
    service.replay_from_start_time: service_sql.REPLAYED_WINDOWS,
    service.replay_with_fill_and_policy: service_sql.REPLAYED_FILLED_WINDOWS_UNDER_POLICY,
    service.replay_then_live: service_sql.REPLAYED_THEN_LIVE_WINDOWS,
    service.replay_then_live_with_fill: service_sql.REPLAYED_THEN_LIVE_FILLED_WINDOWS,
    service.backfill_over_live_output: service_sql.BACKFILLED_WINDOWS,
    streams.stream_event_time_windows: streams_sql.EVENT_TIME_WINDOWS,
    streams.stream_deduplicated_windows: streams_sql.DEDUPLICATED_WINDOWS,
    streams.stream_window_upserts: streams_sql.OPEN_AND_CLOSED_WINDOWS,
    streams.stream_cross_event_windows: streams_sql.LINK_AND_RADIO_WINDOWS,
    streams.stream_series_expiries: streams_sql.SERIES_EXPIRIES,
    streams.stream_threshold_alerts: streams_sql.THRESHOLD_ALERTS,
    streams.deliver_windows_to_callback: streams_sql.DELIVERY_LEDGER,
    ingest.decode_messages: ingest_sql.MESSAGE_SHAPES,
    ingest.decode_records: ingest_sql.VALID_RECORDS,
    ingest.normalize_timestamps: ingest_sql.TIMESTAMP_FORMATS,
    ingest.extract_numeric_metrics: ingest_sql.NUMERIC_READINGS,
    ingest.rejected_records: ingest_sql.REJECTS,
    ingest.metric_catalog: ingest_sql.METRIC_KINDS,
    ingest.record_fates: ingest_sql.ELEMENT_OUTCOMES,
    ingest.sender_clock_faults: ingest_sql.CLOCK_FAULTS,
    ingest.purge_expired_records: ingest_sql.RETAINED_RECORDS,
    ingest.land_records_incrementally: ingest_sql.LANDING_COUNTS,
    ingest.stream_ingest_health: ingest_sql.INGEST_HEALTH,
    windows.record_table_to_windows: windows_sql.MINUTE_WINDOWS,
    windows.sliding_metric_stats: windows_sql.MOVING_WINDOWS,
    windows.origin_aligned_windows: windows_sql.SHIFTED_WINDOWS,
    windows.warmup_clamped_windows: windows_sql.WARMUP_COUNTS,
    windows.multi_resolution_windows: windows_sql.THREE_RESOLUTIONS,
    windows.event_log_daily_stats: windows_sql.DAILY_EVENT_STATS,
    windows.monotonic_ticks: windows_sql.TICK_VERDICTS,
    windows.windows_at_ticks: windows_sql.TICK_WINDOWS,
    windows.run_configured_processors: windows_sql.PROCESSOR_REPORT,
    silence.zero_fill_windows: silence_sql.FILLED_PERIOD,
    silence.zero_fill_with_ttl: silence_sql.FILLED_UNTIL_EXPIRY,
    silence.custom_empty_window_strategy: silence_sql.USAGE_ZEROS,
    silence.interpolate_empty_windows: silence_sql.INTERPOLATED_MEANS,
    silence.silent_gaps: silence_sql.SILENT_GAPS,
    silence.series_lifetimes: silence_sql.SERIES_LIFETIMES,
    silence.tracked_series_per_tick: silence_sql.TRACKED_SERIES,
    silence.ttl_what_if: silence_sql.TTL_TRIALS,
    policy.policy_field_view: policy_sql.FIELD_LIST,
    policy.policy_gate: policy_sql.ACCESS_VERDICTS,
    policy.policy_filter_fields: policy_sql.KEPT_FIELDS,
    policy.policy_redact_fields: policy_sql.REDACTED_FIELDS,
    policy.policy_rule_impact: policy_sql.RULE_IMPACT,
    policy.republish_archive_by_role: policy_sql.ARCHIVE_BY_ROLE,
    archive.merge_replica_windows: archive_sql.MERGED_REPLICAS,
    archive.rollup_archive_hourly: archive_sql.HOURLY_ROLLUP,
    archive.audit_window_archive: archive_sql.DOCUMENT_PROBLEMS,
    archive.upsert_windows_into_archive: archive_sql.AMENDED_ARCHIVE,
    analysis.drop_late_records: analysis_sql.LATE_RECORD_COUNTS,
    analysis.lateness_what_if: analysis_sql.LATENESS_TRIALS,
    analysis.live_replay_differences: analysis_sql.LIVE_AND_REPLAY_STATS,
    analysis.series_arrival_profile: analysis_sql.ARRIVAL_PROFILE,
    analysis.window_summaries: analysis_sql.WINDOW_SUMMARIES,
    analysis.slice_level_rollup: analysis_sql.LEVEL_ROLLUP,
    analysis.top_series_per_window: analysis_sql.WORST_SERIES,
    analysis.wide_window_export: analysis_sql.WIDE_LINK_WINDOWS,
    analysis.tag_spelling_variants: analysis_sql.SPELLING_VARIANTS,
    analysis.metric_set_changes: analysis_sql.METRIC_CHANGES,
    analysis.window_deviation_scores: analysis_sql.DEVIATION_SCORES,
    analysis.metric_correlations: analysis_sql.METRIC_CORRELATIONS,
    analysis.smoothed_window_means: analysis_sql.SMOOTHED_MEANS,
    analysis.outlier_clipped_stats: analysis_sql.CLIPPED_STATS,
    analysis.approx_heavy_series: analysis_sql.HEAVY_SERIES,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_sql_on_sample_tables(spark, data_root, job):
    data_dir = str(data_root / "sf0.001")
    assert_same_rows(job(spark, data_dir).toArrow(), run_sql(data_dir, SQL_BY_JOB[job]))


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_with_stream_restart(
    spark, odd_dir, job, monkeypatch
):
    original_deliveries = StoredTable.deliveries

    def deliver_with_midpoint_stop(table, stops=()):
        median_arrival = (
            table.read().agg(percentile_approx(arrival_second(), 0.5)).first()[0]
        )
        return original_deliveries(table, [*stops, median_arrival])

    monkeypatch.setattr(StoredTable, "deliveries", deliver_with_midpoint_stop)
    expected = run_sql(odd_dir, SQL_BY_JOB[job])
    assert expected.num_rows
    assert_same_rows(job(spark, odd_dir).toArrow(), expected)


def test_large_table_uses_multiple_micro_batches_and_leaves_no_staging_copy(
    spark, odd_dir, work_root, monkeypatch
):
    monkeypatch.setattr(
        StoredTable, "_bytes_per_core", lambda _: 3 * DELIVERY_BYTES_PER_CORE
    )
    published = service.live_window_service(spark, odd_dir).toArrow()
    assert_same_rows(published, run_sql(odd_dir, service_sql.LIVE_WINDOWS))
    assert len(list(work_root.glob("service-*/checkpoints/windows/commits/[0-9]"))) >= 3
    assert not list(work_root.glob("feed-*"))


@pytest.fixture(scope="module")
def end_of_time_dir(tmp_path_factory, odd_dir):
    """Write timestamps whose windows end just within BIGINT range, and one past the last window."""
    data_dir = tmp_path_factory.mktemp("end-of-time")
    metrics = {"delay_ms": 50.0, "down_mbps": 1.0}
    shutil.copytree(odd_dir, data_dir, dirs_exist_ok=True)
    timestamps = [5, 9223372036854775000, 2**63 - 9, 2**63 - 1]
    write_table(
        data_dir, "measurements", [record(ts, metrics, arrived=5) for ts in timestamps]
    )
    messages = [
        make_message([make_payload(ts, metrics) for ts in timestamps], 5),
        make_message([], 1000, 1),
    ]
    write_table(data_dir, "ingest_messages", messages)
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        *(
            job
            for job in SQL_BY_JOB
            if job.__module__ in (windows.__name__, silence.__name__)
        ),
        analysis.drop_late_records,
        analysis.lateness_what_if,
        analysis.live_replay_differences,
        analysis.smoothed_window_means,
        analysis.window_deviation_scores,
        ingest.record_fates,
        ingest.stream_ingest_health,
        service.live_fill_service,
        streams.stream_window_upserts,
    ],
    ids=lambda job: job.__name__,
)
def test_extreme_timestamps_do_not_overflow(spark, end_of_time_dir, job):
    result = job(spark, end_of_time_dir).toArrow()
    assert (
        "window_end" not in result.schema.names or not result["window_end"].null_count
    )


@pytest.fixture(scope="module")
def long_history_dir(tmp_path_factory):
    """Write about a year of intermittent measurements for a single series."""
    rng, ts, rows = random.Random(9), 0, []
    for _ in range(4000):
        ts += rng.choice([*[45] * 60, *[300] * 8, 359, 600, 660, 1800, 500_000])
        rows.append(record(ts, {"x": rng.uniform(0, 9)}))
    data_dir = tmp_path_factory.mktemp("long-history")
    write_table(data_dir, "measurements", rows)
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        silence.zero_fill_with_ttl,
        silence.interpolate_empty_windows,
        analysis.window_deviation_scores,
        silence.silent_gaps,
        silence.series_lifetimes,
        silence.tracked_series_per_tick,
    ],
)
def test_job_matches_sql_on_long_intermittent_history(spark, long_history_dir, job):
    expected = run_sql(long_history_dir, SQL_BY_JOB[job])
    assert_same_rows(job(spark, long_history_dir).toArrow(), expected)


def test_hashes_exactly_the_fields_matched_by_rules(spark, odd_dir):
    fields = policy.policy_hash_fields(spark, odd_dir).toArrow()
    assert_same_rows(
        fields.drop_columns("metric_digest"), run_sql(odd_dir, policy_sql.HASHED_TAGS)
    )
    assert fields["metric_digest"].null_count < fields.num_rows
    for field in fields.to_pylist():
        if field["hashed"] and field["section"] == "metric":
            assert re.fullmatch("[0-9a-f]{64}", field["metric_digest"])
        else:
            assert field["metric_digest"] is None


def test_filled_windows_round_trip_through_json(spark, odd_dir):
    rows = []
    for row in silence.encode_window_json(spark, odd_dir).toArrow().to_pylist():
        document = row.pop("document")
        assert "\n" not in document
        window = json.loads(document, parse_constant=pytest.fail)
        metrics = window.pop("metrics")
        window |= window.pop("tags")
        assert row.items() <= window.items() and len(window) == 8
        assert all(tuple(stats) == STAT_MEMBERS for stats in metrics.values())
        for name, stats in metrics.items() or [(None, {})]:
            rows.append(
                window | {"metric": name} | {f"metric_{k}": v for k, v in stats.items()}
            )
    expected = run_sql(odd_dir, silence_sql.FILLED_UNTIL_EXPIRY)
    assert_same_rows(pa.Table.from_pylist(rows, expected.schema), expected)
