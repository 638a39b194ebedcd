"""Tests for the side outputs that jobs write in addition to their returned DataFrames."""

import hashlib

import pytest

from slicemeter import DocumentFolder
from slicemeter.queries import analysis, learning, policy, service, windows
from tests.builders import collect_dicts, record, make_rule, collect_tuples, write_table

MAX_LONG = 2**63 - 1


def read_job_output(spark, work_root, output_name):
    (version_dir,) = work_root.glob(f"{output_name}-*/v*")
    return spark.read.parquet(str(version_dir))


@pytest.fixture(scope="module")
def guarded_dir(tmp_path_factory):
    """Write two series, one denied, with a metric and a tag for each field-level policy effect."""
    data_dir = tmp_path_factory.mktemp("guarded")
    metrics = {"open": 1.0, "drop": 2.0, "redact": 3.0, "hash": 4.0}
    write_table(
        data_dir, "measurements", [record(5, metrics), record(5, metrics, dnn="lab")]
    )
    field_rules = [(effect, effect) for effect in ("drop", "redact", "hash")]
    field_rules += [("drop", "snssai_sd"), ("redact", "event"), ("hash", "snssai_sst")]
    rules = [
        make_rule(9, "deny", dnn="lab"),
        *(make_rule(n, *rule) for n, rule in enumerate(field_rules)),
    ]
    write_table(data_dir, "policy_rules", rules)
    return str(data_dir)


def test_policy_gate_writes_allowed_windows_and_blocked_log_without_raw_copy(
    spark, guarded_dir, work_root
):
    policy.policy_gate(spark, guarded_dir)
    (window,) = collect_dicts(read_job_output(spark, work_root, "allowed"))
    assert (window["dnn"], list(window["metrics"])) == ("broadband", ["open"])
    assert collect_tuples(
        read_job_output(spark, work_root, "blocked"), "dnn", "rule_id"
    ) == [("lab", 9)]
    output_names = {
        output_dir.name.partition("-")[0] for output_dir in work_root.iterdir()
    }
    assert output_names == {"allowed", "blocked", "report"}


@pytest.mark.parametrize(
    ("job", "metric", "tag", "published"),
    [
        (policy.policy_filter_fields, "drop", "snssai_sd", None),
        (policy.policy_redact_fields, "redact", "event", "[REDACTED]"),
        (
            policy.policy_hash_fields,
            "hash",
            "snssai_sst",
            hashlib.sha256(b"1").hexdigest(),
        ),
    ],
)
def test_stored_windows_do_not_leak_restricted_values(
    spark, guarded_dir, work_root, job, metric, tag, published
):
    job(spark, guarded_dir)
    first, second = collect_dicts(read_job_output(spark, work_root, "allowed"))
    for window in (first, second):
        assert window[tag] == published
        assert window["metrics"].keys() == {"open", "drop", "redact", "hash"} - {metric}
        assert window["masked_metrics"].keys() == {metric} - {"drop"}


def test_publishes_only_windows_allowed_in_decision_log(spark, odd_dir, work_root):
    decisions_df = service.policy_decision_log(spark, odd_dir)
    (output_dir,) = work_root.glob("service-*/windows")
    published_df = DocumentFolder(str(output_dir)).read(spark, masked=True)
    allowed = collect_tuples(
        decisions_df.filter("allowed"), "window_end", "sample_count"
    )
    assert collect_tuples(published_df, "window_end", "sample_count") == allowed
    assert 0 < len(allowed) < decisions_df.count()


def test_writes_dropped_late_records_to_side_output(spark, tmp_path, work_root):
    arrival_times = {1: 5, 2: 129.9, 3: 130}
    rows = [
        record(5, arrived=arrival_time, record_id=n)
        for n, arrival_time in arrival_times.items()
    ]
    write_table(tmp_path, "measurements", rows)
    analysis.drop_late_records(spark, str(tmp_path))
    assert collect_tuples(
        read_job_output(spark, work_root, "lost-records"), "record_id"
    ) == [(3,)]


def test_writes_cluster_centroids(spark, data_root, work_root):
    learning.cluster_link_states(spark, str(data_root / "sf0.001"), states=3)
    centroids = read_job_output(spark, work_root, "link-states").collect()
    assert len({centroid[1:] for centroid in centroids}) == len(centroids) == 3


def test_extreme_settings_do_not_affect_other_processors(spark, tmp_path):
    zero_fill = {"empty_window_strategy": "ZERO_FILL"}
    cases = [
        ({}, (1, 0, 1)),
        (zero_fill | {"group_ttl_seconds": MAX_LONG}, (1, 2, 1)),
        (zero_fill | {"group_ttl_seconds": -MAX_LONG - 1}, (1, 0, 1)),
        (zero_fill | {"start_time": MAX_LONG}, (0, 0, 0)),
        ({"window_duration": 2**62, "slide_interval": 60}, (3, 0, 3)),
        (
            zero_fill | {"window_duration": MAX_LONG, "slide_interval": MAX_LONG - 1},
            (0, 0, 0),
        ),
        ({"window_duration": MAX_LONG}, (0, 0, 0)),
        ({"allowed_lateness": MAX_LONG}, (0, 0, 0)),
        ({"allowed_lateness": -MAX_LONG - 1}, (0, 0, 0)),
    ]
    write_table(tmp_path, "measurements", [record(5), record(200)])
    rows = [{"processor_id": n} | overrides for n, (overrides, _) in enumerate(cases)]
    write_table(tmp_path, "processor_settings", rows)
    report_df = windows.run_configured_processors(spark, str(tmp_path))
    expected = [(n, "ok", *counts) for n, (_, counts) in enumerate(cases)]
    assert collect_tuples(report_df, *report_df.columns) == expected
