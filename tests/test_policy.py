"""Tests for policy evaluation and enforcement on windows."""

import hashlib
import io
import json
import re
import urllib.request

import pytest
from pyspark.errors import AnalysisException, PythonException, SparkRuntimeException
from pyspark.sql.functions import sort_array

from slicemeter import (
    RemotePolicy,
    RulePolicy,
    WindowGrid,
    aggregate_windows,
    encode_documents,
)
from slicemeter.policy import rules
from slicemeter.policy.fields import from_fields, to_fields
from slicemeter.policy.remote import Caller, HttpPolicyClient
from slicemeter.policy.verdicts import blocked_windows, enforce
from slicemeter.queries.inputs import read_records, read_table
from tests.builders import (
    TAGS,
    collect_dicts,
    make_df,
    record,
    make_rule,
    make_stats,
    collect_tuples,
    write_table,
)

METRICS = {"a": 1.0, "b": 2.0, "c": 3.0, "dnn": 4.0}


def build_windows(spark, *rows):
    return aggregate_windows(make_df(spark, "measurements", rows), WindowGrid(60))


def published(evaluated_df):
    return [
        json.loads(row.value)
        for row in encode_documents(enforce(evaluated_df)).collect()
    ]


def make_policy(tmp_path, *rule_rows):
    return RulePolicy(write_table(tmp_path, "policy_rules", rule_rows))


def test_applies_most_restrictive_effect_once_per_field(spark, tmp_path):
    policy = make_policy(
        tmp_path,
        *(make_rule(1, effect, "a") for effect in ("hash", "redact", "drop")),
        *(make_rule(2, effect, "dnn") for effect in ("hash", "redact")),
        *(make_rule(3, "hash", name) for name in ("b", "snssai_sd", "snssai_sd")),
        *(
            make_rule(4, "drop", name)
            for name in ("event", "sample_count", "absent", None)
        ),
        make_rule(5, "drop", "c", dnn="[REDACTED]"),
        make_rule(6, "deny", role="Someone else"),
    )
    (window,) = published(policy.judge(build_windows(spark, record(5, METRICS))))
    digest = hashlib.sha256(TAGS["snssai_sd"].encode()).hexdigest()
    assert window["tags"] == {
        "snssai_sst": "1",
        "snssai_sd": digest,
        "dnn": "[REDACTED]",
    }
    assert re.fullmatch("[0-9a-f]{64}", window["metrics"].pop("b"))
    assert window["metrics"] == {"c": make_stats(3, 3, 3, 0, 1), "dnn": "[REDACTED]"}
    assert window["sample_count"] == 1


def test_document_with_only_masked_metrics_is_valid_json(spark, tmp_path):
    metric_name = '}"\U0001f4e1'
    evaluated_df = make_policy(tmp_path, make_rule(1, "redact", metric_name)).judge(
        build_windows(spark, record(5, {metric_name: 1.0}))
    )
    assert published(evaluated_df)[0]["metrics"] == {metric_name: "[REDACTED]"}


def test_unknown_effect_blocks_window_and_logs_lowest_rule_id(spark, tmp_path):
    policy = make_policy(
        tmp_path,
        make_rule(8, "deny", dnn="lab"),
        make_rule(3, "Hash", "a", dnn="lab", sst="1"),
    )
    evaluated_df = policy.judge(
        build_windows(spark, record(5, dnn="lab"), record(5, dnn="Lab"))
    )
    assert [window["tags"]["dnn"] for window in published(evaluated_df)] == ["Lab"]
    assert collect_tuples(
        blocked_windows(evaluated_df), "dnn", "rule_id", "reason"
    ) == [("lab", 3, "denied by rule 3")]


def test_empty_rule_table_allows_everything(spark, tmp_path):
    (window,) = published(
        make_policy(tmp_path).judge(build_windows(spark, record(5, METRICS)))
    )
    assert (window["tags"], window["metrics"].keys()) == (TAGS, METRICS.keys())


def test_missing_or_invalid_rule_table_raises(spark, tmp_path):
    windows_df = build_windows(spark, record(5))
    with pytest.raises(AnalysisException):
        RulePolicy(str(tmp_path / "absent")).judge(windows_df)
    with pytest.raises(SparkRuntimeException, match="role_name"):
        RulePolicy(write_table(tmp_path, "measurements", [record(5)])).judge(windows_df)


def test_large_rule_table_join_matches_inline_evaluation(spark, odd_dir, monkeypatch):
    def collect_verdicts():
        archive_df, rules_df = (
            read_table(spark, odd_dir, name)
            for name in ("window_archive", "policy_rules")
        )
        effect_cols = (
            sort_array(f"verdict.{effect}") for effect in ("drop", "redact", "hash")
        )
        evaluated_df = rules.evaluate_for_all_roles(archive_df, rules_df)
        return sorted(
            evaluated_df.select(
                "publish_id", "role_name", "verdict.rule_id", *effect_cols
            ).collect()
        )

    inline_verdicts = collect_verdicts()
    monkeypatch.setattr(rules, "MAX_INLINE_RULES", 2)
    assert collect_verdicts() == inline_verdicts


def test_windows_round_trip_through_field_list(spark, odd_dir):
    windows_df = (
        aggregate_windows(read_records(spark, odd_dir), WindowGrid(300))
        .drop("last_ts")
        .cache()
    )
    sort_keys = (*TAGS, "window_end")
    assert collect_dicts(
        from_fields(to_fields(windows_df)), *sort_keys
    ) == collect_dicts(windows_df, *sort_keys)
    windows_df.unpersist()


def test_remote_policy_evaluates_each_window_once_and_requires_explicit_allow(spark):
    evaluation_count = spark.sparkContext.accumulator(0)
    decisions_by_dnn = {
        "a": {"allowed": True, "drop": ["x"]},
        "b": {"allowed": "yes"},
        "c": {"reason": "why"},
    }

    class StubClient:
        def decide(self, caller, windows):
            assert caller.role_name == "Auditor" and len(windows) <= 2
            evaluation_count.add(len(windows))
            return [decisions_by_dnn[window["tags"]["dnn"]] for window in windows]

    windows_df = build_windows(
        spark, *(record(5, {"x": 1.0, "y": 2.0}, dnn=dnn) for dnn in decisions_by_dnn)
    )
    evaluated_df = RemotePolicy(
        StubClient, Caller(role_name="Auditor"), windows_per_request=2
    ).judge(windows_df)
    assert [
        (w["tags"]["dnn"], list(w["metrics"])) for w in published(evaluated_df)
    ] == [("a", ["y"])]
    assert evaluation_count.value == 3
    assert collect_tuples(blocked_windows(evaluated_df), "dnn", "reason") == [
        ("b", None),
        ("c", "why"),
    ]


@pytest.mark.parametrize(
    ("answer", "complaint"),
    [
        ([], "0 decisions came for 1 windows"),
        ([{"allowed": True, "blur": ["dnn"]}], "blur"),
    ],
)
def test_invalid_remote_policy_response_fails_job(spark, answer, complaint):
    class StubClient:
        def decide(self, caller, windows):
            return answer

    with pytest.raises(PythonException, match=complaint):
        published(RemotePolicy(StubClient).judge(build_windows(spark, record(5))))


def test_remote_policy_retries_and_fails_closed_when_retries_are_exhausted(spark):
    class FlakyClient:
        failures = 2

        def decide(self, caller, windows):
            self.failures -= 1
            if self.failures >= 0:
                raise TimeoutError("unreachable")
            return [{"allowed": True}] * len(windows)

    windows_df = build_windows(spark, record(5))
    assert (
        len(
            published(
                RemotePolicy(FlakyClient, retry_waits=(0.01, 0.02)).judge(windows_df)
            )
        )
        == 1
    )
    with pytest.raises(PythonException, match="unreachable"):
        published(RemotePolicy(FlakyClient, retry_waits=(0.01,)).judge(windows_df))


def test_http_client_posts_caller_identity_and_windows(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(
            (request.full_url, request.get_method(), json.loads(request.data), timeout)
        )
        return io.BytesIO(b'{"decisions": [{"allowed": true}]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = HttpPolicyClient("http://policy.invalid/decide", timeout=3)
    assert client.decide(Caller("north"), [{"window_end": 60}]) == [{"allowed": True}]
    caller = {
        "source_id": "north",
        "sink_id": "kafka",
        "action": "write",
        "role_name": "Processor",
    }
    assert requests == [
        (client.url, "POST", caller | {"windows": [{"window_end": 60}]}, 3)
    ]
