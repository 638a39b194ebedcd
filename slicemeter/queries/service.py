"""Live and replay deployments of the window service, run against the stored input topic."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode_outer, map_keys, when

from slicemeter.config import ProcessorGroup, ProcessorConfig
from slicemeter.functions.statistics import unpack_stats
from slicemeter.functions.times import seconds_to_timestamp
from slicemeter.operators.decode import parse_records
from slicemeter.operators.records import latest_arrival
from slicemeter.operators.strategies import zero_fill_for_event
from slicemeter.operators.windows import flatten_windows
from slicemeter.plans.publish import closed_windows
from slicemeter.plans.replay import read_replayed, replay
from slicemeter.plans.window_table import WindowTable, change_type
from slicemeter.policy.remote import (
    Caller,
    ExportedPolicy,
    RemotePolicy,
    RoleChange,
    RuleExportClient,
)
from slicemeter.policy.rules import RulePolicy
from slicemeter.policy.verdicts import DEFAULT_ROLE, HASH, REDACT, REDACTED, Policy
from slicemeter.queries.inputs import (
    FIVE_MINUTE_PROCESSOR,
    HOURS,
    MIDNIGHT,
    MINUTE_PROCESSOR,
    PERIOD_START,
    TTL,
    USAGE_EVENT,
    read_table,
    stored_table,
    table_path,
)
from slicemeter.schemas import SERIES, WINDOW_HEADER
from slicemeter.session import work_folder
from slicemeter.sources.topics import DocumentFolder, FolderTopic
from slicemeter.streaming.journal import Journal
from slicemeter.streaming.service import BACKLOG, WindowService

FILLING_PROCESSOR = replace(MINUTE_PROCESSOR, slide=30, strategy="ZERO_FILL", ttl=120)
FILLING_REPLAY_PROCESSOR = ProcessorConfig(strategy="ZERO_FILL", ttl=TTL)

# Mid-window timestamps, in epoch seconds.
REPLAY_START = PERIOD_START + 17
RESTARTS = (MIDNIGHT - 3570, MIDNIGHT + 3630)
GO_LIVE_TIME = MIDNIGHT + 30

# The policy caller for each window size, and the role change that takes effect at midnight.
DEPLOYMENTS = {60: Caller("minute"), 300: Caller("five_minute")}
PARTNER_FROM_MIDNIGHT = RoleChange("five_minute", MIDNIGHT, "Partner")


class _FailOnceClient(RuleExportClient):
    """A policy client that fails its first request to simulate a transient outage."""

    is_reachable = False

    def decide(self, caller: Caller, windows: list[dict]) -> list[dict]:
        if not self.is_reachable:
            self.is_reachable = True
            raise ConnectionError("the policy is unreachable")
        return super().decide(caller, windows)


def _run_service(
    spark: SparkSession,
    data_dir: str,
    *configs: ProcessorConfig,
    stops: Sequence[int] = (),
) -> DocumentFolder:
    """Run the service over the entire stored topic and return its output folder."""
    work_dir = work_folder(spark, "service")
    output = DocumentFolder(f"{work_dir}/windows")
    for messages in stored_table(spark, data_dir, "ingest_messages").deliveries(stops):
        WindowService(configs, output, work_dir).drain(messages)
    return output


def _run_with_journal(
    spark: SparkSession, data_dir: str, *configs: ProcessorConfig
) -> Journal:
    """Run the service over the entire stored topic and return its full journal."""
    work_dir = work_folder(spark, "service")
    service = WindowService(
        configs, DocumentFolder(f"{work_dir}/windows"), work_dir, full_journal=True
    )
    for messages in stored_table(spark, data_dir, "ingest_messages").deliveries():
        service.drain(messages)
    return service.journal


def _run_with_policy(spark: SparkSession, data_dir: str, policy: Policy) -> DataFrame:
    output = _run_service(spark, data_dir, replace(MINUTE_PROCESSOR, policy=policy))
    return _to_masked_metric_rows(output.read(spark, masked=True))


def _replay_then_run_live(
    spark: SparkSession, data_dir: str, config: ProcessorConfig, going_live: int
) -> DataFrame:
    work_dir = work_folder(spark, "service")
    topic = stored_table(spark, data_dir, "ingest_messages")
    output = DocumentFolder(f"{work_dir}/windows")
    service = WindowService([config], output, work_dir)
    stored_df = topic.read()
    is_backlog = col("arrived_at") < seconds_to_timestamp(going_live)
    service.catch_up(
        stored_df.filter(is_backlog), min(going_live, latest_arrival(stored_df))
    )
    for messages in topic.deliveries():
        service.drain(messages.filter(~is_backlog))

    phase = when(col("delivery").startswith(BACKLOG), "replay").otherwise("live")
    return _to_metric_rows(output.read(spark).withColumn("phase", phase), "phase")


def _to_metric_rows(windows: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten to one row per window and metric, with ``extra_columns`` placed last."""
    flat_df = flatten_windows(
        windows.select(*SERIES, *WINDOW_HEADER, "metrics", *extra_columns)
    )
    return flat_df.select(
        *(name for name in flat_df.columns if name not in extra_columns), *extra_columns
    )


def _to_masked_metric_rows(windows: DataFrame) -> DataFrame:
    """Flatten to one row per window and retained metric, with the masking method in ``masked``."""
    metric_names = concat(map_keys("metrics"), map_keys("masked_metrics"))
    masked_value = col("masked_metrics")[col("metric")]
    return windows.withColumn("metric", explode_outer(metric_names)).select(
        *SERIES,
        *WINDOW_HEADER,
        "metric",
        when(masked_value == REDACTED, REDACT)
        .when(masked_value.isNotNull(), HASH)
        .alias("masked"),
        *unpack_stats(col("metrics")[col("metric")]),
    )


def live_window_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one-minute windows from the message stream, each after its grace period."""
    return _to_metric_rows(_run_service(spark, data_dir, MINUTE_PROCESSOR).read(spark))


def live_fill_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sliding windows, including empty windows for idle series until they expire."""
    return _to_metric_rows(_run_service(spark, data_dir, FILLING_PROCESSOR).read(spark))


def live_custom_strategy(
    spark: SparkSession, data_dir: str, *, event: str = USAGE_EVENT, ttl: int = TTL
) -> DataFrame:
    """Publish one-minute windows, with zero-valued stats for idle usage series until expiry."""
    config = replace(MINUTE_PROCESSOR, strategy=zero_fill_for_event(event), ttl=ttl)
    return _to_metric_rows(_run_service(spark, data_dir, config).read(spark))


def live_two_size_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one-minute and five-minute windows from a single stream to a shared sink."""
    return _to_metric_rows(
        _run_service(spark, data_dir, MINUTE_PROCESSOR, FIVE_MINUTE_PROCESSOR).read(
            spark
        )
    )


def restart_after_stop(
    spark: SparkSession, data_dir: str, *, stops: Sequence[int] = RESTARTS
) -> DataFrame:
    """Restart the service mid-window (twice by default); output matches an uninterrupted run."""
    return _to_metric_rows(
        _run_service(spark, data_dir, ProcessorConfig(), stops=stops).read(spark)
    )


def live_policy_service(
    spark: SparkSession, data_dir: str, *, role: str = DEFAULT_ROLE
) -> DataFrame:
    """Publish one-minute windows after applying the policy's deny, drop and masking rules."""
    return _run_with_policy(
        spark, data_dir, RulePolicy(table_path(data_dir, "policy_rules"), role)
    )


def external_policy_decisions(
    spark: SparkSession, data_dir: str, *, role: str = DEFAULT_ROLE
) -> DataFrame:
    """Publish one-minute windows, requesting a policy decision for each as it closes.

    This client evaluates the exported rules; ``HttpPolicyClient`` calls a remote service instead.
    """
    remote_policy = RemotePolicy(RuleExportClient, Caller(role_name=role))
    policy = ExportedPolicy(table_path(data_dir, "policy_rules"), remote_policy)
    return _run_with_policy(spark, data_dir, policy)


def policy_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a shared policy's decisions for two deployments across brief outages and a role change."""
    remote_policy = RemotePolicy(
        partial(_FailOnceClient, changes=[PARTNER_FROM_MIDNIGHT]), DEPLOYMENTS
    )
    policy = ExportedPolicy(table_path(data_dir, "policy_rules"), remote_policy)
    configs = (
        replace(config, policy=policy)
        for config in (MINUTE_PROCESSOR, FIVE_MINUTE_PROCESSOR)
    )
    return _run_with_journal(spark, data_dir, *configs).decisions(spark)


def live_service_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one-minute windows and return each window's summary and late record count."""
    journal = _run_with_journal(spark, data_dir, MINUTE_PROCESSOR)
    return journal.windows(spark).drop("window_duration_seconds")


def broker_topic_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a topic's backlog with a read limit, using wall-clock time, then shut down.

    The stored messages form the backlog, split into segments of one micro-batch each. Topics are
    backed by folders here; use ``KafkaTopic`` with a real broker. Wall-clock time keeps advancing
    after the last message, so the final windows are also published.
    """
    work_dir = work_folder(spark, "broker")
    source_table = stored_table(spark, data_dir, "ingest_messages")
    topic = FolderTopic(f"{work_dir}/ingested")
    output = DocumentFolder(f"{work_dir}/processed")
    subscription = topic.subscribe(spark, limit=spark.sparkContext.defaultParallelism)
    for segment in source_table.between(RESTARTS):
        topic.produce(segment, source_table.replay_file_count())
    service = WindowService([MINUTE_PROCESSOR], output, work_dir)
    service.start(subscription, interval=0, wall_clock=True).shut_down()
    return _to_metric_rows(output.read(spark))


def replay_from_start_time(
    spark: SparkSession, data_dir: str, *, start_time: int = REPLAY_START
) -> DataFrame:
    """Replay the stored messages and publish all closed windows, aligned to ``start_time``."""
    config = ProcessorConfig(start_time=start_time)
    work_dir = work_folder(spark, "replay")
    replay(read_table(spark, data_dir, "ingest_messages"), config, work_dir)
    return _to_metric_rows(read_replayed(spark, work_dir))


def replay_with_fill_and_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    start_time: int = REPLAY_START,
    role: str = DEFAULT_ROLE,
) -> DataFrame:
    """Run the full batch pipeline: decode, validate, window, fill, apply policy and publish."""
    policy = RulePolicy(table_path(data_dir, "policy_rules"), role)
    config = replace(FILLING_REPLAY_PROCESSOR, start_time=start_time, policy=policy)
    work_dir = work_folder(spark, "replay")
    replay(read_table(spark, data_dir, "ingest_messages"), config, work_dir)
    return _to_masked_metric_rows(read_replayed(spark, work_dir, masked=True))


def replay_then_live(
    spark: SparkSession,
    data_dir: str,
    *,
    start_time: int = REPLAY_START,
    going_live: int = GO_LIVE_TIME,
) -> DataFrame:
    """Replay the backlog from ``start_time``, then switch to streaming on the same window grid."""
    return _replay_then_run_live(
        spark, data_dir, ProcessorConfig(start_time=start_time), going_live
    )


def replay_then_live_with_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    start_time: int = REPLAY_START,
    going_live: int = GO_LIVE_TIME,
) -> DataFrame:
    """Replay and then stream with gap filling, so idle series miss no windows at the cutover."""
    config = replace(FILLING_REPLAY_PROCESSOR, start_time=start_time)
    return _replay_then_run_live(spark, data_dir, config, going_live)


def backfill_over_live_output(
    spark: SparkSession, data_dir: str, *, start_time: int = MIDNIGHT
) -> DataFrame:
    """Store the live output, then backfill it from ``start_time`` to include late records."""
    processors = ProcessorGroup([replace(MINUTE_PROCESSOR, start_time=start_time)])
    table = WindowTable(spark, work_folder(spark, "live-windows"), period=HOURS.size)
    table.replace(
        _run_service(spark, data_dir, MINUTE_PROCESSOR).read(spark), delivery="live"
    )

    messages = read_table(spark, data_dir, "ingest_messages")
    now = latest_arrival(messages)
    table.replace(
        closed_windows(parse_records(messages), processors, now, count_late=True),
        "backfill",
    )

    outcome = change_type(
        "backfill", inserted="inserted", changed="replaced", untouched="kept"
    )
    return _to_metric_rows(table.read().withColumn("outcome", outcome), "outcome")
