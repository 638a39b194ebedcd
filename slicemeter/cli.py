"""Command-line interface. Settings are validated before Spark starts."""

import argparse
import logging
import signal
import threading
import time
from collections.abc import Sequence
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from slicemeter import schemas
from slicemeter.config import DEFAULT_LATENESS, DEFAULT_SIZE, ProcessorConfig
from slicemeter.plans.batch import store_record_windows
from slicemeter.plans.replay import replay
from slicemeter.policy.remote import Caller, HttpPolicyClient, RemotePolicy
from slicemeter.policy.rules import RulePolicy
from slicemeter.policy.verdicts import DEFAULT_ROLE, Policy
from slicemeter.queries import catalog
from slicemeter.session import build_session
from slicemeter.sources.store import save_table
from slicemeter.sources.tables import StoredTable
from slicemeter.sources.topics import (
    INPUT_TOPIC,
    OUTPUT_TOPIC,
    DocumentFolder,
    DocumentSink,
    FolderTopic,
    KafkaTopic,
)
from slicemeter.streaming.callbacks import CallbackSink
from slicemeter.streaming.service import RunningService, WindowService

logger = logging.getLogger(__name__)

_SETTINGS = ("size", "slide", "start_time", "lateness", "strategy", "ttl")
_ADDRESS_HELP = "a folder, or kafka://HOST:PORT[/TOPIC]"
_REPEATABLE_OPTION_KWARGS = {"action": "append", "default": [], "metavar": "NAME=VALUE"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        _list_jobs()
        return
    settings = {
        name: value for name, value in vars(arguments).items() if name in _SETTINGS
    }
    try:
        config = ProcessorConfig(**settings, policy=_policy(arguments))
        if arguments.command == "job":
            arguments.job_settings = catalog.parse_settings(
                arguments.job, arguments.set
            )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.run(spark or build_session(), arguments, config)


def _build_parser() -> argparse.ArgumentParser:
    grid = argparse.ArgumentParser(add_help=False)
    grid.add_argument(
        "--size", type=int, default=DEFAULT_SIZE, help="window length in seconds"
    )
    grid.add_argument(
        "--slide", type=int, help="seconds between window ends (default: the size)"
    )
    grid.add_argument(
        "--start-time", type=int, help="epoch second from which windows are counted"
    )

    processor = argparse.ArgumentParser(add_help=False, parents=[grid])
    processor.add_argument(
        "--lateness", type=int, default=DEFAULT_LATENESS, help="grace period"
    )
    processor.add_argument(
        "--strategy", default="SKIP", help="empty windows: SKIP or ZERO_FILL"
    )
    processor.add_argument(
        "--ttl", type=int, help="seconds of silence until a series is forgotten"
    )
    processor.add_argument(
        "--role", default=DEFAULT_ROLE, help="the role whose policy applies"
    )
    processor.add_argument(
        "--source-id", default=Caller.source_id, help="this deployment's name"
    )
    processor.add_argument(
        "--sink-id", default=Caller.sink_id, help="the name of its destination"
    )
    policy = processor.add_mutually_exclusive_group()
    policy.add_argument(
        "--policy-rules", help="switch the policy on, with this table of rules"
    )
    policy.add_argument(
        "--policy-url", help="switch the policy on, asking this service"
    )

    parser = argparse.ArgumentParser(prog="slicemeter")
    parser.set_defaults(policy_rules=None, policy_url=None)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    serve = commands.add_parser(
        "serve", parents=[processor], help="run the live service"
    )
    serve.add_argument("--input", required=True, help=_ADDRESS_HELP)
    serve.add_argument("--output", help=f"{_ADDRESS_HELP} (default: print the windows)")
    serve.add_argument(
        "--state", required=True, help="shared folder for checkpoints and logs"
    )
    serve.add_argument(
        "--interval", type=float, default=5, help="seconds between micro-batches"
    )
    serve.add_argument(
        "--disorder", type=int, default=2, help="seconds that partitions may lag"
    )
    serve.add_argument(
        "--read-limit", type=int, help="messages or files per micro-batch"
    )
    serve.add_argument(
        "--drain", action="store_true", help="stop when the input is exhausted"
    )
    serve.add_argument(
        "--kafka",
        type=_parse_assignment,
        **_REPEATABLE_OPTION_KWARGS,
        help="a Kafka client property",
    )
    serve.set_defaults(run=_run_serve_command)

    backfill = commands.add_parser(
        "replay", parents=[processor], help="backfill stored messages"
    )
    backfill.add_argument(
        "--messages", required=True, help="Parquet table of raw messages"
    )
    backfill.add_argument(
        "--output", required=True, help="folder for documents and logs"
    )
    backfill.add_argument(
        "--now", type=int, help="epoch second (default: the latest arrival)"
    )
    backfill.set_defaults(run=_run_replay_command)

    windows = commands.add_parser(
        "windows", parents=[grid], help="window structured records"
    )
    windows.add_argument("--records", required=True, help="Parquet table of records")
    windows.add_argument(
        "--output", required=True, help="folder for the table of windows"
    )
    windows.set_defaults(run=_run_windows_command)

    job = commands.add_parser("job", help="run one of the ready-made jobs")
    job.add_argument("job", type=_find_job, help="such as analysis.lateness_what_if")
    job.add_argument("--data", required=True, help="folder with the Parquet tables")
    job.add_argument(
        "--output", help="folder for the result (default: show its first rows)"
    )
    job.add_argument(
        "--set",
        type=_parse_assignment,
        **_REPEATABLE_OPTION_KWARGS,
        help="one of the job's settings",
    )
    job.set_defaults(run=_run_job_command)

    commands.add_parser("jobs", help="list the ready-made jobs and their settings")
    return parser


def _policy(arguments: argparse.Namespace) -> Policy | None:
    if arguments.policy_rules is not None:
        return RulePolicy(arguments.policy_rules, arguments.role)
    if arguments.policy_url is not None:
        caller = Caller(
            arguments.source_id, arguments.sink_id, role_name=arguments.role
        )
        return RemotePolicy(partial(HttpPolicyClient, arguments.policy_url), caller)
    return None


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _parse_kafka_topic(
    address: str, default_topic: str, options: dict[str, str]
) -> KafkaTopic | None:
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return None
    return KafkaTopic(parts.netloc, parts.path.strip("/") or default_topic, options)


def _sink(address: str | None, kafka_options: dict[str, str]) -> DocumentSink:
    if address is None:
        return CallbackSink()
    return _parse_kafka_topic(address, OUTPUT_TOPIC, kafka_options) or DocumentFolder(
        address
    )


def _find_job(name: str) -> catalog.Job:
    jobs = catalog.all_jobs()
    if name not in jobs:
        raise argparse.ArgumentTypeError(
            f"there is no job called {name}; 'jobs' lists them"
        )
    return jobs[name]


def _run_serve_command(
    spark: SparkSession, arguments: argparse.Namespace, config: ProcessorConfig
) -> None:
    logger.info("serving %s", config)
    options = {f"kafka.{name}": value for name, value in arguments.kafka}
    topic = _parse_kafka_topic(arguments.input, INPUT_TOPIC, options) or FolderTopic(
        arguments.input
    )
    sink = _sink(arguments.output, options)
    service = WindowService([config], sink, arguments.state, full_journal=True)
    cutover_time = None
    if config.start_time is not None:
        cutover_time = service.switch_time(spark, int(time.time()) - arguments.disorder)
        service.catch_up(topic.history(spark, cutover_time), cutover_time)
    limit = (
        arguments.read_limit
        or spark.sparkContext.defaultParallelism * topic.LIMIT_PER_CORE
    )
    if arguments.drain and isinstance(topic, KafkaTopic):
        # In drain mode, time advances with the latest message read, so no partition may lag.
        limit = None
    messages = topic.subscribe(spark, cutover_time, limit)
    if arguments.drain:
        service.start(messages, disorder=arguments.disorder).wait()
        return
    _run_until_signalled(
        service.start(
            messages,
            interval=arguments.interval,
            disorder=arguments.disorder,
            wall_clock=True,
        )
    )


def _run_until_signalled(service: RunningService) -> None:
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    while service.is_active:
        if stop_requested.wait(1):
            logger.info("publishing the windows that are due, then stopping")
            service.shut_down()
            return
    service.wait()


def _run_replay_command(
    spark: SparkSession, arguments: argparse.Namespace, config: ProcessorConfig
) -> None:
    messages = StoredTable(
        spark, arguments.messages, schemas.MESSAGES, costly_rows=True
    ).read()
    replay(messages, config, arguments.output, arguments.now)


def _run_windows_command(
    spark: SparkSession, arguments: argparse.Namespace, config: ProcessorConfig
) -> None:
    records = StoredTable(spark, arguments.records, schemas.RECORDS).read()
    store_record_windows(records, config.grid, arguments.output)


def _run_job_command(
    spark: SparkSession, arguments: argparse.Namespace, _config: ProcessorConfig
) -> None:
    result = arguments.job(spark, arguments.data, **arguments.job_settings)
    if arguments.output is None:
        result.show(truncate=False)
    else:
        save_table(result, arguments.output)


def _list_jobs() -> None:
    for name, job in catalog.all_jobs().items():
        settings = (
            catalog.format_setting(*item)
            for item in catalog.default_settings(job).items()
        )
        print(name, *settings)
        print(f"    {job.__doc__.splitlines()[0]}")
