"""Final steps of every run: gap filling, policy enforcement and JSON encoding."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from slicemeter.config import ProcessorGroup
from slicemeter.operators.documents import encode_documents
from slicemeter.operators.fill import fill_empty_windows
from slicemeter.operators.shared_panes import aggregate_fleet
from slicemeter.operators.windows import aggregate_windows
from slicemeter.policy.verdicts import Policy, enforce
from slicemeter.session import staged

Writer = Callable[[DataFrame], object]

# Materializes a DataFrame for reuse: ``staged`` for any size, ``cached`` for a micro-batch.
Materializer = Callable[[DataFrame], AbstractContextManager[DataFrame]]


def closed_windows(
    records: DataFrame, processors: ProcessorGroup, now: int, *, count_late: bool
) -> DataFrame:
    """Return each processor's non-empty windows whose grace period expired by epoch second ``now``.

    Replays set ``count_late`` to include late records; otherwise records count as in a live run.
    """
    if len(processors.configs) > 1:
        return aggregate_fleet(records, processors, now, count_late=count_late)
    return aggregate_windows(
        processors.fan_out(records),
        processors.grid,
        lateness=None if count_late else processors.lateness,
        until=processors.setting(lambda config: now - config.lateness),
        keys=ProcessorGroup.KEYS,
    )


def with_filled_windows(
    windows: DataFrame,
    processors: ProcessorGroup,
    now: int,
    *,
    only_empty: bool = False
) -> DataFrame:
    """Add the empty windows due by ``now`` under each processor's fill strategy and TTL.

    If ``only_empty`` is set, the input windows are excluded from the result.
    """
    if not processors.fills and not only_empty:
        return windows.drop("last_ts")
    return fill_empty_windows(
        windows,
        processors.grid,
        until=processors.setting(
            lambda config: now - config.lateness if config.fills else 0
        ),
        strategy=processors.strategy,
        ttl=processors.setting(lambda config: config.ttl),
        keys=ProcessorGroup.KEYS,
        only_empty=only_empty,
    )


def publish_windows(
    windows: DataFrame,
    policy: Policy | None,
    send_documents: Writer,
    log_verdicts: Writer,
    materialize: Materializer = staged,
    log_windows: Writer = lambda _windows: None,
) -> None:
    """Publish the windows allowed by the policy as JSON in a ``value`` column.

    ``log_verdicts`` receives all evaluated windows first, so a policy failure publishes nothing.
    ``log_windows`` receives all windows after publishing, read from the still-materialized result.
    """
    if policy is None:
        send_documents(encode_documents(windows))
        log_windows(windows)
        return
    with materialize(policy.judge(windows)) as evaluated_df:
        log_verdicts(evaluated_df)
        send_documents(encode_documents(enforce(evaluated_df)))
        log_windows(evaluated_df.select(*windows.columns))
