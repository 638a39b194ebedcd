"""Per-window policy evaluation by an external service.

Each task opens its own connection and sends windows in small batches, so requests run in parallel
and decisions are not cached across batches. Example decision:

    {"allowed": true, "reason": null, "rule_id": null, "drop": [], "redact": [], "hash": ["dnn"]}

A window is blocked unless ``allowed`` is true. A decision may also include the ``role_name`` that
was applied, if it differs from the caller's. Failed requests are retried with backoff. If the
service remains unreachable or returns an invalid response, the batch fails and nothing is
published.
"""

import json
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial
from http.client import HTTPException
from itertools import batched
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, pandas_udf

from slicemeter.operators.documents import with_documents
from slicemeter.policy.rules import CONDITIONS, read_rules
from slicemeter.policy.verdicts import DEFAULT_ROLE, FIELD_EFFECTS, VERDICT_TYPE

# Limit the size of a rule export because it is serialized to every task.
MAX_EXPORTED_RULES = 100_000

_DECISION_MEMBERS = {"allowed", "reason", "rule_id", "role_name", *FIELD_EFFECTS}


@dataclass(frozen=True)
class Caller:
    """The identity sent with a policy request: source deployment, sink, action and role."""

    source_id: str = "slicemeter"
    sink_id: str = "kafka"
    action: str = "write"
    role_name: str = DEFAULT_ROLE


_CALLER_FIELDS = ", ".join(f"{field.name}: string" for field in fields(Caller))
_ANSWER = f"struct<caller: struct<{_CALLER_FIELDS}>, verdict: {VERDICT_TYPE}>"


class PolicyClient(Protocol):
    """Client interface for a policy decision service."""

    def decide(self, caller: Caller, windows: list[dict]) -> list[dict]:
        """Return one decision per window document, in order. An ``OSError`` is retryable."""


@dataclass(frozen=True)
class RemotePolicy:
    """A policy evaluated on the executors, using a client created by ``connect``.

    Attributes:
        caller: Identity sent with each request, or one per window size for multiple processors.
        retry_waits: Delay in seconds before each retry of a failed request.
    """

    connect: Callable[..., PolicyClient]
    caller: Caller | Mapping[int, Caller] = Caller()
    windows_per_request: int = 500
    retry_waits: Sequence[float] = (0.1, 0.4, 1.6, 6.4, 25.6)

    def judge(self, windows: DataFrame) -> DataFrame:
        """Add the service's ``verdict`` and the ``caller`` it applies to for each window."""

        def evaluate_batches(
            batches: Iterator[tuple[pd.Series, pd.Series]],
        ) -> Iterator[pd.Series]:
            client = self._patiently(self.connect)
            for sizes, documents in batches:
                responses = pd.Series(None, documents.index, dtype=object)
                for size, group in documents.groupby(sizes):
                    caller = (
                        self.caller
                        if isinstance(self.caller, Caller)
                        else self.caller[size]
                    )
                    responses[group.index] = list(self._answers(client, caller, group))
                yield responses

        policy_udf = pandas_udf(evaluate_batches, "string").asNondeterministic()
        parsed_response = from_json(
            policy_udf("window_duration_seconds", "document"),
            _ANSWER,
            {"mode": "FAILFAST"},
        )
        evaluated_df = with_documents(windows).withColumn("answer", parsed_response)
        return evaluated_df.select(*windows.columns, "answer.*")

    def _answers(
        self, client: PolicyClient, caller: Caller, documents: pd.Series
    ) -> Iterator[str]:
        identity = asdict(caller)
        for batch in batched(documents, self.windows_per_request):
            request = list(map(json.loads, batch))
            decisions = self._patiently(partial(client.decide, caller, request))
            if len(decisions) != len(request):
                raise ValueError(
                    f"{len(decisions)} decisions came for {len(request)} windows"
                )
            for decision in decisions:
                if unknown := decision.keys() - _DECISION_MEMBERS:
                    raise ValueError(
                        f"a decision asks for something unknown: {sorted(unknown)}"
                    )
                role = {"role_name": decision.get("role_name", caller.role_name)}
                verdict = decision | {"allowed": decision.get("allowed") is True}
                yield json.dumps({"caller": identity | role, "verdict": verdict})

    def _patiently[T](self, operation: Callable[[], T]) -> T:
        for delay in self.retry_waits:
            try:
                return operation()
            except (OSError, HTTPException):
                time.sleep(delay)
        return operation()


@dataclass(frozen=True)
class HttpPolicyClient:
    """A client that POSTs the caller's fields and ``windows`` as JSON and reads ``decisions``."""

    url: str
    timeout: float = 30.0

    def decide(self, caller: Caller, windows: list[dict]) -> list[dict]:
        """Request a decision for each window from the policy service."""
        body = json.dumps(asdict(caller) | {"windows": windows}).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.load(response)["decisions"]


@dataclass(frozen=True)
class ExportedPolicy:
    """A remote policy whose clients are initialized with rules from a Parquet export.

    The export is reloaded for each batch of windows, so it can be replaced without a restart.
    """

    path: str
    policy: RemotePolicy

    def judge(self, windows: DataFrame) -> DataFrame:
        """Add ``verdict`` and ``caller`` columns using the current rules."""
        rules = read_rules(windows.sparkSession, self.path).take(MAX_EXPORTED_RULES + 1)
        if len(rules) > MAX_EXPORTED_RULES:
            raise ValueError(
                f"{self.path} has too many rules for a client; RulePolicy joins them"
            )
        connect = partial(self.policy.connect, [rule.asDict() for rule in rules])
        return replace(self.policy, connect=connect).judge(windows)


@dataclass(frozen=True)
class RoleChange:
    """A role override for a source's windows that end after a given epoch second."""

    source_id: str
    after: int
    role_name: str


@dataclass
class RuleExportClient:
    """A client that evaluates exported rules locally when executors cannot reach the service."""

    rules: list[dict]
    changes: Sequence[RoleChange] = ()

    def decide(self, caller: Caller, windows: list[dict]) -> list[dict]:
        """Evaluate the rules for the caller's role against each series in the request."""
        keys = [
            (self._role(caller, window), tuple(window["tags"].items()))
            for window in windows
        ]
        decisions = {}
        for role, tags in set(keys):
            rules = [rule for rule in self.rules if rule["role_name"] == role]
            decisions[role, tags] = self._decision(rules, dict(tags)) | {
                "role_name": role
            }
        return [decisions[key] for key in keys]

    def _role(self, caller: Caller, window: dict) -> str:
        for change in sorted(self.changes, key=lambda change: -change.after):
            if (
                change.source_id == caller.source_id
                and window["window_end"] > change.after
            ):
                return change.role_name
        return caller.role_name

    @staticmethod
    def _decision(rules: list[dict], tags: dict[str, str]) -> dict:
        fields_by_effect: dict[str, list[str]] = {
            effect: [] for effect in FIELD_EFFECTS
        }
        for rule in sorted(rules, key=lambda rule: rule["rule_id"]):
            if any(
                rule[name] not in (None, tags.get(tag))
                for tag, name in CONDITIONS.items()
            ):
                continue
            if rule["effect"] not in fields_by_effect:
                rule_id = rule["rule_id"]
                return {
                    "allowed": False,
                    "reason": f"denied by rule {rule_id}",
                    "rule_id": rule_id,
                }
            if rule["field_name"] is not None:
                fields_by_effect[rule["effect"]].append(rule["field_name"])
        return {"allowed": True, **fields_by_effect}
