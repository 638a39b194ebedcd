"""Windowed statistics for network-slice telemetry on Spark tables and streams."""

import sys

from pyspark import cloudpickle

from slicemeter.config import ProcessorConfig, SettingError
from slicemeter.functions.grid import WindowGrid
from slicemeter.operators.decode import parse_records, parse_rejects
from slicemeter.operators.documents import encode_documents, parse_documents
from slicemeter.operators.fill import fill_empty_windows
from slicemeter.operators.records import as_records, valid_records
from slicemeter.operators.windows import aggregate_windows, flatten_windows
from slicemeter.plans.replay import replay
from slicemeter.policy.remote import Caller, RemotePolicy
from slicemeter.policy.rules import RulePolicy
from slicemeter.sources.topics import DocumentFolder, FolderTopic, KafkaTopic
from slicemeter.streaming.callbacks import CallbackSink
from slicemeter.streaming.service import WindowService

__all__ = [
    "CallbackSink",
    "Caller",
    "DocumentFolder",
    "FolderTopic",
    "KafkaTopic",
    "ProcessorConfig",
    "RemotePolicy",
    "RulePolicy",
    "SettingError",
    "WindowGrid",
    "WindowService",
    "aggregate_windows",
    "as_records",
    "encode_documents",
    "fill_empty_windows",
    "flatten_windows",
    "parse_documents",
    "parse_records",
    "parse_rejects",
    "replay",
    "valid_records",
]

# Pickle the few executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
