"""End-to-end tests from raw messages to published windows, with hand-computed expected results."""

import pytest

from slicemeter import ProcessorConfig, parse_records
from slicemeter.config import ProcessorGroup
from slicemeter.plans.publish import closed_windows, with_filled_windows
from tests.builders import make_df, make_message, collect_tuples, make_payload

ZERO_FILL_CONFIG = {"strategy": "ZERO_FILL"}


def make_payloads(*timestamps):
    return [make_payload(ts) for ts in timestamps]


# Each case is (config overrides, records, current time, expected (window_end, sample_count) rows).
# The window size is ten seconds unless overridden.
EXAMPLES = {
    "no input": (ZERO_FILL_CONFIG, [], 30, []),
    "a bound belongs to the later window": ({}, make_payloads(10), 20, [(20, 1)]),
    "order of arrival plays no role": (
        {},
        make_payloads(15, 5),
        20,
        [(10, 1), (20, 1)],
    ),
    "an open window is held back": ({}, make_payloads(5, 15), 19, [(10, 1)]),
    "text time": (
        {"size": 60},
        make_payloads("2020-01-01T00:00:05Z"),
        1577836860,
        [(1577836860, 1)],
    ),
    "required tags": (
        {},
        [make_payload(5, dnn=None), make_payload(5, snssai_sst=None)],
        10,
        [],
    ),
    "events are apart": (
        {},
        [make_payload(5, event="A"), make_payload(5, event="B")],
        10,
        [(10, 1), (10, 1)],
    ),
    "a number and its digits are one tag": (
        {},
        [make_payload(5, snssai_sst=sst) for sst in (1, "1", "")],
        10,
        [(10, 1), (10, 2)],
    ),
    "warming up": (
        {"size": 30, "slide": 10},
        make_payloads(5, 15, 25),
        30,
        [(10, 1), (20, 2), (30, 3)],
    ),
    "sliding on": (
        {"size": 20, "slide": 10},
        make_payloads(5, 15, 25),
        30,
        [(10, 1), (20, 2), (30, 2)],
    ),
    "uneven slide": (
        {"size": 25, "slide": 10},
        make_payloads(105),
        150,
        [(110, 1), (120, 1), (130, 1)],
    ),
    "no expiry without a TTL": (
        ZERO_FILL_CONFIG,
        make_payloads(5),
        30,
        [(10, 1), (20, 0), (30, 0)],
    ),
    "expiry keeps the last window": ({"ttl": 10}, make_payloads(5), 30, [(10, 1)]),
    "reports renew the TTL": (
        ZERO_FILL_CONFIG | {"ttl": 10},
        make_payloads(5, 15),
        90,
        [(10, 1), (20, 1), (30, 0)],
    ),
    "revival": (
        ZERO_FILL_CONFIG | {"ttl": 10},
        make_payloads(5, 55),
        80,
        [(10, 1), (20, 0), (60, 1), (70, 0)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_publishes_expected_windows(spark, name):
    overrides, records, now, expected = EXAMPLES[name]
    processors = ProcessorGroup(
        [ProcessorConfig(**{"size": 10, "lateness": 0} | overrides)]
    )
    records_df = parse_records(
        make_df(spark, "ingest_messages", [make_message(records)])
    )
    windows_df = with_filled_windows(
        closed_windows(records_df, processors, now, count_late=True), processors, now
    )
    assert collect_tuples(windows_df, "window_end", "sample_count") == expected
