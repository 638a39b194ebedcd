"""Small edge-case tables for tests. All data, including the corrupt payloads, is synthetic.

Timestamps are sampled from a coarse grid so that records often fall exactly on a window boundary
and arrive exactly at its lateness deadline.
"""

import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from tests.builders import (
    TAGS,
    document,
    make_message,
    to_micros,
    record,
    make_rule,
    make_stats,
    make_payload,
    write_table,
)

MIDNIGHT = 1741564800
NAN, INFINITY = float("nan"), float("inf")

_SERIES_TAG_OVERRIDES = [
    *[{}] * 8,
    {"event": "RADIO_SIGNAL"},
    {"event": "SESSION_USAGE"},
    {"event": None, "snssai_sd": None},
    {"event": "", "snssai_sd": ""},
    {"dnn": "Broadband ", "snssai_sd": "A1F0"},
    {"dnn": "caf\u00e9"},
    {"dnn": "cafe\u0301"},
    {"dnn": 'say "hi"\n\\ \U0001f4e1', "snssai_sst": "2"},
    {"snssai_sst": "", "event": "RADIO_SIGNAL"},
    {"snssai_sst": "3", "snssai_sd": "1"},
    {"snssai_sst": "3", "snssai_sd": "2"},
    {"snssai_sst": None},
    {"dnn": None},
]
_METRIC_NAMES = (
    "down_mbps",
    "up_mbps",
    "delay_ms",
    "loss_pct",
    "rsrp_dbm",
    "dnn",
    'a.b "c"',
    "°C",
    "",
)
_EDGE_CASE_TIMESTAMPS = (
    None,
    -1,
    0,
    59,
    130,
    MIDNIGHT * 1000,
    MIDNIGHT * 1_000_000,
    MIDNIGHT + 9_000_000,
)
_CORRUPT_PAYLOADS = (
    None,
    b"",
    b" ",
    b"[]",
    b"null",
    b"7",
    b"[[], 1, null]",
    b'{"tags": {',
    b"\xff{}",
)


def write_edge_case_tables(data_dir: Path, seed: int = 5) -> None:
    """Write all edge-case tables to the data directory."""
    rng = random.Random(seed)
    write_table(data_dir, "measurements", _generate_measurements(rng))
    write_table(data_dir, "ingest_messages", _generate_messages(rng))
    write_table(data_dir, "window_archive", _generate_archive(rng))
    write_table(data_dir, "window_labels", _generate_labels(rng))
    write_table(data_dir, "watermark_ticks", _generate_ticks(rng))
    write_table(data_dir, "policy_rules", _POLICY_RULES)
    write_table(data_dir, "processor_settings", _PROCESSOR_CONFIGS)
    write_table(data_dir, "events", _generate_events(rng))


def _generate_timestamps(rng: random.Random) -> tuple[int | None, float]:
    """Return a random (event time, arrival time) pair."""
    base_ts = rng.choice(
        [MIDNIGHT - 7200, MIDNIGHT - 3600, *[MIDNIGHT] * 3, MIDNIGHT + 3600]
    )
    ts = base_ts + rng.randrange(-60, 60) * 10 + rng.choice([0, 0, 0, -1, 7])
    delay = rng.choice([0, 0, 0.5, 10, 19.999999, 20, 30, 70, 400, -45])
    return rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.04 else ts, ts + delay


def _generate_metrics(rng: random.Random, edge_case_values: list) -> dict | None:
    values = {
        name: round(rng.uniform(1, 90), 3)
        for name in _METRIC_NAMES
        if rng.random() < 0.5
    }
    values |= {"counter": 1e12 + rng.randrange(10**7), "constant": 0.1}
    values[rng.choice(_METRIC_NAMES)] = rng.choice(edge_case_values)
    return rng.choice([None, {}, {"only": edge_case_values[0]}, *[values] * 12])


def _generate_measurements(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in range(900):
        ts, arrival_ts = _generate_timestamps(rng)
        columns = {"record_id": record_id, "device_id": rng.choice([None, *range(40)])}
        columns |= rng.choice(_SERIES_TAG_OVERRIDES)
        metrics = _generate_metrics(
            rng, [None, NAN, INFINITY, -INFINITY, 5000.25, -3.5]
        )
        rows += [record(ts, metrics, arrival_ts, **columns)] * rng.choice(
            [1] * 12 + [3]
        )
        if rng.random() < 0.1:
            rows.append(
                record(
                    ts,
                    {"resent": 1.0},
                    arrival_ts + rng.choice([-1, 1, 600]),
                    **columns,
                )
            )
    # The latest arrival time deliberately belongs to an invalid record.
    rows.append(record(None, arrived=MIDNIGHT + 4820, record_id=-1))
    rng.shuffle(rows)
    return rows


def _randomize_timestamp_format(rng: random.Random, ts: int | None) -> object:
    if ts is None or not 0 <= ts < 2 * MIDNIGHT:
        return ts
    dt = datetime.fromtimestamp(ts, UTC)
    variants = [
        ts + 0.75,
        dt.strftime("%Y-%m-%dT%H:%M:%S,5Z"),
        dt.strftime("%Y-%m-%d %H:%M:%S"),
        dt.astimezone(timezone(-timedelta(hours=3, minutes=30))).isoformat(),
    ]
    return rng.choice(
        [*[ts] * 12, *variants * 2, str(ts), "2025-02-30T00:00:00Z", True]
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for message_id in range(600):
        ts, arrival_ts = _generate_timestamps(rng)
        records = [
            make_payload(
                _randomize_timestamp_format(rng, ts),
                _generate_metrics(rng, [None, "12", True, [1], {"x": 1}]),
                **tags,
            )
            for tags in rng.choices(
                [*_SERIES_TAG_OVERRIDES, {"snssai_sst": 3, "snssai_sd": 1}], k=2
            )
        ]
        malformed = [
            rng.choice(_CORRUPT_PAYLOADS),
            make_payload(ts, {"x": NAN}),
            make_payload(ts, "none"),
            {"tags": 1},
        ]
        payload = rng.choice(
            [*[records[0]] * 12, records, [records[0], "x", records[1]], *malformed]
        )
        rows.append(make_message(payload, arrival_ts, message_id))
    rows.append(make_message(b"gateway down", MIDNIGHT + 4820, 600))
    rng.shuffle(rows)
    return rows


def _generate_archive(rng: random.Random) -> list[dict]:
    invalid_stats = [
        None,
        make_stats(None, None, None, None, 0),
        make_stats(1.0, None, None, None, 0),
        make_stats(2.0, 3.0, 1.0, 0.5, 2),
        make_stats(2.0, 1.0, 3.0, None, 2),
        make_stats(NAN, 1.0, 3.0, 1.0, 2),
        make_stats(2.0, 1.0, 3.0, -1.0, 2),
        make_stats(2.0, 1.0, 3.0, 1.0, None),
        make_stats(2.0, 1.0, 3.0, 1.0, -2),
    ]
    rows = []
    for doc_id in range(250):
        means = {
            "delay_ms": rng.uniform(5, 50),
            "dnn": 4.0,
            "counter": 1e12 + rng.randrange(10**7),
        }
        metrics = {
            name: make_stats(mean, mean - 2, mean + 2, 1.5, rng.randint(1, 5))
            for name, mean in means.items()
        }
        if rng.random() < 0.3:
            metrics["up_mbps"] = rng.choice(invalid_stats)
        window_end = rng.choice(
            [30, MIDNIGHT - 3600, MIDNIGHT - 60, MIDNIGHT, MIDNIGHT + 60]
        )
        columns = rng.choice(_SERIES_TAG_OVERRIDES) | rng.choice(
            [*[{}] * 9, {"window_start": 5}]
        )
        content = rng.choice([0, -1, *[5] * 8]), rng.choice([None, {}, *[metrics] * 8])
        row = document(
            doc_id, window_end, *content, size=rng.choice([60, 60, 300]), **columns
        )
        rows += [row] * rng.choice([1] * 8 + [2])
    return rows


def _generate_labels(rng: random.Random) -> list[dict]:
    return [
        {
            "label_id": label_id,
            **TAGS | rng.choice(_SERIES_TAG_OVERRIDES),
            "window_end": MIDNIGHT + 60 * rng.randrange(-12, 12),
            "degraded": rng.choice([True, False, False, None]),
        }
        for label_id in range(120)
    ]


def _generate_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(80):
        jittered_ts = MIDNIGHT - 600 + 15 * i + rng.randrange(-6, 6) * 10
        tick_ts = rng.choice([None, 0, 45, *[jittered_ts] * 5])
        processor_id = rng.choice([1, 2, 3, 4, 7, 99])
        rows.append(
            {
                "tick_id": (i - 9) * 20_000,
                "processor_id": processor_id,
                "tick_ts": tick_ts,
            }
        )
    return rows


def _generate_events(rng: random.Random) -> list[dict]:
    props = [
        None,
        "",
        "[1]",
        "5",
        "{",
        "{}",
        '{"k": 2, "on": true, "s": "3", "n": null, "a.b": 1.5}',
    ]
    return [
        {
            "event_id": i // 2,
            "ts": rng.choice(
                [
                    None,
                    -1,
                    0,
                    to_micros(MIDNIGHT) - 1,
                    to_micros(MIDNIGHT),
                    to_micros(MIDNIGHT - 77400),
                ]
            ),
            "event_type": rng.choice([None, "", "click", "Click"]),
            "value": rng.choice([None, NAN, 1.5, 40.0]),
            "props": rng.choice(props),
        }
        for i in range(90)
    ]


_POLICY_RULES = [
    make_rule(9, "deny", sst=""),
    make_rule(4, "Drop", "delay_ms", sst="", event="RADIO_SIGNAL"),
    make_rule(5, "drop", "snssai_sd", sst="3"),
    make_rule(6, "hash", "snssai_sd"),
    make_rule(7, "hash", "snssai_sd"),
    make_rule(8, "redact", "dnn", sst="2"),
    make_rule(10, "hash", "dnn", sd="00a1f0"),
    make_rule(11, "drop", None),
    make_rule(12, "drop", "sample_count"),
    make_rule(13, "drop", "constant"),
    make_rule(14, "redact", "constant"),
    make_rule(15, "redact", 'a.b "c"', event=""),
    make_rule(16, "deny", role="Suspended"),
    make_rule(17, "redact", "event", role="Partner/EU = 100%"),
    make_rule(18, "hash", "up_mbps", role="Partner/EU = 100%"),
    make_rule(19, "deny", role="", dnn="broadband"),
    make_rule(20, "deny", role="007", dnn="nowhere"),
]

_PROCESSOR_CONFIGS = [
    {"processor_id": 1},
    {"processor_id": 2, "window_duration": 300, "empty_window_strategy": "zero_Fill"},
    {
        "processor_id": 3,
        "window_duration": 70,
        "slide_interval": 30,
        "allowed_lateness": 0,
    }
    | {
        "empty_window_strategy": "ZERO_FILL",
        "group_ttl_seconds": 200,
        "start_time": MIDNIGHT - 3,
    },
    {"processor_id": 4, "window_duration": 40_000, "slide_interval": 1000},
    {"processor_id": 5, "empty_window_strategy": "ZERO_FILL", "group_ttl_seconds": 0},
    {
        "processor_id": 6,
        "empty_window_strategy": "interpolate",
        "allowed_lateness": -20,
    },
    {"processor_id": 7, "window_duration": 0},
    {"processor_id": 8, "slide_interval": 61, "start_time": 0},
    {"processor_id": 9, "start_time": 2 * MIDNIGHT},
]
