"""Tests for message decoding. The corrupt payloads are synthetic."""

import json

from slicemeter.operators import decode
from tests.builders import (
    collect_dicts,
    make_df,
    make_message,
    collect_tuples,
    make_payload,
)


def messages(spark, payloads):
    rows = [
        make_message(payload, message_id=index)
        for index, payload in enumerate(payloads)
    ]
    return make_df(spark, "ingest_messages", rows)


def test_classifies_payload_shapes(spark):
    cases = {
        None: ("malformed", 0, 0),
        b"": ("malformed", 0, 0),
        b" \n": ("malformed", 0, 0),
        b'{"a": 1': ("malformed", 0, 0),
        b'{"a": NaN}': ("malformed", 0, 0),
        b"[-Infinity]": ("malformed", 0, 0),
        b'{"a": "caf\xe9"}': ("malformed", 0, 0),
        b"404 not found": ("malformed", 0, 0),
        b"{} {}": ("malformed", 0, 0),
        b'{"a": 1}}, "b": 2}': ("malformed", 0, 0),
        b"{'a': 1}": ("malformed", 0, 0),
        b"[1,]": ("malformed", 0, 0),
        b"[" * 5000: ("malformed", 0, 0),
        b"null": ("scalar", 1, 0),
        b'"[{}]"': ("scalar", 1, 0),
        b"\n\t{ }\r\n": ("object", 1, 1),
        b"[]": ("array", 0, 0),
        b'[{}, [{}], null, 3, {"event": []}]': ("array", 5, 2),
    }
    rows = collect_dicts(decode.describe_messages(messages(spark, cases)), "message_id")
    actual = [(row["shape"], row["element_count"], row["object_count"]) for row in rows]
    assert dict(zip(cases, actual, strict=True)) == cases
    assert [row["payload_bytes"] for row in rows] == [len(p or b"") for p in cases]


def test_classifies_and_parses_timestamp_formats(spark):
    cases = [
        (1577836805, "epoch", 1577836805),
        (59.999, "epoch", 59),
        (0, "epoch", 0),
        (9223372036854775000, "epoch", 9223372036854775000),
        (2**63 - 1, "epoch", 2**63 - 1),
        (1.5e18, "epoch", 1_500_000_000_000_000_000),
        ("2020-01-01T00:00:05Z", "iso_zoned", 1577836805),
        ("2020-01-01T01:00:05+01:00", "iso_zoned", 1577836805),
        ("2020-01-01T01:00:05+0100", "iso_zoned", 1577836805),
        ("2020-01-01T01:00+01", "iso_zoned", 1577836800),
        ("2019-12-31 20:30:05,9999999999-03:30", "iso_zoned", 1577836805),
        ("1969-12-31T23:00:00-01:00", "iso_zoned", 0),
        ("2020-01-01 00:00:05.9", "iso_plain", 1577836805),
        ("2025-03-09T02:30:00", "iso_plain", 1741487400),
        ("2020-02-29", "iso_plain", 1582934400),
        (None, "missing", None),
    ]
    invalid = [
        -0.5,
        1e30,
        2**63,
        2.0**63,
        True,
        [5],
        {"seconds": 5},
        "",
        "2020",
        "1577836805",
        "10:00:00",
    ]
    invalid += [
        "2021-02-29",
        "2020-01-01T25:00:00",
        "2020-01-01T",
        "2020-01-01Z",
        "2020-1-1",
    ]
    invalid += [
        "2020-01-01T00:00:05 UTC",
        "2020-01-01\n",
        " 2020-01-01",
        "1969-12-31T23:59:59.9Z",
    ]
    cases += [(value, "invalid", None) for value in invalid]
    timestamps_df = decode.describe_timestamps(
        messages(spark, [[make_payload(case[0]) for case in cases]])
    )
    actual = collect_tuples(timestamps_df, "element_index", "time_form", "ts")
    assert [
        (cases[index][0], time_format, ts) for index, time_format, ts in actual
    ] == cases


def test_rejects_only_invalid_elements_with_first_failure_reason(spark):
    elements = [
        make_payload(5),
        7,
        make_payload("never", dnn=None),
        {"tags": "none", "timestamp": 5},
        make_payload("never"),
        {"tags": {"snssai_sst": 1, "dnn": "x"}},
        make_payload(6),
    ]
    messages_df = messages(spark, [elements, b"[]", b"oops"])
    assert collect_tuples(decode.parse_records(messages_df), "element_index", "ts") == [
        (0, 5),
        (6, 6),
    ]
    rejects_df = decode.parse_rejects(messages_df)
    assert collect_tuples(rejects_df, "message_id", "element_index", "reason") == [
        (0, 1, "not_an_object"),
        (0, 2, "missing_required_tag"),
        (0, 3, "missing_required_tag"),
        (0, 4, "bad_timestamp"),
        (0, 5, "bad_timestamp"),
        (2, 0, "malformed_json"),
    ]
    assert set(collect_tuples(rejects_df, "payload")) == {
        (json.dumps(elements).encode(),),
        (b"oops",),
    }


def test_casts_tags_to_strings_and_defaults_optional_tags_to_empty(spark):
    elements = [
        make_payload(1, snssai_sst=0, snssai_sd=None, dnn="", event=None),
        {"tags": {"snssai_sst": 10**20, "dnn": " Web ", "site": "x"}, "timestamp": 2},
        make_payload(3, snssai_sst="01", snssai_sd=1, dnn="網", event="null"),
    ]
    records_df = decode.parse_records(messages(spark, [elements]))
    assert collect_tuples(
        records_df, "ts", "snssai_sst", "snssai_sd", "dnn", "event"
    ) == [
        (1, "0", "", "", ""),
        (2, str(10**20), "", " Web ", ""),
        (3, "01", "1", "網", "null"),
    ]


def test_keeps_only_finite_numeric_and_boolean_metrics(spark):
    raw_metrics = {
        "on": True,
        "off": False,
        "n": 3,
        "°": 0.1,
        "text": "12",
        "none": None,
        "list": [1],
        "map": {},
    }
    overflow_payload = (
        json.dumps(make_payload(4, {"a": 1, "b": "?"})).replace('"?"', "1e999").encode()
    )
    messages_df = messages(
        spark,
        [
            make_payload(1, raw_metrics),
            make_payload(2, [1.0]),
            make_payload(3, "broken"),
            overflow_payload,
        ],
    )
    assert [
        row["metrics"] for row in collect_dicts(decode.parse_records(messages_df), "ts")
    ] == [
        {"on": 1.0, "off": 0.0, "n": 3.0, "°": 0.1},
        None,
        None,
        {"a": 1.0},
    ]


def test_exceeding_json_parser_limits_rejects_entire_message(spark):
    def with_valid_record(element):
        return f"[{json.dumps(make_payload(5))}, {element}]".encode()

    within_limits = ["[" * 990 + "]" * 990, f'{{"{"k" * 50_000}": 1}}', "1" * 1000]
    over_limits = ["[" * 1100 + "]" * 1100, f'{{"{"k" * 60_000}": 1}}', "1" * 1100]
    messages_df = messages(spark, map(with_valid_record, within_limits + over_limits))
    assert collect_tuples(decode.parse_records(messages_df), "message_id") == [
        (0,),
        (1,),
        (2,),
    ]
    malformed_df = decode.parse_rejects(messages_df).filter("reason = 'malformed_json'")
    assert collect_tuples(malformed_df, "message_id") == [(3,), (4,), (5,)]


def test_integer_tags_preserve_up_to_38_digits(spark):
    tags = [int("1" * 38), int("1" * 40)]
    records_df = decode.parse_records(
        messages(spark, [make_payload(5, dnn=tag) for tag in tags])
    )
    assert collect_tuples(records_df, "message_id", "dnn") == [
        (0, "1" * 38),
        (1, "1.1111111111111112E39"),
    ]
