"""Tests for Kafka connector options and message conversion. No broker is required."""

import time
from unittest.mock import MagicMock

from pyspark.sql.functions import lit, unix_seconds

from slicemeter import KafkaTopic, parse_records
from slicemeter.sources.topics import kafka_messages
from tests.builders import make_df, make_message, collect_tuples, make_payload

TOPIC = KafkaTopic("broker.invalid:9092", "raw", {"kafka.client.id": "test"})
COMMON_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "kafka.client.id": "test",
}

# Kafka ``timestampType`` values: CreateTime (producer) and LogAppendTime (broker).
PRODUCER, BROKER = 0, 1


def get_passed_options(reader_or_writer):
    reader_or_writer.format.assert_called_with("kafka")
    return reader_or_writer.format.return_value.options.call_args.kwargs


def test_subscribe_starts_at_latest_offset(spark):
    session = MagicMock()
    TOPIC.subscribe(session)
    assert get_passed_options(session.readStream) == COMMON_OPTIONS | {
        "subscribe": "raw",
        "startingOffsets": "latest",
    }


def test_subscribe_limit_sets_max_offsets_per_trigger(spark):
    session = MagicMock()
    TOPIC.subscribe(session, limit=500)
    assert get_passed_options(session.readStream)["maxOffsetsPerTrigger"] == "500"


def test_history_ends_at_subscription_start_timestamp(spark):
    session = MagicMock()
    TOPIC.history(session, before=12)
    TOPIC.subscribe(session, since=12)
    assert get_passed_options(session.read)["endingTimestamp"] == "12000"
    assert get_passed_options(session.readStream)["startingTimestamp"] == "12000"


def test_publish_writes_documents_to_topic():
    documents = MagicMock()
    TOPIC.publish(documents, "batch")
    assert get_passed_options(documents.write) == COMMON_OPTIONS | {"topic": "raw"}


def make_kafka_df(spark, timestamp_type, *messages):
    messages_df = make_df(spark, "ingest_messages", messages)
    kafka_df = messages_df.toDF("offset", "partition", "timestamp", "value")
    return kafka_df.withColumn("timestampType", lit(timestamp_type))


def test_kafka_rows_parse_like_stored_messages(spark):
    kafka_df = make_kafka_df(
        spark, BROKER, make_message(make_payload(5), arrived=9, message_id=4)
    )
    records = parse_records(kafka_messages(kafka_df))
    assert collect_tuples(records, "message_id", "topic_partition", "ts") == [(4, 1, 5)]


def test_future_timestamps_are_clamped_unless_set_by_broker(spark):
    start_time = int(time.time())
    next_year = int(time.time()) + 365 * 86400

    def get_arrival_times(timestamp_type):
        kafka_df = make_kafka_df(
            spark, timestamp_type, make_message([], 9), make_message([], next_year)
        )
        return [
            ts
            for (ts,) in collect_tuples(
                kafka_messages(kafka_df), unix_seconds("arrived_at")
            )
        ]

    assert get_arrival_times(BROKER) == [9, next_year]
    past_ts, clamped_ts = get_arrival_times(PRODUCER)
    assert past_ts == 9 and start_time <= clamped_ts <= time.time()
