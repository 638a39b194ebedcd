"""Delivery of closed windows to user-defined callbacks.

A callback receives one window as a dict in the published format. It runs on the executors and is
called again if a task or batch is retried. Its return value is a receipt. Receipts are committed
with their batch, so the ledger has one per window regardless of retries.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from slicemeter.functions.grid import WindowGrid
from slicemeter.operators.documents import encode_documents
from slicemeter.operators.windows import nest_windows
from slicemeter.sources.store import append_delivery
from slicemeter.sources.topics import DocumentSink
from slicemeter.streaming.runner import StreamRunner
from slicemeter.streaming.windows import aggregate_with_arrival_watermark


@dataclass(frozen=True)
class Ledger:
    """The path and schema of the table that stores a callback's receipts."""

    path: str
    schema: str


@dataclass(frozen=True)
class CallbackSink:
    """A sink that invokes a callback for each window. The default callback is ``print``."""

    callback: Callable[[dict], dict | None] = print
    ledger: Ledger | None = None

    def publish(self, documents: DataFrame, delivery_id: str) -> None:
        """Invoke the callback for each window unless this delivery is already in the ledger."""
        callback = self.callback
        schema = StructType.fromDDL(self.ledger.schema if self.ledger else "unused int")
        receipt_schema = to_arrow_schema(schema) if self.ledger else None

        def apply_callback(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [
                    callback(json.loads(text)) for text in batch["value"].to_pylist()
                ]
                if receipt_schema is not None:
                    receipts = [result for result in results if result is not None]
                    yield pa.RecordBatch.from_pylist(receipts, receipt_schema)

        receipts_df = documents.mapInArrow(apply_callback, schema)
        if self.ledger is None:
            receipts_df.write.format("noop").mode("append").save()
        else:
            append_delivery(receipts_df, self.ledger.path, delivery_id)


def deliver_windows(
    records: DataFrame,
    grid: WindowGrid,
    lateness: int,
    runner: StreamRunner,
    sink: DocumentSink | None = None,
) -> StreamingQuery:
    """Publish each window of a watermarked stream to ``sink`` as it closes (default: print it)."""
    sink = sink or CallbackSink()

    def publish_batch(batch_df: DataFrame, delivery_id: str) -> None:
        sink.publish(encode_documents(nest_windows(batch_df, grid.size)), delivery_id)

    return runner.for_each_batch(
        aggregate_with_arrival_watermark(records, grid, lateness), publish_batch
    )
