"""Store token ids as Arrow IPC files of fixed-length sequences for zero-copy reads in training.

A folder contains ``part-*.arrow`` files and a Parquet ``manifest`` listing them in order. Each file
is an Arrow stream with a footer. Batches have a fixed size, so a sequence's batch and row can be
computed from its index. The columns are:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for larger vocabularies;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``doc_ids`` and ``doc_starts``: the documents that start in the sequence, and their offsets.

Documents can span sequences, but never files.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64, zeroifnull

from slicemeter.llm.frames import broadcast_object
from slicemeter.llm.texts import iter_chunks, document_text
from slicemeter.llm.tokenizing import TextEncoder, Vocabulary
from slicemeter.sources import folders

_FILES_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
_MANIFEST_SCHEMA = f"{_FILES_SCHEMA}, first_token bigint, first_sequence bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class TokenFileLayout:
    """Output size settings. A file is closed after the chunk that reaches ``tokens_per_file``."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_file: int = 1 << 28
    padding_id: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.sequences_per_batch, self.tokens_per_file)
            < 1
        ):
            raise ValueError(
                "the sizes of sequences, batches and files must be positive"
            )


@dataclass(frozen=True)
class _Run:
    """Contiguous token ids, with the ids and offsets of the documents that start within them."""

    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray

    def __add__(self, other: "_Run") -> "_Run":
        return _Run(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.starts, other.starts + len(self.ids)]),
        )

    def cut(self, offset: int) -> tuple["_Run", "_Run"]:
        doc_index = self.starts.searchsorted(offset)
        return (
            _Run(self.ids[:offset], self.doc_ids[:doc_index], self.starts[:doc_index]),
            _Run(
                self.ids[offset:],
                self.doc_ids[doc_index:],
                self.starts[doc_index:] - offset,
            ),
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids in ``doc_id`` order to a new folder.

    Texts are range-partitioned by id in a single shuffle, and each task streams its partition to
    its own files. Files are renamed on completion and the manifest is written last, so failed tasks
    are safe to retry. The folder can be on any file system accessible to both Spark and PyArrow.

    A null or empty text encodes to just ``eos_id``. Null ids sort first. Rows with duplicate ids
    are all written, ordered by text hash. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    driver_encoder = TextEncoder(Vocabulary.read(tokenizer_file))
    if not all(
        0 <= token_id < driver_encoder.id_count
        for token_id in (eos_id, layout.padding_id)
    ):
        raise ValueError(
            f"the end and padding ids must be from 0 to {driver_encoder.id_count - 1}"
        )
    encoder = broadcast_object(spark, driver_encoder)
    uri = folders.qualified_uri(spark, folder)
    folders.create(spark, folder)

    def encode_chunk(chunk: pa.RecordBatch) -> _Run:
        ids, offsets = encoder.value.encode(chunk["text"])
        starts = offsets[:-1] + np.arange(len(chunk))
        return _Run(np.insert(ids, offsets[1:], eos_id), chunk["doc_id"], starts)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = map(encode_chunk, iter_chunks(batches))
        for file_index, first in enumerate(runs):
            name = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}.arrow"
            yield pa.RecordBatch.from_pylist(
                [_write_file(uri, name, chain([first], runs), layout)]
            )

    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    (
        documents.select(col("doc_id").cast("long"), document_text().alias("text"))
        .withColumn("text_hash", xxhash64("text"))
        .orderBy("doc_id", "text_hash")
        .mapInArrow(write_partition, _FILES_SCHEMA)
        .withColumn("first_token", zeroifnull(F.sum("n_tokens").over(preceding_files)))
        .withColumn(
            "first_sequence", zeroifnull(F.sum("n_sequences").over(preceding_files))
        )
        .write.parquet(f"{folder}/manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` contains its token
    ids, including the EOS id, as little-endian unsigned 32-bit integers.
    """
    uri = folders.qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_offset = entry["first_token"]
            for run in _iter_document_aligned_runs(_open_file(uri, entry["file"])):
                bounds = np.append(run.starts, len(run.ids))
                ids_per_doc = np.split(run.ids.astype("<u4"), run.starts[1:])
                ids = pa.array(
                    [token_ids.tobytes() for token_ids in ids_per_doc], pa.binary()
                )
                columns = [run.doc_ids, token_offset + run.starts, np.diff(bounds), ids]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
                token_offset += len(run.ids)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


class SequenceDataset:
    """Random access to a folder's sequences for a training loop; local files are memory-mapped."""

    def __init__(self, folder: str) -> None:
        file_system, path = _resolve_file_system(folder)
        manifest = pq.read_table(f"{path}/manifest", filesystem=file_system).sort_by(
            "file"
        )
        self._folder = folder
        self._names = manifest["file"].to_pylist()
        self._firsts = manifest["first_sequence"].to_numpy()
        self._length = int(manifest["n_sequences"].to_numpy().sum())

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        if not 0 <= index < self._length:
            raise IndexError(index)
        file_index = self._firsts.searchsorted(index, "right") - 1
        reader = _open_file(self._folder, self._names[file_index])
        batch_size = int(reader.schema.metadata[b"sequences_per_batch"])
        batch_index, row = divmod(int(index - self._firsts[file_index]), batch_size)
        batch = reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return (fs.LocalFileSystem(use_mmap=True) if is_local else file_system), path


def _open_file(folder: str, name: str) -> pa.RecordBatchFileReader:
    file_system, path = _resolve_file_system(folder)
    return pa.ipc.open_file(file_system.open_input_file(f"{path}/{name}"))


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, renaming it on success and deleting it on failure."""
    file_system, path = _resolve_file_system(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    try:
        with file_system.open_output_stream(temp_path, compression=None) as sink:
            yield sink
        file_system.move(temp_path, f"{path}/{name}")
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def _write_file(
    folder: str, name: str, runs: Iterator[_Run], layout: TokenFileLayout
) -> dict:
    """Write runs until the file is full or the input is exhausted; return its manifest entry."""
    entry = {"file": name, "n_documents": 0, "n_tokens": 0, "n_sequences": 0}
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch

    def iter_batches() -> Iterator[pa.RecordBatch]:
        buffer = None
        for run in runs:
            entry["n_documents"] += len(run.doc_ids)
            entry["n_tokens"] += len(run.ids)
            buffer = buffer + run if buffer else run
            while len(buffer.ids) > tokens_per_batch:
                batch_run, buffer = buffer.cut(tokens_per_batch)
                yield _as_batch(batch_run, layout)
            if entry["n_tokens"] >= layout.tokens_per_file:
                break
        yield _as_batch(buffer, layout)

    batches = iter_batches()
    first_batch = next(batches)
    with _atomic_write(folder, name) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_sequences"] += len(batch)
    return entry


def _as_batch(run: _Run, layout: TokenFileLayout) -> pa.RecordBatch:
    length = layout.sequence_length
    ids = np.pad(
        run.ids, (0, -len(run.ids) % length), constant_values=layout.padding_id
    )
    mask = np.zeros(len(ids), bool)
    mask[: len(run.ids)] = True
    offsets = pa.array(
        run.starts.searchsorted(np.arange(0, len(ids) + 1, length)), pa.int32()
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "doc_ids": pa.ListArray.from_arrays(offsets, run.doc_ids),
        "doc_starts": pa.ListArray.from_arrays(
            offsets, pa.array(run.starts % length, pa.int32())
        ),
    }
    metadata = {"sequences_per_batch": str(layout.sequences_per_batch)}
    return pa.record_batch(columns, metadata=metadata)


def _batch_to_run(batch: pa.RecordBatch) -> _Run:
    sequences = batch["input_ids"]
    starts = batch["doc_starts"]
    row_indices = pc.list_parent_indices(starts).to_numpy()
    return _Run(
        sequences.flatten().filter(batch["attention_mask"].flatten()).to_numpy(),
        batch["doc_ids"].flatten(),
        row_indices * sequences.type.list_size + starts.flatten().to_numpy(),
    )


def _iter_document_aligned_runs(reader: pa.RecordBatchFileReader) -> Iterator[_Run]:
    """Yield a file's token ids in runs that end on document boundaries."""
    buffer = _batch_to_run(reader.get_batch(0))
    for batch_index in range(1, reader.num_record_batches):
        if len(buffer.starts) > 1:
            complete_run, buffer = buffer.cut(buffer.starts[-1])
            yield complete_run
        buffer += _batch_to_run(reader.get_batch(batch_index))
    yield buffer
