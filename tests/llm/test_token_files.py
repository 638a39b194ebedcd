"""Round-trip tests for token files against the tokenizer's encoding of each full text."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from slicemeter.llm import token_files
from slicemeter.llm.token_files import (
    TokenFileLayout,
    SequenceDataset,
    read_token_files,
    write_token_files,
)
from slicemeter.llm.tokenizing import TextEncoder, Vocabulary, tokenizer_path
from tests.llm.corpus import (
    make_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

WORD_LEVEL = tokenizer_path("word_bpe_49k.json")
BYTE_LEVEL = tokenizer_path("byte_bpe_50k.json")
EOS_TOKEN_ID = 1

text_fragments = [
    *" \t\n\x0b\x1c\x85\u00a0.,!'sSaJ1Σİé漢\u0301\u030c",
    "<|endoftext|>",
    "'ll",
    "The",
]


@pytest.fixture(scope="module")
def word_level():
    return Tokenizer.from_file(WORD_LEVEL), TextEncoder(Vocabulary.read(WORD_LEVEL))


def read_token_ids(spark, token_dir):
    rows = read_token_files(spark, token_dir).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows]


def expected_token_ids(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        (
            doc_id,
            (*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID),
        )
        for doc_id, text, *_ in rows
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(text_fragments), max_size=12).map("".join), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_encoding(word_level, texts):
    tokenizer, encoder = word_level
    assert encoder.goes_by_words
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("tokenizer_file", [WORD_LEVEL, BYTE_LEVEL])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, tokenizer_file):
    token_dir = str(tmp_path / "odd tokens é")
    write_token_files(
        make_df(spark, make_edge_case_rows()), token_dir, tokenizer_file, EOS_TOKEN_ID
    )
    actual = read_token_ids(spark, token_dir)
    assert Counter(actual) == Counter(
        expected_token_ids(tokenizer_file, make_edge_case_rows())
    )
    doc_ids = [doc_id for doc_id, _ in actual]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])


def test_sequences_across_files_are_fixed_length_masked_and_zero_copy(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("slicemeter.llm.texts.CHUNK_BYTES", 500)
    token_dir = str(tmp_path / "tokens")
    rows = make_document_rows(generate_text(n, n * 7 % 90) for n in range(60))
    layout = TokenFileLayout(
        sequence_length=16, sequences_per_batch=3, tokens_per_file=700, padding_id=9
    )
    write_token_files(make_df(spark, rows), token_dir, WORD_LEVEL, EOS_TOKEN_ID, layout)
    assert read_token_ids(spark, token_dir) == expected_token_ids(WORD_LEVEL, rows)

    files = sorted((tmp_path / "tokens").glob("*.arrow"))
    assert len(files) > 3
    assert pa.ipc.open_file(files[0]).schema.field("input_ids").type == pa.list_(
        pa.uint16(), 16
    )

    sequences = SequenceDataset(token_dir)
    allocated_before = pa.total_allocated_bytes()
    views = list(sequences)
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask)) for ids, mask in views} == {(16, 16)}
    ids, mask = (np.concatenate(column) for column in zip(*views))
    assert ids[mask].tolist() == [
        token_id
        for _, token_ids in expected_token_ids(WORD_LEVEL, rows)
        for token_id in token_ids
    ]
    assert set(ids[~mask]) == {9}


def test_failed_task_leaves_no_partial_file(spark, tmp_path, monkeypatch):
    original_as_batch = token_files._as_batch
    token_dir = tmp_path / "tokens"

    def fail_on_last_batch(run, layout):
        if run.ids[-1] == EOS_TOKEN_ID:
            raise OSError("the disk is full")
        return original_as_batch(run, layout)

    monkeypatch.setattr(token_files, "_as_batch", fail_on_last_batch)
    documents_df = make_df(spark, make_document_rows([generate_text(1)]))
    with pytest.raises(PythonException, match="the disk is full"):
        write_token_files(
            documents_df,
            str(token_dir),
            WORD_LEVEL,
            EOS_TOKEN_ID,
            TokenFileLayout(16, 1),
        )
    assert not list(token_dir.glob("*.arrow*"))


def test_handles_empty_input_and_rejects_existing_output_and_unknown_token_id(
    spark, tmp_path
):
    token_dir = str(tmp_path / "tokens")
    documents_df = make_df(spark, [])
    with pytest.raises(ValueError, match="ids must be"):
        write_token_files(documents_df, token_dir, WORD_LEVEL, 70_000)
    write_token_files(documents_df, token_dir, WORD_LEVEL, EOS_TOKEN_ID)
    assert (
        read_token_ids(spark, token_dir) == [] and len(SequenceDataset(token_dir)) == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, token_dir, WORD_LEVEL, EOS_TOKEN_ID)
