"""Remove word spans from texts while preserving the formatting of the remaining text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slicemeter.llm.texts import Words, lengths_to_offsets, utf8_bytes

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_passages(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with each ``[start, end)`` span of ``words`` removed.

    Spans must be sorted in ascending order and must not overlap; adjacent spans are merged. The
    whitespace on the side of a span with more line breaks is kept, and ties keep the preceding
    whitespace. At a text boundary the outer whitespace is kept. A text with all its words removed
    becomes empty.
    """
    if not len(starts):
        return texts
    text_indices = words.offsets.searchsorted(starts, "right") - 1
    is_new_span = np.append(
        True, (starts[1:] > ends[:-1]) | (text_indices[1:] > text_indices[:-1])
    )
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    text_indices = text_indices[is_new_span]
    at_text_start = starts == words.offsets[text_indices]
    at_text_end = ends == words.offsets[text_indices + 1]

    data, text_offsets = utf8_bytes(texts)
    word_starts = _word_starts(data, text_offsets)
    word_ends = word_starts + pc.binary_length(words.values).to_numpy()
    span_starts = word_starts[starts]
    span_ends = word_ends[ends - 1]
    prev_ends = np.where(
        at_text_start, text_offsets[text_indices], word_ends[starts - 1]
    )
    next_starts = np.where(
        at_text_end, text_offsets[text_indices + 1], word_starts.take(ends, mode="clip")
    )

    line_at = np.flatnonzero(data == ord("\n")).searchsorted
    more_newlines_after = line_at(next_starts) - line_at(span_ends) > line_at(
        span_starts
    ) - line_at(prev_ends)
    keep_trailing = ~at_text_start & (at_text_end | more_newlines_after)
    cut_starts = np.where(at_text_end | keep_trailing, prev_ends, span_starts)
    cut_ends = np.where(keep_trailing, span_ends, next_starts)

    segment_lengths = np.diff(
        np.column_stack([cut_starts, cut_ends]).ravel(), prepend=0, append=len(data)
    )
    new_data = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    new_offsets = (
        text_offsets
        - lengths_to_offsets(cut_ends - cut_starts)[
            text_indices.searchsorted(np.arange(len(text_offsets)))
        ]
    )
    result = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )
    return result.cast(texts.type)


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_whitespace = _IS_WHITESPACE[data]
    can_start_word = np.append(True, is_whitespace)
    can_start_word[text_offsets] = True
    return np.flatnonzero(can_start_word[:-1] & ~is_whitespace)
