"""Secret scanning with a trigram inverted index.

The index is partitioned by document, as in a search engine: each task indexes a chunk of its texts,
evaluates every rule's trigram query against the posting lists, and verifies the candidates while
they are in memory. Neither postings nor texts are shuffled, and additional rules are cheap.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from slicemeter.llm.texts import to_python_objects, map_text_chunks
from slicemeter.llm.trigrams import TrigramIndex, trigram_query, trigrams_in

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_FIELDS = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class SecretRule:
    """A detection rule matching ``pattern`` where ``group`` has at least ``min_length`` characters.

    Patterns use ``re.ASCII``, so character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the spans of the leftmost non-overlapping matches that satisfy ``min_length``."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Match a PEM or PGP key through its END line or, if that is missing, its last Base64 line.
# Newlines between Base64 lines may be escaped, as in JSON.
_KEY_LABEL = r"(?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY_PATTERN = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY_PATTERN = r"(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{20,}+)*"

# Credentials whose documented formats have a fixed prefix or delimiters.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_api_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer_token", r"(?i)\bbearer +[\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the ``doc_id`` and the ``spans`` of detected secrets for each input row.

    Each span holds the rule's ``kind`` and the full match's ``start`` and exclusive ``end``, in
    code points. Spans are sorted by start, then by rule order; spans from different rules may
    overlap. A rule with no required trigram is run against every text. Null or empty text has no
    spans. Duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = set().union(*map(trigrams_in, queries))

    def scan_chunk(chunk: pa.Array) -> pa.Array:
        index = TrigramIndex(chunk, trigrams)
        texts = to_python_objects(chunk)
        spans_by_row = [[] for _ in texts]
        for rule, query in zip(rules, queries):
            for row_index in index.candidates(query).tolist():
                spans_by_row[row_index] += [
                    (rule.kind, *span) for span in rule.spans(texts[row_index])
                ]
        sorted_spans = [
            sorted(spans, key=lambda span: span[1]) for spans in spans_by_row
        ]
        return pa.array(sorted_spans, pa.list_(_SPAN_FIELDS))

    return documents.select(
        "doc_id", map_text_chunks(scan_chunk, _SPANS_TYPE).alias("spans")
    )
