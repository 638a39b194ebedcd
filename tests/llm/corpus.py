"""Builders for small test corpora. All texts, URLs and labels in these tests are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_INT, _TEXT = pa.int64(), pa.string()

SCHEMAS = {
    "documents": {
        "doc_id": _INT,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _INT,
    },
    "benchmark": {"item_id": _INT, "text": _TEXT},
    "pages": {"page_id": _INT, "url": _TEXT},
    "labels": {"doc_id": _INT, "quality": _INT, "toxic": _INT},
}

COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu für".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two\tWORDS ",
    "\n\nsame line\nsame line\n \n \nsame line\r\nsame line",
    "İß Σς e\u0301 \u00a0no-break\u2003em\x1cfile\x85next\x00nul 👩‍👩‍👧 漢字",
    "it's <|endoftext|> 3.14, e.g. A.B., ok... yes!. <|startoftext|>. I'LL J\u030c. 'S, x'.",
]

# Column names that the operators use themselves, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "anchor cell count coverage document factor fingerprint first group host item_id kept keeper "
    "matches n n_tokens n_words offset part path places probability root rule run sections site "
    "size spans start text_hash tokens value verdict weight words a.b `"
).split()


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of random words, about a third of them common words of ``lang``."""
    rng, sentences = random.Random(seed), []

    def generate_word() -> str:
        if rng.random() < 0.33:
            return rng.choices(COMMON_WORDS[lang], [8, 5, 4, 3, 3, 2, 2, 2])[0]
        return "".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(3, 8)))

    for start in range(0, num_words, 12):
        sentence = " ".join(generate_word() for _ in range(min(12, num_words - start)))
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts: Iterable[str | None], first: int = 0) -> list[tuple]:
    return [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts, first)]


def make_edge_case_rows() -> list[tuple]:
    """Build edge cases: unusual texts, one over 1 MB, nulls in every column, duplicate rows/ids."""
    duplicate_row = (-(2**63), generate_text(901), "en", "web", 1)
    return [
        *make_document_rows(
            [*EDGE_CASE_TEXTS, generate_text(900, 220_000)], first=1000
        ),
        duplicate_row,
        duplicate_row,
        (2**63 - 1, generate_text(902), None, None, None),
        (2**63 - 1, generate_text(903), "xx", "", -1),
        (None, generate_text(904), "en", "web", 1),
        (None, None, None, None, None),
    ]


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that test for name collisions."""
    df = spark.createDataFrame(make_arrow_table(table_name, rows)).repartition(3)
    extra_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in SCHEMAS[table_name]
    )
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
