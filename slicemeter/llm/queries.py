"""Predefined jobs, each applying one corpus operator to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    ifnull,
    lit,
    lower,
    lpad,
    min_by,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    unhex,
    zeroifnull,
)

from slicemeter.llm.decontamination import find_contamination
from slicemeter.llm.frames import document_key
from slicemeter.llm.mixing import Margin, calibrate_mix, sample_mix, topic_by_keywords
from slicemeter.llm.quality import fit_references, evaluate_quality
from slicemeter.llm.reputation import classify_urls, rate_hosts
from slicemeter.llm.secrets import GENERIC_RULES, scan_secrets
from slicemeter.llm.sharding import assign_shards
from slicemeter.llm.simhash import SimHashRules, find_near_duplicate_groups
from slicemeter.llm.substrings import RepeatRules, remove_repeats
from slicemeter.llm.texts import WHITESPACE_PATTERN, document_text
from slicemeter.llm.token_counts import CrossingPolicy, count_section_tokens
from slicemeter.llm.token_files import read_token_files, write_token_files
from slicemeter.llm.tokenizing import tokenizer_path
from slicemeter.llm.urls import UrlRule, url_path
from slicemeter.session import work_folder

# Matches the first line as "lead" and later lines as "paragraph", including trailing newlines.
LINE_SECTIONS = r"(?P<lead>\A\n*[^\n]+\n*)|(?P<paragraph>[^\n]+\n*)"

SHARD_COUNT = 40
ROW_OVERHEAD_BYTES = 16

MIX_TOKEN_SHARE = 0.5
SOURCE_EXPONENT = 0.5
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
TOPIC_EXPONENT = 0.9
TOPIC_CUES = {
    "legal": ("License", "Copyright"),
    "technical": ("= ", "{"),
    "contact": ("@",),
}

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

END_OF_DOCUMENT_ID = 1
NEAR_DUPLICATES = SimHashRules(shingle_words=3, max_distance=2)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes."""
    return octet_length(_text_bytes()).cast("long") + ROW_OVERHEAD_BYTES


def text_digest() -> Column:
    """Return a SHA-256 digest for matching identical texts, treating null as empty."""
    return unhex(sha2(_text_bytes(), 256))


def sample_standard_mix(
    documents: DataFrame, token_share: float = MIX_TOKEN_SHARE
) -> DataFrame:
    """Sample documents with fixed language weights, downweighting large sources and topics."""
    margins = (
        Margin("source", exponent=SOURCE_EXPONENT),
        Margin(topic_by_keywords(TOPIC_CUES, "general"), exponent=TOPIC_EXPONENT),
        Margin("lang", LANGUAGE_WEIGHTS),
    )
    return sample_mix(
        documents, margins, calibrate_mix(documents, margins, token_share)
    )


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the byte-level BPE tokens that each line contributes to its document."""
    documents = read_table(spark, sf_dir, "documents")
    ranks_path = tokenizer_path("byte_bpe_50k.tiktoken")
    counts = count_section_tokens(
        documents, LINE_SECTIONS, ranks_path, CrossingPolicy.LARGEST_OVERLAP
    )
    return counts.withColumn("n_tokens", col("n_tokens").cast("long"))


def best_fit_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return assign_shards(
        documents, col("size"), col("digest"), shard_count=SHARD_COUNT
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def divergence_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and ``kept`` flag."""
    documents = read_table(spark, sf_dir, "documents")
    return evaluate_quality(documents, fit_references(documents))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def raked_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample the documents table using the standard mix."""
    return sample_standard_mix(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    A page whose path ends in a document id inherits that document's labels, if any. It counts as
    bad if it is labelled toxic or low quality.
    """
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", col("url").cast("string")
    )
    doc_id = regexp_extract(url_path(col("url")), r"/([0-9]+)(\.html?|/)?\z", 1)
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", ((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    )
    labelled_pages = pages.withColumn("doc_id", doc_id.try_cast("long")).join(
        labels, "doc_id", "left"
    )
    return classify_urls(pages, rate_hosts(labelled_pages, col("is_bad")), URL_RULES)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    documents = read_table(spark, sf_dir, "documents")
    output_dir = work_folder(spark, "tokens")
    write_token_files(
        documents, output_dir, tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and highest-coverage item."""
    documents = read_table(spark, sf_dir, "documents")
    contamination = (
        find_contamination(documents, read_table(spark, sf_dir, "benchmark"))
        .groupBy("document")
        .agg(
            count("*").alias("n_items"),
            min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    return (
        documents.select(document_key().alias("document"))
        .join(contamination, "document", "left")
        .select(
            "document.doc_id",
            col("coverage").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "item_id",
            zeroifnull("coverage").alias("coverage"),
        )
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words; return word counts and a digest of each cleaned text."""
    deduplicated = remove_repeats(
        read_table(spark, sf_dir, "documents"), RepeatRules(min_words=20)
    )
    normalized_text = trim(regexp_replace(document_text(), WHITESPACE_PATTERN, " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), NEAR_DUPLICATES
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _text_bytes() -> Column:
    return ifnull(col("text").cast("string"), lit("")).cast("binary")
