"""Predefined queries that run each operator on a full table with production settings.

Each takes a SparkSession and the folder containing `documents`, `pages` and `benchmark` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.decontamination import flag_contaminated
from tallyspark.llm.html_extraction import extract_main_text
from tallyspark.llm.line_dedup import remove_similar_lines
from tallyspark.llm.mixing import cyclic_weights, plan_mix
from tallyspark.llm.near_duplicates import cluster_near_duplicates
from tallyspark.llm.pii import detect_pii
from tallyspark.llm.quality import evaluate_quality
from tallyspark.llm.substring_dedup import remove_repeated_passages
from tallyspark.llm.token_files import TokenFormat, read_token_files, write_token_files
from tallyspark.sinks.folder import new_run_folder

# Tokenizer file, relative to the directory in the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "byte_bpe_50k.json"

# Weights assigned to sources round-robin.
WEIGHT_CYCLE = (3, 1, 2)

# PII kinds that are reported regardless of context.
BASE_KINDS = ("email", "ip", "card", "phone")

# DuckDB reference implementation of `repeated_passages`, used by the tests.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
windows AS (
    SELECT *, count(*) OVER ahead = 50 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, (is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id) IS TRUE AS repeats
    FROM windows),
marked AS (
    SELECT row_no, place, word,
        bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM split LEFT JOIN marked USING (row_no)
GROUP BY row_no, doc_id
"""

# DuckDB reference for `deduplicated_lines`. Assumes unique ids; counts shared words per line pair.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
        list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split)),
members AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
matched AS (
    SELECT DISTINCT later.place, true AS is_removed
    FROM members AS later JOIN members AS earlier USING (word)
    WHERE earlier.place < later.place
    GROUP BY later.place, earlier.place
    HAVING 9 * count(*) >= 4 * min(later.size + earlier.size))
SELECT doc_id, count(line) AS n_lines, count(is_removed) AS n_removed,
    CASE WHEN count(line) > 0 THEN coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') END AS text
FROM split LEFT JOIN lines USING (doc_id) LEFT JOIN matched USING (place)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and group thresholds."""
    verdicts = evaluate_quality(read_table(spark, folder, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return verdicts.select(
        *leading_cols, *(name for name in verdicts.columns if name not in leading_cols)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words taken from each document for a mix 1.5 times the corpus size."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, cyclic_weights(docs, WEIGHT_CYCLE))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark text."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return detect_pii(read_table(spark, folder, "documents"), output="found").select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a digest of the kept text."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    cleaned = remove_similar_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in the corpus token files and a checksum of its token ids."""
    return tokenize_and_index(read_table(spark, folder, "documents"))


def tokenize_and_index(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files (to the shared directory by default) and read them back into an index."""
    spark = docs.sparkSession
    folder = folder or new_run_folder(spark).path
    write_token_files(
        docs, folder, TokenFormat(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
