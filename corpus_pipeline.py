"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
result is materialised as Parquet in the shared directory and read back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.decontamination import drop_contaminated
from tallyspark.llm.frames import stored
from tallyspark.llm.mixing import cyclic_weights, mix_sources
from tallyspark.llm.near_duplicates import drop_near_duplicates
from tallyspark.llm.quality import drop_low_quality
from tallyspark.llm.queries import WEIGHT_CYCLE, read_table, tokenize_and_index


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and the language and source thresholds."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, so each document appears zero, one or two times."""
    return mix_sources(docs, cyclic_weights(docs, WEIGHT_CYCLE))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return an index of each document's location and checksum."""
    return tokenize_and_index(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
