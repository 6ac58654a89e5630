"""Small synthetic corpora for tests. All text is generated from random syllables."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi tu ren sha vol é ñu dri pe zo 語".split()

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc row salt group size count lot copies spans place words origin host key".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to test name collisions."""
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns(extra_columns)
        .checkpoint()
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (ID, text) rows with an optional language and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return create_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
