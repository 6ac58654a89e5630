"""Detect benchmark contamination in documents using approximate substring matching.

A document is contaminated if, after normalising case and whitespace, it contains a sufficiently
long excerpt from any offset of a benchmark item, within the allowed edit distance. Candidates are
filtered using the q-gram lemma and verified with banded alignment, which gives exactly the same
results as a full alignment of every excerpt.

The search never shuffles documents. Items are broadcast in blocks of a configured size and are
never split across blocks. Each block requires one scan of the documents.

Null and empty documents are clean, and null items have no passages. A null `item_id` or `doc_id` is
treated as a regular ID. Each row is evaluated on its own text, so duplicate rows get the same
result. Duplicate items count once. An empty benchmark has no matches. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    map_texts,
    stored,
    with_exclusive_prefix_sum,
)
from tallyspark.llm.hash_tables import bloom_anti_join
from tallyspark.llm.kernels.batches import releasing_memory, iter_text_chunks
from tallyspark.llm.kernels.qgram_search import PassageIndex, normalised
from tallyspark.operators.frames import salted_join, union_by_name

_MATCHES_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, number bigint, edits bigint, is_partial boolean, offsets bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for matching documents against benchmark items.

    Attributes:
        passage_chars: Length of a full passage. If a document contains one, edit distance is
            reported over full passages. A shorter item counts as a single full passage.
        min_chars: Minimum item length. Shorter items, like "yes", match by chance and are ignored.
        edit_rate: Maximum edits per character of an excerpt. Must be less than 1 / q.
        q: Length of the q-grams.
        block_passages: Amount of text to collect and broadcast per block, in full passages.
            The last item in a block may exceed this limit.
        excerpt_chars: Minimum length of a matching excerpt; the default is just under 13 typical
            words. A shorter item or full passage is matched in its entirety.
    """

    passage_chars: int = 100
    min_chars: int = 24
    edit_rate: float = 0.1
    q: int = 8
    block_passages: int = 20_000
    excerpt_chars: int = 60

    def __post_init__(self) -> None:
        if not 2 <= self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("2 <= q <= min_chars <= passage_chars must hold")
        if self.excerpt_chars < self.q:
            raise ValueError("q <= excerpt_chars must hold")
        if not 0 <= self.edit_rate * self.q < 1:
            raise ValueError(
                "the q-gram lemma needs an edit rate from 0 to below 1 / q"
            )

    def index(self, items: list[str]) -> PassageIndex:
        min_excerpt_chars = min(
            max(self.excerpt_chars, self.min_chars), self.passage_chars
        )
        return PassageIndex(
            items, self.q, self.edit_rate, min_excerpt_chars, self.passage_chars
        )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per matching document (`doc_id`) and benchmark item (`item_id`).

    `n_passages` counts the item offsets where a matching excerpt starts. `fewest_edits` is the
    minimum edit distance over matching full passages, or over excerpts if no full passage matches.
    """
    matches = _match_benchmark_items(docs, benchmark, config)
    return matches.select("doc.doc_id", "item_id", "n_passages", "fewest_edits")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and match statistics for each input row.

    `n_items` and `n_passages` count the matches. `item_id` and `fewest_edits` are each the minimum
    across matches, and are null for clean documents.
    """
    match_stats = (
        _match_benchmark_items(docs, benchmark, config)
        .groupBy("doc")
        .agg(
            F.count("*").alias("n_items"),
            F.sum("n_passages").alias("n_passages"),
            F.min("item_id").alias("item_id"),
            F.min("fewest_edits").alias("fewest_edits"),
        )
    )
    return (
        docs.select(document_key(docs).alias("doc"))
        .join(stored(match_stats), "doc", "left")
        .select(
            "doc.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.zeroifnull("n_passages").alias("n_passages"),
            "item_id",
            "fewest_edits",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop rows that match any benchmark item, leaving the rest unchanged."""
    return bloom_anti_join(
        docs,
        document_key(docs),
        _match_benchmark_items(docs, benchmark, config).select("doc"),
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    def normalise(chunk: pa.RecordBatch) -> pa.RecordBatch:
        items = pa.array(map(normalised, chunk["text"].to_pylist()), pa.string())
        return pa.record_batch({"item_id": chunk["item_id"], "item": items})

    schema = (
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, item string"
    )
    normalised_items = map_texts(benchmark.select("item_id", "text"), normalise, schema)
    eligible_items = stored(
        normalised_items.filter(F.length("item") >= config.min_chars).distinct()
    )
    distinct_items = eligible_items.select("item").distinct()
    numbered = with_exclusive_prefix_sum(
        distinct_items, F.col("item"), F.length("item"), "number"
    )
    block_chars = config.block_passages * config.passage_chars
    items = stored(numbered.withColumn("block", F.floor(F.col("number") / block_chars)))

    texts = docs.select(document_key(docs).alias("doc"), "text")
    blocks = sorted(items.select("block").distinct().collect())
    block_matches = [
        _search_block(texts, items.filter(F.col("block") == block_id), config)
        for (block_id,) in blocks
    ]
    matches = (
        union_by_name(*block_matches)
        if block_matches
        else docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    )
    item_id_lookup = eligible_items.join(items, "item").select("number", "item_id")
    fewest_edits = F.min(F.struct("is_partial", "edits"))["edits"]
    return (
        salted_join(matches.distinct(), item_id_lookup, ["number"], "doc", "inner")
        .groupBy("doc", "item_id")
        .agg(F.sum("offsets").alias("n_passages"), fewest_edits.alias("fewest_edits"))
    )


def _search_block(
    texts: DataFrame, block: DataFrame, config: SearchConfig
) -> DataFrame:
    """Broadcast one block of benchmark items and search all texts for matches."""
    bc_items = texts.sparkSession.sparkContext.broadcast(
        dict(sorted(block.select("number", "item").collect()))
    )

    @releasing_memory
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = pa.array(list(bc_items.value))
        index = config.index(list(bc_items.value.values()))
        for chunk in iter_text_chunks(batches):
            normalised_texts = list(map(normalised, chunk["text"].to_pylist()))
            row_indices, item_indices, *metrics = index.counted_search(normalised_texts)
            key_cols = {
                "doc": chunk["doc"].take(row_indices),
                "number": numbers.take(item_indices),
            }
            yield pa.record_batch(
                key_cols | dict(zip(("edits", "is_partial", "offsets"), metrics))
            )

    matches = stored(texts.mapInArrow(search_partition, _MATCHES_SCHEMA))
    bc_items.unpersist()
    return matches
