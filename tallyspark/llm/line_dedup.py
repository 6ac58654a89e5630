"""Remove near-duplicate lines with an exact set-similarity join in pure Spark SQL.

Each line is treated as a set of words and is removed if its Jaccard similarity with an earlier
input line is at least the threshold. The join is PPJoin (Xiao, Wang, Lin and Yu, 2008):

* Token ordering: count the lines containing each word, and sort every set rarest word first.
* Prefix filter: two similar sets must share a prefix token, so only those are used as join keys.
* Length filter: the ratio of the smaller set size to the larger must reach the threshold.
* Positional filter: enough tokens must remain after the shared one.
* Bitmap filter: the Hamming distance of two parity bitmaps is a lower bound on that of their sets.
* Verification: remaining candidates are checked on the actual words, up to a line's first match.

Identical sets are deduplicated before the join. A line needs only one earlier match, so hot tokens
(those in very many prefixes) do not generate all pairs. Their lines are compared in waves of
increasing size, and a line stops probing as soon as it has a match. A large group of near-duplicates
therefore takes roughly linear time, while an unmatched line is still compared with every candidate.

Lines are split on line feeds and ordered by `doc_id` (nulls last), then by text hash and line
number. Lines without words and null texts are preserved. Duplicate rows count as one document and
produce identical output. Empty input gives empty output. Other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.frames import document_key, stored
from tallyspark.llm.hash_tables import (
    dense_array,
    bloom_might_contain,
    bloom_prefilter,
    bloom_anti_join,
)
from tallyspark.operators.frames import (
    salted_join,
    get_shuffle_partitions,
    union_by_name,
)
from tallyspark.session import session_settings

# A token packs a word's frequency level, 3 * log2(count), into the high bits above its hash.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 3

# Sets that match on these 128 bits are treated as identical.
_SET_KEY_COLUMNS = ["set_id", "bitmap"]

# Larger sets can differ in so many words that filtering them needs a second 64-bit bitmap.
_SMALL_SET_SIZE = 64

# A hot token's lines are salted into join partitions of about this size.
_LINES_PER_PART = 10_000

# A line's candidates are verified in buckets of at most this size, to keep row size bounded.
_CANDIDATES_PER_BUCKET = 16

# A task sees a few hundred thousand distinct words, far above the default capacity of Spark's fast
# hash map. The vectorized version of that map has better CPU cache locality.
_COUNTING_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}

# Batches of this size fit in the CPU cache while they are encoded and decoded.
_CACHING_CONF = {"spark.sql.inMemoryColumnarStorage.batchSize": "256"}

# Hashes rarely repeat, so Parquet would build dictionaries only to fall back to plain encoding.
# Their statistics are also useless for data skipping.
_RANKING_CONF = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_MATCHING_CONF = {
    # `place` structs are slow to sort, so use a hash join when all partitions of a side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Many stages have so few rows that launching a task per core would cost more than the work.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and performance settings. Only the threshold affects the result.

    Attributes:
        counter_bits: Number of hash bits that index the word counters. Each counter takes one byte
            on every executor. Collisions only make words appear more frequent than they are.
        rare_count: Tokens in at most this many prefixes are joined in one pass. Others are hot.
        first_wave: Approximate number of a hot token's lines to compare against in the first wave.
        wave_growth: Factor by which that number grows with each wave.
    """

    threshold: float = 0.8
    counter_bits: int = 22
    rare_count: int = 256
    first_wave: int = 8
    wave_growth: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.wave_growth < 2:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and waves must grow"
            )

    def suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Return whether two sets with this overlap and combined size meet the threshold."""
        num, denom = Fraction(self.threshold).limit_denominator().as_integer_ratio()
        return overlap.cast("bigint") * (num + denom) >= size_sum.cast("bigint") * num

    def may_differ(self, distance: Column, size: Column) -> Column:
        """Return whether a set of this size can match any set at this Hamming distance."""
        return distance <= size * (
            (1 - self.threshold + 1e-6) / max(self.threshold - 1e-6, 1e-12)
        )

    def counter(self, word_hash: Column) -> Column:
        return F.shiftrightunsigned(word_hash, 64 - self.counter_bits)

    def lines_met(self, wave: int) -> int:
        """Return roughly how many of a hot token's lines are covered by the end of a wave."""
        return self.first_wave * self.wave_growth**wave

    def prefix_length(self, size: Column) -> Column:
        return (size - F.ceil(size * self.threshold - 1e-6) + 1).cast("int")


def remove_similar_lines(
    docs: DataFrame, join: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove near-duplicate lines. For each row, return `doc_id`, `n_lines`, `n_removed`, the
    zero-based `removed` line numbers and the remaining `text`."""
    texts = docs.select(document_key(docs).alias("doc"), "text")
    # The collected set is bounded by the document's line count.
    line_numbers = F.sort_array(F.collect_set("place.line_no")).alias("removed")
    with session_settings(docs.sparkSession, _MATCHING_CONF):
        # Spark sorts groups much faster when the first grouping key is numeric.
        by_document = _find_duplicate_positions(texts, join).groupBy(
            "place.doc.doc_id", "place.doc"
        )
        removals = stored(by_document.agg(line_numbers).drop("doc_id"))
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    return (
        texts.join(removals, "doc", "left")
        .withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
        .withColumn("lines", F.split("text", "\n"))
        .select(
            "doc.doc_id",
            F.zeroifnull(F.array_size("lines")).cast("bigint").alias("n_lines"),
            F.size("removed").cast("bigint").alias("n_removed"),
            "removed",
            F.when(F.size("removed") == 0, F.col("text"))
            .otherwise(
                F.array_join(
                    F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
                )
            )
            .alias("text"),
        )
    )


def _find_duplicate_positions(texts: DataFrame, join: LineDedupConfig) -> DataFrame:
    """Return the position (`place`) of every line that matches an earlier line."""
    word_sets, exact_duplicates = _folded(_build_line_summaries(texts, join))
    rare_entries, hot_entries = _split_by_token_frequency(word_sets, join)
    (last_wave,) = hot_entries.agg(F.zeroifnull(F.max("wave"))).first()
    pairs = _wave_candidate_pairs(hot_entries, [], 0, join).union(
        _rare_token_candidate_pairs(rare_entries, word_sets, join)
    )
    pairs = stored(pairs.distinct())
    lines = _prefilter_lines(
        union_by_name(_explode_pair_positions(pairs), hot_entries.select("place")),
        texts,
    )
    matched = [stored(_verified(pairs, lines, join))]
    for wave in range(1, last_wave + 1):
        pairs = stored(
            _wave_candidate_pairs(hot_entries, matched, wave, join).distinct()
        )
        matched.append(
            stored(
                _verified(
                    pairs,
                    bloom_prefilter(lines, _explode_pair_positions(pairs), "place"),
                    join,
                )
            )
        )
    return union_by_name(exact_duplicates, *matched)


def _folded(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by word set, returning each set's first line and the `place` of its duplicates.

    Most sets are unique, so set ids are counted first to avoid shuffling those sets' prefixes.
    """
    duplicate_ids = stored(lines.groupBy("set_id").count().filter(F.col("count") > 1))
    maybe_duplicate = bloom_might_contain(duplicate_ids, "set_id")
    candidates = lines.filter(maybe_duplicate)
    first_aggs = [
        F.first(name).alias(name)
        for name in lines.drop("place", *_SET_KEY_COLUMNS).columns
    ]
    first_lines = stored(
        candidates.groupBy(*_SET_KEY_COLUMNS).agg(
            F.min("place").alias("place"), *first_aggs
        )
    )
    exact_duplicates = candidates.select("place").join(
        first_lines, "place", "left_anti"
    )
    return union_by_name(lines.filter(~maybe_duplicate), first_lines), exact_duplicates


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per `line`, with a `place` struct that sorts in line order."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    position = F.struct(F.isnull("doc.doc_id").alias("has_no_id"), "doc", "line_no")
    return lines.select(position.alias("place"), "line")


def _prefilter_lines(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the lines at these positions, plus Bloom filter false positives, so that waves
    do not rescan the texts."""
    lines = bloom_prefilter(_explode_lines(texts), positions, "place")
    return stored(
        lines.withColumn("line", _normalise_whitespace(F.col("line"))).distinct()
    )


def _explode_pair_positions(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("place", "earlier")).alias("place"))


def _normalise_whitespace(text: Column) -> Column:
    """Replace all whitespace except line feeds with spaces, so that splitting needs no regex.

    Few texts have such characters, and `contains` detects that much faster than `replace`.
    """
    normalised, needs_replace = text, F.lit(False)
    for char in "\t\v\f\r":
        normalised = F.replace(normalised, F.lit(char), F.lit(" "))
        needs_replace |= text.contains(char)
    return F.when(needs_replace, normalised).otherwise(text)


def _build_line_summaries(texts: DataFrame, join: LineDedupConfig) -> DataFrame:
    """Summarise each line. Tokenization is expensive, so counting and ranking share one pass."""
    hashes = F.array_distinct(
        F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    )
    word_hashes = F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("hashes")
    normalised = texts.withColumn("text", _normalise_whitespace(F.col("text")))
    with session_settings(texts.sparkSession, _CACHING_CONF):
        lines = (
            _explode_lines(normalised)
            .select("place", word_hashes)
            .persist(StorageLevel.DISK_ONLY)
        )
    try:
        summaries = _summarise_word_sets(lines, _frequency_levels(lines, join), join)
        with session_settings(texts.sparkSession, _RANKING_CONF):
            return stored(summaries)
    finally:
        lines.unpersist(blocking=True)


def _frequency_levels(lines: DataFrame, join: LineDedupConfig) -> Column:
    """Return, for each counter, an upper bound on the frequency level of its words."""
    words = lines.select(F.explode("hashes").alias("hash"))
    counts = words.groupBy(join.counter(F.col("hash")).alias("slot")).count()
    level = F.least(F.ceil(F.log2("count") * _LEVELS_PER_DOUBLING), F.lit(127)).cast(
        "tinyint"
    )
    levels = counts.filter(F.col("count") > 1).select("slot", level.alias("value"))
    with session_settings(lines.sparkSession, _COUNTING_CONF):
        return dense_array(levels, 1 << join.counter_bits)


def _summarise_word_sets(
    lines: DataFrame, levels: Column, join: LineDedupConfig
) -> DataFrame:
    """Return `place`, `set_id`, `size`, `bitmap` and `prefix` for each non-blank line.

    Large sets also get a `half_bitmap`, built from the words with a negative hash.
    """

    def to_token(word_hash: Column) -> Column:
        level = F.col("levels")[join.counter(word_hash)].cast("bigint")
        hash_bits = F.shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        # Spark sorts an array much faster when its elements are non-nullable.
        return F.coalesce(F.shiftleft(level, _HASH_BITS).bitwiseOR(hash_bits), F.lit(0))

    # Split a large set at a sentinel 0, so that building its two bitmaps reads each word once.
    size = F.size("hashes")
    split_pos = F.array_position("ordered", 0).cast("int")
    ordered = F.sort_array(F.concat("hashes", F.array(F.lit(0).cast("bigint"))))
    negative_hashes = F.slice("ordered", 1, split_pos - 1).alias("half")
    remaining_hashes = F.coalesce(
        F.slice("ordered", split_pos + 1, size), "hashes"
    ).alias("rest")
    half_bitmap = F.when(F.isnotnull("half"), _parity_bitmap("half")).alias(
        "half_bitmap"
    )

    # A lambda cannot reference a subquery, so add the levels as a column. Spark collapses the two
    # projections, so they are never copied into each row.
    tokens = F.sort_array(F.transform("hashes", to_token)).alias("tokens")
    word_sets = (
        lines.filter(size > 0)
        .withColumn("levels", levels)
        .select(
            "place",
            "hashes",
            tokens,
            F.when(size > _SMALL_SET_SIZE, ordered).alias("ordered"),
        )
        .select("place", "tokens", negative_hashes, remaining_hashes)
        .select(
            "place", "tokens", half_bitmap, _parity_bitmap("rest").alias("rest_bitmap")
        )
    )
    return word_sets.select(
        "place",
        F.xxhash64("tokens").alias("set_id"),
        F.size("tokens").alias("size"),
        F.col("rest_bitmap").bitwiseXOR(F.zeroifnull("half_bitmap")).alias("bitmap"),
        "half_bitmap",
        F.slice("tokens", 1, join.prefix_length(F.size("tokens"))).alias("prefix"),
    )


def _parity_bitmap(col_name: str) -> Column:
    """Hash the column's words into 64 buckets and set a bit for each bucket with an odd count.

    Spark's codegen does not support lambdas, so the loop is unrolled for the first words.
    """
    tail = f"slice({col_name}, {_SMALL_SET_SIZE + 1}, size({col_name}))"
    terms = [f"aggregate({tail}, 0L, (bits, word) -> bits ^ shiftleft(1L, hash(word)))"]
    for i in range(_SMALL_SET_SIZE):
        terms.append(
            f"if(size({col_name}) > {i}, shiftleft(1L, hash({col_name}[{i}])), 0L)"
        )
    return F.expr(" ^ ".join(terms))


def _min_token_for_count(count: int) -> int:
    """Return the smallest possible token for a word that occurs `count` times."""
    return math.ceil(math.log2(count) * _LEVELS_PER_DOUBLING) << _HASH_BITS


def _entries(word_sets: DataFrame, min_token: int) -> DataFrame:
    """Return an index entry per prefix `token` >= `min_token`, with the number of words `left`."""
    return (
        word_sets.select("*", F.posexplode("prefix").alias("position", "token"))
        .filter(F.col("token") >= min_token)
        .withColumn("left", F.col("size") - F.col("position"))
        .drop("prefix", "position")
    )


def _split_by_token_frequency(
    word_sets: DataFrame, join: LineDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Split index entries into rare and hot, adding the token `count` and `wave` to hot entries.

    Frequency is measured over prefixes, since even a common word appears in few of them.
    """
    min_frequent_token = _min_token_for_count(join.rare_count + 1)
    frequent_entries = _entries(word_sets, min_frequent_token)
    hot_tokens = stored(
        frequent_entries.groupBy("token")
        .count()
        .filter(F.col("count") > join.rare_count)
    )
    is_hot = (F.col("token") >= min_frequent_token) & bloom_might_contain(
        hot_tokens, "token"
    )
    rare_entries = _entries(word_sets, _min_token_for_count(2)).filter(~is_hot)
    # A rare token that is a Bloom filter false positive has all its lines in the first wave.
    hot_entries = salted_join(
        stored(frequent_entries.filter(is_hot)), hot_tokens, ["token"], "set_id"
    )
    # Approximate rank of the line in a random ordering of its token's lines.
    rank = F.col("count") * (
        F.pmod(F.xxhash64("token", "set_id"), F.lit(1 << 48)) / (1 << 48)
    )
    wave = F.ceil(
        F.log(float(join.wave_growth), F.greatest(rank / join.first_wave, F.lit(1.0)))
    )
    return rare_entries, stored(hot_entries.fillna(1, "count").withColumn("wave", wave))


def _wave_candidate_pairs(
    hot_entries: DataFrame, matched: list[DataFrame], wave: int, join: LineDedupConfig
) -> DataFrame:
    """Return a wave's pairs that pass all filters, as `place`, `earlier` and combined `sizes`."""
    probe, indexed = hot_entries, hot_entries.filter(F.col("wave") == wave)
    if wave:
        pending = hot_entries.filter(F.col("count") > join.lines_met(wave - 1))
        probe = bloom_anti_join(pending, F.col("place"), union_by_name(*matched))

    # Salt the larger side and replicate the smaller one, which in early waves is the indexed side.
    num_salts = F.least(
        F.ceil(F.col("count") / _LINES_PER_PART),
        F.lit(get_shuffle_partitions(hot_entries)),
    )
    salt_exprs = [
        F.pmod("set_id", num_salts),
        F.explode(F.sequence(F.lit(0), num_salts - 1)),
    ]
    if join.lines_met(wave) > _LINES_PER_PART:
        salt_exprs.reverse()
    salted_probe, salted_indexed = (
        side.withColumn("part", salt).withColumn("token", F.xxhash64("token", "part"))
        for side, salt in zip((probe, indexed), salt_exprs)
    )
    pairs = _join_and_filter_pairs(
        salted_probe, salted_indexed, F.col("one.place") > F.col("other.place"), join
    )
    return pairs.select("one.place", F.col("other.place").alias("earlier"), "sizes")


def _rare_token_candidate_pairs(
    rare_entries: DataFrame, word_sets: DataFrame, join: LineDedupConfig
) -> DataFrame:
    """Self-join the entries of rare tokens to find candidate pairs.

    Most entries are rare, so both sides share one shuffle, which excludes `place`. The smaller
    set of a pair has its first shared token within a prefix of about half the usual length.
    """
    # A sort-merge join reads a token's many matches contiguously; a hash table would scatter them.
    probe = rare_entries.drop("place").repartition("token").hint("merge")
    in_index_prefix = join.suffices(F.col("left"), 2 * F.col("size"))
    # Spark would push a plain filter below the shuffle, which would prevent exchange reuse.
    indexed = probe.select("*", F.explode(F.when(in_index_prefix, F.lit([True]))))
    probe_size = F.col("one.size")
    indexed_size = F.col("other.size")
    tiebreak = (probe_size == indexed_size) & (
        F.col("one.set_id") > F.col("other.set_id")
    )
    pairs = _join_and_filter_pairs(
        probe, indexed, (probe_size > indexed_size) | tiebreak, join
    )
    pairs = pairs.select("one.set_id", "other.set_id", "sizes").toDF(
        "one", "other", "sizes"
    )
    pairs = stored(pairs.distinct())

    paired_ids = pairs.select(F.explode(F.array("one", "other")).alias("set_id"))
    set_positions = bloom_prefilter(
        word_sets.select("set_id", "place"), paired_ids, "set_id"
    )
    for side in ("one", "other"):
        pairs = pairs.join(set_positions.toDF(side, f"{side}_place"), side)
    position_cols = ("one_place", "other_place")
    later = F.greatest(*position_cols)
    earlier = F.least(*position_cols)
    return pairs.select(later.alias("place"), earlier.alias("earlier"), "sizes")


def _join_and_filter_pairs(
    probe: DataFrame, other: DataFrame, order_condition: Column, join: LineDedupConfig
) -> DataFrame:
    size_sum = F.col("one.size") + F.col("other.size")
    min_size = F.least("one.size", "other.size")
    min_remaining = F.least("one.left", "other.left")
    full_xor, half_xor = (
        F.expr(f"one.{name} ^ other.{name}") for name in ("bitmap", "half_bitmap")
    )
    distance = F.coalesce(
        F.bit_count(half_xor) + F.bit_count(full_xor.bitwiseXOR(half_xor)),
        F.bit_count(full_xor),
    )
    pairs = probe.alias("one").join(
        other.alias("other"),
        (F.col("one.token") == F.col("other.token"))
        # This check is implied by the next two, but it is cheap and rejects nearly all pairs.
        & join.may_differ(F.bit_count(full_xor), F.col("one.size"))
        & join.suffices(size_sum - distance, 2 * size_sum)
        & join.suffices(min_size, size_sum)
        & join.suffices(min_remaining, size_sum)
        & order_condition,
    )
    return pairs.withColumn("sizes", size_sum)


def _verified(pairs: DataFrame, lines: DataFrame, join: LineDedupConfig) -> DataFrame:
    """Verify pairs exactly and return the `place` of each line that matches an `earlier` one."""

    def is_match(other: Column) -> Column:
        words = F.array_remove(F.split("line", " "), "")
        shared_words = F.array_intersect(words, F.split(other["line"], " "))
        return join.suffices(F.size(shared_words), other["sizes"])

    row_number = F.row_number().over(Window.partitionBy("place").orderBy("earlier"))
    buckets = (
        salted_join(pairs, lines.toDF("earlier", "line"), ["earlier"], "place", "inner")
        .withColumn("lot", F.ceil(row_number / _CANDIDATES_PER_BUCKET))
        .groupBy("place", "lot")
        .agg(F.collect_list(F.struct("sizes", "line")).alias("others"))
    )
    return (
        buckets.join(lines, "place")
        .filter(F.exists("others", is_match))
        .select("place")
        .distinct()
    )
