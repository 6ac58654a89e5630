"""Quality filtering with adaptive thresholds per language and source.

A fixed cutoff tuned for English prose rejects German for its long words and source code for its
symbols. Instead, each signal gets a quantile sketch per language and source, and a document is
rejected if it is an outlier in its group. Bounds are based on the interquartile range (IQR) rather
than a fixed percentile, so a clean group loses no documents. A group with too few documents falls
back to the merged sketches of its language, then to those of the whole corpus.

Two base rules apply first: at least 20 words, and at most 30% of words in repeated 8-grams.
Documents that fail them are excluded when computing thresholds.

Null text has no words and therefore fails. A null language or source is a regular group value. Each
row is evaluated on its own text regardless of `doc_id`, and duplicate rows are all counted. Bounds
are inclusive. Empty input produces empty output. Other document columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import quantile_sketch
from tallyspark.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    broadcast_or_salted_lookup,
    map_texts,
    stored,
)
from tallyspark.llm.hash_tables import bloom_anti_join
from tallyspark.llm.kernels.text_counts import COUNT_COLUMNS, compute_text_counts
from tallyspark.operators.frames import salted_join

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two text counts.

    Attributes:
        least_spread: Floor applied to the IQR. Most texts have no symbols at all, and a single
            symbol should not make a text an outlier.
        two_sided: Whether low values are also flagged as outliers.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", least_spread=0.75, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", least_spread=0.025),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.1),
    Signal("capital_words", "n_capital_words", "n_words", least_spread=0.06),
    Signal("echoed_words", "n_echo_words", "n_words", least_spread=0.04),
)


@dataclass(frozen=True)
class ThresholdConfig:
    """Settings for deriving outlier thresholds from sketches.

    Attributes:
        reach: IQR multiplier. Each bound lies this many IQRs beyond its quartile.
        min_documents: Minimum number of documents for a source or language to get its own bounds.
    """

    signals: tuple[Signal, ...] = SIGNALS
    reach: float = 4.0
    min_documents: int = 50


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc` key, `group` (language and source), text counts and `base_failed`.

    `word_chars` counts code points in words and `n_symbols` counts the characters `#*$%&|<>`.
    `n_lines` counts lines with at least one word, `n_dup_lines` of which duplicate an earlier line.
    `n_repeat_words` counts words in a repeated 8-gram, `n_capital_words` words with uppercase but
    no lowercase letters, and `n_echo_words` words equal to the previous word.
    """

    def compute_counts(chunk: pa.RecordBatch) -> pa.RecordBatch:
        keys = {"doc": chunk["doc"], "group": chunk["group"]}
        return pa.record_batch(keys | compute_text_counts(chunk["text"]))

    texts = docs.select(
        document_key(docs).alias("doc"), _group(docs).alias("group"), "text"
    )
    key_schema = f"doc {DOCUMENT_KEY_TYPE}, group struct<lang: string, source: string>"
    counts = map_texts(
        texts,
        compute_counts,
        ", ".join([key_schema, *(f"{name} bigint" for name in COUNT_COLUMNS)]),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return counts.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def sketch_signals(
    metrics: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Build a sketch per `group` and `signal`. Sketches from multiple batches can be unioned."""
    values = [signal.value().alias(signal.name) for signal in config.signals]
    passed = metrics.filter(~F.col("base_failed")).select("group", *values)
    unpivoted = passed.unpivot("group", None, "signal", "value")
    return quantile_sketch.sketch(unpivoted, ["group", "signal"], "value")


def compute_thresholds(
    sketches: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return `fences` per `group`: a map from signal to its inclusive `low` and `high` bounds."""
    sketches = stored(sketches).withColumn("language", F.struct("group.lang"))
    reliable_bounds = F.when(F.col("count") >= config.min_documents, F.col("fences"))
    group_bounds = _compute_outlier_bounds(
        sketches, ["group", "language"], config
    ).withColumn("fences", reliable_bounds)
    language_bounds = _compute_outlier_bounds(sketches, ["language"], config).select(
        "language", reliable_bounds.alias("wider")
    )
    corpus_bounds = stored(
        _compute_outlier_bounds(sketches, [], config).select("fences")
    ).scalar()
    return salted_join(
        stored(group_bounds), language_bounds, ["language"], "group"
    ).select("group", F.coalesce("fences", "wider", corpus_bounds).alias("fences"))


def evaluate_quality(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return each row's `doc_id`, counts from `compute_quality_metrics`, `base_failed`, `kept` and
    `outliers`, the comma-separated names of its out-of-bounds signals."""
    return _with_quality_verdicts(docs, config).select(
        "doc.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    rejected = (
        _with_quality_verdicts(docs, config)
        .filter(~F.col("kept"))
        .select(F.struct("doc", "group"))
    )
    join_key = F.struct(document_key(docs).alias("doc"), _group(docs).alias("group"))
    return bloom_anti_join(docs, join_key, rejected)


def _group(docs: DataFrame) -> Column:
    return F.struct(
        *(docs[name].cast("string").alias(name) for name in ("lang", "source"))
    )


def _compute_outlier_bounds(
    sketches: DataFrame, keys: list[str], config: ThresholdConfig
) -> DataFrame:
    """Merge sketches by `keys` and return the document `count` and outlier bounds (`fences`)."""
    signal_keys = [*keys, "signal"]
    merged = quantile_sketch.merge(sketches, signal_keys)
    quartiles = quantile_sketch.estimate_quantiles(
        merged, signal_keys, {"lower": 0.25, "upper": 0.75}
    )
    min_iqrs = F.map_from_arrays(
        F.lit([signal.name for signal in config.signals]),
        F.lit([signal.least_spread for signal in config.signals]),
    )
    q1, q3 = F.col("lower"), F.col("upper")
    margin = config.reach * F.greatest(q3 - q1, min_iqrs[F.col("signal")])
    bounds = F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))
    return quartiles.groupBy(*keys).agg(
        F.max("count").alias("count"),
        F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias("fences"),
    )


def _with_quality_verdicts(docs: DataFrame, config: ThresholdConfig) -> DataFrame:
    def label_outlier(signal: Signal) -> Column:
        bounds = F.col("fences")[signal.name]
        is_low = (signal.value() < bounds["low"]) & F.lit(signal.two_sided)
        return F.when(is_low | (signal.value() > bounds["high"]), signal.name)

    metrics = stored(compute_quality_metrics(docs))
    thresholds = compute_thresholds(sketch_signals(metrics, config), config)
    return (
        broadcast_or_salted_lookup(metrics, thresholds, "group", "doc")
        .withColumn("outliers", F.concat_ws(",", *map(label_outlier, config.signals)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("outliers") == ""))
    )
