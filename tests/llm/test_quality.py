import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import quantile_sketch, queries
from tallyspark.llm.quality import drop_low_quality, evaluate_quality
from tests.compare import sort_rows, collect_rows
from tests.llm.made_up import documents, generate_text, split_words


def code(seed):
    return generate_text(seed, 60).replace(" ", " $")


ROWS = [
    *[(doc_id, generate_text(doc_id, 60), "en", "web") for doc_id in range(200)],
    *[(doc_id, code(doc_id), "en", "code") for doc_id in range(200, 260)],
    (300, code(300), "en", "web"),
    (301, generate_text(301, 60).upper(), "en", "web"),
    (
        302,
        " ".join(word + " " + word for word in generate_text(302, 40).split()),
        "en",
        "web",
    ),
    (303, code(303), "en", "tiny"),
    (304, generate_text(304, 60), "en", "tiny"),
    (305, code(305), None, None),
    (306, generate_text(306, 60), None, None),
    (310, None, "en", "web"),
    (311, " \n\t", "en", "web"),
    (312, generate_text(312, 19), "en", "web"),
    (313, generate_text(313, 20), "en", "web"),
    (314, "a b\n\n \na b\n \na b \n<é>\xa0#\n<é>\xa0#", "en", "web"),
    (
        315,
        f"{generate_text(0, 9)} {generate_text(315, 42)} {generate_text(0, 9)}",
        "en",
        "web",
    ),
    (
        316,
        f"{generate_text(0, 9)} {generate_text(316, 41)} {generate_text(0, 9)}",
        "en",
        "web",
    ),
    (317, generate_text(317, 300_000), "en", "web"),
    *[
        (320, text, "en", "web")
        for text in (generate_text(320, 60), generate_text(320, 60), code(320))
    ],
    (None, generate_text(321, 60), "en", "web"),
    (None, code(322), "en", "web"),
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return evaluate_quality(documents(spark, ROWS))


def test_metrics_and_base_rules_match_python_reference(verdicts):
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert collect_rows(verdicts, *columns) == sort_rows(
        (row[0], *compute_expected_metrics(row[1])) for row in ROWS
    )


def test_rejects_symbol_heavy_documents_only_when_they_are_outliers(verdicts):
    outlier_docs = verdicts.filter("NOT kept AND NOT base_failed")
    assert collect_rows(outlier_docs, "doc_id", "outliers") == [
        (None, "symbols"),
        (300, "symbols"),
        (301, "capital_words"),
        (302, "echoed_words"),
        (303, "symbols"),
        (305, "symbols"),
        (320, "symbols"),
    ]
    base_failures = collect_rows(verdicts.filter("base_failed"), "doc_id", "kept")
    assert base_failures == [(doc_id, False) for doc_id in (310, 311, 312, 314, 316)]


def test_filter_returns_passing_rows_and_preserves_schema(spark, verdicts):
    docs = documents(spark, ROWS)
    filtered_docs = drop_low_quality(docs)
    assert filtered_docs.schema == docs.schema
    assert collect_rows(filtered_docs, "doc_id") == collect_rows(
        verdicts.filter("kept"), "doc_id"
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.random.default_rng(0).lognormal(size=3000).round(2)
    df = spark.createDataFrame(
        [(n % 3, v) for n, v in enumerate(values.tolist())], ["part", "x"]
    )
    merged = quantile_sketch.merge(quantile_sketch.sketch(df, ["part"], "x"), [])
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged, [], {"low": 0.1, "high": 0.99}
    ).first()
    exact = np.quantile(values, [0.1, 0.99], method="inverted_cdf")
    assert count == 3000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_verdicts_match_held_out_labels(spark, sample):
    labels = queries.read_table(spark, sample.folder, "labels")
    predictions = queries.quality_verdicts(spark, sample.folder).filter(
        "NOT base_failed"
    )
    keep_rates = (
        predictions.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    (_, junk_keep_rate), (_, clean_keep_rate) = collect_rows(keep_rates)
    assert junk_keep_rate < 0.05 and clean_keep_rate > 0.99
