import random
import re
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import line_dedup, queries
from tallyspark.llm.frames import stored
from tallyspark.llm.line_dedup import LineDedupConfig, remove_similar_lines
from tests.compare import sort_rows, collect_rows
from tests.llm.made_up import documents, replace_words, generate_text, split_words

LINE = generate_text("line", 30)
LONG_TEXT = generate_text("long", 30_000)


def few_words(chance):
    return " ".join(chance.choices("klmnopqrstuv", k=chance.randrange(12)))


ROWS = [
    (1, "a b c d\n\n \t\na b c d e\nd\tc  b a a\r\na b c x y\n\n"),
    # Line 2 is similar to line 1, and line 3 is similar to line 2, which is itself removed.
    (2, "1 2 3 4 5 6 7 8 9\n2 3 4 5 6 7 8 9 10\n3 4 5 6 7 8 9 10 11"),
    *[
        (10 + n, f"{generate_text(n, 9)}\n{replace_words(LINE, n, n % 5)}")
        for n in range(60)
    ],
    *[(100 + n, "\n".join(map(few_words, [random.Random(n)] * 6))) for n in range(40)],
    *[
        (200, None),
        (201, ""),
        (202, LONG_TEXT),
        (203, f"kept\n{replace_words(LONG_TEXT, 0, 100)}"),
    ],
    *[(210, "said twice\nsaid twice")] * 2,
    *[(211, "same id one\nshared line"), (211, "same id two\nshared line")],
    *[(None, "a b c d\nno id"), (None, "no id")],
]


def brute_force_line_dedup(docs, threshold):
    sorted_docs = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).select(
        "doc_id", "text"
    )
    rows = sorted_docs.collect()
    seen = []
    results = {}
    for doc_id, text in dict.fromkeys(rows):
        lines, removed = text.split("\n") if text is not None else [], []
        for line_idx, words in enumerate(set(split_words(line)) for line in lines):
            if words and any(
                len(words & prev) >= threshold * len(words | prev) for prev in seen
            ):
                removed.append(line_idx)
            seen.append(words)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed),
            removed,
            deduped_text,
        )
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize(
    "join",
    [
        LineDedupConfig(),
        LineDedupConfig(
            0.6, counter_bits=12, rare_count=6, first_wave=1, wave_growth=16
        ),
    ],
)
def test_removes_lines_similar_to_any_earlier_line(spark, monkeypatch, join):
    if join != LineDedupConfig():
        monkeypatch.setattr(line_dedup, "_LINES_PER_PART", 20)
    docs = documents(spark, ROWS)
    actual = collect_rows(remove_similar_lines(docs, join))
    assert actual == brute_force_line_dedup(docs, Fraction(str(join.threshold)))
    assert (1, 8, 2, [3, 4], "a b c d\n\n \t\na b c x y\n\n") in actual
    assert (2, 3, 2, [1, 2], "1 2 3 4 5 6 7 8 9") in actual


def test_empty_input_returns_no_rows_and_word_counts_stay_in_subquery(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(line_dedup, "stored", lambda df: df.explain() or stored(df))
    assert remove_similar_lines(documents(spark, [])).isEmpty()
    plans = capsys.readouterr().out
    assert "Subquery" in plans and not re.search("levels#|Python|Arrow", plans)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    pair_counts = []
    original_verify = line_dedup._verified
    n_docs = 500
    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    docs = documents(
        spark, [(doc_id, f"{LINE} own{doc_id}") for doc_id in range(n_docs)]
    )
    assert collect_rows(
        remove_similar_lines(docs).filter("n_removed = 0"), "doc_id"
    ) == [(0,)]
    assert sum(pair_counts) < n_docs * (n_docs - 1) / 2 / 5


def test_line_comparison_short_circuits_after_first_match(spark, monkeypatch):
    def guarded_intersect(words, earlier_words):
        is_redundant = F.array_contains(earlier_words, "second")
        return F.when(is_redundant, F.raise_error("needless")).otherwise(
            original_intersect(words, earlier_words)
        )

    original_intersect = F.array_intersect
    monkeypatch.setattr(F, "array_intersect", guarded_intersect)
    docs = documents(spark, [(1, LINE), (2, f"{LINE} second"), (3, f"{LINE} third")])
    assert collect_rows(remove_similar_lines(docs), "doc_id", "n_removed") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]


def test_counting_and_ranking_share_one_scan(spark, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def fold_spy(lines):
        rows_read_before_fold.append(rows_read.value)
        return original_fold(lines)

    rows_read = spark.sparkContext.accumulator(0)
    rows_read_before_fold = []
    original_fold = line_dedup._folded
    monkeypatch.setattr(line_dedup, "_folded", fold_spy)
    docs = documents(spark, [(1, "a b c d"), (2, "e e e\na b c d f")])
    deduped_docs = remove_similar_lines(docs.mapInArrow(count_rows, docs.schema))
    assert rows_read_before_fold == [2]
    assert collect_rows(deduped_docs, "text") == [("a b c d",), ("e e e",)]


def test_all_verification_rounds_share_one_additional_scan(spark, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    calls = []
    original_verify = line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: calls.append(args) or original_verify(*args),
    )
    docs = documents(spark, [(doc_id, f"{LINE} own{doc_id}") for doc_id in range(12)])
    config = LineDedupConfig(
        counter_bits=12, rare_count=2, first_wave=1, wave_growth=16
    )
    deduped_docs = remove_similar_lines(
        docs.mapInArrow(count_rows, docs.schema), config
    )
    assert (len(calls), rows_read.value) == (2, 2 * 12)
    assert collect_rows(deduped_docs.filter("n_removed = 0"), "doc_id") == [(0,)]


def test_threshold_is_exact_for_short_and_long_lines(spark):
    def make_line_pair(subset_size, n_words):
        words = [f"{subset_size}-{n_words}-{i}" for i in range(n_words)]
        return " ".join(words[:subset_size]) + "\n" + "\t ".join(words * 2)

    cases = [
        (n_words, n_missing) for n_words in range(5, 300, 5) for n_missing in (0, 1)
    ]
    rows = [
        (n + n_missing, make_line_pair(n * 4 // 5 - n_missing, n))
        for n, n_missing in cases
    ]
    actual = collect_rows(
        remove_similar_lines(documents(spark, rows)), "doc_id", "n_removed"
    )
    assert actual == sort_rows((n + n_missing, 1 - n_missing) for n, n_missing in cases)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(queries.DEDUPLICATED_LINES_SQL).fetchall()
    assert collect_rows(queries.deduplicated_lines(spark, str(data_dir))) == sort_rows(
        expected
    )
