import random

import duckdb
import pytest

from tallyspark.llm import queries
from tallyspark.llm.substring_dedup import PassageDedupConfig, remove_repeated_passages
from tests.compare import sort_rows, collect_rows
from tests.llm.made_up import documents, replace_words, generate_text, split_words

PASSAGE = generate_text("passage", 120).split()
LONG_TEXT = generate_text("long", 200_000)

ROWS = [
    (10, " ".join(PASSAGE)),
    (11, f"before {' '.join(PASSAGE[7:56])} after"),
    (12, f"before {' '.join(PASSAGE[60:110])} after"),
    (13, "\n\t".join(PASSAGE[:70])),
    *[
        (
            20 + n,
            f"{generate_text(n, n)} {' '.join(PASSAGE[n : n + 60])} {generate_text(-n, 30)}",
        )
        for n in range(20)
    ],
    (50, f"{generate_text('self', 60)} {generate_text('self', 60)}"),
    *[(51, "la " * 400), (52, "la " * 49), (53, "la " * 3000 + "end")],
    *[(60, None), (61, ""), (62, " \r ")],
    *[(70, generate_text("twice", 80))] * 2,
    *[
        (70, generate_text("twice", 80) + " more"),
        (71, generate_text("twice", 80)),
        (71, generate_text("twice", 80)),
    ],
    *[
        (None, " ".join(PASSAGE)),
        (None, generate_text("nobody's", 60)),
        (80, generate_text("nobody's", 60)),
    ],
    *[(-(2**63), LONG_TEXT), (2**63 - 1, replace_words(LONG_TEXT, 1, 2000))],
]


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_id_by_window.setdefault(
                " ".join(words[start : start + window]), doc_id
            )
    for doc_id, words in tokenized_docs:
        keep_mask = [True] * len(words)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[" ".join(words[start : start + window])] < doc_id:
                keep_mask[start : start + window] = [False] * window
        kept_words = [word for word, is_kept in zip(words, keep_mask) if is_kept]
        yield doc_id, len(words), len(words) - len(kept_words), " ".join(kept_words)


def test_removes_word_windows_seen_in_earlier_documents(spark):
    deduped_df = remove_repeated_passages(documents(spark, ROWS))
    assert collect_rows(deduped_df.drop("removed")) == sort_rows(
        brute_force_substring_dedup(ROWS, 50)
    )
    assert collect_rows(
        deduped_df.filter("doc_id IN (11, 12)"), "doc_id", "removed"
    ) == [
        (11, []),
        (12, [(1, 51)]),
    ]


@pytest.mark.parametrize(
    "passages", [PassageDedupConfig(12, most_pieces=3), PassageDedupConfig(13)]
)
def test_matches_brute_force_with_skewed_anchors_and_odd_window_sizes(spark, passages):
    rng = random.Random(0)
    rows = [
        (n % 70, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(80)
    ]
    rows += [(100 + n, text) for n, (_, text) in enumerate(rows[:9])]
    deduped_df = remove_repeated_passages(documents(spark, rows), passages).drop(
        "removed"
    )
    assert collect_rows(deduped_df) == sort_rows(
        brute_force_substring_dedup(rows, passages.window_words)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{sample.folder}/documents.parquet'")
    expected = conn.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert collect_rows(queries.repeated_passages(spark, sample.folder)) == sort_rows(
        expected
    )
