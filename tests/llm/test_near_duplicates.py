from itertools import combinations

import pytest

from tallyspark.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import sort_rows, collect_rows
from tests.llm.made_up import documents, replace_words, generate_text, split_words

BASE_TEXT = generate_text("base", 200)
NUMBERED_WORDS = [f"w{i}" for i in range(400)]
LONG_TEXT = generate_text("long", 200_000)

ROWS = [
    *[(i, generate_text(i, 40)) for i in range(30)],
    *[(100 + i, replace_words(BASE_TEXT, i, i % 7)) for i in range(70)],
    # A transitive chain: only adjacent documents are similar.
    *[(200 + step, " ".join(NUMBERED_WORDS[step * 10 :][:120])) for step in range(8)],
    # Jaccard similarity to doc 210 is exactly at the threshold for 211 and just below it for 212.
    (210, " ".join(NUMBERED_WORDS[300:354])),
    (211, " ".join(NUMBERED_WORDS[300:344])),
    (212, " ".join(NUMBERED_WORDS[311:354])),
    *[(220, "two words"), (221, " two\n\twords "), (222, "words two")],
    *[(230, None), (231, None), (232, ""), (233, ""), (234, " \n")],
    *[(240, generate_text("twice", 30))] * 2,
    *[
        (None, generate_text(3, 40)),
        (None, generate_text("alone", 40)),
        (5, generate_text("same id", 40)),
    ],
    *[(250, LONG_TEXT), (251, replace_words(LONG_TEXT, 1, 500))],
]


def brute_force_near_duplicates():
    """Return each row's cluster representative (as a row index) and its near-duplicate count."""
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in (split_words(text) for _, text in ROWS)
    ]
    degrees = [0] * len(ROWS)
    clusters = [{i} for i in range(len(ROWS))]
    for left, right in combinations(range(len(ROWS)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            for i in (merged := clusters[left] | clusters[right]):
                clusters[i] = merged
    sort_keys = [(doc_id is None, doc_id, i) for i, (doc_id, _) in enumerate(ROWS)]
    return [min(members, key=sort_keys.__getitem__) for members in clusters], degrees


@pytest.mark.parametrize(
    "join", [NearDedupConfig(), NearDedupConfig(block_texts=8, block_shingles=300_000)]
)
def test_clusters_and_degrees_match_brute_force_regardless_of_block_size(spark, join):
    expected = [
        (row[0], ROWS[root][0], degree)
        for row, root, degree in zip(ROWS, *brute_force_near_duplicates())
    ]
    actual = collect_rows(cluster_near_duplicates(documents(spark, ROWS), join))
    assert actual == sort_rows(expected)
    assert {
        (207, 200, 1),
        (211, 210, 1),
        (212, 212, 0),
        (221, 220, 1),
        (233, 233, 0),
    } < set(actual)


def test_keeps_one_row_per_cluster(spark):
    docs = documents(spark, ROWS)
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert collect_rows(deduped_docs, "doc_id", "text") == sort_rows(
        ROWS[i] for i in set(brute_force_near_duplicates()[0])
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
