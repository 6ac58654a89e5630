import pytest

from tallyspark.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.compare import collect_column, collect_rows
from tests.llm.made_up import documents, create_df, generate_text

QUESTION = generate_text("question", 30)[:80]
ESSAY = generate_text("essay", 120)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, ESSAY),
    (2, ESSAY),
    (3, "ka"),
    (4, None),
    (None, generate_text("no id", 12)),
]


def add_typos(text, count):
    return "".join(
        "#" if i % 8 == 4 and i < 8 * count else char for i, char in enumerate(text)
    )


ROWS = [
    (1, f"{generate_text(1, 50)} {QUESTION} {generate_text(2, 50)}"),
    (2, QUESTION.upper().replace(" ", " \n\t")),
    (3, add_typos(QUESTION, 8)),
    (4, add_typos(QUESTION, 9)),
    (5, f"{generate_text(3, 20)} {ESSAY[213:363]}"),
    (6, f"{generate_text(4, 20)} {ESSAY[213:263]}"),
    (7, f"{generate_text(5, 300_000)} {QUESTION}"),
    *[(8, QUESTION[:40]), (9, QUESTION[40:])],
    *[(10, None), (11, ""), (12, generate_text(6, 500))],
    *[(13, f"{QUESTION} {ESSAY}")] * 2,
    *[
        (13, "clean under the same id"),
        (None, generate_text("no id", 12)),
        (None, "clean without an id"),
    ],
]


@pytest.fixture(scope="module")
def tables(spark):
    return documents(spark, ROWS), create_df(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    )


@pytest.mark.parametrize("search", [SearchConfig(), SearchConfig(block_passages=6)])
def test_finds_matches_within_max_edit_distance(tables, search):
    assert collect_rows(
        find_benchmark_matches(*tables, search), "doc_id", "item_id", "fewest_edits"
    ) == [
        (None, None, 0),
        (1, 1, 0),
        (2, 1, 0),
        (3, 1, 8),
        (5, 2, 0),
        (7, 1, 0),
        (13, 1, 0),
        (13, 2, 0),
    ]


def test_finds_excerpts_at_every_offset(spark, tables):
    excerpts = [
        ESSAY[i : i + n] for n in (60, 100, 110) for i in range(len(ESSAY) - n + 1)
    ]
    rows = [
        (n, f"{generate_text(n, 9)} {text} {generate_text(-n, 9)}")
        for n, text in enumerate(excerpts)
    ]
    matches = find_benchmark_matches(documents(spark, rows), tables[1])
    assert collect_rows(matches, "doc_id", "item_id", "fewest_edits") == [
        (n, 2, 0) for n, _ in rows
    ]


def test_longer_excerpts_match_with_contiguous_edits(spark, tables):
    # Simulate contiguous edits by masking the middle 10% of each excerpt.
    excerpts = {n: ESSAY[25 : 25 + 20 * n] for n in (4, 5)}
    rows = [
        (n, text[: 9 * n] + "##" * n + text[11 * n :]) for n, text in excerpts.items()
    ]
    assert drop_contaminated(documents(spark, rows), tables[1]).isEmpty()


def test_flags_rows_with_duplicate_ids_independently(tables):
    flags = collect_rows(
        flag_contaminated(*tables), "doc_id", "contaminated", "n_items"
    )
    assert len(flags) == len(ROWS) and flags[-3:] == [
        (13, False, 0),
        (13, True, 2),
        (13, True, 2),
    ]
    clean_docs = drop_contaminated(*tables)
    assert clean_docs.schema == tables[0].schema
    assert collect_column(clean_docs, "doc_id") == [None, 4, 6, 8, 9, 10, 11, 12, 13]


def test_handles_empty_benchmark_and_empty_corpus(tables):
    docs, benchmark = tables
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(ROWS)
    assert flag_contaminated(docs.limit(0), benchmark).isEmpty()


def test_rejects_edit_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="lemma"):
        SearchConfig(edit_rate=0.125, q=8)
