from collections import Counter

import pytest

from tallyspark.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    plan_mix,
    water_fill,
)
from tallyspark.session import session_settings
from tests.compare import collect_rows
from tests.llm.made_up import documents, generate_text, split_words

SOURCES = {"B": 20, "a": 300, "b": 100, "é": 40, None: 200}

ROWS = [
    *[
        (1000 * source_idx + n, generate_text((source, n), 5 + n % 20), "en", source)
        for source_idx, (source, count) in enumerate(SOURCES.items())
        for n in range(count)
    ],
    *[(-1, None, "en", "B"), (-2, "", None, "a"), (None, "no id", "en", "a")],
    *[(-3, "said twice", "en", "a")] * 2,
]


@pytest.mark.parametrize(
    "share, targets",
    [
        (0.1, [30, 10, 20, 0, 0, 0]),
        # The first source is capped immediately; the third only after that excess is redistributed.
        (1.0, [100, 300, 200, 0, 0, 0]),
        (5.0, [100, 600, 200, 0, 0, 0]),
    ],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(
    spark, share, targets
):
    rows = list(
        zip(range(6), [50, 300, 100, 0, 100, 50], [3.0, 1.0, 2.0, 3.0, 0.0, None])
    )
    sources = spark.createDataFrame(rows, "source int, source_size long, weight double")
    allocations = collect_rows(
        water_fill(sources.coalesce(1), MixConfig(budget_share=share)),
        "source",
        "target",
    )
    assert [target for _, target in allocations] == pytest.approx(targets)


@pytest.fixture(scope="module")
def inputs(spark):
    docs = documents(spark, ROWS)
    return docs, cyclic_weights(docs, [3, 1, 2])


def test_weights_cycle_in_code_point_order_with_nulls_last(inputs):
    assert dict(collect_rows(inputs[1])) == {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}


def test_sampled_size_per_source_is_within_one_document_of_target(inputs):
    plan = plan_mix(*inputs).collect()
    targets = {row.source: row.target for row in plan}
    sampled_sizes = Counter()
    for row in plan:
        assert row.taken == row.size * row.copies <= 2 * row.size
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
        sampled_sizes[row.source] += row.taken
    assert Counter(row[:2] for row in plan) == Counter(
        (r[0], len(split_words(r[1]))) for r in ROWS
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    assert all(
        abs(sampled_sizes[source] - target) < 10 for source, target in targets.items()
    )


def test_mix_matches_plan_regardless_of_partitioning(spark, inputs):
    docs, weights = inputs
    expected = Counter(
        row.doc_id for row in plan_mix(*inputs).collect() for _ in range(row.copies)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_docs = mix_sources(docs.repartition(5), weights)
        assert mixed_docs.columns == docs.columns
        assert Counter(row.doc_id for row in mixed_docs.collect()) == expected
    assert (
        Counter(row.doc_id for row in mix_sources(*inputs, MixConfig(seed=1)).collect())
        != expected
    )


def test_plan_handles_empty_input_and_single_long_document(spark, inputs):
    empty_docs = documents(spark, [])
    assert plan_mix(empty_docs, cyclic_weights(empty_docs, [1])).isEmpty()
    long_doc = documents(spark, [(1, "word " * 500_000, "en", "a")])
    assert collect_rows(plan_mix(long_doc, inputs[1]), "target", "taken") == [
        (750_000, 500_000)
    ]
