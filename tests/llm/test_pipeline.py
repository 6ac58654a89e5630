from collections import Counter

import corpus_pipeline
from tallyspark.llm.frames import stored
from tests.llm.made_up import documents, replace_words, create_df, generate_text

QUESTION = generate_text("question", 25)

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 100), "en", f"source{doc_id % 3}")
    for doc_id in range(90)
]
BAD_DOCS_BY_STAGE = {
    "quality_rules": [
        (100, None),
        (101, "too short"),
        (102, generate_text(102, 50).replace(" ", " | ")),
    ],
    "near_duplicates": [
        (110, CLEAN_DOCS[0][1]),
        (111, replace_words(CLEAN_DOCS[1][1], 0, 1)),
        (None, CLEAN_DOCS[2][1]),
    ],
    "decontamination": [(120, f"{generate_text(120, 60)} {QUESTION}")],
}


def run_pipeline_with_stage_outputs(spark, data_dir, rows, monkeypatch):
    """Run the pipeline and return each stage's output in order, ending with the final result."""
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_df(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    stage_outputs = []

    def capture_output(df):
        stage_outputs.append(stored(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", capture_output)
    assert corpus_pipeline.run(spark, str(data_dir)) is stage_outputs[-1]
    return stage_outputs


def test_each_stage_removes_exactly_its_bad_documents(spark, tmp_path, monkeypatch):
    rows = [
        *CLEAN_DOCS,
        *(row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs),
    ]
    *filter_outputs, mixed_docs, tokens = run_pipeline_with_stage_outputs(
        spark, tmp_path, rows, monkeypatch
    )
    remaining_ids = {row[0] for row in rows}
    for bad_docs, output in zip(
        BAD_DOCS_BY_STAGE.values(), filter_outputs, strict=True
    ):
        remaining_ids -= {doc_id for doc_id, _ in bad_docs}
        assert Counter(row.doc_id for row in output.collect()) == Counter(remaining_ids)

    assert mixed_docs.columns == documents(spark, []).columns
    copy_counts = Counter(row.doc_id for row in mixed_docs.collect())
    assert Counter(doc_id % 3 for doc_id in copy_counts.elements()) == {
        0: 60,
        1: 25,
        2: 50,
    }
    assert [row.doc_id for row in tokens.orderBy("start").collect()] == sorted(
        copy_counts.elements()
    )


def test_pipeline_completes_when_all_documents_are_filtered_out(
    spark, tmp_path, monkeypatch
):
    assert run_pipeline_with_stage_outputs(
        spark, tmp_path, [(1, "too short")], monkeypatch
    )[-1].isEmpty()
