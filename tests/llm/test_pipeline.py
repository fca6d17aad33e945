"""End-to-end tests for the five pipeline stages. The injected documents are synthetic."""

import corpus_pipeline
from knotwork.llm.corpus import read_corpus, materialise
from knotwork.session import create_literal_table
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.llm.test_packing import validate_sequences, expected_pieces

BENCHMARK_ITEM = random_text("item", 20)


def write_corpus(directory, docs_df):
    docs_df.write.parquet(f"{directory}/documents.parquet")
    benchmark_df = create_literal_table(
        docs_df.sparkSession, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = random_text("footer", 60)
    clean_texts = {100 + i: random_text(i, 60 + 40 * i) for i in range(20)}
    injected_texts = {
        200: "12345 67890",
        # Becomes a near-duplicate only after line deduplication removes the footer.
        201: f"{clean_texts[100]} {random_text('tail', 2)}\n{footer}",
        202: f"{random_text('before', 50)} {BENCHMARK_ITEM}",
    }
    texts = {
        doc_id: f"{text}\n{footer}" if doc_id % 2 else text
        for doc_id, text in clean_texts.items()
    } | injected_texts
    input_df = make_edge_case_documents(spark).union(
        make_documents(spark, texts).selectExpr(
            "*", *(f"'{name}'" for name in CONFLICTING_COLUMNS)
        )
    )
    input_dir = write_corpus(tmp_path, input_df)

    docs_df = read_corpus(spark, input_dir)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == input_df.dtypes
        outputs[name] = collect_by_id(docs_df, "text")
    assert texts.keys() - outputs["language_id"].keys() == {200}
    assert outputs["line_dedup"] == {
        doc_id: text.removesuffix(f"\n{footer}")
        for doc_id, text in outputs["language_id"].items()
    }
    assert outputs["line_dedup"].keys() - outputs["near_dedup"].keys() == {201, 2**62}
    assert outputs["near_dedup"].keys() - outputs["decontamination"].keys() == {202}
    assert clean_texts.items() <= outputs["decontamination"].items()

    rows = corpus_pipeline.run(spark, input_dir).toArrow().to_pylist()
    pieces = {
        (row["doc_id"], row["piece"]): (row["start"], row["length"], row["ids"])
        for row in rows
    }
    assert pieces == expected_pieces(outputs["decontamination"])
    assert len(validate_sequences(rows)) < len(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, make_documents(spark, []))
        ).count()
        == 0
    )
