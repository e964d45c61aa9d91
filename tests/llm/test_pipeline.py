"""Tests for the corpus pipeline. The texts, "toxic" word and email address are synthetic."""

import pytest

import corpus_pipeline
from flowsieve.sources.storage import create_small_table, materialize
from flowsieve.sources.tables import table_path
from tests.comparing import collect_rows
from tests.llm import corpus

SCHEMA = "doc_id bigint, text string, source string"
QUESTION = corpus.random_text("question", 20)


def write_tables(spark, data_dir, docs):
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    tables = {
        "documents": docs,
        "labels": create_small_table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_small_table(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(data_dir, name))
    return data_dir


def n_words(docs):
    return sum(len(corpus.split_words(row["text"])) for row in collect_rows(docs))


def test_each_stage_takes_effect_and_retains_clean_documents(spark, tmp_path):
    rows = [
        (i, corpus.random_text(i, 80) + " grobnak" * 2 * (i % 4 == 0))
        for i in range(200)
    ]
    rows += [
        (300, rows[1][1].upper()),
        (301, f"Quiz: {QUESTION}?"),
        (302, "Ask jo@example.org"),
    ]
    rows += corpus.edge_case_documents()
    rows = [(*row, ["a", "b", None][i % 3]) for i, row in enumerate(rows)]
    docs = corpus.with_clashing_columns(corpus.create_documents(spark, rows, SCHEMA))
    data_dir = write_tables(spark, str(tmp_path), docs)

    *cleaning_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    expected_drops = [set(range(0, 200, 4)), {300, 901, 902}, {301}, set()]
    for (_, stage), dropped_ids in zip(cleaning_stages, expected_drops, strict=True):
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        output_ids, input_ids = (
            {row["doc_id"] for row in collect_rows(df)} for df in (docs, input_docs)
        )
        assert input_ids - output_ids == dropped_ids
    assert docs.filter("doc_id = 905").count() == 1
    assert docs.filter(
        "doc_id = 302 AND text LIKE 'Ask %' AND text NOT LIKE '%jo@example%'"
    ).count()

    short_docs = docs.filter("doc_id >= 0")
    assert n_words(mixing_stage(spark, short_docs, data_dir)) == pytest.approx(
        1.5 * n_words(short_docs), rel=0.01
    )


def test_empty_corpus(spark, tmp_path):
    data_dir = write_tables(
        spark, str(tmp_path), corpus.create_documents(spark, [], SCHEMA)
    )
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == []
