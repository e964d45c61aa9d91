"""Check jobs that can be expressed in SQL against their reference queries."""

import duckdb
import pyarrow.parquet as pq
import pytest

from flowsieve.llm import jobs, stated_results
from flowsieve.sources.tables import table_path
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = corpus.edge_case_documents()
    items = [
        (10, docs[5][1]),
        (9, docs[5][1]),
        (None, "one"),
        (1, None),
        (2, "字字 😀"),
    ]
    pages = [(doc_id, None, text) for doc_id, text in docs]
    for name, rows, schema in [
        ("documents", docs, corpus.DOCUMENTS_SCHEMA),
        ("pages", pages, "page_id bigint, url string, html string"),
        ("benchmark", items, "item_id bigint, text string"),
    ]:
        corpus.create_documents(spark, rows, schema).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.archive_pages, stated_results.ARCHIVED_PAGES_SQL),
        (jobs.cut_repeated_passages, stated_results.REPEATED_PASSAGES_SQL),
        (jobs.find_benchmark_passages, stated_results.BENCHMARK_PASSAGES_SQL),
    ],
    ids=["archive", "passages", "benchmark"],
)
def test_job_matches_reference_sql(spark, request, tables, job, statement):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.register(name, pq.read_table(table_path(data_dir, name)))
        result = conn.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(collect_rows(job(spark, data_dir)), expected)
