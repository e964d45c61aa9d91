"""Verify that results are unchanged when every task reading the input fails once and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from flowsieve.llm import jobs
from flowsieve.llm.language_model import LanguageModel
from flowsieve.llm.simhash import drop_near_duplicates
from flowsieve.llm.substrings import remove_repeated_passages
from flowsieve.sources.storage import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpus

OPERATORS = {
    "near duplicates": drop_near_duplicates,
    "passages": remove_repeated_passages,
    "likelihood": lambda docs: LanguageModel.fit(docs).score(docs),
    "mix": lambda docs: jobs.plan_mix(docs, F.length("text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    rows = [
        (i, corpus.random_text(i % 40, 50 + i % 40), f"s{i % 4}") for i in range(60)
    ]
    docs = materialize(
        corpus.create_documents(
            spark, rows, f"{corpus.DOCUMENTS_SCHEMA}, source string"
        )
    )
    flaky_docs = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    assert_same_rows(
        collect_rows(OPERATORS[name](flaky_docs)), collect_rows(OPERATORS[name](docs))
    )
