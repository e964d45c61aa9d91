import re

import numpy as np
import pytest

from flowsieve.llm import decontamination
from flowsieve.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from flowsieve.sources.storage import create_small_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpus

QUESTION = corpus.random_text("question", 25)
ITEMS = [
    (1, QUESTION),
    (10, f"Again: {QUESTION}"),
    (2, "Short, odd ITEM"),
    (2, "another text of item two"),
    (3, "cödé İ"),
    (None, "no id here"),
    (4, None),
    (5, "?!"),
]
DOCS = [
    (1, f"Before. {QUESTION.upper().replace(' ', ', ')}! After."),
    (2, " ".join(QUESTION.split()[3:13])),
    (3, " ".join(QUESTION.split()[3:12])),
    (4, "a short_odd item; short odd item and Another text of item TWO"),
    (5, "short odd"),
    (6, "item, but NO ID HERE, or cödé İ"),
    (7, f"{corpus.random_text('long', 70_000)} {QUESTION}"),
    *corpus.edge_case_documents(),
]


def create_benchmark(spark, items):
    return create_small_table(spark, items, "item_id bigint, text string")


def reference_contamination(docs, items, ngram_size=10):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        length = min(len(words), ngram_size)
        for start in range(len(words) - length + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + length]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


def collect_contamination(docs, benchmark):
    return collect_rows(
        mark_contamination(docs, benchmark)["doc_id", "n_words", "n_hit", "item_ids"]
    )


@pytest.mark.parametrize("max_indexed_bytes", [10**6, 150])
def test_contamination_matches_reference(
    spark, in_small_pieces, monkeypatch, max_indexed_bytes
):
    monkeypatch.setattr(decontamination, "MAX_INDEXED_BYTES", max_indexed_bytes)
    docs = corpus.with_clashing_columns(corpus.create_documents(spark, DOCS))
    benchmark = corpus.with_clashing_columns(create_benchmark(spark, ITEMS * 2))
    assert_same_rows(
        collect_contamination(docs, benchmark),
        list(reference_contamination(DOCS, ITEMS)),
    )


def test_hash_collision_is_not_a_match(spark, monkeypatch):
    def hash_first_word(codes, starts, length, seed):
        return codes[starts].astype(np.int64)

    monkeypatch.setattr(decontamination, "_window_hashes", hash_first_word)
    docs = corpus.create_documents(spark, [(1, "a b c"), (2, "a c b")])
    actual = collect_contamination(docs, create_benchmark(spark, [(1, "a b c")]))
    assert_same_rows(actual, [(1, 3, 3, [1]), (2, 3, 0, [])])


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    docs = corpus.create_documents(spark, [DOCS[0], (2, " Clean\ttext\n"), (3, None)])
    cleaned_docs = cut_contaminated_spans(docs, create_benchmark(spark, ITEMS))
    assert_same_rows(
        collect_rows(cleaned_docs),
        [(1, "Before. ! After."), (2, " Clean\ttext\n"), (3, None)],
    )


def test_only_contaminated_documents_are_dropped(spark):
    docs = corpus.with_clashing_columns(corpus.create_documents(spark, DOCS))
    filtered_docs = drop_contaminated(docs, create_benchmark(spark, ITEMS))
    assert filtered_docs.columns == docs.columns
    expected = [
        doc
        for doc, stats in zip(DOCS, reference_contamination(DOCS, ITEMS))
        if stats[2] == 0
    ]
    assert_same_rows(collect_rows(filtered_docs["doc_id", "text"]), expected)


def test_empty_tables(spark):
    assert (
        collect_contamination(
            corpus.create_documents(spark, []), create_benchmark(spark, ITEMS)
        )
        == []
    )
    actual = collect_contamination(
        corpus.create_documents(spark, [(1, "a b")]), create_benchmark(spark, [])
    )
    assert_same_rows(actual, [(1, 2, 0, [])])
