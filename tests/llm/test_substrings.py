from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm import ragged, recompression
from flowsieve.llm.substrings import remove_repeated_passages
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpus


def reference_passage_removal(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(corpus.split_words(text))
    )
    for doc_id, text in rows:
        words = corpus.split_words(text)
        starts = (
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        )
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(removed_positions)


@given(
    parts=st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=30), min_size=1),
    window=st.integers(1, 20),
)
@settings(deadline=None, database=None)
def test_equal_windows_get_equal_anchors(parts, window):
    words = [word for part in parts for word in parts[0] + part]
    hashes, positions = recompression.window_anchors(
        ragged.hash_pairs(np.array(words), 1), window
    )
    anchors = {}
    for start, (anchor_hash, pos) in enumerate(zip(hashes, positions)):
        anchor = anchor_hash, pos - start
        assert 0 <= pos - start < window
        assert (
            anchors.setdefault(tuple(words[start : start + window]), anchor) == anchor
        )


def test_anchors_are_sparse_and_independent_of_block_size(monkeypatch):
    word_hashes = ragged.hash_pairs(np.arange(20_000), 1)
    anchor_hashes, positions = recompression.window_anchors(word_hashes, 35)
    assert np.count_nonzero(np.diff(positions)) < len(word_hashes) / 8
    monkeypatch.setattr(recompression, "WINDOWS_PER_BLOCK", 777)
    assert np.array_equal(
        recompression.window_anchors(word_hashes, 35)[0], anchor_hashes
    )


@pytest.mark.parametrize("window", [35, 8, 1])
def test_removal_matches_brute_force_reference(spark, in_small_pieces, window):
    passages = [corpus.random_text(length, length) for length in (34, 35, 36, 90)]
    rows = [
        *(
            (i, f"{corpus.random_text(-i, i)}\n{passages[i % 4]} end{i}")
            for i in range(12)
        ),
        *((20 + i, corpus.random_text(i, 300, n_distinct=2)) for i in range(5)),
        (30, "la " * 35),
        (31, "lo " * 36),
        (32, "tick tock " * 40 + "boom"),
        (33, " gap ".join([corpus.random_text("twice in one text", 40)] * 2)),
        *corpus.edge_case_documents(),
    ]
    docs = corpus.with_clashing_columns(corpus.create_documents(spark, rows))
    actual = [
        (
            row["doc_id"],
            corpus.split_words(row["text"]),
            row["n_words"],
            row["n_removed"],
        )
        for row in collect_rows(remove_repeated_passages(docs, window))
    ]
    assert_same_rows(actual, list(reference_passage_removal(rows, window)))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = corpus.create_documents(
        spark, [(1, " x\ta b\nc\n\ny "), (2, "a  b c"), (3, None), (4, "a b")]
    )
    actual = [
        (row.text, row.removed_spans)
        for row in remove_repeated_passages(docs, 3).collect()
    ]
    assert_same_rows(
        actual, [(" x\t\n\ny ", [(1, 4)]), ("", [(0, 3)]), (None, []), ("a b", [])]
    )


def test_empty_table(spark):
    assert (
        collect_rows(remove_repeated_passages(corpus.create_documents(spark, []))) == []
    )
