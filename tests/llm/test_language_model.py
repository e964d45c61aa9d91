import math
import zlib
from collections import Counter
from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.llm import jobs, language_model
from flowsieve.llm.language_model import LanguageModel
from flowsieve.llm.log_bilinear import LogBilinearModel
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm import corpus

COUNT_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score"


def reference_tokenize(text):
    return [*corpus.split_words(corpus.ascii_lower(text)), ""]


def reference_counts(train_docs, eval_docs):
    counts = Counter(
        token for _, text in train_docs for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in eval_docs:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        base_score = sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
        yield doc_id, len(token_counts), sum(n > 0 for n in token_counts), base_score


def random_network(stddev=0.4):
    network = LogBilinearModel(np.arange(1, 8) / 28, seed=0)
    network.parameters = np.random.default_rng(1).normal(
        0, stddev, len(network.parameters)
    )
    return network


@pytest.mark.parametrize("spread", [0.4, 9])
def test_symbol_probabilities_sum_to_one(spread):
    symbols = np.array([[3, 1, 4, last] for last in range(7)]).ravel()
    log_probs = random_network(spread).log_probabilities(symbols, np.arange(3, 28, 4))
    assert np.exp(log_probs).sum() == pytest.approx(1, rel=1e-5)


def test_gradients_match_finite_differences_of_contrastive_loss():
    network = random_network()
    rng = np.random.default_rng(2)
    weights = {name: value.astype(float) for name, value in network.weights.items()}
    network.weights = weights
    symbols = rng.integers(7, size=30)
    positions = np.arange(3, 30)
    noise = np.array([1, 6, 6])

    def compute_loss():
        total = 0
        for pos in positions:
            context_embeddings = weights["context"][symbols[pos - 3 : pos][::-1]]
            predicted = (context_embeddings * weights["position"][:, 0]).sum(axis=0)
            odds = np.exp(weights["target"] @ predicted + weights["bias"][:, 0]) / len(
                noise
            )
            total += np.log1p(1 / odds[symbols[pos]]) + np.log1p(odds[noise]).sum()
        return total

    for name, gradient in network.gradients(symbols, positions, noise).items():
        loss_before = compute_loss()
        step = rng.normal(0, 1e-7, gradient.shape)
        weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )


@pytest.mark.parametrize("max_frequent_bytes", [10**6, 2000, 16])
def test_counts_are_exact_regardless_of_broadcast_limit(
    spark, in_small_pieces, monkeypatch, max_frequent_bytes
):
    monkeypatch.setattr(language_model, "MAX_FREQUENT_BYTES", max_frequent_bytes)
    train_docs = corpus.edge_case_documents()
    eval_docs = [*train_docs, (1, "W1 w2 never seen ÜNÏ One")]
    model = LanguageModel.fit(
        corpus.with_clashing_columns(corpus.create_documents(spark, train_docs))
    )
    rows = collect_rows(
        model.score(
            corpus.with_clashing_columns(corpus.create_documents(spark, eval_docs))
        )
    )
    actual = [tuple(row[name] for name in COUNT_COLUMNS) for row in rows]
    assert_same_rows(actual, list(reference_counts(train_docs, eval_docs)))
    assert all(-math.inf < row["score"] < 0 for row in rows)


def test_vocabulary_and_oov_probabilities_sum_to_one(spark, monkeypatch):
    # The untrained model ignores context, so a one-word text has probability P(word) * P(EOS).
    monkeypatch.setattr(language_model, "ROUNDS", ())
    monkeypatch.setattr(language_model, "MAX_FREQUENT_BYTES", 10_000)
    text = corpus.random_text(1, 4000, n_distinct=900)
    model = LanguageModel.fit(corpus.create_documents(spark, [(1, text)]))
    oov_words = pa.array([f"?{chr(0x4E00 + i)}" for i in range(4000)])
    oov_by_suffix_hash = dict(
        zip(language_model._hash_suffixes(oov_words), oov_words.to_pylist())
    )
    texts = ["", *set(text.split()), *oov_by_suffix_hash.values()]
    rows = (
        model.score(corpus.create_documents(spark, zip(count(), texts)))
        .orderBy("doc_id")
        .collect()
    )
    eos_prob, *text_probs = (10**row.score for row in rows)
    assert eos_prob + sum(text_probs) / eos_prob == pytest.approx(1, rel=1e-5)


def test_model_learns_word_order(spark):
    def make_cyclic_text(start):
        return " ".join(f"n{(start + i) % 20}" for i in range(300 + start))

    model = LanguageModel.fit(
        corpus.create_documents(spark, [(i, make_cyclic_text(i)) for i in range(600)])
    )
    shuffled_text = " ".join(
        np.random.default_rng(0).permutation(make_cyclic_text(0).split())
    )
    scores = model.score(
        corpus.create_documents(spark, [(1, make_cyclic_text(0)), (2, shuffled_text)])
    )
    ordered, shuffled = scores.orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_empty_tables(spark):
    empty_docs = corpus.create_documents(spark, [])
    model = LanguageModel.fit(empty_docs)
    assert collect_rows(model.score(empty_docs)) == []
    scores = model.score(corpus.create_documents(spark, [(1, "a b")]))
    assert_same_rows(collect_rows(scores.select(*COUNT_COLUMNS)), [(1, 3, 0, 0.0)])


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 10]
    rows = collect_rows(jobs.score_document_likelihood(spark, sample_dir))
    actual = [tuple(row[name] for name in COUNT_COLUMNS) for row in rows]
    assert_same_rows(actual, list(reference_counts(train_docs, docs)))
    assert rows[0]["train_tokens"] == sum(
        len(reference_tokenize(text)) for _, text in train_docs
    )
    held_out_rows = [row for row in rows if row["held_out"]]
    assert len(held_out_rows) == len(docs) - len(train_docs)
    gain = sum(row["score"] - row["base_score"] for row in held_out_rows)
    assert gain / sum(row["n_tokens"] for row in held_out_rows) > 0.1
