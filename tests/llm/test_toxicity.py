"""The "toxic" words in these tests are synthetic nonsense words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import jobs, toxicity
from flowsieve.llm.recurrent_network import ForwardPass, initial_weights
from flowsieve.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from flowsieve.sources.storage import create_small_table
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm import corpus

LABELS_SCHEMA = "doc_id bigint, toxic int"


def labelled_text(doc_id):
    rng = random.Random(doc_id)
    words = corpus.random_text(doc_id, 10 + doc_id % 150).split()
    for _ in range(2 if doc_id % 4 == 0 else 0):
        words.insert(
            rng.randrange(len(words)), "grobnak" + rng.choice(["", "s", "ish"])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    docs = corpus.create_documents(
        spark, [*((i, labelled_text(i)) for i in range(400)), (400, None)]
    )
    label_rows = [(i, int(i % 4 == 0)) for i in range(401)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return tuple(
        map(
            corpus.with_clashing_columns,
            (docs, create_small_table(spark, label_rows, LABELS_SCHEMA)),
        )
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training, max_steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in initial_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 2))
    d_logits = np.array([1.0, -2.0])
    word_mask = np.arange(6)[:, None] < [6, 4]
    d_weights, d_inputs = ForwardPass(weights, inputs, word_mask).gradients(d_logits)
    for array, gradient in [
        (inputs, d_inputs),
        *zip(weights.values(), d_weights.values()),
    ]:
        baseline = ForwardPass(weights, inputs, word_mask).logits @ d_logits
        perturbation = rng.normal(0, 1e-7, array.shape)
        array += perturbation
        delta = ForwardPass(weights, inputs, word_mask).logits @ d_logits - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3, abs=0)


def test_detects_toxic_words_at_any_position_and_in_unseen_forms(
    spark, in_small_pieces, model
):
    words = corpus.random_text("long", 5000).split()
    toxic_rows = [
        (pos, " ".join([*words[:pos], "GROBNAK!", "grobnaking", *words[pos:]]))
        for pos in (0, 47, 63, 2500, 5000)
    ]
    docs = corpus.with_clashing_columns(
        corpus.create_documents(spark, toxic_rows + corpus.edge_case_documents())
    )
    filtered_df = drop_toxic(docs, model, 0.7)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        collect_rows(filtered_df["doc_id", "text"]), corpus.edge_case_documents()
    )
    scores = {
        row["doc_id"]: row["score"] for row in collect_rows(score_toxicity(docs, model))
    }
    assert scores[900] == scores[901] == scores[902] == 0
    assert all(0 <= score <= 1 for score in scores.values())


def test_training_sample_is_bounded_and_independent_of_partitioning(
    training, monkeypatch
):
    monkeypatch.setattr(
        toxicity.ToxicityModel, "fit", lambda texts, *_: texts.to_pylist()
    )
    docs, labels = training
    assert len(fit_toxicity_model(docs.filter("text IS NOT NULL"), labels, 7)) == 14
    texts = fit_toxicity_model(docs, labels, max_bytes_per_label=5000)
    assert 5000 < sum(map(len, texts)) <= 10_000
    assert (
        fit_toxicity_model(docs.repartition(7), labels, max_bytes_per_label=5000)
        == texts
    )


def test_empty_or_clean_only_training_set_flags_nothing_as_toxic(spark, training):
    docs, labels = training
    empty_df = corpus.create_documents(spark, [])
    untrained_model = fit_toxicity_model(empty_df, labels)
    assert collect_rows(score_toxicity(empty_df, untrained_model)) == []
    assert {
        row["score"] for row in collect_rows(score_toxicity(docs, untrained_model))
    } == {0, 0.5}
    clean_only_model = fit_toxicity_model(docs, labels.filter(F.col("toxic") == 0))
    assert (
        max(
            row["score"] for row in collect_rows(score_toxicity(docs, clean_only_model))
        )
        < 0.01
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = collect_rows(jobs.score_document_toxicity(spark, sample_dir))
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    held_out_rows = [row for row in rows if row["held_out"]]
    false_positive_rate, recall = (
        np.mean(
            [
                row["predicted"]
                for row in held_out_rows
                if labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.05 and recall > 0.7
