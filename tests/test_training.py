"""Tests for classifier training, holdout accuracy and model persistence."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from functools import cache

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import functions as F

from flowsieve import cli
from flowsieve.models import training, validation
from flowsieve.models.training import fit_classifier
from flowsieve.operators.flows import FEATURES, all_finite, filter_training_flows
from flowsieve.plans import model_training, monitoring
from flowsieve.plans.inputs import read_training_flows
from flowsieve.sources.model_store import load_classifier, save_classifier
from flowsieve.sources.tables import read_table
from tests import brute_force, made_up
from tests.brute_force import features, group_by
from tests.comparing import assert_same_rows, collect_rows, read_table_rows

LABELS = ("DDoS", "BENIGN")


def _group_flows_by_fold(folder):
    rows = brute_force.training_rows(folder)
    files = sorted({row["file_name"] for row in rows})
    eligible = (row for row in rows if row["label_name"] in LABELS)
    return group_by(
        [row | {"fold": files.index(row["file_name"]) % 3} for row in eligible], "fold"
    )


def _make_training_df(spark, folder, flows):
    return read_training_flows(
        spark, made_up.write_tables(folder, labelled_flows=flows)
    )


def _make_overlapping_flows(n_flows):
    """Generate flows in three files, with labels driven by numeric and categorical features."""
    rng, flows = random.Random(3), []
    for i in range(n_flows):
        packets = rng.randrange(20)
        iat = rng.random()
        length = rng.choice([-5, 0, 8, 60])
        p_attack = 0.01 + 0.9 * (length in (-5, 8)) + 0.002 * packets + 0.04 * iat
        values = dict(zip(FEATURES, map(str, (packets, 1, iat, length, 0))))
        flows.append(
            made_up.flow(i, rng.random() < p_attack, file_name=f"{i % 3}.csv", **values)
        )
    return flows


def _build_baseline_pipeline(**gbt_params):
    """Build a standard MLlib GBT pipeline that trains on every row with default binning."""
    stages = [
        StringIndexer(inputCol="label_name", outputCol="label"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="assembled"),
        VectorIndexer(inputCol="assembled", outputCol="features", maxCategories=4),
        GBTClassifier(seed=1, **gbt_params),
    ]
    return Pipeline(stages=stages)


@cache
def _compute_baseline_accuracies(spark, folder):
    """Return baseline accuracy per table. The baseline does not support infinite features."""
    is_valid = F.col("label_name").isin(*LABELS) & all_finite(FEATURES)
    tables = {
        name: filter_training_flows(read_table(spark, folder, name))
        .filter(is_valid)
        .distinct()
        for name in ("labelled_flows", "flow_feed")
    }
    baseline_model = _build_baseline_pipeline(maxIter=10).fit(tables["labelled_flows"])
    return {
        name: baseline_model.transform(df)
        .selectExpr("avg(int(label = prediction))")
        .first()[0]
        for name, df in tables.items()
    }


def test_saved_model_matches_reported_confusion_matrix(spark, data_dir, tmp_path):
    matrix = collect_rows(
        model_training.train_flow_classifier(spark, data_dir, str(tmp_path))
    )
    rows, (model,) = brute_force.training_rows(data_dir), brute_force.saved_models(
        tmp_path
    )
    totals = Counter(row["label_name"] for row in rows)
    cells = Counter(
        (row["label_name"], model.margin(features(row)) > 0) for row in rows
    )
    assert_same_rows(
        matrix, [(name, float(c), n, totals[name]) for (name, c), n in cells.items()]
    )
    assert model.labels == [label for label, _ in totals.most_common(2)]
    assert model.weights == [1.0] + [0.1] * 9 and max(map(max, model.trees)) < 64
    n_correct = sum(cells[label, bool(i)] for i, label in enumerate(model.labels))
    accuracy = n_correct / sum(totals[label] for label in model.labels)
    assert accuracy > max(
        0.9, _compute_baseline_accuracies(spark, data_dir)["labelled_flows"] - 0.01
    )


def test_boosting_on_binned_data_matches_baseline_pipeline(spark, tmp_path):
    rng, flows = random.Random(8), []
    for i in range(4000):
        packets = rng.randrange(20)
        iat = rng.randrange(12)
        length = rng.choice([-5, 0, 8, 60])
        p_attack = 0.1 + 0.4 * (length in (-5, 8)) + 0.01 * packets + 0.02 * iat
        values = dict(zip(FEATURES, map(str, (packets, 1, iat, length, 0))))
        flows.append(made_up.flow(i, rng.random() < p_attack, **values))
    train_df = _make_training_df(spark, tmp_path, flows)
    model = fit_classifier(train_df, rounds=3, max_depth=3)
    assert model.category_maps["fwd_pkt_len_mean"] == (0, -5, 8, 60)
    assert "fwd_packets" not in model.category_maps
    baseline_model = _build_baseline_pipeline(maxIter=3, maxDepth=3).fit(train_df)
    scores_df = baseline_model.transform(train_df).select(
        "rawPrediction", model.margin()
    )
    assert all(
        raw[1] == pytest.approx(margin, abs=1e-8) for raw, margin in scores_df.collect()
    )

    save_classifier(spark, model.first_rounds(1), str(tmp_path))
    save_classifier(spark, model, str(tmp_path))
    assert load_classifier(spark, str(tmp_path)) == model
    unseen_df = _make_training_df(
        spark, tmp_path / "unseen", [made_up.flow(0, fwd_pkt_len_mean="7")]
    )
    assert model.classify(unseen_df).first().predicted_label in LABELS


def test_imported_pipeline_matches_mllib_scores(spark, odd_dir, tmp_path):
    is_valid = F.col("label_name").isin(*LABELS) & all_finite(FEATURES)
    categorical_length = F.expr(
        "double(array(8, 0)[int(label_name = 'DDoS' AND flow_id % 3 > 0)])"
    )
    df = read_training_flows(spark, odd_dir).filter(is_valid)
    df = df.withColumn(
        "bwd_pkt_len_mean", F.when(df.flow_id % 7 > 0, categorical_length)
    )
    df = df.fillna(-5.0)
    pipeline = _build_baseline_pipeline(maxIter=3, maxDepth=4)
    pipeline.getStages()[1].setInputCols(["bwd_pkt_len_mean", "bwd_packets"])
    baseline_model = pipeline.fit(df)
    baseline_model.save(str(tmp_path / "pipeline"))
    assert (
        cli.main(["import-model", str(tmp_path / "pipeline"), "--model", str(tmp_path)])
        == 0
    )
    model = load_classifier(spark, str(tmp_path))
    assert model.labels == LABELS and model.category_maps == {
        "bwd_pkt_len_mean": (0, -5, 8)
    }
    assert any(node.left_categories for node in model.trees[0].nodes.values())
    scores_df = baseline_model.transform(df).select("rawPrediction", model.margin())
    assert all(
        raw[1] == pytest.approx(margin, abs=1e-8) for raw, margin in scores_df.collect()
    )

    PipelineModel(baseline_model.stages[:2]).save(str(tmp_path / "no_trees"))
    assert (
        cli.main(["import-model", str(tmp_path / "no_trees"), "--model", str(tmp_path)])
        == 1
    )


@pytest.mark.parametrize("labels", [["DDoS"], ["b", "a"], ["BENIGN", "BENIGN", "DDoS"]])
def test_predicts_majority_label_when_features_are_identical(spark, tmp_path, labels):
    flows = [made_up.flow(i, label_name=label) for i, label in enumerate(labels)]
    train_df = _make_training_df(spark, tmp_path, flows)
    prediction = fit_classifier(train_df, rounds=2).classify(train_df).first()
    assert prediction.predicted_label == brute_force.most_common(labels)
    assert prediction.is_alert == (labels == ["DDoS"])


def test_cross_validation_holds_out_whole_files(run, sample_dir):
    predictions = run("cross_validate_classifier", sample_dir)
    assert_same_rows(
        [tuple(row.values())[:3] for row in predictions],
        [
            (r["flow_id"], r["fold"], r["label_name"])
            for r in sum(_group_flows_by_fold(sample_dir).values(), [])
        ],
    )
    for row in predictions:
        assert (row["attack_probability"] > 0.5) == (row["predicted_label"] == "DDoS")
    assert (
        statistics.fmean(r["label_name"] == r["predicted_label"] for r in predictions)
        > 0.92
    )


def test_validation_handles_edge_case_rows(spark, odd_dir):
    expected = _group_flows_by_fold(odd_dir)
    sizes = len(expected[0] + expected[1]), len(expected[2])
    folds = validation.Folds(read_training_flows(spark, odd_dir))

    predictions = collect_rows(validation.cross_validate(folds))
    assert Counter(row["fold"] for row in predictions) == {
        k: len(v) for k, v in expected.items()
    }
    assert (
        statistics.fmean(r["label_name"] == r["predicted_label"] for r in predictions)
        > 0.9
    )

    trials, best_model = validation.tune_hyperparameters(
        folds, depths=(1, 2), round_counts=(1, 2)
    )
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert len(trials) == 4 and (best_trial.n_fit, best_trial.n_test) == sizes
    assert best_trial.accuracy == max(trial.accuracy for trial in trials) > 0.9
    assert len(best_model.trees) == best_trial.rounds

    history, _ = validation.fit_with_early_stopping(folds, max_rounds=2)
    assert [(r.n_fit, r.n_test, r.is_last) for r in history] == [
        (*sizes, False),
        (*sizes, True),
    ]


def test_validation_requires_both_labels(run, tmp_path):
    flows = [made_up.flow(i, i == 2, file_name=f"{i % 3}.csv") for i in range(9)]
    input_dir = made_up.write_tables(tmp_path, labelled_flows=flows)
    predictions = run("cross_validate_classifier", input_dir)
    prediction_counts = Counter(
        (row["fold"], row["predicted_label"]) for row in predictions
    )
    assert prediction_counts == {(0, "BENIGN"): 3, (1, "BENIGN"): 3, (2, None): 3}
    assert (
        run("tune_classifier", input_dir)
        == run("boost_until_converged", input_dir)
        == []
    )


def test_tuning_saves_model_with_best_hyperparameters(spark, sample_dir, tmp_path):
    trials = collect_rows(
        model_training.tune_classifier(spark, sample_dir, str(tmp_path))
    )
    folds, (saved_model,) = _group_flows_by_fold(sample_dir), brute_force.saved_models(
        tmp_path
    )
    sizes = len(folds[0] + folds[1]), len(folds[2])
    expected = [(depth, rounds, *sizes) for depth in (3, 5, 7) for rounds in (10, 20)]
    assert_same_rows([tuple(row.values())[:4] for row in trials], expected)
    best_trial = min(
        trials, key=lambda row: (-row["accuracy"], row["rounds"], row["max_depth"])
    )
    assert [row for row in trials if row["is_best"]] == [best_trial] and best_trial[
        "accuracy"
    ] > 0.92
    assert len(saved_model.trees) == best_trial["rounds"]
    assert max(map(max, saved_model.trees)).bit_length() - 1 == best_trial["max_depth"]


def test_boosting_stops_when_validation_loss_plateaus(spark, sample_dir, tmp_path):
    history = collect_rows(
        model_training.boost_until_converged(spark, sample_dir, str(tmp_path))
    )
    assert [row["round_no"] for row in history] == list(range(1, len(history) + 1))
    losses = [row["test_loss"] for row in history]
    plateaued = [prev - curr < 0.01 * curr for prev, curr in zip(losses, losses[1:])]
    assert [row["is_last"] for row in history] == [False, *plateaued] and plateaued[-1]
    assert history[-1]["fit_loss"] < min(0.6, history[0]["fit_loss"])
    (saved_model,) = brute_force.saved_models(tmp_path)
    signed_margins = (
        (2 * saved_model.labels.index(row["label_name"]) - 1)
        * saved_model.margin(features(row))
        for row in _group_flows_by_fold(sample_dir)[2]
    )
    saved_loss = statistics.fmean(
        2 * math.log1p(math.exp(-2 * value)) for value in signed_margins
    )
    assert saved_loss == pytest.approx(min(losses))


@pytest.mark.parametrize("max_rounds", [3, 12])
def test_boosting_warm_starts_from_existing_trees(
    spark, tmp_path, monkeypatch, max_rounds
):
    folds = validation.Folds(
        _make_training_df(spark, tmp_path, _make_overlapping_flows(6000))
    )
    expected_history, expected_model = validation.fit_with_early_stopping(
        folds, max_rounds
    )
    assert len(expected_history) > 2
    tree_counts = []
    original_read_trees = training.read_trees

    def read_trees_spy(session, fitted):
        tree_counts.append(fitted.getNumTrees)
        return original_read_trees(session, fitted)

    monkeypatch.setattr(training, "read_trees", read_trees_spy)
    monkeypatch.setattr(validation, "SHORT_RUN_ROUNDS", 2)
    history, best_model = validation.fit_with_early_stopping(folds, max_rounds)
    assert history == [pytest.approx(row, abs=1e-8) for row in expected_history]
    assert [(tree.tree_no, tree.weight) for tree in best_model.trees] == [
        (tree.tree_no, tree.weight) for tree in expected_model.trees
    ]
    assert len(history) <= sum(tree_counts) <= min(max_rounds, 1.25 * len(history))


def test_partition_size_grows_before_partition_count(spark, tmp_path, monkeypatch):
    train_df = _make_training_df(spark, tmp_path, _make_overlapping_flows(1000))

    def build_cells(flows_df):
        return training.TrainingSet.build(flows_df, LABELS).cells

    monkeypatch.setattr(training, "CELLS_PER_TASK", 2)
    small_df = build_cells(train_df.filter("flow_id < 100"))
    large_df = build_cells(train_df)
    assert (
        large_df.count() > 5 * small_df.count()
        and large_df.agg(F.sum("count")).first()[0] == 1000
    )
    assert large_df.rdd.getNumPartitions() == small_df.rdd.getNumPartitions() > 1
    monkeypatch.setattr(training, "MAX_CELLS_PER_TASK", 10)
    assert build_cells(train_df).rdd.getNumPartitions() == math.ceil(
        large_df.count() / 10
    )


def test_daily_models_train_only_on_earlier_days(spark, tmp_path):
    days = [made_up.START + timedelta(days=i) for i in range(3)]
    novel_attack = dict(label_name="DDoS", fwd_pkt_len_mean="900")
    feed = [
        made_up.flow(1, True, written_at=days[0]),
        *[made_up.flow(2, True, written_at=days[1])] * 3,
        made_up.flow(3, written_at=days[1], **novel_attack),
        made_up.flow(4, written_at=days[2], **novel_attack),
        made_up.flow(5, written_at=days[2]),
        made_up.flow(6, written_at=days[2], label_name="ddos"),
    ]
    base_flows = [made_up.flow(i) for i in range(4)]
    input_dir = made_up.write_tables(
        tmp_path, labelled_flows=base_flows, flow_feed=feed
    )
    results = collect_rows(
        model_training.retrain_daily(spark, input_dir, str(tmp_path / "models"))
    )
    counts = [(4, 1, 1, None, None), (5, 2, 2, 1, 1), (7, 2, 1, 2, 1)]
    assert_same_rows(results, [(day.date(), *row) for day, row in zip(days, counts)])
    model_dirs = sorted(path.name for path in (tmp_path / "models").iterdir())
    assert model_dirs == [day.date().isoformat() for day in days[1:]]


def test_monitor_uses_newly_trained_model(spark, data_dir, tmp_path):
    predictions = collect_rows(
        monitoring.train_then_monitor(spark, data_dir, str(tmp_path))
    )
    (model,) = brute_force.saved_models(tmp_path / "model")
    scored = filter(brute_force.is_complete, read_table_rows(data_dir, "flow_feed"))
    expected = [
        (
            record_id,
            len(rows),
            rows[0]["label_name"],
            model.label(features(rows[0])),
            model.flags(rows[0]),
        )
        for record_id, rows in group_by(scored, "record_id").items()
    ]
    assert_same_rows(predictions, expected)
    eligible = [row for row in predictions if row["label_name"] in LABELS]
    accuracy = statistics.fmean(
        row["label_name"] == row["predicted_label"] for row in eligible
    )
    assert accuracy > max(
        0.85, _compute_baseline_accuracies(spark, data_dir)["flow_feed"] - 0.01
    )
