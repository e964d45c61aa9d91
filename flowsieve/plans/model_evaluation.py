"""Evaluation of saved classifiers on the labelled flows and the feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowsieve.models import evaluation
from flowsieve.models.calibration import CalibrationCurve, calibrate
from flowsieve.models.classifier import Classifier, classify_with_each
from flowsieve.models.importance import shuffle_importance
from flowsieve.plans.inputs import read_scorable_feed, read_training_flows
from flowsieve.sources.model_store import map_saved_models, load_classifier
from flowsieve.sources.storage import create_small_table
from flowsieve.sources.tables import read_table


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled flows by true label and prediction for each saved classifier."""
    flows = read_training_flows(spark, data_dir)

    def count_predictions(models: list[Classifier]) -> DataFrame:
        return evaluation.compute_confusion_matrix(
            classify_with_each(flows, models), by=["model_id"]
        )

    return map_saved_models(spark, data_dir, count_predictions)


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and ROC AUC for each saved classifier."""
    count_margins = partial(
        evaluation.count_margins, read_training_flows(spark, data_dir)
    )
    margins = map_saved_models(spark, data_dir, count_margins)
    model_ids = read_table(spark, data_dir, "saved_models").select("model_id")
    return model_ids.join(
        evaluation.compute_model_metrics(margins), "model_id", "left"
    ).fillna({"n_rows": 0})


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current model's false positives and negatives at thresholds from 1% to 99%."""
    classified = load_classifier(spark, data_dir).classify(
        read_training_flows(spark, data_dir)
    )
    return evaluation.sweep_thresholds(classified)


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and error counts on the labelled flows per saved model and boosting round.

    If the loss is still decreasing at the last round, more rounds would have helped.
    """
    loss_by_round = partial(
        evaluation.loss_by_round, read_training_flows(spark, data_dir)
    )
    losses = map_saved_models(spark, data_dir, loss_by_round)
    rounds = read_table(spark, data_dir, "model_trees").select("model_id", "tree_no")
    # Exclude orphaned trees left by an interrupted save.
    rounds = rounds.join(
        read_table(spark, data_dir, "saved_models"), "model_id", "semi"
    )
    return rounds.join(losses, rounds.columns, "left").fillna(
        {"n_rows": 0, "n_wrong": 0}
    )


def calibrate_alert_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration curve from margin to observed attack rate per saved model."""

    def fit_curves(models: list[Classifier]) -> DataFrame:
        fitted = calibrate(
            evaluation.count_margins(read_training_flows(spark, data_dir), models)
        )
        curves = {
            model.model_id: fitted.get(model.model_id, CalibrationCurve(0, 0))
            for model in models
        }
        return create_small_table(
            spark,
            [
                (model_id, c.n_attacks, c.n_others, c.slope, c.intercept)
                for model_id, c in curves.items()
            ],
            "model_id bigint, n_attacks bigint, n_others bigint, slope double, intercept double",
        )

    return map_saved_models(spark, data_dir, fit_curves)


def compare_model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily feed alerts the current model adds or drops versus every other model."""
    feed = read_scorable_feed(spark, data_dir)
    current_model = load_classifier(spark, data_dir)

    def compare_with_current(models: list[Classifier]) -> DataFrame:
        other_models = [
            model for model in models if model.model_id != current_model.model_id
        ]
        return evaluation.compare_alerts(feed, current_model, other_models)

    return map_saved_models(spark, data_dir, compare_with_current)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the current model's drop in accuracy when each feature is permuted across flows."""
    n_labelled = read_table(spark, data_dir, "labelled_flows").count()
    model = load_classifier(spark, data_dir)
    return shuffle_importance(
        read_training_flows(spark, data_dir), model, max_rows=n_labelled
    )
