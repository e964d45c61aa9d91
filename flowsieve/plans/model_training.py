"""Training, validating, tuning and updating the attack classifier.

Jobs that save a model write it to `output_dir`, where the monitor and all other jobs can load
it. The new model replaces the one previously served from that directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.models import evaluation, validation
from flowsieve.models.classifier import Classifier
from flowsieve.models.training import fit_classifier
from flowsieve.operators.flows import TRAINING_COLUMNS
from flowsieve.plans.inputs import read_scorable_feed, read_training_flows
from flowsieve.sources.model_store import load_classifier, save_classifier
from flowsieve.sources.storage import new_output_path, create_small_table, materialize


def train_and_save(training_df: DataFrame, model_dir: str) -> DataFrame:
    """Fit the classifier, save it, and return its confusion matrix on the training data."""
    df = materialize(training_df.select(*TRAINING_COLUMNS))
    model = fit_classifier(df)
    save_classifier(df.sparkSession, model, model_dir)
    label_rows = (
        F.sum("count").over(Window.partitionBy("label_name")).alias("label_rows")
    )
    confusion_matrix = evaluation.compute_confusion_matrix(model.classify(df))
    return confusion_matrix.select("label_name", "prediction", "count", label_rows)


def train_flow_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the classifier on the labelled flows, save it, and return its confusion matrix.

    The two most frequent labels become the classes; other rows are scored but not trained on.
    See `file_jobs.train_from_csv` for the CSV equivalent.
    """
    training_df = read_training_flows(spark, data_dir)
    return train_and_save(training_df, output_dir or new_output_path(spark, "model"))


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation, grouped by capture file.

    This estimates how well the classifier generalizes to unseen captures.
    """
    return validation.cross_validate(
        validation.Folds(read_training_flows(spark, data_dir))
    )


def tune_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune depth and rounds on held-out files, refit the best model on all rows, and save it."""
    trials, best_model = validation.tune_hyperparameters(
        validation.Folds(read_training_flows(spark, data_dir))
    )
    if best_model is not None:
        save_classifier(
            spark, best_model, output_dir or new_output_path(spark, "model")
        )
    return create_small_table(
        spark,
        trials,
        "max_depth int, rounds int, n_fit bigint, n_test bigint, accuracy double, is_best boolean",
    )


def boost_until_converged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train with early stopping based on the loss on held-out files, and save the best model."""
    folds = validation.Folds(read_training_flows(spark, data_dir))
    round_metrics, best_model = validation.fit_with_early_stopping(folds)
    if best_model is not None:
        save_classifier(
            spark, best_model, output_dir or new_output_path(spark, "model")
        )
    return create_small_table(
        spark,
        round_metrics,
        "round_no int, n_fit bigint, n_test bigint, fit_loss double, test_loss double, "
        "is_last boolean",
    )


def retrain_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each feed date, train on all previously labelled data and test on that date.

    Each day's model is saved in `<output_dir>/<date>`.
    """
    output_dir = output_dir or new_output_path(spark, "models")

    def save_daily_model(day: date, model: Classifier) -> None:
        save_classifier(spark, model, f"{output_dir}/{day.isoformat()}")

    feed = read_scorable_feed(spark, data_dir)
    records = feed.select("record_id", "feed_date", *TRAINING_COLUMNS).distinct()
    return create_small_table(
        spark,
        validation.retrain_by_day(
            read_training_flows(spark, data_dir), records, save_daily_model
        ),
        "feed_date date, n_fit bigint, n_test bigint, n_attacks bigint, n_right bigint, "
        "n_caught bigint",
    )


def refresh_model_leaves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the current model's leaf values on the labelled flows and save it as a new model.

    Splits are unchanged, so the update takes a single pass and is easy to compare leaf by leaf.
    """
    current_model = load_classifier(spark, data_dir)
    refit_model, leaf_row_counts = evaluation.refit_leaves(
        read_training_flows(spark, data_dir), current_model
    )
    save_classifier(spark, refit_model, output_dir or new_output_path(spark, "model"))
    leaves = [
        (
            old.tree_no,
            node_no,
            row_counts.get(node_no, 0),
            old.nodes[node_no].value,
            new.nodes[node_no].value,
        )
        for old, new, row_counts in zip(
            current_model.trees, refit_model.trees, leaf_row_counts
        )
        for node_no in old.leaf_nos()
    ]
    schema = (
        "tree_no int, node_no int, n_rows bigint, old_value double, new_value double"
    )
    return create_small_table(spark, leaves, schema)
