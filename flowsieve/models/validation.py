"""Train classifiers and evaluate them on held-out flows.

Entire capture files or days are held out, because flows from the same capture are correlated.
Only flows whose label exactly matches the attack or benign label are used.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flowsieve.models.classifier import Classifier
from flowsieve.models.evaluation import loss_by_round
from flowsieve.models.training import TrainingSet, fit_in_parallel, sketch_features
from flowsieve.operators.flows import (
    ATTACK_LABEL,
    BENIGN_LABEL,
    TRAINING_COLUMNS,
    is_attack,
)
from flowsieve.operators.indexing import with_file_folds
from flowsieve.sources.storage import materialize

LABELS = (BENIGN_LABEL, ATTACK_LABEL)

# Computing the loss takes a pass over all flows, so it is only evaluated after an initial run of
# this many rounds, and then each time the number of trees has grown by this factor.
SHORT_RUN_ROUNDS = 16
ROUNDS_GROWTH_FACTOR = 1.25


class Trial(NamedTuple):
    """The result of one hyperparameter combination on the held-out files."""

    max_depth: int
    rounds: int
    n_fit: int
    n_test: int
    accuracy: float
    is_best: bool


class RoundLoss(NamedTuple):
    """The mean logistic loss after a boosting round."""

    round_no: int
    n_fit: int
    n_test: int
    fit_loss: float
    test_loss: float
    is_last: bool


class DayResult(NamedTuple):
    """Metrics for one day's model. `n_right` and `n_caught` are None if no model was fitted."""

    feed_date: date
    n_fit: int
    n_test: int
    n_attacks: int
    n_right: int | None = None
    n_caught: int | None = None


class Folds:
    """Training flows split into folds by `file_name`. Holdout validation uses the last fold."""

    def __init__(self, flows: DataFrame, n_folds: int = 3):
        materialized = materialize(
            flows.select("flow_id", "file_name", *TRAINING_COLUMNS)
        )
        self.numbers = range(n_folds)
        self.rows = with_file_folds(materialized, n_folds).filter(
            F.col("label_name").isin(*LABELS)
        )
        self._sketches = sketch_features(self.rows, "fold", "label_name")

    def held_out(self, fold: int) -> DataFrame:
        """Return the rows of the given fold."""
        return self.rows.filter(F.col("fold") == fold)

    def training_set(self, test_fold: int | None) -> TrainingSet:
        """Build a training set from all folds except `test_fold`, or from all folds if None."""
        train_df = self.rows.filter(~F.col("fold").eqNullSafe(test_fold))
        return TrainingSet.build(train_df, LABELS, self._outside(test_fold))

    def sizes(self, fold: int) -> tuple[int, int]:
        """Return the training and test row counts when `fold` is held out."""
        n_fit = _count_rows(self._outside(fold))
        return n_fit, _count_rows(self._sketches) - n_fit

    def can_validate(self, fold: int) -> bool:
        """Return whether the fold is non-empty and the other folds together contain both labels."""
        return self.sizes(fold)[1] > 0 and _has_both_labels(self._outside(fold))

    def _outside(self, fold: int | None) -> list[Row]:
        return [sketch for sketch in self._sketches if sketch.fold != fold]


def cross_validate(folds: Folds) -> DataFrame:
    """Return out-of-fold predictions, which are null if the training folds lack either label."""
    null_predictions = {
        "attack_probability": F.lit(None).cast("double"),
        "predicted_label": F.lit(None).cast("string"),
    }

    def predict_fold(fold: int) -> DataFrame:
        test_df = folds.held_out(fold)
        if folds.can_validate(fold):
            test_df = folds.training_set(fold).fit().classify(test_df)
        else:
            test_df = test_df.withColumns(null_predictions)
        return test_df.select("flow_id", "fold", "label_name", *null_predictions)

    return reduce(
        DataFrame.union,
        fit_in_parallel(folds.rows.sparkSession, predict_fold, folds.numbers),
    )


def tune_hyperparameters(
    folds: Folds,
    depths: Sequence[int] = (3, 5, 7),
    round_counts: Sequence[int] = (10, 20),
) -> tuple[list[Trial], Classifier | None]:
    """Grid search over depths and round counts, then refit the best combination on all folds.

    Ties are broken by fewer rounds, then lower depth. Returns `([], None)` if the test fold is
    unusable.
    """
    spark = folds.rows.sparkSession
    test_fold = folds.numbers[-1]
    if not folds.can_validate(test_fold):
        return [], None
    training_set, full_set = fit_in_parallel(
        spark, folds.training_set, [test_fold, None]
    )
    n_fit, n_test = folds.sizes(test_fold)

    def evaluate_depth(depth: int) -> list[Trial]:
        # Models with fewer rounds are prefixes of the longest model, so one fit covers them all.
        model = training_set.fit(max(round_counts), depth)
        count_exprs = (
            F.count_if(_is_prediction_correct(model.first_rounds(rounds)))
            for rounds in round_counts
        )
        correct_counts = folds.held_out(test_fold).agg(*count_exprs).first()
        return [
            Trial(depth, rounds, n_fit, n_test, n_correct / n_test, is_best=False)
            for rounds, n_correct in zip(round_counts, correct_counts)
        ]

    trials = [
        trial
        for results in fit_in_parallel(spark, evaluate_depth, depths)
        for trial in results
    ]
    best = min(
        trials, key=lambda trial: (-trial.accuracy, trial.rounds, trial.max_depth)
    )
    trials = [trial._replace(is_best=trial is best) for trial in trials]
    return trials, full_set.fit(best.rounds, best.max_depth)


def fit_with_early_stopping(
    folds: Folds, max_rounds: int = 50, min_gain: float = 0.01
) -> tuple[list[RoundLoss], Classifier | None]:
    """Boost until a round's relative improvement in held-out loss falls below `min_gain`.

    Returns the per-round losses and the model truncated to the round with the lowest held-out
    loss, or `([], None)` if the test fold is unusable.
    """
    test_fold = folds.numbers[-1]
    if not folds.can_validate(test_fold):
        return [], None
    training_set = folds.training_set(test_fold)
    flows = folds.rows.withColumn("is_test", F.col("fold") == test_fold)
    for model in _fit_incrementally(training_set, max_rounds):
        n_trees = len(model.trees)
        loss_curve = loss_by_round(flows, [model], by=["is_test"]).collect()
        fit_loss = {
            row.tree_no + 1: row.mean_loss for row in loss_curve if not row.is_test
        }
        test_loss = {
            row.tree_no + 1: row.mean_loss for row in loss_curve if row.is_test
        }
        plateau_rounds = [
            i
            for i in range(2, n_trees + 1)
            if test_loss[i - 1] - test_loss[i] < min_gain * max(test_loss[i], min_gain)
        ]
        if plateau_rounds:
            break
    rounds = range(1, min(plateau_rounds, default=n_trees) + 1)
    sizes = folds.sizes(test_fold)
    losses = [
        RoundLoss(i, *sizes, fit_loss[i], test_loss[i], i == rounds[-1]) for i in rounds
    ]
    return losses, model.first_rounds(min(rounds, key=test_loss.get))


def retrain_by_day(
    base_flows: DataFrame,
    dated_flows: DataFrame,
    save: Callable[[date, Classifier], None],
) -> list[DayResult]:
    """Backtest each `feed_date` with a model trained on `base_flows` and all earlier dates."""
    flows = materialize(
        dated_flows.select("feed_date", *TRAINING_COLUMNS)
        .unionByName(base_flows.select(*TRAINING_COLUMNS), allowMissingColumns=True)
        .filter(F.col("label_name").isin(*LABELS))
    )
    feed_date = F.col("feed_date")
    sketches = sketch_features(flows, "feed_date", "label_name")

    def backtest_day(day: date) -> DayResult:
        train_sketches = [
            row for row in sketches if row.feed_date is None or row.feed_date < day
        ]
        test_counts = {
            row.label_name: row.n_rows for row in sketches if row.feed_date == day
        }
        sizes = (
            _count_rows(train_sketches),
            sum(test_counts.values()),
            test_counts.get(ATTACK_LABEL, 0),
        )
        if not _has_both_labels(train_sketches):
            return DayResult(day, *sizes)
        train_df = flows.filter(feed_date.isNull() | (feed_date < day))
        model = TrainingSet.build(train_df, LABELS, train_sketches).fit()
        save(day, model)
        correct_df = flows.filter(feed_date == day).filter(
            _is_prediction_correct(model)
        )
        return DayResult(
            day, *sizes, *correct_df.agg(F.count("*"), F.count_if(is_attack())).first()
        )

    days = sorted({row.feed_date for row in sketches} - {None})
    return fit_in_parallel(flows.sparkSession, backtest_day, days)


def _fit_incrementally(
    training_set: TrainingSet, max_rounds: int
) -> Iterator[Classifier]:
    """Yield models of up to `max_rounds` rounds, each adding trees to the previous one."""
    model = training_set.fit(min(SHORT_RUN_ROUNDS, max_rounds))
    yield model
    while len(model.trees) < max_rounds:
        model = training_set.resume(
            model, min(math.ceil(ROUNDS_GROWTH_FACTOR * len(model.trees)), max_rounds)
        )
        yield model


def _count_rows(sketches: Sequence[Row]) -> int:
    return sum(sketch.n_rows for sketch in sketches)


def _has_both_labels(sketches: Sequence[Row]) -> bool:
    return {sketch.label_name for sketch in sketches} == set(LABELS)


def _is_prediction_correct(model: Classifier) -> Column:
    return model.alerts_at(model.margin()) == is_attack()
