"""Platt scaling: fit a logistic curve that maps classifier margins to attack probabilities.

All models are fitted together using Newton's method. Each iteration runs one aggregation over
the margin counts and collects six values per model: the loss, gradient and Hessian terms.
"""

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flowsieve.functions.numbers import softplus, sql_double
from flowsieve.sources.storage import materialize

MAX_STEPS = 200
TOLERANCE = 1e-7


@dataclass
class CalibrationCurve:
    """Calibration state for one model. Margins are scaled to [-1, 1] for numerical stability."""

    n_attacks: int
    n_others: int
    centre: float = 0.0
    radius: float = 0.0
    best_loss: float = math.inf
    is_done: bool = False
    best: np.ndarray = field(default_factory=lambda: np.zeros(2))
    trial: np.ndarray = field(default_factory=lambda: np.zeros(2))

    @property
    def slope(self) -> float | None:
        """The slope for unscaled margins, or None if there was only one distinct margin."""
        return float(self.trial[0] / self.radius) if self.radius else None

    @property
    def intercept(self) -> float | None:
        """The intercept for unscaled margins, or None if there was only one distinct margin."""
        return float(self.trial[1] - self.slope * self.centre) if self.radius else None

    def step(self, stats: Row) -> None:
        """Take a Newton step, or backtrack halfway to the best point if the loss increased."""
        if stats.loss > self.best_loss * (1 + 1e-9):
            self.trial = (self.trial + self.best) / 2
            return
        hessian = np.array(
            [[stats.hxx, stats.hx], [stats.hx, stats.h]]
        ) + 1e-12 * np.eye(2)
        delta = np.linalg.solve(hessian, [stats.gx, stats.g])
        self.best, self.best_loss, self.trial = (
            self.trial,
            stats.loss,
            self.trial - delta,
        )
        self.is_done = np.abs(delta).max() <= TOLERANCE * (1 + np.abs(self.trial).max())

    def to_sql(self) -> str:
        """Return a SQL struct of the scaling constants, trial parameters and targets."""
        # Smooth the targets away from 0 and 1 so that the optimum is finite for any data.
        values = {
            "centre": self.centre,
            "radius": self.radius,
            "slope": self.trial[0],
            "intercept": self.trial[1],
            "attack_target": (self.n_attacks + 1) / (self.n_attacks + 2),
            "other_target": 1 / (self.n_others + 2),
        }
        return f"struct({', '.join(f'{sql_double(v)} AS {name}' for name, v in values.items())})"


def calibrate(margins: DataFrame) -> dict[int, CalibrationCurve]:
    """Fit a curve per model from `count_margins` output. Constant margins yield no slope."""
    margins = materialize(margins)
    model_summary = margins.groupBy("model_id").agg(
        F.sum("n_attacks"),
        F.sum("n_others"),
        F.min("attack_margin"),
        F.max("attack_margin"),
    )
    curves = {
        model_id: CalibrationCurve(
            n_attacks, n_others, (low + high) / 2, (high - low) / 2
        )
        for model_id, n_attacks, n_others, low, high in model_summary.collect()
    }
    for _ in range(MAX_STEPS):
        unconverged = {
            key: c for key, c in curves.items() if c.radius and not c.is_done
        }
        if not unconverged:
            return curves
        for stats in _loss_and_derivatives(margins, unconverged).collect():
            curves[stats.model_id].step(stats)
    raise RuntimeError(f"Calibration did not converge in {MAX_STEPS} steps")


def _loss_and_derivatives(
    margins: DataFrame, curves: dict[int, CalibrationCurve]
) -> DataFrame:
    entries = ", ".join(
        f"{model_id}L, {curve.to_sql()}" for model_id, curve in curves.items()
    )
    df = margins.select("*", F.inline(F.array(F.expr(f"map({entries})[model_id]"))))
    x = (F.col("attack_margin") - F.col("centre")) / F.col("radius")
    z = F.col("slope") * x + F.col("intercept")
    p = 1 / (1 + F.exp(-z))
    n = F.col("n_attacks") + F.col("n_others")
    t = F.col("n_attacks") * F.col("attack_target") + F.col("n_others") * F.col(
        "other_target"
    )
    g, h = n * p - t, n * p * (1 - p)
    terms = dict(
        loss=n * softplus(z) - t * z, g=g, gx=g * x, h=h, hx=h * x, hxx=h * x * x
    )
    return (
        df.filter(F.col("radius").isNotNull())
        .groupBy("model_id")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
