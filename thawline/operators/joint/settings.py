"""Hyperparameters for the joint model's objective and training schedule."""

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import log1p

from thawline import defaults


@dataclass(frozen=True)
class Objective:
    """Weights of the loss function over user vectors p and doc vectors q, given each doc's prior q0:

        sum over pairs of confidence * ([edits > 0] - p.q)^2
        + user_weight * |P|^2 + prior_weight * |Q - Q0|^2
        + sparsity_weight * |Q|_1 + overlap_weight * |Q'Q without its diagonal|^2

    where confidence = 1 + confidence_gain * ln(1 + edits / confidence_scale).
    """

    user_weight: float = 1.0
    prior_weight: float = 1e-3
    overlap_weight: float = 1e-4
    sparsity_weight: float = 0.1
    confidence_gain: float = 10.0
    confidence_scale: float = 20.0

    def __post_init__(self) -> None:
        _validate_non_negative(**asdict(self))
        if self.confidence_scale == 0:
            raise ValueError("confidence_scale must be above 0")

    def confidence(self, edits: Column) -> Column:
        """Return the loss weight of a pair with the given edit count."""
        return 1 + self.confidence_gain * log1p(edits / self.confidence_scale)

    def overlap_pull(self, doc_gram: np.ndarray) -> np.ndarray:
        """Return the matrix that maps a doc vector to its overlap penalty gradient, given Q'Q."""
        return 4 * self.overlap_weight * (doc_gram - np.diag(np.diag(doc_gram)))


@dataclass(frozen=True)
class Schedule:
    """Mini-batch gradient descent settings. Each step samples `batch_cells` edited cells and `batch_pairs` uniform pairs.

    Gradients are summed over a batch, not averaged, so a larger batch needs a lower `rate`.

    A hot user or doc can dominate a batch so much that its update would increase its own loss and the fit
    would diverge. With `shorten_overshoots`, only those updates are clipped, to the step size that
    minimizes that loss. The fit result records the number of clipped updates.
    """

    steps: int = 500
    batch_cells: int = 18_000
    batch_pairs: int = 2_000
    rate: float = 1e-3
    decay_steps: int = 25
    report_steps: int = 20
    shorten_overshoots: bool = True
    seed: int = defaults.SEED

    def __post_init__(self) -> None:
        minimums = {
            "steps": 1,
            "batch_cells": 1,
            "batch_pairs": 0,
            "decay_steps": 1,
            "report_steps": 1,
            "seed": 0,
        }
        for name, minimum in minimums.items():
            value = getattr(self, name)
            if not isinstance(value, int) or value < minimum:
                raise ValueError(
                    f"{name} must be a whole number of at least {minimum}, not {value!r}"
                )
        _validate_non_negative(rate=self.rate)
        if self.rate == 0:
            raise ValueError("rate must be above 0")
        if not isinstance(self.shorten_overshoots, bool):
            raise ValueError(
                f"shorten_overshoots must be true or false, not {self.shorten_overshoots!r}"
            )

    @property
    def batch_size(self) -> int:
        """The maximum number of samples per step."""
        return self.batch_cells + self.batch_pairs

    def rate_at(self, step: int) -> float:
        """Return the learning rate for a zero-based step."""
        return self.rate / (1 + step // self.decay_steps)

    def reports_after(self, steps_done: int) -> bool:
        """Return whether the loss is reported after `steps_done` steps."""
        return steps_done % self.report_steps == 0 or steps_done == self.steps


def _validate_non_negative(**params: float) -> None:
    for name, value in params.items():
        if not isinstance(value, int | float) or not 0 <= value < math.inf:
            raise ValueError(
                f"{name} must be a finite number of at least 0, not {value!r}"
            )
