"""Model bundles: the training artifacts required for scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskframe.model.forest import Forest

# The decision threshold to use when none can be derived from the calibration data.
FALLBACK_THRESHOLD = 0.35

# A bundle is sent to every task, so its size is capped: about 80 MB of nodes and 32 MB per calibration.
MAX_NODES = 2_000_000
MAX_KNOTS = 2_000_000


@dataclass(frozen=True, eq=False)
class Calibration:
    """A monotonic map from raw probability to default rate, linear between knots and clamped outside their range."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, raw_scores: np.ndarray) -> np.ndarray:
        # Floating-point rounding could push a value just above the next knot's and break monotonicity.
        upper_bound = self.probabilities.take(
            np.searchsorted(self.scores, raw_scores), mode="clip"
        )
        return np.minimum(
            np.interp(raw_scores, self.scores, self.probabilities), upper_bound
        )

    @staticmethod
    def identity() -> Calibration:
        return Calibration(np.array([0.0, 1.0]), np.array([0.0, 1.0]))


@dataclass(frozen=True, eq=False)
class EnsembleMember:
    forest: Forest
    calibration: Calibration


@dataclass(frozen=True, eq=False)
class Bundle:
    """An ensemble that averages default probability over `members`. Margins and reason codes come from `explainer`.

    A single-member bundle usually uses that member's forest as its explainer.
    """

    name: str
    feature_names: tuple[str, ...]
    members: tuple[EnsembleMember, ...]
    explainer: Forest
    threshold: float = FALLBACK_THRESHOLD
