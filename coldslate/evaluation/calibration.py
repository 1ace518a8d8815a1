"""Calibration of scores against observed click rates, implemented as a custom mergeable metric."""

from dataclasses import dataclass

import numpy as np

from coldslate.evaluation.mergeable import MergeableMetric


@dataclass(frozen=True)
class CalibrationMetric(MergeableMetric[np.ndarray]):
    """The Brier score, and the expected calibration error over ``bands`` equal-width score bins.

    The summary holds each bin's example count and its sums of scores, clicks and squared errors.
    """

    bands: int = 10

    results = (
        "examples bigint, mean_score double, click_rate double, brier double, "
        "calibration_error double"
    )

    def start(self) -> np.ndarray:
        return np.zeros((4, self.bands))

    def add(
        self, summary: np.ndarray, clicks: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        scores = scores.astype(float)
        bin_idx = np.floor(self.bands * scores).clip(0, self.bands - 1).astype(int)
        weights = (None, scores, clicks, np.square(scores - clicks))
        return summary + [
            np.bincount(bin_idx, weight, self.bands) for weight in weights
        ]

    def merge(self, summary: np.ndarray, other: np.ndarray) -> np.ndarray:
        return summary + other

    def finish(self, summary: np.ndarray) -> tuple:
        counts, scores, clicks, squared_errors = summary
        totals = (
            scores.sum(),
            clicks.sum(),
            squared_errors.sum(),
            np.abs(scores - clicks).sum(),
        )
        return int(counts.sum()), *(total / counts.sum() for total in totals)
