"""Error-correcting output codes (Dietterich and Bakiri, JAIR 1995) and their decoding."""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

MAX_EXHAUSTIVE_CLASSES = 5
BITS_PER_DOUBLING = 10
NUM_RANDOM_CODE_TRIALS = 200
NEWTON_ITERATIONS = 100
RIDGE_PENALTY = 1e-4


def build_codewords(n_classes: int) -> np.ndarray:
    """Build a code matrix with one row of -1 and 1 values per class.

    Uses an exhaustive code for small class counts, otherwise the best of several random codes.
    """
    if n_classes <= MAX_EXHAUSTIVE_CLASSES:
        splits = [
            (1, *signs)
            for signs in product((1, -1), repeat=n_classes - 1)
            if -1 in signs
        ]
        return np.array(splits, float).reshape(-1, n_classes).T
    rng = np.random.default_rng(0)
    n_bits = math.ceil(BITS_PER_DOUBLING * math.log2(n_classes))
    balanced_code = np.tile(np.resize([1.0, -1.0], n_classes)[:, None], n_bits)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(NUM_RANDOM_CODE_TRIALS)),
        key=separation,
    )


def separation(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) / 2
    return int(
        distances[np.triu_indices(len(code), 1)].min(initial=max(code.shape[1], 1))
    )


def fit_bit_classifier(
    features: np.ndarray, signs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted ridge logistic regression with Newton's method and return its coefficients."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(NEWTON_ITERATIONS):
        error_probs = np.exp(-np.logaddexp(0, signs * (features @ coefficients)))
        gradient = RIDGE_PENALTY * coefficients - features.T @ (
            weights * signs * error_probs
        )
        hessian = (features.T * (weights * error_probs * (1 - error_probs))) @ features
        step = np.linalg.solve(
            hessian + RIDGE_PENALTY * np.eye(len(gradient)), gradient
        )
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


@dataclass(frozen=True)
class LossWeightedDecoder:
    """Decodes to the minimum-loss codeword, weighting each bit by its per-class accuracy.

    See Escalera, Pujol and Radeva, IEEE TPAMI 2010.
    """

    code: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls, code: np.ndarray, margins: np.ndarray, classes: np.ndarray
    ) -> "LossWeightedDecoder":
        """Estimate each bit's per-class accuracy from the margins of labelled rows."""
        correct_counts = np.ones(code.shape)
        np.add.at(correct_counts, classes, margins * code[classes] > 0)
        return cls(code, correct_counts / correct_counts.sum(axis=1, keepdims=True))

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Return class probabilities per row of bit margins, as a softmax over negative losses."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        # Two codewords differ in only some bits, so rescale their loss gap to that of a single bit.
        losses *= self.code.shape[1] / separation(self.code)
        unnormalised_probs = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return unnormalised_probs / unnormalised_probs.sum(axis=1, keepdims=True)
