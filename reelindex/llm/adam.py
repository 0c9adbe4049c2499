"""The Adam optimizer (Kingma and Ba 2015) for a single weight array."""

from __future__ import annotations

import math

import numpy as np

_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.99


class Adam:
    """Updates ``weights`` in place, with a learning rate that decays linearly to zero over ``total_steps``."""

    def __init__(
        self,
        weights: np.ndarray,
        learning_rate: float,
        total_steps: int,
        epsilon: float = 1e-6,
    ) -> None:
        self.weights = weights
        self.learning_rate = learning_rate
        self.updates = total_steps
        self.epsilon = epsilon
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)
        self.done = 0

    def step(self, gradient: np.ndarray, l1_penalty: float = 0.0) -> None:
        """Apply one gradient update, followed by soft thresholding if ``l1_penalty`` is set."""
        lr = self.learning_rate * (1 - self.done / self.updates)
        self.done += 1
        self.mean += (1 - _FIRST_MOMENT_DECAY) * (gradient - self.mean)
        self.square += (1 - _SECOND_MOMENT_DECAY) * (gradient * gradient - self.square)
        step_sizes = (
            lr
            * math.sqrt(1 - _SECOND_MOMENT_DECAY**self.done)
            / (np.sqrt(self.square) + self.epsilon)
        )
        self.weights -= step_sizes * self.mean / (1 - _FIRST_MOMENT_DECAY**self.done)
        if l1_penalty:
            self.weights -= np.clip(
                self.weights, -l1_penalty * step_sizes, l1_penalty * step_sizes
            )
