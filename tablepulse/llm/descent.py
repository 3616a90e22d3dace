"""Adam optimizer for training small classifiers on size-limited samples."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import numpy as np

logger = logging.getLogger(__name__)

_PATIENCE = 5


def minimize(
    objective: Callable[[], tuple[float, Sequence[np.ndarray]]],
    parameters: Sequence[np.ndarray],
    rate: float,
    tolerance: float,
    max_steps: int = 1000,
) -> None:
    """Update ``parameters`` in place with Adam for up to ``max_steps`` steps.

    Stops early once the last ``_PATIENCE`` losses vary by less than ``tolerance``. ``objective``
    returns the current loss and its gradient with respect to each parameter.
    """
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    losses = []
    for step in range(1, max_steps + 1):
        loss, gradients = objective()
        losses.append(loss)
        if step > _PATIENCE and np.ptp(losses[-_PATIENCE:]) < tolerance:
            return
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    logger.warning(
        "the loss was still changing after %d steps, at %.4g", max_steps, losses[-1]
    )
