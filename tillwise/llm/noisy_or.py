"""Multiple-instance logistic regression, which learns instance scores from bag-level labels.

An instance is positive with probability ``sigmoid(bias + sum of its feature weights)``. A bag is
positive if any instance is, or otherwise with background probability ``sigmoid(leak)``. This
noisy-or is computed as a sum of hazards, ``-log(1 - p)``, to avoid precision loss in large bags.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_START_BIAS = -9.0
_START_LEAK = -5.0
_START_WEIGHT = 3.0
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class Bags:
    """Labelled bags of instances with binary features.

    Instance ``instances[i]`` has feature ``features[i]``, and instance ``j`` belongs to bag
    ``bag_of[j]``. Instances without features are stored only as per-bag counts in ``blanks``.
    ``stands_for`` is the sample weight: the number of population bags that each bag represents.
    """

    features: np.ndarray
    instances: np.ndarray
    bag_of: np.ndarray
    blanks: np.ndarray
    labels: np.ndarray
    stands_for: np.ndarray


def hazard(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to the hazard ``-log(1 - p)``."""
    return np.logaddexp(0.0, log_odds)


def probability(total_hazard: np.ndarray | float) -> np.ndarray:
    """Convert a sum of event hazards to the probability that at least one event occurs."""
    return -np.expm1(-total_hazard)


def fit_noisy_or(
    batches: Sequence[Bags], feature_count: int, penalty: float, steps: int
) -> tuple[np.ndarray, float, float]:
    """Fit the weights, bias and leak by maximum likelihood with an elastic net ``penalty``.

    Weights are non-negative so that padding cannot mask an instance's evidence. Updates use only
    the sign of the gradient (Rprop), which treats rare and common features alike. Bags are
    processed in batches to keep intermediate arrays small.
    """
    params = np.append(
        np.full(feature_count, _START_WEIGHT), [_START_BIAS, _START_LEAK]
    )
    lower_bounds = np.append(np.zeros(feature_count), [-_MAX_LOG_ODDS, -_MAX_LOG_ODDS])
    step_sizes = np.full(len(params), 0.1)
    prev_sign = np.zeros(len(params))
    for _ in range(steps):
        gradient = np.append(penalty * (1 + params[:-2]), [0.0, 0.0])
        for bags in batches:
            gradient += _gradient(bags, params[:-2], *params[-2:])
        sign = np.sign(gradient)
        sign_changed = sign * prev_sign < 0
        step_sizes = np.clip(step_sizes * np.where(sign_changed, 0.5, 1.2), 1e-4, 0.5)
        prev_sign = np.where(sign_changed, 0.0, sign)
        params = np.clip(params - step_sizes * prev_sign, lower_bounds, _MAX_LOG_ODDS)
    return params[:-2], float(params[-2]), float(params[-1])


def _gradient(bags: Bags, weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to the weights, bias and leak."""
    instance_hazard = hazard(
        bias + np.bincount(bags.instances, weights[bags.features], len(bags.bag_of))
    )
    background_hazard = hazard(leak) + bags.blanks * hazard(bias)
    bag_hazard = background_hazard + np.bincount(
        bags.bag_of, instance_hazard, len(bags.labels)
    )
    bag_grad = bags.stands_for * (1 - bags.labels / probability(bag_hazard))
    instance_grad = bag_grad[bags.bag_of] * probability(instance_hazard)
    weight_grad = np.bincount(
        bags.features, instance_grad[bags.instances], len(weights)
    )
    bias_grad = instance_grad.sum() + (bag_grad * bags.blanks).sum() * probability(
        hazard(bias)
    )
    return np.append(
        weight_grad, [bias_grad, bag_grad.sum() * probability(hazard(leak))]
    )
