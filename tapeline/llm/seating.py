"""Vectorized Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

The number of tables per dish is a sufficient statistic for a seating arrangement. With discount
``d`` and strength ``s``, a restaurant with ``C`` customers at ``T`` tables has probability

    d^T Gamma(s/d + T) / Gamma(s/d)  *  Gamma(s) / Gamma(s + C)  *  product of S_d(c, t) p^t

where a dish has ``c`` customers, ``t`` tables and parent probability ``p``, and ``S_d`` are
generalised Stirling numbers (Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006).
Given an auxiliary variable ``x ~ Gamma(s/d + T)``, the dishes of a restaurant are conditionally
independent, each with weights ``S_d(c, t) (d x p)^t``. Even a single restaurant can therefore be
resampled by many tasks in parallel.
"""

from __future__ import annotations

import numpy as np

MAX_EXACT_CUSTOMERS = 64
BISECTION_STEPS = 40
STRENGTH_GRID = 2 ** np.arange(-2, 20, 0.25)


def log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute ln Gamma of positive values, using Stirling's series at ``values + 8``."""
    shifted = values + 8.0
    series = (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + 1 / (12 * shifted)
        - 1 / (360 * shifted**3)
    )
    return (
        series
        + 0.5 * np.log(2 * np.pi)
        - sum(np.log(values + step) for step in range(8))
    )


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Compute ln S_d(c, t) for all c and t up to ``max_customers``."""
    stirling = np.zeros((max_customers + 1, max_customers + 1))
    stirling[0, 0] = 1
    table_counts = np.arange(1, max_customers + 1)
    for n in range(max_customers):
        existing_table_term = (n - discount * table_counts) * stirling[n, 1:]
        stirling[n + 1, 1:] = stirling[n, :-1] + existing_table_term
    return np.log(stirling, out=np.full_like(stirling, -np.inf), where=stirling > 0)


def sample_table_counts(
    customer_counts: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count ``t`` with weights ``S_d(customer_counts, t) * table_weight^t``.

    Above ``MAX_EXACT_CUSTOMERS``, the sample is approximate and matches the distribution's
    saddle-point mean and variance.
    """
    table_counts = np.minimum(customer_counts, 1)
    stirling = log_stirling(discount, MAX_EXACT_CUSTOMERS)
    exact_idx = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_EXACT_CUSTOMERS)
    )
    exact_counts = customer_counts[exact_idx]
    for count in np.unique(exact_counts):
        dish_idx = exact_idx[exact_counts == count]
        choices = np.arange(1, count + 1)
        log_weights = (
            stirling[count, choices] + np.log(table_weight[dish_idx])[:, None] * choices
        )
        table_counts[dish_idx] = choices[
            (log_weights + rng.gumbel(size=log_weights.shape)).argmax(axis=1)
        ]
    is_large = customer_counts > MAX_EXACT_CUSTOMERS
    table_counts[is_large] = _sample_table_counts_approx(
        customer_counts[is_large], table_weight[is_large], discount, rng
    )
    return table_counts


def _sample_table_counts_approx(
    customer_counts: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    # The saddle point z solves table_weight * z * (1 - z)^(d - 1) = customer_counts. Bisect on logit(z).
    logit = np.zeros(len(customer_counts))
    step = 256.0
    target = np.log(customer_counts / table_weight)
    for _ in range(BISECTION_STEPS):
        current = (1 - discount) * np.logaddexp(0, logit) - np.logaddexp(0, -logit)
        logit = logit + np.where(current < target, step, -step)
        step = step / 2
    mean = -table_weight / discount * np.expm1(-discount * np.logaddexp(0, logit))
    variance = np.maximum(
        mean - customer_counts / (1 + (1 - discount) * np.exp(logit)), 0
    )
    # With few tables, one dominant table holds nearly all customers and is added to the sampled count.
    dominant_table = np.minimum(
        1, 1 / (customer_counts * np.exp(-np.logaddexp(0, logit)))
    )
    samples = (
        dominant_table + mean + (rng.poisson(mean) - mean) * np.sqrt(variance / mean)
    )
    return np.clip(np.rint(samples), 1, customer_counts)


def strength_log_likelihood(
    customer_counts: np.ndarray, table_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Compute the log likelihood of each ``STRENGTH_GRID`` value from per-restaurant counts."""
    unique_pairs, frequencies = np.unique(
        customer_counts + 1j * table_counts, return_counts=True
    )
    customer_counts = unique_pairs.real[:, None]
    table_counts = unique_pairs.imag[:, None]
    table_term = log_gamma(STRENGTH_GRID / discount + table_counts) - log_gamma(
        STRENGTH_GRID / discount
    )
    return frequencies @ (
        table_term
        - log_gamma(STRENGTH_GRID + customer_counts)
        + log_gamma(STRENGTH_GRID)
    )


def sample_strength(log_likelihood: np.ndarray, rng: np.random.Generator) -> float:
    """Sample the strength from its posterior under a log-uniform prior."""
    return float(
        STRENGTH_GRID[(log_likelihood + rng.gumbel(size=len(STRENGTH_GRID))).argmax()]
    )


def sample_new_table_factor(
    table_counts: np.ndarray | int,
    strength: float,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the factor ``d x`` that weights new tables, given each restaurant's table count."""
    return discount * rng.gamma(strength / discount + table_counts)
