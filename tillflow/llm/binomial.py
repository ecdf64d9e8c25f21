"""Exact confidence bounds for a proportion."""

import numpy as np


def clopper_pearson_upper_bound(errors: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= errors) = alpha``."""
    if errors >= trials:
        return 1.0
    counts = np.arange(errors + 1)
    log_binomial_coeffs = np.concatenate(
        [[0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = errors / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_binomial_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        low, high = (
            (rate, high)
            if np.logaddexp.reduce(log_pmf) > np.log(alpha)
            else (low, rate)
        )
    return high
