"""Gibbs sampling conditionals for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count, so the sampler
draws those counts with the customer assignments marginalised out. A restaurant with ``T`` tables,
whose dishes have ``c`` customers at ``t`` tables and parent probability ``p``, has the weight

    d**T * Gamma(strength / d + T) * product of S(c, t) * p**t

where ``d`` is the discount and ``S`` a generalised Stirling number (Teh, "A Bayesian interpretation
of interpolated Kneser-Ney", 2006). Writing the Gamma function as an integral introduces one
auxiliary variable per restaurant, called ``openness`` in the code. Dishes are conditionally
independent given this variable, so they can be sampled on different machines.
"""

import numpy as np

# Stirling numbers are precomputed up to this customer count.
_MAX_TABULATED_COUNT = 256
_BISECTION_STEPS = 40


class Restaurants:
    """The restaurants at one level of the hierarchy, sharing a ``discount`` and a ``strength``."""

    def __init__(self, discount: float, strength: float):
        if not (0 < discount < 1 and strength > 0):
            raise ValueError(
                "the discount must be between 0 and 1, and the strength positive"
            )
        self.discount, self.strength = discount, strength
        self._log_stirling = log_stirling(discount, _MAX_TABULATED_COUNT)

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return a dish's predictive probability, summed over existing and new tables."""
        new_table_prob = self.opening(total_customers, total_tables)
        return (
            self.joining(customers, tables, total_customers)
            + new_table_prob * parent_prob
        )

    def joining(self, customers, tables, total_customers) -> np.ndarray:
        """Return the probability that the next customer joins one of a dish's existing tables."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def opening(self, total_customers, total_tables) -> np.ndarray:
        """Return the probability that the next customer opens a new table."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def draw_openness(self, total_tables, rng: np.random.Generator):
        """Sample each restaurant's auxiliary variable, which scales its rate of new tables."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_masses(self, customers, tables, rng: np.random.Generator) -> np.ndarray:
        """Sample the unnormalised Dirichlet weight of each dish's occupied tables."""
        return rng.gamma(customers - self.discount * tables)

    def draw_vacant_mass(self, total_tables: int, rng: np.random.Generator) -> float:
        """Sample the total weight of unoccupied tables, on the same scale as ``draw_masses``."""
        return rng.gamma(self.strength + self.discount * total_tables)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count ``t`` in proportion to ``S(customers, t) * rate**t``.

        A dish's rate is its restaurant's auxiliary variable times the dish's parent probability.
        """
        tables = np.minimum(customers, 1)
        rates = np.maximum(rates, 1e-100)
        for bits in range(1, _MAX_TABULATED_COUNT.bit_length()):
            max_customers = 1 << bits
            dishes = np.flatnonzero(
                (customers > max_customers // 2) & (customers <= max_customers)
            )
            weights = self._log_stirling[1 : max_customers + 1].take(
                customers[dishes], axis=1
            )
            weights += np.arange(max_customers)[:, None] * np.log(rates[dishes])
            weights = np.exp(weights - weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (weights < rng.random(len(dishes)) * weights[-1]).sum(
                axis=0
            )
        if (is_large := customers > _MAX_TABULATED_COUNT).any():
            tables[is_large] = self._draw_crowded(
                customers[is_large], rates[is_large], rng
            )
        return tables

    def _draw_crowded(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Approximate ``draw_tables`` for any count, using a binomial with saddle-point moments.

        The weights are the coefficients of ``exp(rate * (1 - (1 - z)**d) / d)``. Its saddle point
        solves ``customers = rate * z * (1 - z)**(d - 1)``, and is found by bisection in terms of
        ``y = -log(1 - z)``.
        """
        d = self.discount
        target = np.log(customers / rates)
        low = np.full(len(rates), -60.0)
        high = np.full(len(rates), 6.0)
        for _ in range(_BISECTION_STEPS):
            y = np.exp(mid := (low + high) / 2)
            above_target = np.log(-np.expm1(-y)) + (1 - d) * y > target
            low = np.where(above_target, low, mid)
            high = np.where(above_target, mid, high)
        expected = rates * -np.expm1(-d * y) / d
        odds = np.expm1(y)
        dispersion = 1 + (1 - d) * odds
        # Next-order correction to the mean. Where the saddle is too flat for it to apply, the
        # correction reduces to the first table.
        curvature = rates * (1 - d) * np.exp(-d * y)
        correction = (1 - d) * (odds / dispersion) * ((odds + 1) / dispersion) / 2
        mean_extra_tables = np.clip(
            expected + (correction - 1) * curvature / (1 + curvature), 0, customers - 1
        )

        variance = np.maximum(expected - customers / dispersion, 0)
        # A variance as large as the mean is the Poisson limit: many low-probability trials.
        underdispersion = np.maximum(
            mean_extra_tables - variance, 1e-6 * mean_extra_tables + 1e-30
        )
        trials = np.maximum(np.rint(mean_extra_tables**2 / underdispersion), 1)
        extra_tables = rng.binomial(
            trials.astype(np.int64), np.minimum(mean_extra_tables / trials, 1)
        )
        return np.minimum(1 + extra_tables, customers)


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Tabulate ``log S(c, t)`` at ``[t, c]`` by recurrence on the number of customers."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = log_s[1, 1] = 0
    for customers in range(1, max_customers):
        tables = np.arange(1, customers + 1)
        existing_table_term = log_s[tables, customers] + np.log(
            customers - discount * tables
        )
        log_s[tables, customers + 1] = np.logaddexp(
            log_s[tables - 1, customers], existing_table_term
        )
        log_s[customers + 1, customers + 1] = 0
    return log_s
