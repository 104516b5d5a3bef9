"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count, so only those counts are stored
and sampled (Gasthaus and Teh, 2010). The conditional probability that c customers of a dish occupy t tables is
proportional to the generalised Stirling number S(c, t), multiplied for each table by the restaurant's new-table
weight and the probability of the dish under the parent distribution.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from txmart.llm.arrays import Ragged, sizes_to_offsets, portions, concat_ranges
from txmart.llm.words import combine_hashes

# Up to this many customers, a dish's table count is sampled from its exact conditional distribution. Above it,
# this many evenly spaced table counts are evaluated, using Stirling ratios extrapolated from the exact ones.
MAX_EXACT_CUSTOMERS = 512


def hash_to_uniform(keys: np.ndarray, draw_index: int) -> np.ndarray:
    """Hash each key and the draw index to a uniform value in [0, 1), so that task retries are deterministic."""
    return (combine_hashes(keys, np.uint64(draw_index)) >> 11) / 2**53


@dataclass(frozen=True)
class PitmanYorProcess:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 <= self.discount < 1 and self.strength > 0):
            raise ValueError("the discount must be in [0, 1) and the strength positive")

    def own_weight(self, customers, tables):
        """Return the unnormalized probability of joining one of a dish's existing tables."""
        return customers - self.discount * tables

    def new_weight(self, total_tables):
        """Return the unnormalized probability of opening a new table, whose dish is drawn from the parent."""
        return self.strength + self.discount * total_tables

    def first_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return the initial table counts, `floor(customers ** discount)`."""
        return np.floor(customers**self.discount).astype(np.int64)

    @cached_property
    def _stirling_steps(self) -> np.ndarray:
        """Lookup table of t * S(c, t + 1) / S(c, t), indexed by [c, t]. For large c it depends only on t / c."""
        ratios = np.zeros((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 2))
        log_stirling = np.zeros(1)
        for customers in range(2, MAX_EXACT_CUSTOMERS + 1):
            tables = np.arange(1, customers)
            log_existing = log_stirling + np.log(customers - 1 - self.discount * tables)
            log_stirling = np.logaddexp(
                np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
            )
            ratios[customers, 1:customers] = tables * np.exp(np.diff(log_stirling))
        return ratios

    def _stirling_step(
        self, customers: np.ndarray | int, fractions: np.ndarray
    ) -> np.ndarray:
        """Linearly interpolate `_stirling_steps` at `fractions`, where 0 is one table and 1 is one per customer."""
        column, remainder = np.divmod(fractions * (customers - 1) + 1, 1)
        lower, upper = (
            self._stirling_steps[customers, column.astype(np.int64) + offset]
            for offset in (0, 1)
        )
        return lower + remainder * (upper - lower)

    def sample_tables(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent_probs: np.ndarray,
        parent_step: float,
        uniforms: np.ndarray,
    ) -> np.ndarray:
        """Sample a new table count for each dish, using its uniform variate in `uniforms`.

        `other_tables` counts the tables serving other dishes in the same restaurant. A dish with t tables has parent
        probability `parent_probs + t * parent_step`, because each table is a customer in the parent restaurant.
        """
        samples = np.empty(len(customers), np.int64)
        for start, end in portions(
            sizes_to_offsets(np.minimum(customers, MAX_EXACT_CUSTOMERS)), 2**17
        ):
            batch = slice(start, end)
            samples[batch] = self._draw(
                customers[batch],
                other_tables[batch],
                parent_probs[batch],
                parent_step,
                uniforms[batch],
            )
        return samples

    def _draw(
        self, customers, other_tables, parent_probs, parent_step, uniforms
    ) -> np.ndarray:
        grid_sizes = np.minimum(customers, MAX_EXACT_CUSTOMERS)
        spacing = (customers - 1) / np.maximum(grid_sizes - 1, 1)
        grid = Ragged(concat_ranges(0, grid_sizes), sizes_to_offsets(grid_sizes))
        dish = grid.rows()
        starts = grid.bounds[:-1]
        stride = np.repeat(spacing, grid_sizes)
        # The weights of adjacent grid points differ by `stride` factors, each approximated at the midpoint.
        tables = np.maximum(grid.values * stride - (stride - 1) / 2, 1)
        fractions = (tables - 1) / np.maximum(customers - 1, 1)[dish]
        is_coarse = stride > 1
        stirling_ratios = self._stirling_step(grid_sizes[dish], fractions)
        # The remaining dependence on the customer count decays as 1 / c, so two known rows suffice to extrapolate.
        trend = stirling_ratios[is_coarse] / self._stirling_step(
            MAX_EXACT_CUSTOMERS // 2, fractions[is_coarse]
        )
        stirling_ratios[is_coarse] *= trend ** (1 - 1 / stride[is_coarse])
        factors = (
            stirling_ratios / tables * self.new_weight(other_tables[dish] + tables)
        )
        factors *= np.maximum(parent_probs[dish] + tables * parent_step, 1e-300)
        factors[starts] = 1
        log_weights = np.cumsum(stride * np.log(factors))
        weights = np.exp(log_weights - np.maximum.reduceat(log_weights, starts)[dish])
        cum_weights = np.cumsum(weights)
        targets = cum_weights[starts] - weights[starts] + uniforms * grid.sums(weights)
        sampled_indices = np.clip(
            np.searchsorted(cum_weights, targets, "right") - starts, 0, grid_sizes - 1
        )
        return 1 + np.rint(sampled_indices * spacing).astype(np.int64)
