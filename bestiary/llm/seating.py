"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process, vectorized over dishes.

Prediction depends on the seating only through the number of tables t occupied by a dish's c customers. The total
weight of the arrangements with t tables is a generalized Stirling number S(c, t) (Teh, 2006). The dishes of a
restaurant are coupled by a factor that depends on its total table count T. That factor is the T-th moment of an
auxiliary Gamma variable u (see ``draw_pulls``). Given u and each dish's parent probability p, dishes are independent:

    P(t) is proportional to S(c, t) * (u * p) ** t

A Gibbs sweep can therefore resample all dishes in parallel, each in the task that holds it.
"""

from dataclasses import dataclass

import numpy as np

from bestiary.llm.ragged import run_offsets

# Maximum customers per block. Larger dishes are split into blocks that share the dish's weight; no table spans blocks.
ROOM_SIZE = 512


@dataclass(frozen=True)
class RestaurantPrior:
    """Pitman-Yor prior for one level of the hierarchy: a ``discount`` between 0 and 1, and a positive ``strength``."""

    discount: float
    strength: float

    def new_table_mass(self, tables: np.ndarray | float) -> np.ndarray | float:
        return self.strength + self.discount * tables

    def draw_pulls(
        self, tables: np.ndarray | float, random: np.random.Generator
    ) -> np.ndarray | float:
        return self.discount * random.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, random: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count given its per-table weight (auxiliary variable times parent probability)."""
        num_blocks = -(-customers // ROOM_SIZE)
        base_size, remainder = np.divmod(customers, num_blocks)
        dish_indices = np.concatenate(
            [np.arange(len(customers)), np.flatnonzero(remainder)]
        )
        block_sizes = np.concatenate([base_size, base_size[remainder > 0] + 1])
        block_counts = np.concatenate(
            [num_blocks - remainder, remainder[remainder > 0]]
        )
        log_weights = np.log((weights / num_blocks).clip(min=1e-300))[dish_indices]

        tables = block_counts.copy()
        order = np.argsort(block_sizes.astype(np.int16), kind="stable")
        order = order[block_sizes[order] > 1]
        log_stirling = self.log_stirling(int(block_sizes.max(initial=1)))
        offsets = run_offsets(block_sizes[order])
        for group in map(order.__getitem__, map(slice, offsets[:-1], offsets[1:])):
            support = np.arange(1, block_sizes[group[0]] + 1)
            masses = log_stirling[len(support), support, None] + np.outer(
                support, log_weights[group]
            )
            masses = np.exp((masses - masses.max(axis=0)).clip(min=-80))
            tables[group] = 1 + (
                masses.cumsum(axis=0)[:-1]
                < random.random(len(group)) * masses.sum(axis=0)
            ).sum(axis=0)
            for i in np.flatnonzero(block_counts[group] > 1):
                probabilities = masses[:, i] / masses[:, i].sum()
                tables[group[i]] = (
                    random.multinomial(block_counts[group[i]], probabilities) @ support
                )
        return np.bincount(dish_indices, tables, len(customers)).astype(np.int64)

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Tabulate log S(c, t) by recurrence: each customer opens a table or joins one, weighted by discounted size."""
        log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_s[0, 0] = 0
        for c in range(max_customers):
            log_s[c + 1, 1:] = log_s[c, :-1]
            existing_table_term = log_s[c, 1 : c + 1] + np.log(
                c - self.discount * np.arange(1, c + 1)
            )
            log_s[c + 1, 1 : c + 1] = np.logaddexp(
                log_s[c + 1, 1 : c + 1], existing_table_term
            )
        return log_s
