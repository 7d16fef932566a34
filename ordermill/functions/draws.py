"""Reproducible random values.

`rand(seed)` depends on partitioning and row order, so a retried task can produce different rows. These values are
hashed from the seed, a salt and the row's key, so they are deterministic regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    datediff,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)


class KeyedRandom:
    """Generates deterministic random values per row from `keys`. Draws with different salts are independent."""

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def _bits(self, salt: str) -> Column:
        return xxhash64(lit(self._seed).cast("long"), lit(salt), *self._keys)

    def uniform(
        self, salt: str, low: Column | float = 0.0, high: Column | float = 1.0
    ) -> Column:
        return low + shiftrightunsigned(self._bits(salt), 11) / float(2**53) * (
            high - low
        )

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a random integer from 0 to `bound` - 1."""
        return pmod(self._bits(salt), lit(bound))

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer from `low` to `high`, inclusive."""
        return (low + self.below(salt, high - low + 1)).cast("int")

    def day(self, salt: str, start: Column, end: Column) -> Column:
        return date_add(start, self.below(salt, datediff(end, start) + 1).cast("int"))

    def one_of(self, salt: str, options: Sequence) -> Column:
        return get(lit(list(options)), self.between(salt, 0, len(options) - 1))

    def weighted(self, salt: str, weights: Mapping[object, int]) -> Column:
        """Sample a key of `weights` with probability proportional to its integer weight."""
        draw = self.below(salt, sum(weights.values()))
        return coalesce(
            *(
                when(draw < end, option)
                for option, end in zip(weights, accumulate(weights.values()))
            )
        )
