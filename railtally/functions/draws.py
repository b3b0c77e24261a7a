"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand``, these do not depend on row order or partitioning, so a retried task produces the
same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    nullif,
    pmod,
    sequence,
    when,
    xxhash64,
)

from railtally.functions.columns import ColumnOrName, as_column

# Each round halves the probability that two positions remain correlated.
_SHUFFLE_ROUNDS = 24


def seeded_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and keys."""
    return xxhash64(lit(seed).cast("long"), *keys)


def random_index(size: Column | int, seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniform random index from 0 to ``size - 1``, or null if ``size`` is 0."""
    return pmod(seeded_hash(seed, *keys), nullif(lit(size), lit(0)))


def shuffled_index(position: ColumnOrName, size: int, seed: ColumnOrName) -> Column:
    """Return the element at ``position`` in a seeded permutation of 0 to ``size - 1``.

    Up to ``size`` consecutive positions map to distinct indices, which allows row-by-row sampling
    without replacement. Applies a random rotation followed by the swap-or-not shuffle (Hoang,
    Morris and Rogaway, 2012).
    """

    def mod_size(value: Column) -> Column:
        return pmod(value, lit(size))

    def swap_or_not(index: Column, round_num: Column) -> Column:
        partner = mod_size(mod_size(xxhash64(seed, round_num)) - index)
        should_swap = xxhash64(seed, round_num, greatest(index, partner)) < 0
        return when(should_swap, partner).otherwise(index)

    rotated = mod_size(as_column(position) + mod_size(as_column(seed)))
    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), rotated, swap_or_not)
