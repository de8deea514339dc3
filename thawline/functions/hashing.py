"""Randomness as a hash of a seed, a purpose and the row's own keys.

A draw made this way does not depend on row order or partitioning, and a retried task repeats it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, md5, pmod, xxhash64


def digest(seed: int, purpose: str, *keys: Column | str) -> Column:
    """The MD5 of `seed:purpose:key:...` in hex, which any other tool can reproduce."""
    return md5(concat_ws(":", lit(f"{seed}:{purpose}"), *keys))


def random_bits(seed: int, purpose: str, *keys: Column | str) -> Column:
    """64 random bits."""
    return xxhash64(lit(f"{seed}:{purpose}"), *keys)


def random_below(
    bound: Column | int, seed: int, purpose: str, *keys: Column | str
) -> Column:
    """A whole number drawn uniformly from 0 to `bound` - 1."""
    return pmod(random_bits(seed, purpose, *keys), lit(bound))


def random_fraction(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A number drawn uniformly from [0, 1). It has 20 bits, so sums of billions are exact in any order."""
    return random_below(2**20, seed, purpose, *keys) / 2**20
