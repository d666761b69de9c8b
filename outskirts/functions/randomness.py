"""Deterministic pseudorandom values derived from a seed and a row's key.

Unlike ``rand``, the values do not depend on partitioning, batch boundaries or task retries. Different
salts give independent draws for the same key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(salt: str, key_col: str, seed: int) -> Column:
    """Return 64 pseudorandom bits as a bigint."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key_col)


def uniform(salt: str, key_col: str, seed: int) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(salt, key_col, seed), 11) / float(2**53)
