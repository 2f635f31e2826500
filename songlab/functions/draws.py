"""Deterministic sampling based on a seeded hash of a key.

Unlike ``rand`` and ``randomSplit``, hashing the key gives the same result regardless of row order,
partitioning or other rows, and is stable across task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, when, xxhash64

DEFAULT_SEED = 0
TEST_FRACTION = 0.2
N_FOLDS = 10
_DOUBLE_BITS = 53


def seeded_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the key. Different salts give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Map the key to a uniformly distributed value in [0, 1)."""
    return (
        shiftrightunsigned(seeded_hash(key, seed, salt), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )


def assign_split(
    key: Column | str, seed: int, test_fraction: float = TEST_FRACTION
) -> Column:
    """Assign 'test' with probability ``test_fraction``, otherwise 'train'."""
    return when(uniform(key, seed, "split") < test_fraction, "test").otherwise("train")


def assign_fold(key: Column | str, seed: int, n_folds: int = N_FOLDS) -> Column:
    """Assign a cross-validation fold uniformly from 0 to ``n_folds`` - 1."""
    return pmod(seeded_hash(key, seed, "fold"), lit(n_folds)).cast("int")
