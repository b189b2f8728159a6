"""Deterministic, seeded random values that depend only on a row's key.

``rand`` depends on partitioning and row order, so a retried task could produce different values. A hash of the key is
stable across retries and can be reproduced in any system with MD5.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RANDOM_BITS = 60

DATASET_SEED = 123
TRAINING_SEED = 11


def draw(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a uniform random integer below ``2 ** RANDOM_BITS``. Different namespaces give independent values."""
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{namespace}"), *key_cols))
    return F.conv(F.substring(digest, 1, RANDOM_BITS // 4), 16, 10).cast("long")


def seeded_randint(
    upper_bound: Column | int, seed: int, namespace: str, *key_cols: Column | str
) -> Column:
    """Return a uniform random integer from 0 to ``upper_bound - 1``, or null if ``upper_bound`` is 0."""
    return F.try_mod(draw(seed, namespace, *key_cols), F.lit(upper_bound))
