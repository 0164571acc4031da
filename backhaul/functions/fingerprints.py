"""128-bit fingerprints for comparing large values or entire groups without shuffling them.

Fields must not be null, because Spark's hash functions skip nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEEDS = (1, 2)


def fingerprint(*fields: Column | str) -> Column:
    """Hash the fields into a struct of two 64-bit hashes with different seeds."""
    return F.struct(
        *[F.xxhash64(F.lit(seed), *fields).alias(f"hash_{seed}") for seed in _SEEDS]
    )


def multiset_fingerprint(*fields: Column | str) -> Column:
    """Aggregate rows into a fingerprint that is equal for groups with the same multiset of rows.

    The struct contains ``n_rows`` and the exact sums of the row hashes, so it is independent of
    row order and supports map-side aggregation.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *fields).cast("decimal(28,0)")).alias(
            f"sum_{seed}"
        )
        for seed in _SEEDS
    ]
    return F.struct(F.count("*").alias("n_rows"), *hash_sums)
