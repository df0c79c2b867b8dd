"""Deterministic sampling based on a hash of each row's key.

Spark's built-in sampling depends on row order within a partition, so a task retried after
executor loss can select different rows. Hashing the key gives the same result on every attempt.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def uniform(*key_columns: Column | str, seed: int = SEED) -> Column:
    """Hash the key to a uniformly distributed value in [0, 1), independent across seeds."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / float(
        2**53
    )


def md5_bucket(*key_columns: Column | str, buckets: int) -> Column:
    """Return a hash bucket that can be reproduced outside Spark.

    The key columns are joined with '|' and hashed with MD5. The bucket is the first eight
    hexadecimal digits of the digest, modulo `buckets`.
    """
    hex_prefix = F.substring(F.md5(F.concat_ws("|", *key_columns)), 1, 8)
    return F.conv(hex_prefix, 16, 10).cast("bigint") % buckets
