"""Deterministic pseudo-random values derived only from a row's key and a seed.

``rand`` and ``randomSplit`` depend on row position within a partition, so a task retry or a
different file layout can assign a row to a different split. Hashing the key avoids this.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

PORTABLE_HASH_RANGE = 2**32
_MANTISSA_BITS = 53


def uniform_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Hash ``key`` to a uniform double in [0, 1). Different salts give independent values."""
    hashed_key = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(hashed_key, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def portable_hash(key: str, seed: int) -> Column:
    """Return the first 32 bits of MD5("seed:key") as a long in [0, 2^32), reproducible anywhere."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")


def hash_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Hash ``key`` to an int in [0, num_buckets), distributing distinct keys evenly."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
