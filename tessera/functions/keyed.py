"""Reproducible random draws keyed by a row's own identifier.

``rand()`` depends on partitioning and task retries. Hashing a seed and the row
key instead gives every row the same number on any cluster, after any retry, and
in any other engine that has md5: the first 8 hex digits of md5('<seed>:<key>'),
read as an unsigned 32-bit number and divided by 2^32, is uniform on [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296.0


def keyed_uniform(seed: int, key: Column | str) -> Column:
    """Uniform number in [0, 1) derived from ``seed`` and the row key."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_TO_32)


def keyed_hash(seed: int, key: Column | str) -> Column:
    """The 32-bit integer behind :func:`keyed_uniform` (u = hash / 2^32), for exact
    range arithmetic."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def random_int(seed: int, key: Column | str, upper: int) -> Column:
    """Reproducible integer in [0, upper), floor(u * upper)."""
    return F.floor(keyed_uniform(seed, key) * F.lit(upper)).cast("int")


def keyed_uniform_value(seed: int, key: object) -> float:
    """The same draw computed in Python, for proposing search parameters."""
    import hashlib
    digest = hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    return int(digest[:8], 16) / _TWO_TO_32
