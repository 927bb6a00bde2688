"""Deterministic hashing for repeatable sampling, splitting and blocking.

A hash of the key columns, rather than ``rand()``, is used wherever a decision must be the
same for every row of a key (all rows of a user are kept or dropped together) and must not
depend on how the data happens to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(salt: str, *keys: Column | str) -> Column:
    """A double in [0, 1) from the first 32 bits of md5(salt|k1|k2...).

    Equal to ``cast('0x' || substr(md5(concat_ws('|', salt, k1, ...)), 1, 8) as bigint) / 2^32``
    in DuckDB, so SQL checks can reproduce it. Keys must not be NULL (``concat_ws`` skips NULLs).
    """
    text = F.concat_ws("|", F.lit(salt), *[F.col(k) if isinstance(k, str) else k for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return h.cast("double") / F.lit(4294967296.0)


def hash64(salt: str, *keys: Column | str) -> Column:
    """A 64-bit xxhash of salt and keys; cheap, and wide enough that ties are negligible."""
    return F.xxhash64(F.lit(salt), *[F.col(k) if isinstance(k, str) else k for k in keys])
