"""Deterministic pseudorandom values derived from a seed and a row id.

Unlike ``rand()``, they are stable across task retries, row order and partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from remitscope.functions import ColumnOrName


def uniform_draw(row_id: ColumnOrName, seed: Column | int, salt: str) -> Column:
    """Return a uniformly distributed value in [0, 1). Different salts give independent draws."""
    row_hash = xxhash64(lit(salt), lit(seed).cast("long"), row_id)
    return shiftrightunsigned(row_hash, 11) / float(2**53)
