"""Deterministic noise derived from a hash of each row's key.

``rand(seed)`` depends on partitioning and can change when a lost task is recomputed.
A hash is deterministic, and Catalyst can still push filters down through it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64

from tilth.functions import ColumnOrName


def uniform_noise(amplitude: float, salt: str, *key_columns: ColumnOrName) -> Column:
    """Return uniform noise in ``[-amplitude, amplitude]``. Different salts give independent values."""
    return xxhash64(lit(salt), *key_columns) * (amplitude / 2.0**63)
