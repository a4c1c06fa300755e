"""Surrogate keys and row fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for nulls in a surrogate key. Stored IDs depend on this value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return a deterministic ID: the hex MD5 of the columns cast to string and joined with '-'."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PLACEHOLDER))
        for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def fingerprint(*columns: str) -> Column:
    """Return a cheap 64-bit hash of the columns. Collisions are possible, so it is not a unique key.

    Spark's hash functions skip nulls, so null flags are added to distinguish (null, 5) from (5, null).
    """
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))
