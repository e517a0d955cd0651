"""Deterministic per-row pseudo-random numbers derived from a row key.

A draw depends only on (seed, salt, key), never on partitioning or row
order, so splits and sampled imputations are reproducible on any cluster.
``h`` is the first 13 hex digits of md5("seed:salt:key") read as an
integer (52 bits); ``u = h / 2**52`` lies in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 52


def key_hash(seed: int, salt: str, key: Column | str) -> Column:
    """52-bit integer hash of ``seed:salt:key`` (bigint column)."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def key_uniform(seed: int, salt: str, key: Column | str) -> Column:
    """Uniform draw in [0, 1) from the key hash."""
    return key_hash(seed, salt, key).cast("double") / float(2 ** HASH_BITS)


def content_key(df: DataFrame, columns: list[str]) -> Column:
    """Digest of what a row holds in ``columns``: equal exactly when all of them are.

    Text is compared byte by byte and numbers by value; NULL equals NULL and
    NaN equals NaN.
    """
    kinds = dict(df.dtypes)

    def told(c: str) -> Column:
        value = F.col(f"`{c}`")
        if kinds[c] in ("double", "float"):
            return value + F.lit(0.0)  # makes -0.0 the same as 0.0
        return F.unix_micros(value) if kinds[c] == "timestamp" else value
    row = F.to_json(F.struct(*[told(c).alias(f"c{i}") for i, c in enumerate(columns)]), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(row, 256))
