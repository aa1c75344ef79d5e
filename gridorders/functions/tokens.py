"""Keyed hashing for pseudonymizing identifiers. Tokens can only be recomputed with the secret."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, unhex

# The block size of SHA-256, and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_PADS = {"inner": 0x36, "outer": 0x5C}


class KeyedHash:
    """HMAC-SHA-256 implemented with built-in Spark functions.

    The key is passed as a scalar subquery on a single-row DataFrame. A literal would appear in
    the query plan and leak into event logs and error messages.
    """

    def __init__(self, spark: SparkSession, secret: str) -> None:
        key = secret.encode()
        key = (sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
            _BLOCK_BYTES, b"\0"
        )
        padded_keys = {
            name: bytes(byte ^ pad for byte in key) for name, pad in _PADS.items()
        }
        self._keys = spark.createDataFrame(pa.table({"keys": [padded_keys]})).scalar()

    def of(self, message: Column) -> Column:
        """Return the HMAC of `message` as lowercase hex, or null for null input."""
        inner_hash = sha2(concat(self._keys["inner"], message.cast("binary")), 256)
        return sha2(concat(self._keys["outer"], unhex(inner_hash)), 256)
