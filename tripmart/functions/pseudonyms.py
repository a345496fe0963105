"""Pseudonymize PII with keyed hashes."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import ParameterError

# Block size and pad bytes of HMAC-SHA256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


class Pseudonymizer:
    """Compute HMAC-SHA256 tokens inside the JVM.

    The key is passed as data through a scalar subquery. As a literal it would appear in query
    plans and leak into Spark's event log.
    """

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ParameterError("the secret for pseudonyms must not be empty")
        key = secret.encode()
        if len(key) > _BLOCK_BYTES:
            key = hashlib.sha256(key).digest()

        def build_padded_key(pad: int) -> Column:
            block = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
            return spark.createDataFrame(pa.table({"block": [block]})).scalar()

        self._inner = build_padded_key(_INNER_PAD)
        self._outer = build_padded_key(_OUTER_PAD)

    def token(self, domain: str, *values: Column) -> Column:
        """Return a 64-character hex token for the combined values, or null if any value is null.

        ``domain`` provides domain separation: equal values in different domains get different tokens.
        """
        parts = F.array(F.lit(domain), *[value.cast("string") for value in values])
        inner_digest = F.unhex(
            F.sha2(F.concat(self._inner, F.to_json(parts).cast("binary")), 256)
        )
        all_non_null = F.isnotnull(
            F.concat(*[value.cast("string") for value in values])
        )
        return F.when(all_non_null, F.sha2(F.concat(self._outer, inner_digest), 256))
