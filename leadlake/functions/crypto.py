"""Keyed one-way codes (HMAC-SHA256) built from Spark's ``sha2`` on binary, so no Python runs per row."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(c: Column, key: bytes) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``c`` under ``key``; null stays null."""
    inner_pad, outer_pad = _pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(c, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


KEY_CONF = "spark.leadlake.pseudonymSecret"
REDACTION_CONF = "spark.sql.redaction.string.regex"


def session_key(spark, store_dir: str | None = None) -> bytes:
    """The pseudonymisation key from ``spark.leadlake.pseudonymSecret``.

    When the setting is absent a random key is made once for the session, so codes are
    consistent within it but cannot be reproduced elsewhere. A job that writes to a lasting store, named
    by ``store_dir``, fails without the setting, as its codes would differ from run to run. Plans print
    the padded key as a literal, which the session is told to hide.
    """
    if not spark.conf.get(REDACTION_CONF, None):
        spark.conf.set(REDACTION_CONF, "(?i)0x[0-9a-f]{128}|X'[0-9a-f]{128}'")
    value = spark.conf.get(KEY_CONF, None)
    if not value and store_dir:
        raise RuntimeError(f"{KEY_CONF} must be set to write person codes to {store_dir}")
    if not value:
        import secrets

        value = secrets.token_hex(32)
        spark.conf.set(KEY_CONF, value)
    return value.encode("utf-8")
