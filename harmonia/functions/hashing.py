"""Identifier hashing for release extracts.

Unsalted SHA-256 of a known identifier space can be reversed by hashing
every candidate; pass a secret ``salt`` for releases that must resist that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(c: Column, salt: str | None = None) -> Column:
    """SHA-256 of the UTF-8 text of ``c`` as 64 lower-case hex characters; NULL stays NULL."""
    text = c.cast("string")
    if salt is not None:
        text = F.concat(F.lit(salt), text)
    return F.sha2(text, 256)


def composite_hash(cols: Sequence[Column], sep: str = "|", salt: str | None = None) -> Column:
    """SHA-256 of several identifiers joined by ``sep`` (numbers as decimal text)."""
    return sha256_hex(F.concat_ws(sep, *[c.cast("string") for c in cols]), salt)
