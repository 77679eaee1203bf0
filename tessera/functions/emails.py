"""Email masking and pseudonymisation.

The hash is an unsalted digest of the exact address, so it links the secure and
restricted tables; anyone who guesses an address can recompute it, which makes
it pseudonymisation rather than encryption.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._col import ColumnOrName, as_col

# Every mask starts with this fixed run of asterisks, whatever the local part was.
MASK_PREFIX = "*******@"


def email_domain(c: ColumnOrName) -> Column:
    """Everything after the first ``@``; ``''`` when there is none; NULL stays NULL."""
    return F.regexp_extract(as_col(c), "(?s)@(.*)", 1)


def mask_email(c: ColumnOrName) -> Column:
    """Seven asterisks, ``@`` and the domain; NULL stays NULL."""
    return F.concat(F.lit(MASK_PREFIX), email_domain(c))


def hash_sha256(c: ColumnOrName) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes, untrimmed and case-sensitive."""
    return F.sha2(as_col(c), 256)


def hash_md5(c: ColumnOrName) -> Column:
    """Lowercase hex MD5 of the UTF-8 bytes."""
    return F.md5(as_col(c))


def is_hex_digest(c: ColumnOrName, length: int) -> Column:
    """True when the value is exactly ``length`` lowercase hex digits."""
    return as_col(c).rlike(rf"^[0-9a-f]{{{length}}}\z")
