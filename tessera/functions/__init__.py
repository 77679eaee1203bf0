"""Column expressions used across the jobs.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
built-in functions, so it runs inside whole-stage code generation and behaves
the same whether or not ANSI mode is on (the ``try_*`` variants give NULL where
plain casts would raise).
"""

from tessera.functions.arrays import array_item, array_length, is_non_empty_array, struct_fields
from tessera.functions.emails import email_domain, hash_md5, hash_sha256, is_hex_digest, mask_email
from tessera.functions.numbers import (
    bucketize,
    cents,
    cents_times,
    double_from_cents,
    money_from_cents,
    percent,
    round_ratio,
    unit_cents,
)
from tessera.functions.text import is_blank, string_length
from tessera.functions.time import age_years, days_between, parse_date, parse_timestamp, timestamp_literal

__all__ = [
    "age_years",
    "array_item",
    "array_length",
    "bucketize",
    "cents",
    "cents_times",
    "double_from_cents",
    "money_from_cents",
    "days_between",
    "email_domain",
    "hash_md5",
    "hash_sha256",
    "is_blank",
    "is_hex_digest",
    "is_non_empty_array",
    "mask_email",
    "parse_date",
    "parse_timestamp",
    "percent",
    "round_ratio",
    "string_length",
    "struct_fields",
    "timestamp_literal",
    "unit_cents",
]
