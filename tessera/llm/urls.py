"""Hosts and paths of URLs, as SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def small_letters(text: Column) -> Column:
    """A-Z as a-z; other letters stay."""
    return F.translate(text, CAPITALS, SMALL)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (after the first ://, small letters) and path (from there up to ? or #); both empty without ://."""
    rest = F.regexp_extract(F.col(url), r"(?s)^.*?://(.*)\z", 1)
    host = small_letters(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))
