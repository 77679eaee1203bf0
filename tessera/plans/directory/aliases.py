"""Country names that find no enrollment figures, with the countries they may mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import is_blank

PARTS = 3


def _plain(name: str) -> Column:
    return F.trim(F.lower(name))


def _parts(name: Column) -> Column:
    """A name in three parts, each with its number and the name's length."""
    size = F.length(name)
    edge = lambda k: F.floor(size * k / PARTS).cast("int")
    return F.transform(
        F.array(*[F.lit(k) for k in range(PARTS)]),
        lambda k: F.struct(size.alias("size"), k.alias("part"), F.substr(name, edge(k) + 1, edge(k + 1) - edge(k)).alias("text")),
    )


def _stretches(name: Column, most: int) -> Column:
    """All stretches of a name that can be a part of a name with at most ``most`` edits."""
    shifts = F.sequence(F.lit(-most), F.lit(most))
    edge = lambda size, k: F.floor(size * k / PARTS).cast("int")
    tried = F.flatten(F.flatten(F.transform(
        F.sequence(F.greatest(F.length(name) - most, F.lit(0)), F.length(name) + most),
        lambda size: F.transform(
            F.sequence(F.lit(0), F.lit(PARTS - 1)),
            lambda part: F.transform(shifts, lambda shift: F.struct(
                size.alias("size"), part.alias("part"), (edge(size, part) + shift).alias("start"),
                (edge(size, part + 1) - edge(size, part)).alias("width"),
            )),
        ),
    )))
    inside = F.filter(tried, lambda x: (x["start"] >= 0) & (x["start"] + x["width"] <= F.length(name)))
    return F.array_distinct(
        F.transform(inside, lambda x: F.struct(x["size"], x["part"], F.substr(name, x["start"] + 1, x["width"]).alias("text")))
    )


def similar_names(left: DataFrame, right: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of ``alias`` (in ``left``) and ``country`` (in ``right``) whose ``plain`` texts are at most ``most`` edits apart.

    Two edits leave at least one of a name's three parts whole, near its old place. So only names that share such a part
    are compared, not all with all.
    """
    if most >= PARTS:
        raise ValueError(f"at most {PARTS - 1} edits can be searched for with {PARTS} parts")
    parts = right.select("country", F.col("plain").alias("other"), F.explode(_parts(F.col("plain"))).alias("key"))
    tried = left.select("alias", "plain", F.explode(_stretches(F.col("plain"), most)).alias("key"))
    met = tried.select("alias", "plain", "key.*").join(parts.select("country", "other", "key.*"), ["size", "part", "text"])
    return met.filter(F.levenshtein("plain", "other") <= most).select("alias", "country").distinct()


def alias_candidates(institutions: DataFrame, enrollment: DataFrame, most: int = 2) -> DataFrame:
    """Countries that each name without enrollment figures may mean, by spelling or by a shared two-letter code.

    One row per ``alias`` and ``country`` with ``edit_distance`` (letter case and outer spaces aside), ``shared_codes`` and
    ``institution_count``, the institutions under the alias.
    """
    known = enrollment.select("country").dropna().distinct()
    counts = institutions.filter(~is_blank("country")).groupBy("country").agg(F.count("*").alias("institution_count"))
    aliases = counts.join(known, "country", "left_anti").withColumnRenamed("country", "alias")
    spelled = similar_names(aliases.withColumn("plain", _plain("alias")), known.withColumn("plain", _plain("country")), most)
    codes = institutions.select("country", "alpha_two_code").dropna().distinct()
    theirs = codes.join(known, "country")
    coded = codes.withColumnRenamed("country", "alias").join(aliases.select("alias"), "alias").join(theirs, "alpha_two_code")
    shared = coded.groupBy("alias", "country").agg(F.sort_array(F.collect_set("alpha_two_code")).alias("shared_codes"))
    pairs = spelled.join(shared, ["alias", "country"], "full").join(aliases, "alias")
    none = F.array().cast("array<string>")
    return pairs.select(
        "alias", "country", F.levenshtein(_plain("alias"), _plain("country")).alias("edit_distance"),
        F.coalesce("shared_codes", none).alias("shared_codes"), "institution_count",
    )


def unexplained_aliases(institutions: DataFrame, enrollment: DataFrame, candidates: DataFrame) -> DataFrame:
    """Names that find neither figures nor a candidate."""
    names = institutions.filter(~is_blank("country")).select("country").distinct()
    return names.join(enrollment, "country", "left_anti").join(candidates.select(F.col("alias").alias("country")), "country", "left_anti")
