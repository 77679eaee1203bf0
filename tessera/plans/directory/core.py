"""Directory of institutions: landing API responses, ranking countries,
requested-country counts, enrollment, and format checks.

Countries are compared exactly as stored (case, spaces and accents matter;
NULL and ``''`` are countries of their own). Counting is a grouped count with
partial aggregation, so a country holding a fifth of all rows costs one row
per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import is_blank, is_non_empty_array, round_ratio, timestamp_literal
from tessera.operators.relational import group_share, ranked, status, top_k
from tessera.sinks import to_relational
from tessera.sources.files import is_json_array, json_array_of

# One institution record as the directory API returns it; fields matched by name.
INSTITUTION_ELEMENT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("alpha_two_code", T.StringType()),
        T.StructField("state-province", T.StringType()),
        T.StructField("domains", T.ArrayType(T.StringType())),
        T.StructField("web_pages", T.ArrayType(T.StringType())),
    ]
)

INSTITUTION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("alpha_two_code", T.StringType()),
        T.StructField("state_province", T.StringType()),
        T.StructField("domains", T.ArrayType(T.StringType())),
        T.StructField("web_pages", T.ArrayType(T.StringType())),
    ]
)

RECORD_COLUMNS = ["name", "country", "alpha_two_code", "state_province", "domains", "web_pages"]

# Display names that differ from the stored country name.
COUNTRY_ALIASES = {"UK": "United Kingdom", "France": "France", "China": "China"}


# --------------------------------------------------------------------------
# Landing API responses
# --------------------------------------------------------------------------


def usable_body(responses: DataFrame) -> Column:
    """True for a 200 response whose body is one complete JSON array."""
    return (F.col("http_status") == 200) & is_json_array(F.col("body"))


def institutions_from_responses(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One institution row per element of every usable response body.

    Carries response id, URL, fetch time and the columns in ``keep``. A URL
    fetched twice gives its records twice; ``[]`` gives none.
    """
    ok = responses.filter(F.col("http_status") == 200)
    parsed = ok.select(
        "response_id",
        "url",
        "fetched_at",
        *keep,
        F.explode(json_array_of(F.col("body"), INSTITUTION_ELEMENT)).alias("r"),
    )
    return parsed.select(
        "response_id",
        "url",
        "fetched_at",
        *keep,
        *[F.col("r").getField(f.name).alias(f.name.replace("-", "_")) for f in INSTITUTION_ELEMENT.fields],
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """200 responses that gave no records because the body is not one complete array."""
    return responses.filter((F.col("http_status") == 200) & ~is_json_array(F.col("body"))).select(
        "response_id", "url", "fetched_at", "http_status"
    )


def latest_fetch(responses: DataFrame, url: str) -> DataFrame:
    """The latest fetch of one URL (ties by highest response id), as one row."""
    return top_k(responses.filter(F.col("url") == url), [F.col("fetched_at").desc(), F.col("response_id").desc()], 1)


def with_fallback(responses: DataFrame, snapshot: DataFrame | None, url: str) -> DataFrame:
    """The URL's latest records when that fetch is usable, else the whole snapshot.

    The choice is a scalar subquery evaluated once, so the result is either
    all primary rows or all snapshot rows, never a mix, and no data passes
    through the driver. With no readable snapshot (``None``) the latest fetch
    must be usable, otherwise this raises.
    """
    latest = latest_fetch(responses, url)
    usable = latest.select(usable_body(latest).alias("ok")).agg(F.coalesce(F.max("ok"), F.lit(False)).alias("ok"))
    primary = institutions_from_responses(latest).select(*RECORD_COLUMNS, F.lit("primary").alias("source"))
    if snapshot is None:
        if not usable.first()["ok"]:
            raise RuntimeError(f"the latest fetch of {url} is unusable and there is no snapshot to fall back to")
        return primary
    primary_ok = usable.scalar()
    fallback = snapshot.select(*RECORD_COLUMNS, F.lit("snapshot").alias("source"))
    return primary.filter(primary_ok).unionByName(fallback.filter(~primary_ok))


def snapshot_refresh(responses: DataFrame, as_of: dt.datetime, ttl: dt.timedelta) -> DataFrame:
    """Per URL: the latest usable fetch at or before ``as_of`` and whether to reuse it.

    ``reuse`` when that fetch is younger than ``ttl``; otherwise ``fetch``.
    """
    at = timestamp_literal(as_of)
    good = usable_body(responses) & (F.col("fetched_at") <= at)
    per_url = responses.groupBy("url").agg(F.max(F.when(good, F.col("fetched_at"))).alias("last_good_at"))
    fresh = F.col("last_good_at") > timestamp_literal(as_of - ttl)
    return per_url.select(
        "url", "last_good_at", F.when(F.coalesce(fresh, F.lit(False)), "reuse").otherwise("fetch").alias("action")
    )


# --------------------------------------------------------------------------
# Rankings and counts
# --------------------------------------------------------------------------


def drop_domains(institutions: DataFrame) -> DataFrame:
    """The records without the domains column (a no-op when it is absent)."""
    return institutions.drop("domains")


def country_counts(institutions: DataFrame) -> DataFrame:
    """Institution rows per country as stored (NULL and '' are groups)."""
    return institutions.groupBy("country").agg(F.count(F.lit(1)).alias("university_count"))


def count_order() -> list[Column]:
    """Most rows first, ties by country ascending with NULL first."""
    return [F.col("university_count").desc(), F.col("country").asc_nulls_first()]


def top_countries(institutions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` countries with most rows; ties by country ascending, NULL first."""
    return top_k(country_counts(institutions), count_order(), k)


def ranked_top_countries(institutions: DataFrame, k: int = 3) -> DataFrame:
    """:func:`top_countries` with a 1-based rank."""
    return ranked(country_counts(institutions), count_order(), k)


def count_requested(
    spark: SparkSession,
    institutions: DataFrame,
    requests: Sequence[str],
    aliases: Mapping[str, str] = COUNTRY_ALIASES,
) -> DataFrame:
    """Rows per requested country, resolving display names; 0 when absent.

    The request list is a small parameter table. Only rows of the resolved
    names are counted, and that filter reaches the Parquet scan.
    """
    resolved = [(r, aliases.get(r, r)) for r in requests]
    wanted = spark.createDataFrame(resolved, "country string, actual_country_name string")
    names = sorted({a for _, a in resolved})
    counts = (
        institutions.filter(F.col("country").isin(names))
        .groupBy(F.col("country").alias("actual_country_name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return wanted.join(counts, "actual_country_name", "left").select(
        "country", "actual_country_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("university_count")
    )


def directory_summary(institutions: DataFrame, n: int = 10) -> DataFrame:
    """Totals and the ``n`` largest countries, one row per ranked country."""
    counts = country_counts(institutions)
    total_rows = counts.agg(F.sum("university_count")).scalar()
    distinct_countries = counts.agg(F.count(F.lit(1))).scalar()
    top = ranked(counts, count_order(), n)
    return top.select(
        "rank",
        "country",
        F.col("university_count").alias("country_count"),
        total_rows.cast("bigint").alias("total_rows"),
        distinct_countries.cast("bigint").alias("distinct_countries"),
    )


def country_codes(institutions: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` distinct (country, code) pairs by country, then code, NULL first."""
    pairs = institutions.select("country", "alpha_two_code").distinct()
    return top_k(pairs, [F.col("country").asc_nulls_first(), F.col("alpha_two_code").asc_nulls_first()], n)


def country_share(institutions: DataFrame) -> DataFrame:
    """Every country's row count and percentage of all rows."""
    return group_share(institutions, "country", "university_count", "pct")


def enrollment_for_top(institutions: DataFrame, enrollment: DataFrame, year: int, k: int = 3) -> DataFrame:
    """That year's enrollment rows of the top ``k`` countries, with the enrolled share."""
    top = top_countries(institutions, k).select("country")
    rows = enrollment.filter(F.col("year") == year).join(top, "country", "left_semi")
    return rows.select(
        "country",
        "year",
        "enrollment_rate",
        "total_enrolled",
        "population",
        round_ratio(F.col("total_enrolled") * 100, F.col("population")).cast("double").alias("enrolled_share_pct"),
    )


def highest_enrollment(enrollment: DataFrame, year: int) -> DataFrame:
    """The country with the most enrolled students that year, by number."""
    rows = enrollment.filter((F.col("year") == year) & F.col("total_enrolled").isNotNull())
    best = top_k(
        rows,
        [F.col("total_enrolled").desc(), F.col("country").asc(), F.col("enrollment_rate").desc_nulls_last()],
        1,
    )
    return best.select("country", "year", "total_enrolled", "enrollment_rate")


# --------------------------------------------------------------------------
# Searches, reshaping and defaults
# --------------------------------------------------------------------------


def institution_search(institutions: DataFrame, country: str, text: str) -> DataFrame:
    """Institutions of a country ignoring letter case whose name contains ``text``."""
    match = (F.lower(F.col("country")) == F.lower(F.lit(country))) & F.col("name").contains(text)
    return institutions.filter(match).select("name", "country", "state_province", "web_pages")


def institution_web_pages(institutions: DataFrame) -> DataFrame:
    """One row per home page with its zero-based position and an http flag."""
    pages = institutions.select("name", "country", F.posexplode("web_pages").alias("position", "web_page"))
    return pages.select(
        "name",
        "country",
        F.col("position").cast("int"),
        "web_page",
        F.col("web_page").startswith("http").alias("is_http"),
    )


def institutions_filled(institutions: DataFrame) -> DataFrame:
    """Absent text becomes ``''`` and absent lists ``[]``; present values stay."""
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return institutions.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("name", "country", "alpha_two_code", "state_province")],
        F.coalesce(F.col("domains"), empty).alias("domains"),
        F.coalesce(F.col("web_pages"), empty).alias("web_pages"),
    )


def institutions_relational(institutions: DataFrame) -> DataFrame:
    """List columns as JSON text (``domains_json``, ``web_pages_json``)."""
    return to_relational(institutions.select(*RECORD_COLUMNS), ["domains", "web_pages"])


# --------------------------------------------------------------------------
# Checks
# --------------------------------------------------------------------------


def directory_format_checks(institutions: DataFrame) -> DataFrame:
    """Rows failing each format rule, all five rules from one scan."""
    first = F.get(F.col("web_pages"), 0)
    code = F.col("alpha_two_code")
    rules = {
        "code_length": code.isNull() | (F.length(code) != 2),
        "blank_name": is_blank("name"),
        "empty_web_pages": ~is_non_empty_array("web_pages"),
        "empty_domains": ~is_non_empty_array("domains"),
        "first_page_not_http": first.isNotNull() & ~first.startswith("http"),
    }
    names = list(rules)
    agg = institutions.agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(F.coalesce(rules[r], F.lit(False))).alias(f"r{i}") for i, r in enumerate(names)],
    )
    stack = ", ".join(f"'{r}', r{i}" for i, r in enumerate(names))
    out = agg.selectExpr(f"stack({len(names)}, {stack}) as (rule, failures)", "checked")
    return out.select("rule", "checked", F.col("failures").cast("bigint"), status(F.col("failures") == 0).alias("status"))


def country_code_consistency(institutions: DataFrame) -> DataFrame:
    """Countries recorded with more than one distinct two-letter code."""
    pairs = (
        institutions.filter(F.col("country").isNotNull() & F.col("alpha_two_code").isNotNull())
        .select("country", "alpha_two_code")
        .distinct()
    )
    per_country = pairs.groupBy("country").agg(
        F.count(F.lit(1)).alias("code_count"), F.sort_array(F.collect_list("alpha_two_code")).alias("codes")
    )
    return per_country.filter(F.col("code_count") > 1)


def state_required_check(spark: SparkSession, institutions: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Per listed country (also with no rows): rows and rows missing a state."""
    wanted = spark.createDataFrame([(c,) for c in countries], "country string")
    counts = (
        institutions.filter(F.col("country").isin(list(countries)))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("state_province").isNull()).alias("missing_state"))
    )
    j = wanted.join(counts, "country", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    missing = F.coalesce(F.col("missing_state"), F.lit(0)).cast("bigint")
    return j.select("country", rows.alias("rows"), missing.alias("missing_state"), status(missing == 0).alias("status"))


def expected_countries_check(spark: SparkSession, institutions: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Each expected country must appear exactly once among the country counts."""
    wanted = spark.createDataFrame([(c,) for c in expected], "country string")
    counts = country_counts(institutions.filter(F.col("country").isin(list(expected))))
    per = counts.groupBy("country").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("university_count").alias("university_count")
    )
    j = wanted.join(per, "country", "left")
    occ = F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint")
    return j.select(
        "country",
        occ.alias("occurrences"),
        F.coalesce(F.col("university_count"), F.lit(0)).cast("bigint").alias("university_count"),
        status(occ == 1).alias("status"),
    )


def institution_duplicates(institutions: DataFrame) -> DataFrame:
    """(name, country) groups with several rows, and whether they are exact copies.

    Exact copies collapse in a first aggregation over whole rows, so a hot
    group costs one row per distinct variant.
    """
    variants = institutions.groupBy(*[F.col(c) for c in institutions.columns]).agg(F.count(F.lit(1)).alias("__n"))
    per = variants.groupBy("name", "country").agg(
        F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("__variants")
    )
    return per.filter(F.col("copies") > 1).select(
        "name", "country", F.col("copies").cast("bigint"), (F.col("__variants") == 1).alias("exact_copies")
    )


def refresh_responses(
    responses: DataFrame,
    as_of: dt.datetime,
    ttl: dt.timedelta,
    fetch,
) -> DataFrame:
    """Reuse each URL's fresh stored response and fetch the others again.

    ``fetch`` takes a DataFrame of URLs and returns fetched responses (url,
    fetched_at, http_status, body), such as :func:`tessera.sources.http.fetch_json`.
    Returns one response per URL: the stored one when it is younger than
    ``ttl`` at ``as_of``, else the new fetch with its fetch time.
    """
    decisions = snapshot_refresh(responses, as_of, ttl)
    stored = responses.filter(usable_body(responses)).join(
        decisions.filter(F.col("action") == "reuse").select("url", F.col("last_good_at").alias("fetched_at")),
        ["url", "fetched_at"],
        "left_semi",
    )
    # Of usable responses fetched at the same time, the one with the highest id.
    reused = stored.groupBy("url", "fetched_at").agg(F.max_by(F.struct("http_status", "body"), "response_id").alias("r"))
    reused = reused.select("url", "fetched_at", "r.http_status", "r.body")
    fetched = fetch(decisions.filter(F.col("action") == "fetch").select("url"))
    return reused.unionByName(fetched.select("url", "fetched_at", "http_status", "body"))


def enrollment_restatements(enrollment: DataFrame) -> DataFrame:
    """(country, year) pairs reported more than once, with the spread of values."""
    return (
        enrollment.groupBy("country", "year")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("total_enrolled").alias("enrolled_low"),
            F.max("total_enrolled").alias("enrolled_high"),
            F.min("enrollment_rate").alias("rate_low"),
            F.max("enrollment_rate").alias("rate_high"),
        )
        .filter(F.col("versions") > 1)
    )


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Per URL: fetches, usable fetches, error statuses, latest fetch and latest usable fetch."""
    ok = usable_body(responses)
    return responses.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(ok).alias("usable_fetches"),
        F.count_if(F.col("http_status") >= 400).alias("error_fetches"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_usable_at"),
    )


def institutions_per_million(institutions: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Institutions per million inhabitants, by each country's latest known population."""
    latest = enrollment.filter("population > 0").groupBy("country").agg(
        F.max(F.struct("year", "population")).alias("latest")
    ).select("country", "latest.*")
    return latest.join(country_counts(institutions), "country", "left").select(
        "country", "year", "population",
        F.coalesce("university_count", F.lit(0)).alias("institution_count"),
        (F.coalesce("university_count", F.lit(0)) * 1000000 / F.col("population")).alias("per_million"),
    )


def directory_changes(responses: DataFrame) -> DataFrame:
    """Institutions (name and country) that appeared in or vanished from a URL between one good fetch and the next.

    Each good fetch is numbered within its URL. A pair present in one fetch is expected in the next, so full outer
    comparison of neighbouring fetches is one join on URL, number and pair.
    """
    good = responses.filter(usable_body(responses))
    order = Window.partitionBy("url").orderBy("fetched_at", "response_id")
    fetches = good.select("response_id", "url", "fetched_at", F.row_number().over(order).alias("turn"))
    records = institutions_from_responses(good).select("response_id", "name", "country").distinct()
    present = records.join(fetches.select("response_id", "url", "turn"), "response_id")
    now = present.select("url", "turn", "name", "country", F.lit(1).alias("side"))
    before = present.select("url", F.col("turn") + 1, "name", "country", F.lit(-1))
    changed = now.unionAll(before).groupBy("url", "turn", "name", "country").agg(F.sum("side").alias("side")).filter("side <> 0")
    return changed.join(fetches, ["url", "turn"]).select(
        "response_id", "name", "country", "url", "fetched_at", F.when(F.col("side") > 0, "added").otherwise("removed").alias("change")
    )
