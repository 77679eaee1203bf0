"""Directory queries over a folder of landed tables (``institutions``,
``enrollment_stats``, ``directory_responses``).

Default parameters: the top three countries, the requested countries UK,
France and China (UK meaning United Kingdom), enrollment for the year 2020.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera import sinks
from tessera.plans.directory import aliases
from tessera.plans.directory import core as D
from tessera.session import run_folder
from tessera.sources.tables import read_named, table_path

REQUESTED = ["UK", "France", "China", "Atlantis"]
JOB_REQUESTED = ["UK", "France", "China"]
ENROLLMENT_YEAR = 2020
FALLBACK_URL = "http://registry.example/search?country=France&page=1"
REFRESH_AS_OF = dt.datetime(2024, 3, 1)
REFRESH_TTL = dt.timedelta(hours=1)
SEARCH_COUNTRY = "france"
SEARCH_TEXT = "Univers"
STATE_COUNTRIES = ["United States", "Canada", "Australia", "India", "Brazil"]
EXPECTED_COUNTRIES = ["United States", "China", "India"]

RESPONSE_SCHEMA = "response_id bigint, url string, fetched_at timestamp, http_status int, body string"


def read_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions read by field name: missing fields NULL, extra ones ignored."""
    return _inst(spark, folder)


def _inst(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(D.INSTITUTION_SCHEMA).parquet(table_path(folder, "institutions"))


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "directory_responses")


def _enrollment(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "enrollment_stats")


def institutions_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Records parsed from every usable response; unusable 200 bodies are listed aside."""
    responses = _responses(spark, folder)
    sinks.write_parquet(D.rejected_responses(responses), f"{run_folder(spark, 'rejected-responses')}/rejected")
    return D.institutions_from_responses(responses)


def directory_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The France URL's latest records, or the stored institutions when that fetch is unusable."""
    from pyspark.errors import AnalysisException

    try:
        snapshot = _inst(spark, folder)
    except AnalysisException:
        snapshot = None
    return D.with_fallback(_responses(spark, folder), snapshot, FALLBACK_URL)


def directory_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: the latest usable stored fetch and whether to reuse it or fetch again."""
    return D.snapshot_refresh(_responses(spark, folder), REFRESH_AS_OF, REFRESH_TTL)


def institutions_without_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The institution records without the domains column."""
    return D.drop_domains(_inst(spark, folder))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The three countries with the most institution rows."""
    return D.top_countries(_inst(spark, folder), 3)


def count_requested(spark: SparkSession, folder: str) -> DataFrame:
    """Institution rows per requested country, through display-name aliases, 0 when absent."""
    return D.count_requested(spark, _inst(spark, folder), REQUESTED)


def directory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows, distinct countries and the ten largest countries."""
    return D.directory_summary(_inst(spark, folder), 10)


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty distinct country and code pairs in country order."""
    return D.country_codes(_inst(spark, folder), 20)


def enrollment_for_top(spark: SparkSession, folder: str) -> DataFrame:
    """2020 enrollment of the three largest countries, with the enrolled share."""
    return D.enrollment_for_top(_inst(spark, folder), _enrollment(spark, folder), ENROLLMENT_YEAR, 3)


def highest_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """The country with the most enrolled students in 2020."""
    return D.highest_enrollment(_enrollment(spark, folder), ENROLLMENT_YEAR)


def country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Every country's institution rows and percentage of all rows."""
    return D.country_share(_inst(spark, folder))


def institution_search(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions of France, ignoring case, whose name contains 'Univers'."""
    return D.institution_search(_inst(spark, folder), SEARCH_COUNTRY, SEARCH_TEXT)


def institution_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per home page with its position and an http flag."""
    return D.institution_web_pages(_inst(spark, folder))


def directory_format_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Institution rows failing each format rule."""
    return D.directory_format_checks(_inst(spark, folder))


def country_code_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Countries recorded with more than one two-letter code."""
    return D.country_code_consistency(_inst(spark, folder))


def state_required_check(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions of countries that need a state but lack one."""
    return D.state_required_check(spark, _inst(spark, folder), STATE_COUNTRIES)


def expected_countries_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each expected country appears once among the country counts."""
    return D.expected_countries_check(spark, _inst(spark, folder), EXPECTED_COUNTRIES)


def institution_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """(name, country) groups with several rows, and whether they are exact copies."""
    return D.institution_duplicates(_inst(spark, folder))


def enrollment_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment country-years reported more than once, with the spread of values."""
    return D.enrollment_restatements(_enrollment(spark, folder))


def response_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: fetches, usable fetches, error statuses and latest fetch times."""
    return D.response_status_summary(_responses(spark, folder))


def institutions_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Institution records with defaults in place of NULL."""
    return D.institutions_filled(_inst(spark, folder))


def institutions_relational(spark: SparkSession, folder: str) -> DataFrame:
    """Institution records with list columns as JSON text."""
    return D.institutions_relational(_inst(spark, folder))


RELATIONAL_SCHEMA = (
    "name string, country string, alpha_two_code string, state_province string, "
    "domains_json string, web_pages_json string"
)


def institutions_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Records with lists as JSON text, written as CSV with a header and read back."""
    out = f"{run_folder(spark, 'institutions-csv')}/institutions"
    sinks.write_csv(D.institutions_relational(_inst(spark, folder)), out)
    return sinks.read_csv(spark, out, RELATIONAL_SCHEMA)


INSERT_COLUMNS = ["name", "country", "alpha_two_code", "state_province", "web_pages"]


def institutions_sql_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """A create statement and one insert per record, written as text files."""
    out = f"{run_folder(spark, 'institutions-sql')}/universities"
    return sinks.export_sql_inserts(spark, _inst(spark, folder), "universities", INSERT_COLUMNS, out)


def archive_raw_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched response kept as landed, as JSON lines, read back from the archive."""
    out = f"{run_folder(spark, 'response-archive')}/responses"
    sinks.write_json_lines(_responses(spark, folder), out)
    return sinks.read_json_lines(spark, out, RESPONSE_SCHEMA)


def embedded_database(spark: SparkSession, name: str) -> sinks.JdbcTarget:
    """An in-memory Derby database inside this Spark process (no server)."""
    return sinks.JdbcTarget(
        url=f"jdbc:derby:memory:{name};create=true",
        properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
    )


def publish_to_database(
    spark: SparkSession, results: dict[str, DataFrame], target: sinks.JdbcTarget, parquet_root: str
) -> DataFrame:
    """Write each result as Parquet and into a database table, then verify counts.

    Each result is computed once: it is written as Parquet first, and the
    database copy is loaded from that file. A failed write raises.
    """

    def publish(table: str, df: DataFrame) -> tuple[str, int, int, str]:
        path = f"{parquet_root}/{table}"
        written = sinks.observed_write(df, lambda d: sinks.write_parquet(d, path))
        sinks.write_jdbc(spark.read.parquet(path), target, table)
        return sinks.verification_row(table, written, sinks.read_jdbc(spark, target, table).count())

    rows = sinks.run_together(*[lambda t=table, d=df: publish(t, d) for table, df in results.items()])
    return spark.createDataFrame(rows, "table_name string, written bigint, read_back bigint, status string")


def directory_jdbc_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Top countries and requested counts written to database tables and verified."""
    inst = _inst(spark, folder)
    run = run_folder(spark, "directory-jdbc")
    target = embedded_database(spark, "directory_" + run.rsplit("-", 1)[-1])
    results = {
        "top_3_countries_universities": D.top_countries(inst, 3),
        "uk_france_china_universities": D.count_requested(spark, inst, JOB_REQUESTED),
    }
    return publish_to_database(spark, results, target, f"{run}/parquet")


def run_directory_job(spark: SparkSession, institutions: DataFrame, out: str, target: sinks.JdbcTarget) -> DataFrame:
    """The whole directory run; returns the ranked top three countries.

    Keeps the landed records as JSON before cleaning, drops the domains
    column, ranks countries, counts the requested countries, writes CSV and
    Parquet copies and database tables (verifying counts), and writes the
    directory summary.
    """
    sinks.write_json_lines(institutions, f"{out}/raw_records")
    landed = spark.read.schema(D.INSTITUTION_SCHEMA).json(f"{out}/raw_records")
    cleaned = D.drop_domains(landed)
    top = D.ranked_top_countries(cleaned, 3)
    requested = D.count_requested(spark, cleaned, JOB_REQUESTED)
    report = publish_to_database(
        spark,
        {"top_3_countries_universities": top, "uk_france_china_universities": requested},
        target,
        f"{out}/parquet",
    )
    sinks.write_csv(spark.read.parquet(f"{out}/parquet/top_3_countries_universities"), f"{out}/csv/top_countries", files=1)
    sinks.write_csv(spark.read.parquet(f"{out}/parquet/uk_france_china_universities"), f"{out}/csv/requested", files=1)
    sinks.write_parquet(report, f"{out}/publish_report", files=1)
    sinks.write_parquet(D.directory_summary(cleaned, 10), f"{out}/summary", files=1)
    failed = [r for r in report.collect() if r["status"] != "PASS"]
    if failed:
        raise RuntimeError(f"row counts differ after publishing: {failed}")
    return spark.read.parquet(f"{out}/parquet/top_3_countries_universities").orderBy("rank")


def directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole directory run into a fresh run folder; returns the ranked top countries."""
    run = run_folder(spark, "directory-job")
    target = embedded_database(spark, "directory_job_" + run.rsplit("-", 1)[-1])
    return run_directory_job(spark, _inst(spark, folder), run, target)



def institutions_per_million(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions per million inhabitants of each country."""
    return D.institutions_per_million(read_named(spark, folder, "institutions"), read_named(spark, folder, "enrollment_stats"))


def directory_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions added to or removed from each URL's answers over time."""
    return D.directory_changes(read_named(spark, folder, "directory_responses"))


def name_alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Countries that institution country names without enrollment figures may mean; names without any are written beside."""
    institutions, enrollment = read_named(spark, folder, "institutions"), read_named(spark, folder, "enrollment_stats")
    out = run_folder(spark, "name-aliases")
    sinks.write_parquet(aliases.alias_candidates(institutions, enrollment), f"{out}/candidates")
    found = spark.read.parquet(f"{out}/candidates")
    sinks.write_parquet(aliases.unexplained_aliases(institutions, enrollment, found), f"{out}/unexplained")
    return found
