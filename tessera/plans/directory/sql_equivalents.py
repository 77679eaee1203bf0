"""DuckDB statements stating what each directory query returns.

They run over the landed tables registered as views under their own names
(``institutions``, ``enrollment_stats``, ``directory_responses``).
"""

from tessera.plans.sql_text import ratio, utc_wall_time

# A 200 response whose body is one complete JSON array.
USABLE = (
    "(http_status = 200 AND coalesce(CASE WHEN json_valid(body) "
    "THEN json_type(CAST(body AS JSON)) = 'ARRAY' END, false))"
)
ELEMENT = (
    """'[{"name":"VARCHAR","country":"VARCHAR","alpha_two_code":"VARCHAR","state-province":"VARCHAR","""
    """"domains":["VARCHAR"],"web_pages":["VARCHAR"]}]'"""
)
FIELDS = (
    "struct_extract(r, 'name') AS name, struct_extract(r, 'country') AS country, "
    "struct_extract(r, 'alpha_two_code') AS alpha_two_code, struct_extract(r, 'state-province') AS state_province, "
    "struct_extract(r, 'domains') AS domains, struct_extract(r, 'web_pages') AS web_pages"
)

INSTITUTIONS_FROM_RESPONSES_SQL = utc_wall_time(
    f"""
WITH ok AS (SELECT response_id, url, fetched_at, body FROM directory_responses WHERE {USABLE}),
e AS (SELECT response_id, url, fetched_at, unnest(from_json(body, {ELEMENT})) AS r FROM ok)
SELECT response_id, url, fetched_at, {FIELDS} FROM e
""",
    ['fetched_at'],
)

DIRECTORY_WITH_FALLBACK_SQL = f"""
WITH l AS (SELECT * FROM directory_responses
           WHERE url = 'http://registry.example/search?country=France&page=1'
           ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
ok AS (SELECT count(*) > 0 AS ok FROM l WHERE {USABLE}),
p AS (SELECT unnest(from_json(body, {ELEMENT})) AS r FROM l WHERE {USABLE})
SELECT {FIELDS}, 'primary' AS source FROM p
UNION ALL
SELECT name, country, alpha_two_code, state_province, domains, web_pages, 'snapshot'
FROM institutions WHERE NOT (SELECT ok FROM ok)
"""

DIRECTORY_SNAPSHOT_REFRESH_SQL = utc_wall_time(
    f"""
WITH g AS (
  SELECT url, max(fetched_at) FILTER (WHERE {USABLE} AND fetched_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00') AS last_good_at
  FROM directory_responses GROUP BY url)
SELECT url, last_good_at,
       CASE WHEN last_good_at > TIMESTAMPTZ '2024-02-29 23:00:00+00' THEN 'reuse' ELSE 'fetch' END AS action
FROM g
""",
    ['last_good_at'],
)

INSTITUTIONS_WITHOUT_DOMAINS_SQL = "SELECT name, country, alpha_two_code, state_province, web_pages FROM institutions"

TOP_COUNTRIES_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS university_count FROM institutions
GROUP BY country ORDER BY university_count DESC, country ASC NULLS FIRST LIMIT 3
"""

COUNT_REQUESTED_SQL = """
WITH r(country, actual_country_name) AS (
  VALUES ('UK', 'United Kingdom'), ('France', 'France'), ('China', 'China'), ('Atlantis', 'Atlantis'))
SELECT r.country, r.actual_country_name,
       CAST((SELECT count(*) FROM institutions i WHERE i.country = r.actual_country_name) AS BIGINT) AS university_count
FROM r
"""

DIRECTORY_SUMMARY_SQL = """
WITH g AS (SELECT country, count(*) AS n FROM institutions GROUP BY country),
t AS (SELECT country, n, row_number() OVER (ORDER BY n DESC, country ASC NULLS FIRST) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, country, CAST(n AS BIGINT) AS country_count,
       CAST((SELECT count(*) FROM institutions) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM g) AS BIGINT) AS distinct_countries
FROM t WHERE rank <= 10
"""

COUNTRY_CODES_SQL = """
SELECT DISTINCT country, alpha_two_code FROM institutions
ORDER BY country ASC NULLS FIRST, alpha_two_code ASC NULLS FIRST LIMIT 20
"""

ENROLLMENT_FOR_TOP_SQL = f"""
WITH top AS (SELECT country FROM institutions GROUP BY country
             ORDER BY count(*) DESC, country ASC NULLS FIRST LIMIT 3)
SELECT country, year, enrollment_rate, total_enrolled, population,
       {ratio('total_enrolled * 100', 'population')} AS enrolled_share_pct
FROM enrollment_stats WHERE year = 2020 AND country IN (SELECT country FROM top)
"""

HIGHEST_ENROLLMENT_SQL = """
SELECT country, year, total_enrolled, enrollment_rate FROM enrollment_stats
WHERE year = 2020 AND total_enrolled IS NOT NULL
ORDER BY total_enrolled DESC, country ASC, enrollment_rate DESC NULLS LAST LIMIT 1
"""

COUNTRY_SHARE_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS university_count,
       {ratio('count(*) * 100', '(SELECT count(*) FROM institutions)')} AS pct
FROM institutions GROUP BY country
"""

INSTITUTION_SEARCH_SQL = """
SELECT name, country, state_province, web_pages FROM institutions
WHERE lower(country) = 'france' AND strpos(name, 'Univers') > 0
"""

INSTITUTION_WEB_PAGES_SQL = """
WITH p AS (SELECT name, country, web_pages, unnest(generate_series(1, len(web_pages))) AS i FROM institutions)
SELECT name, country, CAST(i - 1 AS INTEGER) AS position, web_pages[i] AS web_page,
       starts_with(web_pages[i], 'http') AS is_http
FROM p
"""

DIRECTORY_FORMAT_CHECKS_SQL = """
WITH r AS (
  SELECT 'code_length' AS rule, count(*) FILTER (WHERE alpha_two_code IS NULL OR length(alpha_two_code) <> 2) AS f FROM institutions
  UNION ALL SELECT 'blank_name', count(*) FILTER (WHERE name IS NULL OR trim(name, ' ') = '') FROM institutions
  UNION ALL SELECT 'empty_web_pages', count(*) FILTER (WHERE web_pages IS NULL OR len(web_pages) = 0) FROM institutions
  UNION ALL SELECT 'empty_domains', count(*) FILTER (WHERE domains IS NULL OR len(domains) = 0) FROM institutions
  UNION ALL SELECT 'first_page_not_http', count(*) FILTER (WHERE web_pages[1] IS NOT NULL AND NOT starts_with(web_pages[1], 'http')) FROM institutions)
SELECT rule, CAST((SELECT count(*) FROM institutions) AS BIGINT) AS checked, CAST(f AS BIGINT) AS failures,
       CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM r
"""

COUNTRY_CODE_CONSISTENCY_SQL = """
WITH p AS (SELECT DISTINCT country, alpha_two_code FROM institutions
           WHERE country IS NOT NULL AND alpha_two_code IS NOT NULL)
SELECT country, CAST(count(*) AS BIGINT) AS code_count, list_sort(list(alpha_two_code)) AS codes
FROM p GROUP BY country HAVING count(*) > 1
"""

STATE_REQUIRED_CHECK_SQL = """
WITH c(country) AS (VALUES ('United States'), ('Canada'), ('Australia'), ('India'), ('Brazil')),
a AS (SELECT c.country,
             CAST(count(i.country) AS BIGINT) AS rows,
             CAST(count(i.country) FILTER (WHERE i.state_province IS NULL) AS BIGINT) AS missing_state
      FROM c LEFT JOIN institutions i ON i.country = c.country GROUP BY c.country)
SELECT country, rows, missing_state, CASE WHEN missing_state = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM a
"""

EXPECTED_COUNTRIES_CHECK_SQL = """
WITH e(country) AS (VALUES ('United States'), ('China'), ('India')),
g AS (SELECT country, count(*) AS n FROM institutions GROUP BY country),
a AS (SELECT e.country, count(g.country) AS occurrences, coalesce(sum(g.n), 0) AS university_count
      FROM e LEFT JOIN g ON g.country = e.country GROUP BY e.country)
SELECT country, CAST(occurrences AS BIGINT) AS occurrences, CAST(university_count AS BIGINT) AS university_count,
       CASE WHEN occurrences = 1 THEN 'PASS' ELSE 'FAIL' END AS status
FROM a
"""

INSTITUTION_DUPLICATES_SQL = """
SELECT name, country, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (name, country, alpha_two_code, state_province, domains, web_pages)) = 1 AS exact_copies
FROM institutions GROUP BY name, country HAVING count(*) > 1
"""

INSTITUTIONS_FILLED_SQL = """
SELECT coalesce(name, '') AS name, coalesce(country, '') AS country, coalesce(alpha_two_code, '') AS alpha_two_code,
       coalesce(state_province, '') AS state_province, coalesce(domains, []::VARCHAR[]) AS domains,
       coalesce(web_pages, []::VARCHAR[]) AS web_pages
FROM institutions
"""

INSTITUTIONS_RELATIONAL_SQL = """
SELECT name, country, alpha_two_code, state_province,
       CAST(to_json(domains) AS VARCHAR) AS domains_json, CAST(to_json(web_pages) AS VARCHAR) AS web_pages_json
FROM institutions
"""

INSTITUTIONS_CSV_ROUNDTRIP_SQL = INSTITUTIONS_RELATIONAL_SQL


def _literal(col: str, json: bool = False) -> str:
    value = f"CAST(to_json({col}) AS VARCHAR)" if json else col
    return f"coalesce('''' || replace({value}, '''', '''''') || '''', 'NULL')"


INSTITUTIONS_SQL_INSERTS_SQL = (
    "SELECT 'CREATE TABLE universities (name TEXT, country TEXT, alpha_two_code TEXT, "
    "state_province TEXT, web_pages TEXT);' AS statement "
    "UNION ALL SELECT 'INSERT INTO universities (name, country, alpha_two_code, state_province, web_pages) VALUES (' || "
    + " || ', ' || ".join(
        [_literal("name"), _literal("country"), _literal("alpha_two_code"), _literal("state_province"),
         _literal("web_pages", json=True)]
    )
    + " || ');' FROM institutions"
)

ARCHIVE_RAW_RESPONSES_SQL = utc_wall_time(
    "SELECT response_id, url, fetched_at, http_status, body FROM directory_responses",
    ['fetched_at'],
)

DIRECTORY_JOB_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country ASC NULLS FIRST) AS INTEGER) AS rank,
       country, CAST(count(*) AS BIGINT) AS university_count
FROM institutions GROUP BY country ORDER BY rank LIMIT 3
"""

DIRECTORY_JDBC_PUBLISH_SQL = """
SELECT 'top_3_countries_universities' AS table_name,
       CAST(least(3, (SELECT count(DISTINCT coalesce(country, chr(0))) FROM institutions)) AS BIGINT) AS written,
       CAST(least(3, (SELECT count(DISTINCT coalesce(country, chr(0))) FROM institutions)) AS BIGINT) AS read_back,
       'PASS' AS status
UNION ALL SELECT 'uk_france_china_universities', 3, 3, 'PASS'
"""

ENROLLMENT_RESTATEMENTS_SQL = """
SELECT country, year, CAST(count(*) AS BIGINT) AS versions, min(total_enrolled) AS enrolled_low,
       max(total_enrolled) AS enrolled_high, min(enrollment_rate) AS rate_low, max(enrollment_rate) AS rate_high
FROM enrollment_stats GROUP BY country, year HAVING count(*) > 1
"""

RESPONSE_STATUS_SUMMARY_SQL = utc_wall_time(
    f"""
SELECT url, CAST(count(*) AS BIGINT) AS fetches, CAST(count(*) FILTER (WHERE {USABLE}) AS BIGINT) AS usable_fetches,
       CAST(count(*) FILTER (WHERE http_status >= 400) AS BIGINT) AS error_fetches,
       max(fetched_at) AS last_fetched_at, max(fetched_at) FILTER (WHERE {USABLE}) AS last_usable_at
FROM directory_responses GROUP BY url
""",
    ['last_fetched_at', 'last_usable_at'],
)

INSTITUTIONS_PER_MILLION_SQL = """WITH latest AS (
    SELECT country, year, max(population) AS population FROM enrollment_stats WHERE population > 0
    GROUP BY country, year QUALIFY year = max(year) OVER (PARTITION BY country)
), counts AS (SELECT country, count(*) AS n FROM institutions GROUP BY 1)
SELECT country, year, population, coalesce(n, 0) AS institution_count, coalesce(n, 0) * 1000000 / population AS per_million
FROM latest LEFT JOIN counts USING (country)"""
