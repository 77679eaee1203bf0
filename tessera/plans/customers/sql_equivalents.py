"""DuckDB statements stating what each customer query returns.

Queries whose ids are open (the secure and enriched tables) have no
statement here; their tests compare every other column.
"""

from tessera.plans.sql_text import iso_date, ratio, utc_wall_time

FLAT = """
WITH e AS (SELECT CompanyID AS company_id, unnest(CompanyInfo) AS entry FROM company_docs),
c AS (SELECT company_id, struct_extract(entry, 'Name') AS company_name,
             unnest(struct_extract(entry, 'Customers')) AS c FROM e)
SELECT company_id, company_name, struct_extract(c, 'Name') AS customer_name,
       struct_extract(c, 'Email') AS email, struct_extract(c, 'Birth') AS date_of_birth,
       struct_extract(c, 'Place of Birth') AS place_of_birth, struct_extract(c, 'Phone') AS phone_number,
       struct_extract(c, 'Role') AS role
FROM c
"""

FLATTEN_CUSTOMERS_SQL = FLAT

DOMAIN = "(CASE WHEN email IS NULL THEN NULL WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) ELSE '' END)"
MASK = f"('*******@' || {DOMAIN})"
AGE = f"CAST(floor(date_diff('day', {iso_date('date_of_birth')}, DATE '2025-01-01') / 365.25) AS BIGINT)"

PROTECT_EMAILS_SQL = f"""
WITH f AS ({FLAT})
SELECT company_id, customer_name, email, {DOMAIN} AS email_domain, {MASK} AS email_masked,
       sha256(email) AS email_sha256, md5(email) AS email_md5
FROM f
"""

SECURE_WITHOUT_ID_SQL = f"""
WITH f AS ({FLAT})
SELECT company_id, company_name, customer_name, {MASK} AS email, sha256(email) AS email_sha256,
       {iso_date('date_of_birth')} AS date_of_birth, {AGE} AS age, place_of_birth, phone_number, role,
       TIMESTAMP '2025-01-01 00:00:00' AS load_timestamp
FROM f
"""

EMAIL_REFERENCE_SQL = f"""
WITH f AS (SELECT DISTINCT email FROM ({FLAT}))
SELECT sha256(email) AS email_hash, email AS original_email, {MASK} AS email_masked,
       {DOMAIN} AS email_domain, TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM f
"""

LOOKUP_BY_HASH_SQL = f"""
WITH f AS (SELECT DISTINCT email FROM ({FLAT}) WHERE email IS NOT NULL)
SELECT sha256(email) AS email_hash, email AS original_email FROM f
WHERE sha256(email) IN (SELECT email_hash FROM lookup_requests WHERE email_hash IS NOT NULL)
"""

_AUDIT_OUTCOMES = f"""
WITH k AS (SELECT DISTINCT sha256(email) AS h FROM ({FLAT}) WHERE email IS NOT NULL)
SELECT request_id, CASE WHEN email_hash IS NULL OR NOT regexp_full_match(email_hash, '[0-9a-f]{{64}}') THEN 'invalid'
            WHEN email_hash IN (SELECT h FROM k) THEN 'found' ELSE 'not_found' END AS outcome
FROM lookup_requests
"""

AUDIT_LOOKUPS_SQL = utc_wall_time(
    f"""
WITH k AS (SELECT DISTINCT sha256(email) AS h FROM ({FLAT}) WHERE email IS NOT NULL)
SELECT request_id, requester, requested_at, email_hash,
       CASE WHEN email_hash IS NULL OR NOT regexp_full_match(email_hash, '[0-9a-f]{{64}}') THEN 'invalid'
            WHEN email_hash IN (SELECT h FROM k) THEN 'found' ELSE 'not_found' END AS outcome
FROM lookup_requests
""",
    ['requested_at'],
)

APPLY_RETENTION_SQL = utc_wall_time(
    """
SELECT * FROM lookup_requests
WHERE requested_at >= TIMESTAMPTZ '2024-10-02 00:00:00+00' AND requested_at <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
""",
    ['requested_at'],
)

CUSTOMERS_BY_ROLE_SQL = f"SELECT role, CAST(count(*) AS BIGINT) AS customer_count FROM ({FLAT}) GROUP BY role"

DOMAIN_DISTRIBUTION_SQL = f"""
WITH f AS (SELECT {DOMAIN} AS domain FROM ({FLAT}))
SELECT domain, CAST(count(*) AS BIGINT) AS customer_count,
       {ratio('count(*) * 100', '(SELECT count(*) FROM f)')} AS percentage
FROM f GROUP BY domain
"""

AGE_STATISTICS_SQL = f"""
WITH f AS (SELECT {AGE} AS age FROM ({FLAT}))
SELECT CAST(count(*) AS BIGINT) AS total_customers, min(age) AS min_age, max(age) AS max_age,
       CAST(avg(age) AS DOUBLE) AS avg_age
FROM f
"""

ROLE_DEMOGRAPHICS_SQL = f"""
WITH f AS (SELECT role, {iso_date('date_of_birth')} AS dob, {AGE} AS age FROM ({FLAT}))
SELECT role, CAST(count(*) AS BIGINT) AS customer_count, CAST(avg(age) AS DOUBLE) AS avg_age,
       min(dob) AS oldest_dob, max(dob) AS youngest_dob
FROM f GROUP BY role
"""

AGE_DISTRIBUTION_SQL = f"""
WITH f AS (SELECT {AGE} AS age FROM ({FLAT}))
SELECT CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 30 THEN 'Under 30'
            WHEN age <= 50 THEN '30-50' ELSE 'Over 50' END AS age_group,
       CAST(count(*) AS BIGINT) AS customer_count
FROM f GROUP BY 1
"""

CUSTOMER_COMPANY_SUMMARY_SQL = f"""
SELECT company_id, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(DISTINCT company_name) AS BIGINT) AS company_names,
       CAST(count(DISTINCT email) AS BIGINT) AS distinct_emails,
       CAST(count(*) FILTER (WHERE email IS NULL OR strpos(email, '@') = 0) AS BIGINT) AS unusable_emails
FROM ({FLAT}) GROUP BY company_id
"""

REQUESTER_ACTIVITY_SQL = utc_wall_time(
    f"""
WITH k AS (SELECT DISTINCT sha256(email) AS h FROM ({FLAT}) WHERE email IS NOT NULL)
SELECT requester, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT email_hash) AS BIGINT) AS distinct_hashes,
       CAST(count(*) FILTER (WHERE email_hash IN (SELECT h FROM k)) AS BIGINT) AS found,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM lookup_requests GROUP BY requester
""",
    ['first_at', 'last_at'],
)

_MASKED = "regexp_full_match(email, '(?s)\\*+@.+\\..+')"

CUSTOMER_VALIDATION_REPORT_SQL = f"""
WITH s AS ({SECURE_WITHOUT_ID_SQL}),
a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE customer_name IS NULL) + count(*) FILTER (WHERE email IS NULL)
           + count(*) FILTER (WHERE email_sha256 IS NULL) AS nulls,
         count(*) FILTER (WHERE coalesce({_MASKED}, false)) AS masked,
         count(DISTINCT email_sha256) + max(CASE WHEN email_sha256 IS NULL THEN 1 ELSE 0 END) AS hashes
  FROM s)
SELECT 'row_count' AS check_name, CAST(n AS BIGINT) AS observed,
       CAST((SELECT count(*) FROM company_docs) AS BIGINT) AS reference,
       CASE WHEN n > 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM a
UNION ALL SELECT 'null_check', CAST(nulls AS BIGINT), CAST(n AS BIGINT), CASE WHEN nulls = 0 THEN 'PASS' ELSE 'FAIL' END FROM a
UNION ALL SELECT 'email_masking', CAST(masked AS BIGINT), CAST(n AS BIGINT), CASE WHEN masked = n THEN 'PASS' ELSE 'FAIL' END FROM a
UNION ALL SELECT 'hash_uniqueness', CAST(coalesce(hashes, 0) AS BIGINT), CAST(n AS BIGINT),
       CASE WHEN coalesce(hashes, 0) = n THEN 'PASS' ELSE 'WARNING' END FROM a
"""

EMAIL_FORMAT_CHECK_SQL = f"""
WITH a AS (
  SELECT CAST(count(*) AS BIGINT) AS checked,
         CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_emails,
         CAST(count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '(?s)[^@]+@[^@]+\\.[^@]+')) AS BIGINT) AS malformed
  FROM ({FLAT}))
SELECT *, CASE WHEN malformed = 0 AND null_emails = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM a
"""

MASKING_CHECK_SQL = f"""
WITH f AS (SELECT {MASK} AS email FROM ({FLAT})),
a AS (SELECT CAST(count(*) AS BIGINT) AS total,
             CAST(count(*) FILTER (WHERE coalesce({_MASKED}, false)) AS BIGINT) AS properly_masked FROM f)
SELECT *, CASE WHEN properly_masked = total THEN 'PASS' ELSE 'FAIL' END AS status FROM a
"""

_TEXT = ["company_id", "company_name", "customer_name", "email", "email_sha256", "place_of_birth", "phone_number", "role"]

PLAINTEXT_CHECK_SQL = (
    f"WITH s AS ({SECURE_WITHOUT_ID_SQL}), r AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE strpos({c}, '@') > 0 AND NOT starts_with({c}, '*')) AS BIGINT) AS flagged FROM s"
        for c in _TEXT
    )
    + ") SELECT column_name, flagged, CASE WHEN flagged = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM r"
)

HASH_SHAPE_CHECK_SQL = f"""
WITH f AS (SELECT sha256(email) AS s, md5(email) AS m FROM ({FLAT})),
r AS (
  SELECT 'email_sha256' AS hash_column, 64 AS expected_length, count(s) AS checked,
         count(*) FILTER (WHERE s IS NOT NULL AND NOT regexp_full_match(s, '[0-9a-f]{{64}}')) AS bad,
         count(*) FILTER (WHERE s IS NULL) AS nulls FROM f
  UNION ALL
  SELECT 'email_md5', 32, count(m), count(*) FILTER (WHERE m IS NOT NULL AND NOT regexp_full_match(m, '[0-9a-f]{{32}}')),
         count(*) FILTER (WHERE m IS NULL) FROM f)
SELECT hash_column, CAST(expected_length AS INTEGER) AS expected_length, CAST(checked AS BIGINT) AS checked,
       CAST(bad AS BIGINT) AS bad, CAST(nulls AS BIGINT) AS nulls,
       CASE WHEN bad = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM r
"""

AGE_RANGE_CHECK_SQL = f"""
WITH f AS (SELECT {AGE} AS age FROM ({FLAT})),
a AS (SELECT CAST(count(*) AS BIGINT) AS checked,
             CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT (age > 20 AND age < 100)) AS BIGINT) AS out_of_range,
             CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_ages FROM f)
SELECT *, CASE WHEN out_of_range = 0 AND null_ages = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM a
"""

REPEATED_EMAIL_HASHES_SQL = f"""
SELECT sha256(email) AS email_sha256, CAST(count(*) AS BIGINT) AS copies
FROM ({FLAT}) GROUP BY 1 HAVING count(*) > 1
"""

CUSTOMER_ROW_COUNT_CHECK_SQL = f"""
WITH a AS (SELECT CAST((SELECT count(*) FROM company_docs) AS BIGINT) AS before,
                  CAST((SELECT count(*) FROM ({FLAT})) AS BIGINT) AS after)
SELECT *, CASE WHEN after >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM a
"""

KEYED_ID_KEYS_SQL = f"SELECT company_id, customer_name, email FROM ({FLAT})"

LOOKUP_OUTCOMES_BY_PURPOSE_SQL = f"""
WITH a AS ({_AUDIT_OUTCOMES})
SELECT r.purpose, a.outcome, CAST(count(*) AS BIGINT) AS lookups
FROM a JOIN lookup_requests r USING (request_id) GROUP BY r.purpose, a.outcome
"""

# The audit log after the last monthly run: requests of the 90 days before the month after the last request.
ACCESS_LOG_SQL = utc_wall_time(
    f"""
WITH k AS (SELECT DISTINCT sha256(email) AS h FROM ({FLAT}) WHERE email IS NOT NULL),
     r AS (SELECT *, timezone('UTC', requested_at) AS asked FROM lookup_requests),
     e AS (SELECT date_trunc('month', max(asked)) + INTERVAL 1 MONTH - INTERVAL 90 DAY AS oldest FROM r)
SELECT request_id, date_trunc('month', asked)::DATE AS run_month, requester, requested_at, email_hash, purpose,
       CASE WHEN email_hash IS NULL OR NOT regexp_full_match(email_hash, '[0-9a-f]{{64}}') THEN 'invalid'
            WHEN email_hash IN (SELECT h FROM k) THEN 'found' ELSE 'not_found' END AS outcome
FROM r, e WHERE asked >= oldest
""",
    ["requested_at"],
)

ERASURE_REPORT_SQL = f"""
WITH f AS (SELECT company_id, email, lower(trim(email, ' ')) AS address FROM ({FLAT})),
r AS (SELECT request_id, email_hash FROM lookup_requests WHERE purpose = 'marketing opt-out'),
named AS (SELECT DISTINCT r.request_id, f.address FROM r JOIN f ON sha256(f.email) = r.email_hash WHERE f.address <> '')
SELECT r.request_id, r.email_hash, count(f.address) AS records_erased, count(DISTINCT f.company_id) AS companies
FROM r LEFT JOIN named USING (request_id) LEFT JOIN f ON f.address = named.address
GROUP BY r.request_id, r.email_hash
"""


def _published_levels(least: int) -> str:
    """Levels 1 to 7 of ever less detail; each starts from the customers that the one before left unpublished."""
    kept = {  # level: birth, place_of_birth, company_id and role as shown there
        1: ("day", "place_of_birth", "company_id", "role"),
        2: ("day[:4]", "place_of_birth", "company_id", "role"),
        3: ("day[:3] || '0s'", "place_of_birth", "company_id", "role"),
        4: ("day[:3] || '0s'", "NULL", "company_id", "role"),
        5: ("day[:3] || '0s'", "NULL", "NULL", "role"),
        6: ("day[:3] || '0s'", "NULL", "NULL", "NULL"),
        7: ("NULL", "NULL", "NULL", "NULL"),
    }
    steps, shown = [], []
    for level, values in kept.items():
        keys = ", ".join(f"CAST({v} AS VARCHAR)" for v in values)
        steps.append(f"g{level} AS (SELECT *, count(*) OVER (PARTITION BY {keys}) AS size FROM r{level - 1})")
        steps.append(f"r{level} AS (SELECT * EXCLUDE size FROM g{level} WHERE size < {least})")
        names = [f"CAST({v} AS VARCHAR) AS {n}" for v, n in zip(values, ("birth", "place_of_birth", "company_id", "role"))]
        shown.append(
            f"SELECT {level} AS level, {names[2]}, {names[0]}, {names[1]}, {names[3]}, count(*) AS customers "
            f"FROM g{level} WHERE size >= {least} GROUP BY {keys}"
        )
    people = f"""
p AS (SELECT DISTINCT * EXCLUDE company_name FROM ({FLAT})),
r0 AS (SELECT company_id, place_of_birth, role, CAST({iso_date('date_of_birth')} AS VARCHAR) AS day FROM p)"""
    return f"WITH {people}, {', '.join(steps)} {' UNION ALL '.join(shown)}"


ANONYMIZED_CUSTOMERS_SQL = _published_levels(5)
