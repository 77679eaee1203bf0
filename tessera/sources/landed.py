"""Declared schemas of the landed tables the jobs read.

Reading with a declared schema skips schema inference (no footer reads on the
driver), binds columns by name (a missing column is NULL, an extra one is
ignored) and keeps each column's type fixed whatever the files hold.
"""

from __future__ import annotations

LANDED_SCHEMAS = {
    "txn_lines": (
        "date string, order_number bigint, product_name string, sku_number string, quantity int, "
        "cost double, price double, store_key bigint, cust_key bigint, customer_name string, ingested_at timestamp"
    ),
    "store_details": (
        "store_key bigint, store_name string, store_region string, store_state string, store_city string, "
        "store_latitude double, store_longitude double"
    ),
    "product_catalog": "sku_number string, product_name string, product_type string, product_family string",
    "institutions": (
        "name string, country string, alpha_two_code string, state_province string, "
        "domains array<string>, web_pages array<string>"
    ),
    "enrollment_stats": "country string, year bigint, enrollment_rate double, total_enrolled bigint, population bigint",
    "directory_responses": "response_id bigint, url string, fetched_at timestamp, http_status int, body string",
    "company_docs": (
        "CompanyID string, CompanyInfo array<struct<Name: string, Customers: array<struct<Birth: string, "
        "Email: string, Name: string, Phone: string, `Place of Birth`: string, Role: string>>>>"
    ),
    "lookup_requests": "request_id bigint, requester string, requested_at timestamp, email_hash string, purpose string",
}
