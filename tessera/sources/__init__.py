"""Reading landed data: Parquet tables, typed CSV, nested and embedded JSON, HTTP and JDBC."""
