"""Retail job: typed sales lines, product and region rankings, quality checks."""
