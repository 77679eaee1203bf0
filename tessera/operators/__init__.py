"""DataFrame-to-DataFrame operators: relational building blocks and data-quality checks."""
