"""Directory job: API responses to institution records, country rankings and checks."""
