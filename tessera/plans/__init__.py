"""The three jobs (retail, directory, customers) as queries over landed tables."""
