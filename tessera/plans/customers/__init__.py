"""Customer job: nested documents to a secure table and a restricted email reference."""
