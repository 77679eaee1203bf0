"""tessera: Spark-native jobs that turn landed retail, directory and customer data
into validated, queryable tables.

Subpackages:

- ``functions``: column expressions (parsing, money, masking, hashing, arrays)
- ``operators``: DataFrame operators (relational building blocks, quality checks)
- ``sources`` and ``sinks``: reading and publishing files, tables, JSON and JDBC
- ``streaming``: incremental loads with Structured Streaming
- ``plans``: the retail, directory and customer jobs and their queries
"""

__version__ = "0.1.0"
