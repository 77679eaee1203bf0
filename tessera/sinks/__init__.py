"""Publishing results: files, catalog tables, JDBC databases and SQL text.

Every writer replaces its target (or appends where stated), writes in
parallel unless a file count is asked for, and raises on failure. Writers
that verify count rows with an ``Observation`` while writing and compare with a
read-back of the target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV settings used on both sides of a round trip. '' is written as a quoted
# empty string and NULL as an empty field; padding spaces are kept. On reading,
# the null marker is a NUL character that no exported text consists of, so only
# an unquoted empty field reads as NULL and a quoted one reads as ''.
CSV_NULL_MARKER = "\u0000"
# Timestamps keep their microseconds and an explicit offset in CSV and JSON text.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _csv_write_options() -> dict[str, str]:
    return {
        "header": "true",
        "emptyValue": '""',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TEXT_TIMESTAMP_FORMAT,
    }


def _csv_read_options() -> dict[str, str]:
    return {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": CSV_NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TEXT_TIMESTAMP_FORMAT,
        "mode": "FAILFAST",
    }


def _shaped(df: DataFrame, files: int | None) -> DataFrame:
    return df.coalesce(files) if files else df


def write_parquet(df: DataFrame, path: str, files: int | None = None, partition_by: Sequence[str] = ()) -> None:
    """Replace a Parquet dataset; ``files`` reduces the file count (opt-in)."""
    w = _shaped(df, files).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace a CSV export with a header; NULL and ``''`` stay distinguishable."""
    _shaped(df, files).write.mode("overwrite").options(**_csv_write_options()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV export written by :func:`write_csv` back with its schema."""
    return spark.read.schema(schema).options(**_csv_read_options()).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one JSON object per line; NULL fields are written as ``null``."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON lines written by :func:`write_json_lines` with a declared schema."""
    return spark.read.schema(schema).option("timestampFormat", TEXT_TIMESTAMP_FORMAT).json(path)


def save_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Replace (or append to) a catalog table, stored at ``path`` when given."""
    w = df.write.mode(mode).format(fmt)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def publish_view(df: DataFrame, name: str, global_view: bool = False) -> None:
    """Make a result queryable from SQL under ``name``."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)


def to_relational(df: DataFrame, columns: Sequence[str] | None = None, suffix: str = "_json") -> DataFrame:
    """Store array and struct columns as JSON text so flat sinks accept them.

    NULL stays NULL and ``[]`` becomes ``'[]'``; ``from_json`` gives the value
    back exactly.
    """
    complex_cols = columns or [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
    ]
    out = []
    for f in df.schema.fields:
        if f.name in complex_cols:
            out.append(F.to_json(F.col(f.name)).alias(f.name + suffix))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(out)


def _sql_literal(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        c = F.to_json(c)
    elif not isinstance(dtype, T.StringType):
        c = c.cast("string")
    quoted = F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(quoted, F.lit("NULL"))


def sql_inserts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One ``INSERT`` statement per row, values as quoted SQL literals.

    Text has each quote doubled, NULL is the word NULL and lists are JSON text.
    Built per row with column expressions, so it scales with the input.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    values = F.concat_ws(", ", *[_sql_literal(F.col(c), types[c]) for c in columns])
    return df.select(
        F.concat(F.lit(f"INSERT INTO {table} ({', '.join(columns)}) VALUES ("), values, F.lit(");")).alias("statement")
    )


def create_table_statement(table: str, columns: Sequence[str]) -> str:
    return f"CREATE TABLE {table} ({', '.join(c + ' TEXT' for c in columns)});"


def export_sql_inserts(spark: SparkSession, df: DataFrame, table: str, columns: Sequence[str], path: str) -> DataFrame:
    """Write a ``CREATE TABLE`` line and one ``INSERT`` per row as text files.

    The create statement goes to its own file in ``path`` so that running the
    files in name order rebuilds the table. Returns the statements written.
    """
    create = spark.createDataFrame([(create_table_statement(table, columns),)], "statement string")
    inserts = sql_inserts(df, table, columns)
    create.coalesce(1).write.mode("overwrite").text(f"{path}/00-create")
    inserts.write.mode("overwrite").text(f"{path}/10-inserts")
    return create.unionByName(inserts)


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    properties: Mapping[str, str]


def write_jdbc(df: DataFrame, target: JdbcTarget, table: str, mode: str = "overwrite") -> None:
    """Replace (or append to) a database table; errors propagate."""
    df.write.mode(mode).jdbc(target.url, table, properties=dict(target.properties))


def read_jdbc(
    spark: SparkSession,
    target: JdbcTarget,
    table: str,
    partition_column: str | None = None,
    lower: int = 0,
    upper: int = 0,
    partitions: int = 1,
) -> DataFrame:
    """Read a database table, split by ``partition_column`` bounds when given."""
    props = dict(target.properties)
    if partition_column:
        return spark.read.jdbc(
            target.url, table, column=partition_column, lowerBound=lower, upperBound=upper,
            numPartitions=partitions, properties=props,
        )
    return spark.read.jdbc(target.url, table, properties=props)


def observed_write(df: DataFrame, write, name: str = "written") -> int:
    """Run ``write(df)`` while counting the rows that pass through it."""
    obs = Observation(name)
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def verification_row(target: str, written: int, read_back: int) -> tuple[str, int, int, str]:
    return (target, written, read_back, "PASS" if written == read_back else "FAIL")


def write_many(spark: SparkSession, df: DataFrame, root: str, formats: Sequence[str] = ("parquet", "csv", "json")) -> DataFrame:
    """Publish one dataset in several formats, computing it once.

    The first format is written from ``df`` while its rows are counted; the
    others are written from that first copy. Each target is read back and its
    count compared. Returns one verification row per format.
    """
    writers = {
        "parquet": (lambda d, p: write_parquet(d, p), lambda p: spark.read.parquet(p)),
        "csv": (lambda d, p: write_csv(d, p), lambda p: read_csv(spark, p, df.schema)),
        "json": (lambda d, p: write_json_lines(d, p), lambda p: read_json_lines(spark, p, df.schema)),
    }
    first, *rest = formats
    write_first, read_first = writers[first]
    written = observed_write(df, lambda d: write_first(d, f"{root}/{first}"))
    landed = read_first(f"{root}/{first}")
    rows = [verification_row(first, written, landed.count())]
    for fmt in rest:
        write, read = writers[fmt]
        write(landed, f"{root}/{fmt}")
        rows.append(verification_row(fmt, written, read(f"{root}/{fmt}").count()))
    return spark.createDataFrame(rows, "target string, rows_written bigint, rows_read bigint, status string")


def run_together(*actions: Callable[[], object]) -> list[object]:
    """Run independent Spark actions (such as writes) at the same time.

    Spark accepts jobs from several threads; while one job's last stage is
    small or skewed, the others keep the remaining executors busy. Every
    action runs to completion; the first error is then raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]
