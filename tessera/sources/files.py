"""File and catalog sources with declared schemas.

Readers never infer types on large inputs unless asked: a declared schema
avoids an extra pass and makes bad cells NULL instead of changing a column's
type. Multi-line JSON files cannot be split, so large nested inputs should
arrive as many files (each read in parallel) or as JSON Lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str, by_name: bool = False) -> DataFrame:
    """CSV with a header and a declared schema; a cell that does not fit is NULL.

    Columns bind by position, as the header is skipped. With ``by_name`` the
    header must match the schema's names (a reordered file fails instead of
    silently shifting columns).
    """
    reader = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
    if by_name:
        reader = reader.option("enforceSchema", "false")
    return reader.csv(path)


def read_json_nested(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Multi-line JSON documents, one or more per file, with nested structure.

    Without a schema Spark infers one in an extra pass over the input.
    """
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | str, fail_fast: bool = False) -> DataFrame:
    """A file holding one top-level JSON array: one row per element, fields by name.

    Missing fields are NULL and extra ones ignored. With ``fail_fast`` a
    malformed file raises at the first action instead of giving NULL rows.
    """
    reader = spark.read.schema(schema).option("multiLine", "true")
    if fail_fast:
        reader = reader.option("mode", "FAILFAST")
    return reader.json(path)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _variants_of(body: Column) -> Column:
    """The elements of one complete JSON array as variants, else NULL.

    Spark's parser stops after the first complete value. The text is therefore
    parsed twice, inside brackets and inside an object: anything but white space
    after the array breaks at least one of the two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.when(held.isNotNull(), F.try_variant_get(listed, "$[0]", "array<variant>"))


def _texts_of(body: Column) -> Column:
    """The elements of one complete JSON array as JSON texts, else NULL.

    Slower than variants, but it takes what they do not: arrays of any size and
    objects that repeat a key. The same two wrappings tell that nothing follows.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    is_array = F.json_array_length(body).isNotNull()
    return F.when(is_array & alone & closed, F.from_json(body, "array<string>", STRICT_JSON))


def is_json_array(body: Column) -> Column:
    """Whether text is one complete JSON array; false for NULL."""
    return F.coalesce(_variants_of(body).isNotNull() | _texts_of(body).isNotNull(), F.lit(False))


def _text_of(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _typed(value: Column, kind: T.DataType) -> Column:
    """A variant as ``kind``; NULL if it is of another type."""
    if kind == T.StringType():
        return _text_of(value)
    if kind == T.ArrayType(T.StringType()):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), _text_of)
    return F.try_variant_get(value, "$", kind.simpleString())


def json_array_of(body: Column, element: T.StructType) -> Column:
    """Parse text that must be one complete JSON array, one struct per element.

    Anything else is NULL: malformed or truncated text, a lone object, and text
    after the array. A text field that holds another JSON type is NULL, and an
    element that is no object has only NULL fields. Of a key that an object
    repeats, the last value counts.
    """
    loose = T.StructType([T.StructField(f.name, T.VariantType()) for f in element.fields])

    def record(field: Callable[[str], Column]) -> Column:
        return F.struct(*[_typed(field(f.name), f.dataType).alias(f.name) for f in element.fields])

    def from_text(text: Column) -> Column:
        found = F.from_json(text, loose, STRICT_JSON)
        return record(found.getField)

    return F.coalesce(
        F.transform(_variants_of(body), lambda r: record(lambda name: F.try_variant_get(r, f"$['{name}']", "variant"))),
        F.transform(_texts_of(body), from_text),
    )


def parse_json_records(df: DataFrame, column: str, element: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of a JSON array held as text in ``column``.

    Fields are matched by exact name. Rows whose text is not a complete array
    give no records; an empty array gives none either.
    """
    parsed = df.select(*keep, F.explode(json_array_of(F.col(column), element)).alias("__r"))
    return parsed.select(*keep, "__r.*")


def from_records(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A small parameter or lookup table from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def read_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """A catalog table or view by name, or a table directory by path."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def read_with_fallback(
    spark: SparkSession,
    primary: str,
    snapshot: str | None,
    schema: T.StructType | str,
    landing: str,
) -> DataFrame:
    """A JSON-array file, or its stored snapshot when the primary cannot be read.

    The primary is read with FAILFAST and landed in full at ``landing``
    before anything downstream sees it, so a truncated or malformed file is
    caught here rather than becoming NULL rows later. On any read error the
    snapshot is used; with no snapshot the error is raised.
    """
    try:
        read_json_array(spark, primary, schema, fail_fast=True).write.mode("overwrite").parquet(landing)
        return spark.read.parquet(landing)
    except Exception:
        if not snapshot:
            raise
        return read_json_array(spark, snapshot, schema)
