"""JSON arrays held as text: what counts as complete, and that no complete array loses its records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.files import is_json_array, json_array_of

ELEMENT = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("domains", T.ArrayType(T.StringType())), T.StructField("n", T.LongType())]
)

CASES = [
    ('[{"name":"A","domains":["x",1,null],"n":2}]', [("A", ["x", None, None], 2)]),
    ('[{"name":"A","name":"B"}]', [("B", None, None)]),
    ('[{"name":"A","n":1,"n":2}, 5, "x", null, ["y"], {"name":7}]', [("A", None, 2)] + [(None, None, None)] * 5),
    ('[{"extra":{"a":1,"a":2},"name":"A\\u00e9"}]', [("Aé", None, None)]),
    (" [ ] ", []),
    ('[{"name":"A"}] x', None),
    ('[{"name":"A"}]]', None),
    ('[{"name":"A","name":"B"}]]', None),
    ('[{"name":"A","name":"B"}],"b":[]', None),
    ('[{"name":"A","name":"B"}],[1]', None),
    ('[{"name":"A"},', None),
    ('{"name":"A"}', None),
    ("[{'name':'A'}]", None),
    ("<html>", None),
    ("", None),
    (None, None),
]


def test_arrays_and_what_is_none(spark):
    df = spark.createDataFrame([(k, body) for k, (body, _) in enumerate(CASES)], "k int, body string")
    found = df.select("k", json_array_of(F.col("body"), ELEMENT).alias("r"), is_json_array(F.col("body")).alias("ok")).collect()
    for row in found:
        body, expected = CASES[row.k]
        got = None if row.r is None else [tuple(x) if x else (None, None, None) for x in row.r]
        assert got == expected and row.ok == (expected is not None), body


@pytest.mark.parametrize("elements", [2, 140])
def test_array_of_any_size(spark, elements):
    """A body of 140 MB is beyond what one variant holds."""
    one = F.concat(F.lit('{"name":"'), F.repeat(F.lit("x"), F.lit(1_000_000)), F.lit('"}'))
    body = F.concat(F.lit("["), F.array_join(F.array_repeat(one, elements), ","), F.lit("]"))
    rows = spark.range(1).select(F.explode(json_array_of(body, ELEMENT)).alias("r")).select(F.length("r.name").alias("n"))
    assert rows.agg(F.count("*"), F.min("n")).first()[:] == (elements, 1_000_000)
