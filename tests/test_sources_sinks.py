"""Round trips through every source and sink, with NULLs, empty text and Unicode."""

from __future__ import annotations

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from tessera import sinks
from tessera.sources import files

ROWS_SCHEMA = "id bigint, name string, tags array<string>, at timestamp"


def _rows(spark):
    # made-up rows for the test: NULL, empty text, quotes, commas, accents and CJK
    return spark.createDataFrame(
        [
            (1, "Zoë, \"quoted\"", ["a", "b"], dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
            (2, "", [], None),
            (3, None, None, dt.datetime(1999, 12, 31, 23, 59, 59)),
            (4, "東京", ["x"], dt.datetime(2024, 6, 1)),
        ],
        ROWS_SCHEMA,
    )


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parquet_and_json_lines_round_trip(spark, scratch):
    df = _rows(spark)
    sinks.write_parquet(df, f"{scratch}/p")
    assert _same(spark.read.parquet(f"{scratch}/p"), df)
    sinks.write_json_lines(df, f"{scratch}/j")
    assert _same(sinks.read_json_lines(spark, f"{scratch}/j", df.schema), df)


def test_csv_round_trip_of_relational_form(spark, scratch):
    flat = sinks.to_relational(_rows(spark))
    assert flat.columns == ["id", "name", "tags_json", "at"]
    sinks.write_csv(flat, f"{scratch}/c", files=1)
    back = sinks.read_csv(spark, f"{scratch}/c", flat.schema)
    assert _same(back, flat)
    parsed = back.select("id", F.from_json("tags_json", "array<string>").alias("tags"))
    assert _same(parsed, _rows(spark).select("id", "tags"))


def test_jdbc_round_trip_with_partitioned_read(spark):
    target = sinks.JdbcTarget(
        url="jdbc:derby:memory:tessera_sink_test;create=true",
        properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
    )
    df = _rows(spark).select("id", "name")
    sinks.write_jdbc(df, target, "people")
    sinks.write_jdbc(df, target, "people")
    back = sinks.read_jdbc(spark, target, "people", partition_column="id", lower=1, upper=5, partitions=2)
    assert back.rdd.getNumPartitions() == 2
    assert _same(back.select(F.col("ID").alias("id"), F.col("NAME").alias("name")), df)


def test_views_tables_and_reads(spark, scratch):
    df = _rows(spark)
    sinks.publish_view(df, "tessera_people")
    got = spark.sql("SELECT count(*) AS n FROM tessera_people WHERE id > :low", args={"low": 1}).first()["n"]
    assert got == 3
    sinks.save_table(df, "tessera_people_table", path=f"{scratch}/t")
    assert _same(files.read_table(spark, "tessera_people_table"), df)
    assert _same(files.read_table(spark, f"{scratch}/t"), df)
    assert files.from_records(spark, [("UK", "United Kingdom")], "display string, stored string").count() == 1


def test_typed_csv_and_nested_json(spark, scratch):
    # made-up files for the test
    pathlib.Path(scratch, "a.csv").write_text("﻿id,amount\n1,2.50\n2,oops\n")
    df = files.read_csv_typed(spark, f"{scratch}/a.csv", "id int, amount double")
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, 2.5), (2, None)]
    pathlib.Path(scratch, "docs").mkdir()
    pathlib.Path(scratch, "docs", "one.json").write_text(
        '{\n  "CompanyID": "7",\n  "CompanyInfo": [{"Name": "Acme", "Customers": [{"Name": "Ada", "Place of Birth": "Zürich"}]}]\n}\n'
    )
    docs = files.read_json_nested(spark, f"{scratch}/docs")
    from tessera.plans.customers.core import flatten_customers

    rows = flatten_customers(docs).select("company_id", "company_name", "customer_name", "place_of_birth").collect()
    assert [tuple(r) for r in rows] == [("7", "Acme", "Ada", "Zürich")]


def test_sql_inserts_quote_and_null(spark):
    df = spark.createDataFrame([("O'Brien", None, ["a'b"])], "name string, country string, pages array<string>")
    stmt = sinks.sql_inserts(df, "t", ["name", "country", "pages"]).first()["statement"]
    assert stmt == """INSERT INTO t (name, country, pages) VALUES ('O''Brien', NULL, '["a''b"]');"""


def test_run_together_finishes_all_and_raises_first_error(spark, scratch):
    import pytest

    df = spark.range(10)
    with pytest.raises(ValueError, match="boom"):
        sinks.run_together(
            lambda: sinks.write_parquet(df, f"{scratch}/a"),
            lambda: (_ for _ in ()).throw(ValueError("boom")),
            lambda: sinks.write_parquet(df, f"{scratch}/b"),
        )
    assert spark.read.parquet(f"{scratch}/a").count() == 10 and spark.read.parquet(f"{scratch}/b").count() == 10
    assert sinks.run_together(lambda: 1, lambda: 2) == [1, 2]
