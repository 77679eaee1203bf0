"""The retail run from CSV exports: replaced files, misfits, and rankings published by name. All files are made up."""

from __future__ import annotations

import datetime as dt

from tessera.plans.retail.export_job import run_export_job

HEADER = "\ufeffDate,Order Number,Product Name,Sku Number,Quantity,Cost,Price,Store Key,Cust Key,Customer Name\r\n"
AT = "2023-03-01 10:00:00.000"


def test_files_rankings_and_names(spark, scratch):
    big = f'{AT},1,"Desk, large",s1,300000,1.00,2.00,1,5,"A ""B"""\r\n'
    files = [
        (1, "a.csv", 1, HEADER + big * 3),
        (2, "a.csv", 2, HEADER + big + f"{AT},2,Desk,s1,two,1,0.125,1,5,C\r\n" + f"{AT},3,Lamp,s2,3,$1,0.125,2,5,C"),
        (3, "b.csv", 5, HEADER), (4, "b.csv", 5, HEADER + f"{AT},4,Lamp,s2,1,5,1,443,5,C,extra\n\n{AT},5\n"),
        (5, "c.csv", 1, HEADER), (6, "d.csv", 1, ""),
    ]
    exports = spark.createDataFrame(
        [(i, n, dt.datetime(2023, 4, d), t) for i, n, d, t in files], "export_id long, file_name string, exported_at timestamp, content string"
    )
    stores = spark.createDataFrame([(1, "West"), (2, "East"), (443, "South")], "store_key long, store_region string")
    products = spark.createDataFrame(
        [("s1", "Desk", "t", "f"), ("s2", "Lamp", "t", "f")], "sku_number string, product_name string, product_type string, product_family string"
    )
    for turn in ("first", "again"):  # a later run replaces the published results
        report = run_export_job(spark, exports, stores, products, f"{scratch}/{turn}", dt.date(2024, 1, 1))
        assert {tuple(r) for r in report.collect()} == {
            ("a.csv", 2, 3, 2, 600000.39), ("b.csv", 4, 2, 0, 1.0), ("c.csv", 5, 0, 0, 0.0), ("d.csv", 6, 0, 0, 0.0)
        }
    assert [r[0] for r in spark.sql("SELECT product_name FROM top_10_products_by_revenue").collect()] == ["Desk"]
    regions = spark.sql("SELECT store_region FROM top_3_regions_by_profit").collect()
    assert {r[0] for r in regions} == {"West", "East", "South"}
    exported = spark.read.option("header", "true").csv(f"{scratch}/again/csv/top_3_regions_by_profit")
    assert exported.count() == 3 and exported.columns[0] == "store_region"
    assert spark.read.parquet(f"{scratch}/again/quality/null_profile").count() > 0
