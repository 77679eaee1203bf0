"""The daily sales rollup over files that arrive one by one, with re-delivered and late lines and a stop in mid-batch."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans.retail import rollup

SCHEMA = (
    "date string, order_number long, product_name string, sku_number string, quantity int, cost double, price double, "
    "store_key long, cust_key long, customer_name string, ingested_at timestamp"
)
DAY = "2023-01-0{} 10:00:00.000"
AT = dt.datetime(2023, 2, 1)


def line(day, order, quantity=1, price=2.5, cost=1.0, store=1, name="a", at=AT):
    return (DAY.format(day) if isinstance(day, int) else day, order, name, "s", quantity, cost, price, store, None, "c", at)


WAVES = [
    [line(1, 1), line(1, 1), line(1, 1, name=None), line(2, 2, quantity=None), line("N/A", 3), line(2, 9, price=-0.0)],
    [line(1, 1, at=AT + dt.timedelta(300)), line(1, 4, price=0.125), line(3, 5, store=None), line("N/A", 3), line(None, 3)],
    [line(2, 2, quantity=None), line(2, 6, quantity=3, cost=None), line(1, 1, name=""), line(2, 9, price=0.0)],
]
#: Worked out by hand: day, store, sales, units, revenue, profit.
EXPECTED = {
    (None, 1, 2, 2, 5.0, 3.0),
    (dt.date(2023, 1, 1), 1, 4, 4, 7.63, 3.63),
    (dt.date(2023, 1, 2), 1, 3, 4, 7.5, -1.0),
    (dt.date(2023, 1, 3), None, 1, 1, 2.5, 1.5),
}


def land(spark, rows, source):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_waves_match_hand_worked_days(spark, scratch):
    for wave in WAVES:
        land(spark, wave, f"{scratch}/in")
        rollup.refresh_daily_sales(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA)
    found = rollup.refresh_daily_sales(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA)  # nothing new
    assert {tuple(r) for r in found.collect()} == EXPECTED and found.count() == len(EXPECTED)


@pytest.mark.parametrize("stops_at", ["sales", "additions", "daily_sales"])
def test_stop_in_mid_batch_loses_and_doubles_nothing(spark, scratch, monkeypatch, stops_at):
    land(spark, WAVES[0], f"{scratch}/in")
    rollup.refresh_daily_sales(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA)
    land(spark, WAVES[1] + WAVES[2], f"{scratch}/in")
    replace = rollup._replace

    def failing(df, path, *partitions):
        replace(df, path, *partitions)
        if path.endswith(stops_at):
            raise OSError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(rollup, "_replace", failing)
        with pytest.raises(Exception, match="stopped for the test"):
            rollup.refresh_daily_sales(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA)
    found = rollup.refresh_daily_sales(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA)
    assert {tuple(r) for r in found.collect()} == EXPECTED and found.count() == len(EXPECTED)


def test_first_batch_reads_its_lines_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    lines = spark.createDataFrame(spark.sparkContext.parallelize(WAVES[0], 2).map(counted), SCHEMA)
    rollup.add_batch(lines, 0, f"{scratch}/out")
    assert read.value == len(WAVES[0])
    assert {tuple(r) for r in rollup.daily_sales(spark, f"{scratch}/out").collect()} == {
        (None, 1, 1, 1, 2.5, 1.5), (dt.date(2023, 1, 1), 1, 2, 2, 5.0, 3.0), (dt.date(2023, 1, 2), 1, 2, 1, 0.0, -1.0),
    }
