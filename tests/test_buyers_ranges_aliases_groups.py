"""Buyers per period, changed ranges, country name candidates and store groups against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from tessera.plans.directory import queries as D
from tessera.plans.directory.aliases import alias_candidates, similar_names, unexplained_aliases
from tessera.plans.retail import assortments as G
from tessera.plans.retail import queries as Q
from tessera.plans.retail.buyers import buyers_by_period, daily_buyers

STARTS = {
    "day": lambda d: d,
    "week": lambda d: d - dt.timedelta(d.weekday()),
    "month": lambda d: d.replace(day=1),
    "quarter": lambda d: dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1),
    "year": lambda d: dt.date(d.year, 1, 1),
}


def test_buyers_of_periods(spark):
    rng = random.Random(2)
    keys = [rng.choice([rng.randint(-40_000, 90_000), rng.randint(1, 20)]) for _ in range(400)]
    rows = [(f"{dt.date(2022, 12, 20) + dt.timedelta(rng.randint(0, 60))} 10:00:00.000", k) for k in keys]
    odd = [("2023-01-01 10:00:00", 1), ("2023-02-30 10:00:00.000", 1), (None, 2), ("2023-01-01 10:00:00.000", None)]
    seen = defaultdict(set)
    for day, key in rows:
        for period, start in STARTS.items():
            seen[period, start(dt.date.fromisoformat(day[:10]))].add(key)
    raw = spark.createDataFrame(rows + odd + rows[:30], "date string, cust_key long")
    found = buyers_by_period(daily_buyers(raw)).collect()
    assert {(r.period, r.period_start): r.buyers for r in found} == {k: len(v) for k, v in seen.items()} and len(found) == len(seen)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_match_all_pairs(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(120)]
    left, right = set(names[:60]), set(names[60:])
    found = similar_names(
        spark.createDataFrame([(n, n) for n in left], "alias string, plain string"),
        spark.createDataFrame([(n, n) for n in right], "country string, plain string"),
    ).collect()
    assert {tuple(r) for r in found} == {(a, b) for a in left for b in right if edits(a, b) <= 2} and len(found) > 20


def test_known_aliases_are_found(spark, sf_mid):
    rows = [(" Germny", "DE"), ("Germany", "DE"), ("UK", "GB"), ("United Kingdom", "GB"), ("United Kingdom", None), ("Nowhere", "XX"), ("", "DE"), (None, "DE"), ("UK", "UK")]
    institutions = spark.createDataFrame(rows, "country string, alpha_two_code string")
    enrollment = spark.createDataFrame([("Germany",), ("United Kingdom",), ("germany",)], "country string")
    found = alias_candidates(institutions, enrollment)
    assert {(r.alias, r.country, r.edit_distance, tuple(r.shared_codes), r.institution_count) for r in found.collect()} == {
        (" Germny", "Germany", 1, ("DE",), 1), (" Germny", "germany", 1, (), 1), ("UK", "United Kingdom", 12, ("GB",), 2),
    }
    assert [r.country for r in unexplained_aliases(institutions, enrollment, found).collect()] == ["Nowhere"]
    assert D.name_alias_candidates(spark, sf_mid).count() > 0


def test_planted_groups_of_stores(spark, sf_small):
    rng = random.Random(6)
    rows = [(None, "a", 5), (3, None, 5), (3, "g0-1", -4), (999, "g0-1", 0)]
    for store in range(40):
        size = rng.choice([1, 10, 1000])
        rows += [(store, f"g{store % 4}-{k}", size * rng.randint(8, 12)) for k in range(12)] + [(store, "common", 10 * size)]
    mix = G.product_mix(spark.createDataFrame(rows, "store_key long, sku_number string, quantity int"))
    found = G.store_clusters(mix, G.grouped_stores(mix)).collect()
    assert {r.store_key: r.group_id for r in found} == {store: store % 4 for store in range(40)}
    shares = defaultdict(dict)
    for r in mix.collect():
        shares[r.store_key][r.sku_number] = r.share
    own = [shares[s] for s in range(0, 40, 4)]
    mean = {sku: sum(s.get(sku, 0) for s in own) / len(own) for sku in set().union(*own)}
    first = next(r for r in found if r.store_key == 0)
    assert first.distance == pytest.approx(sum((shares[0].get(k, 0) - m) ** 2 for k, m in mean.items()) ** 0.5)
    assert first.units == sum(q for s, _, q in rows if s == 0)
    assert Q.store_clusters(spark, sf_small).count() > 0
