"""Records of one person against a plain union of linked records."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from tessera.operators.components import linked_groups
from tessera.plans.customers import core, people
from tessera.sources.tables import read_named


def plain_groups(pairs):
    above = {}

    def top(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        above[b] = a
    return {x: top(x) for x in above}


@pytest.mark.parametrize("shape", ["chain", "random", "star", "none"])
def test_groups(spark, scratch, shape):
    rng = random.Random(5)
    mixed = rng.sample(range(1000), 60)
    pairs = {
        "chain": list(zip(mixed, mixed[1:])), "random": [rng.sample(range(200), 2) for _ in range(110)],
        "star": [(500, k) for k in range(499)], "none": [],
    }[shape]
    links = spark.createDataFrame([(min(p), max(p)) for p in pairs], "low long, high long")
    found = linked_groups(links, scratch).collect()
    assert {r.id: r.group for r in found} == plain_groups(pairs) and len(found) == len({x for p in pairs for x in p})


def iso(text):
    try:
        return bool(text and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII) and date.fromisoformat(text))
    except ValueError:
        return False


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_people_of_companies(spark, request, scratch, where):
    flat = core.flatten_customers(read_named(spark, request.getfixturevalue(where), "company_docs"))
    records = {tuple(r) for r in flat.select(*people.RECORD).collect()}
    keys = defaultdict(list)
    for r in records:
        if r[2] and r[2].strip(" "):
            keys[r[2].strip(" ").lower()].append(r)
        if r[1] and r[1].strip() and iso(r[3]):
            keys[r[1], r[3]].append(r)
    numbers = {r: k for k, r in enumerate(records)}
    groups = plain_groups([(k, k) for k in numbers.values()] + [(numbers[a], numbers[b]) for rs in keys.values() for a, b in zip(rs, rs[1:])])
    sizes = Counter(groups.values())
    found = {tuple(r)[:7]: r for r in people.person_index(spark, flat, scratch).collect()}
    assert found.keys() == records
    assert all(found[r].person_records == sizes[groups[k]] for r, k in numbers.items())
    pairs = {(found[r].person_id, groups[k]) for r, k in numbers.items()}
    assert len(pairs) == len(sizes) == len({p for p, _ in pairs})
