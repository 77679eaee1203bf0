"""Removal of recurring passages against a brute-force version on made-up texts."""

from __future__ import annotations

import random

import pytest

from tessera.llm import substring_dedup

WINDOW = 20


def left_over(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    seen: set[tuple[str, ...]] = set()
    out = {}
    for key in sorted(texts):
        words = [w.decode() for w in (texts[key] or "").encode().split()]  # ASCII white space only
        gone = [False] * len(words)
        for k in range(len(words) - WINDOW + 1):
            window = tuple(words[k : k + WINDOW])
            if window in seen:
                gone[k : k + WINDOW] = [True] * WINDOW
            seen.add(window)
        kept = [w for w, g in zip(words, gone) if not g]
        out[key] = len(words), len(words) - len(kept), " ".join(kept)
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 4)))
    fresh = lambda n: [word() for _ in range(n)]
    long, common = fresh(400), fresh(24)
    found = [long, long[:], long[100:300], long[50:69] + fresh(5), long[50:70], fresh(3)]
    for _ in range(60):  # parts of one text, in any order, between other words and a common passage
        parts = [long[a : a + rng.randint(15, 60)] for a in rng.choices(range(350), k=3)]
        found.append(sum((p + fresh(rng.randint(0, 6)) for p in parts), []) + rng.choice(([], common, common[1:], common[:-4])))
    found += [["w"] * 90, ["w"] * 25, ["a", "b"] * 40, common * 3, fresh(10) + long[200:260] + long[180:240]]
    found += [rng.choices("xy", k=300) for _ in range(3)]
    rng.shuffle(found)
    gaps = [" ", "  ", "\n", "\t", "\x0b ", "\r\n"]
    made = {k * 3 - 20: "".join(w + rng.choice(gaps) for w in words) for k, words in enumerate(found)}
    return made | {900: "", 901: None, 902: " \n ", 903: "non breaking " + " ".join(long[:30])}


@pytest.mark.parametrize("shard, asked", [(50_000, 20_000), (7, 3)])
def test_matches_brute_force(spark, texts, monkeypatch, shard, asked):
    monkeypatch.setattr(substring_dedup, "SHARD_WINDOWS", shard)
    monkeypatch.setattr(substring_dedup, "ASKED_AT_ONCE", asked)
    rows = [(k, t, "x", "y") for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held string, code string").repartition(4)
    found = substring_dedup.drop_recurring_words(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == left_over(texts) and len(found) == len(texts)


def test_repeated_rows_rows_without_id_and_empty_table(spark):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    found = sorted(tuple(r)[:3] for r in substring_dedup.drop_recurring_words(docs).collect() if r.doc_id)
    assert found == [(1, 40, 0), (1, 40, 0), (2, 40, 40)]
    assert [r.n_removed for r in substring_dedup.drop_recurring_words(docs).collect() if r.doc_id is None] == [0]
    assert substring_dedup.drop_recurring_words(docs.limit(0)).count() == 0
