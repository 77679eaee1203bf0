"""Near copies, repeated passages and benchmark leaks against brute force on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import decontamination, line_dedup, near_dedup
from tessera.llm.components import connected_components


def invented(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words)]


def edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    out = list(words)
    for k in rng.sample(range(len(out)), changes):
        out[k] = "changed" + str(rng.randint(0, 10**6))
    return out


@pytest.fixture(scope="module")
def corpus(spark):
    """A hub with many edited copies, exact copies, texts that only share a passage, and odd rows."""
    rng = random.Random(3)
    hub, passage = invented(rng, 150), invented(rng, 60)
    texts = [" ".join(edited(rng, hub, rng.choice((0, 1, 2, 3, 4, 8)))) for _ in range(70)]
    texts += [" ".join(invented(rng, 30) + passage + invented(rng, 30)) for _ in range(30)]
    texts += [" ".join(invented(rng, rng.randint(1, 80))) for _ in range(40)]
    texts += ["same few words", "Same  few\nwords", "few words same", "", None, "w " * 30_000, "w " * 30_001]
    rng.shuffle(texts)
    rows = [(k, t, "c") for k, t in enumerate(texts)] + [(0, texts[0], "c"), (None, texts[1], "c")]
    return spark.createDataFrame(rows, "doc_id long, text string, component string")


def sets_of(rows) -> dict[int, frozenset]:
    words = {r.doc_id: (r.text or "").lower().split() for r in rows if r.doc_id is not None}
    return {d: frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset() for d, w in words.items()}


def test_near_copies_match_all_pairs(corpus):
    sets = sets_of(corpus.collect())
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    got = near_dedup.near_copies(corpus).collect()
    assert len(got) == corpus.count()
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    left = near_dedup.drop_near_copies(corpus)
    assert left.schema == corpus.schema
    assert {r.doc_id for r in left.collect()} == {d for d, g in group.items() if d == g} | {None}
    assert near_dedup.near_copies(corpus.limit(0)).count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    a, b = (np.unique(rng.integers(0, 1 << 63, 4000, np.uint64)) for _ in range(2))
    one, other = np.concatenate([a, b[:500]]), np.concatenate([a, b[500:1000]])
    sketches = [near_dedup.registers(x) for x in (one, other)]
    assert np.array_equal(np.maximum(*sketches), near_dedup.registers(np.union1d(one, other)))
    sizes = np.array([4500.0])
    estimates = [near_dedup.likely_similar(sketches[0][None], sketches[1][None], sizes, sizes, j)[0] for j in (0.7, 0.9)]
    assert estimates == [True, False]  # their similarity is 0.8


def test_large_buckets_are_compared_in_cells(corpus, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in near_dedup.near_copies(corpus).collect()}
    monkeypatch.setattr(near_dedup, "CELL_ROWS", 7)
    assert {(r.doc_id, r.component_id) for r in near_dedup.near_copies(corpus).collect()} == whole


def test_components_of_long_chains_and_no_links(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, None)], "a long, b long")
    got = {r.id: r.component for r in connected_components(chain).collect()}
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100}
    assert connected_components(chain.limit(0)).count() == 0


def runs(text: str | None, n: int) -> Counter:
    words = (text or "").split()
    return Counter(tuple(words[k : k + n]) for k in range(len(words) - n + 1))


def test_repeated_passages_stay_once(spark, corpus):
    rng = random.Random(8)
    shared = [invented(rng, n) for n in (51, 60, 90, 400)]
    texts = [" ".join(invented(rng, rng.randint(0, 70)) + rng.choice(shared) + invented(rng, rng.randint(0, 70))) for _ in range(50)]
    texts += [" ".join(shared[1] + invented(rng, 9) + shared[0]), " ".join(shared[0] + shared[1]), *texts[:3]]
    texts += [" ".join(invented(rng, 40)), " ".join(shared[2][:40]), "", None, "short"]
    rows = [(k, t, "c") for k, t in enumerate(texts)] + [(4, texts[4], "c"), (None, texts[1], "c")]
    docs = spark.createDataFrame(rows, corpus.schema)
    before = {r.doc_id: r.text for r in docs.collect()}
    left = line_dedup.drop_repeated_passages(docs)
    assert left.schema == docs.schema and left.count() == docs.count()
    after = {r.doc_id: r.text for r in left.collect()}
    holders = Counter(run for d, t in after.items() if d is not None for run in set(runs(t, 50)))
    assert max(holders.values()) == 1, "no run of 50 words stands in two documents"
    words = {w for t in before.values() for w in (t or "").split()}
    assert words == {w for t in after.values() for w in (t or "").split()}, "nothing is lost everywhere"
    alone = [d for d, t in before.items() if d is not None and len((t or "").split()) < 50]
    assert all(before[d] == after[d] for d in alone) and before[None] == after[None]
    assert line_dedup.drop_repeated_passages(corpus.limit(0)).count() == 0


def test_a_line_that_stands_elsewhere_too_does_not_hide_a_passage():
    rng = random.Random(15)
    passage = invented(rng, 70)
    later = " ".join(passage[30:38] + invented(rng, 20) + passage).encode()
    lines = [line_dedup.lines_of(text)[0] for text in (later, " ".join(passage).encode())]
    assert line_dedup.common_blocks(*lines) == [(28, 98)]


def test_a_passage_is_found_past_earlier_holders_of_its_lines(spark):
    rng = random.Random(16)
    passage = invented(rng, 61)
    texts = [" ".join(passage[k : k + 30]) + " " + " ".join(invented(rng, 40)) for k in range(0, 32)]  # parts only
    texts += [" ".join(invented(rng, 20) + passage + invented(rng, 20)) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert [len(left[k]) for k in range(35)] == [70] * 32 + [101, 40, 40]


def test_common_blocks_in_any_order_and_cut():
    rng = random.Random(5)
    p, q = invented(rng, 60), invented(rng, 55)
    earlier = " ".join(p + ["middle"] + q).encode()
    later = " ".join(["start"] + q + ["gap"] + p + ["end"]).encode()
    lines, starts, ends = line_dedup.lines_of(later)
    blocks = line_dedup.common_blocks(lines, line_dedup.lines_of(earlier)[0])
    assert blocks == [(1, 56), (57, 117)]
    assert line_dedup.cut(later, [(starts[a], ends[b - 1]) for a, b in blocks]) == b"start gap end"


@pytest.fixture(scope="module")
def benchmark_items(spark):
    rng = random.Random(9)
    items = [(k, " ".join(invented(rng, 30))) for k in range(12)] + [(20, None), (21, ""), (22, "too short")]
    return spark.createDataFrame(items, "item_id long, text string")


def test_benchmark_leaks(spark, benchmark_items):
    rng = random.Random(10)
    items = [r.text for r in benchmark_items.collect()]
    typo = items[2][:40] + "x" + items[2][42:]
    rows = [(1, " ".join(invented(rng, 50)) + ". " + items[0].upper() + "! " + " ".join(invented(rng, 50))), (2, typo),
            (3, items[1] + "\n" + items[4]), (4, " ".join(invented(rng, 200))), (5, items[3][:40]), (6, None), (7, ""), (8, "too short")]
    docs = spark.createDataFrame([(*r, 1) for r in rows + rows[:1]], "doc_id long, text string, item_id int")
    found = decontamination.find_leaks(docs, benchmark_items).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == {(1, 0): 2, (2, 2): 1, (3, 1): 1, (3, 4): 1, (8, 22): 1}
    clean = decontamination.drop_leaked(docs, benchmark_items)
    assert clean.schema == docs.schema and {r.doc_id for r in clean.collect()} == {4, 5, 6, 7}
    assert decontamination.drop_leaked(docs, benchmark_items.limit(0)).count() == docs.count()
    assert decontamination.find_leaks(docs.limit(0), benchmark_items).count() == 0


def test_benchmark_in_blocks_finds_the_same(spark, benchmark_items, monkeypatch):
    docs = benchmark_items.filter("item_id < 12").selectExpr("item_id as doc_id", "concat('and then ', text) as text")
    blocks = list(decontamination.benchmark_blocks(benchmark_items, "item_id", "text", block_chars=500))
    assert len(blocks) > 2
    found = {r.doc_id: {i for b in blocks for i in b.leaks(r.text.encode())} for r in docs.collect()}
    assert found == {d: {d} for d in range(12)}


def edit_distance_within(passage: bytes, region: bytes) -> int:
    row = [0] * (len(region) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(region, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_every_passage_within_the_edit_budget_is_found():
    rng = random.Random(4)
    passage = decontamination.normal(" ".join(invented(rng, 40)).encode())[:80].strip()
    index = decontamination.PassageIndex([(1, passage)])
    most = decontamination.edits_allowed(len(passage))
    for k in range(200):
        text = bytearray(passage)
        for _ in range(k % (most + 3)):
            at = rng.randrange(len(text))
            text[at : at + rng.choice((0, 1))] = rng.choice((b"", b"k", b"z"))
        region = decontamination.normal(b"words before " + bytes(text) + b" and after")
        assert bool(index.leaks(region)) == (edit_distance_within(passage, region) <= most)


def test_quotes_of_passage_length_are_found_wherever_they_start():
    rng = random.Random(12)
    item = decontamination.normal(" ".join(invented(rng, 60)).encode())
    index = decontamination.PassageIndex([(1, item)])
    for start in range(len(item) - 80):
        quote = item[start : start + 80].strip()
        text = b"kk " + quote + item[start + 80 : start + 82] + b" ll"
        assert (1 in index.leaks(text)), start
    assert not index.leaks(b"kk " + item[30:90] + b" ll")


def test_short_items_are_found_as_whole_words():
    index = decontamination.PassageIndex([(1, b"Who was Ada?"), (2, b"who was"), (3, b"")])
    assert index.leaks(b"Ask: who was, Ada") == {1: (1, 1, 0), 2: (1, 1, 0)}
    assert index.leaks(b"who wasada") == index.leaks(b"") == {}
