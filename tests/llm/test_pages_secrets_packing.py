"""Article text, URL verdicts, secret scan, packing and the whole pipeline on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import html_text, packing, secret_scan, url_filter

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy &amp; save</div><div id="cookie-notice"><p>We use cookies</div>
<article><h1>Head&nbsp;line</h1><p>One  <b>two</b><br>three &lt;4&gt;<p>Next block<aside>side</aside><ul><li>item</li></ul>
<section class="comments"><p>First!</p></section></article><form>name</form><footer>&copy; us</footer></body></html>"""


def test_article_text():
    assert html_text.article_text(html_text.read_page(PAGE.encode()), None).split("\n\n") == [
        "Head line", "One two three <4>", "Next block", "item"
    ]


def test_text_outside_a_teaser_article_stays():
    page, other = (
        html_text.read_page(f"<div>Site name</div><article><p>Teaser</article><div>Story {k}</div><div>Contact us</div>".encode())
        for k in (1, 2)
    )
    assert html_text.article_text(page, other) == "Teaser\n\nStory 1"


def test_lines_shared_with_the_nearest_page_go(spark):
    def plain(*lines: str) -> str:
        return "".join(f"<div>{x}</div>" for x in lines)

    rows = [
        (1, "http://a.example/x/1", plain("Site name", "Own one", "Contact us")),
        (2, "http://a.example/x/2", plain("Site name", "Own two", "Own one", "Contact us")),
        (3, "http://b.example/x/1", plain("Site name", "Alone")),
        (4, None, "<p>no url"), (5, "http://c.example/", None), (6, "http://c.example/2", ""), (1, "http://a.example/x/1", plain("Site name", "Own one", "Contact us")),
        (7, "http://d.example/1", "<article><p>Copied</article>"), (8, "http://d.example/2", "<article><p>Copied</article>"),
    ]
    pages = spark.createDataFrame([(*r, "e") for r in rows], "page_id long, url string, html string, host string")
    got = defaultdict(set)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)  # pages at the edge of a task see one neighbour only
    try:
        for r in html_text.extract_articles(pages).collect():
            got[r.page_id].add(r.text)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert got[2] == {"Own two"} and "" in got[1]  # page 2 has copied the one line that page 1 has of its own
    assert got[3] == {"Site name\n\nAlone"} and got[4] == {"no url"} and got[5] == got[6] == {""}
    assert got[7] == got[8] == {"Copied"}
    assert html_text.extract_articles(pages.limit(0)).count() == 0


@given(st.lists(st.sampled_from("abcde"), max_size=12), st.lists(st.sampled_from("abcde"), max_size=12))
def test_shared_lines_are_a_common_subsequence(lines, others):
    places = sorted(html_text.shared_lines(lines, others))
    left = iter(others)
    assert all(lines[i] in left for i in places)


RULES = [
    url_filter.UrlRule("good.example", "/", "allow"), url_filter.UrlRule("bad.example", "/", "block"),
    url_filter.UrlRule("good.example", "/bad/", "block"),
]


def test_url_verdicts_follow_rules_then_links(spark):
    def links(*hosts: str) -> str:
        return "".join(f"<a class=x href='https://{h}/p?q=1'>x</a>" for h in hosts)

    rows = [
        (1, "https://GOOD.example/a?x#y", links("friend.example")), (2, "https://sub.good.example/bad/1", ""),
        (3, "http://bad.example/", None), (4, "http://farm.example/1", links("bad.example", "worse.bad.example")),
        (5, "http://friend.example/1", ""), (6, "http://worse.bad.example/x", ""), (7, None, "x"), (8, "no scheme", "x"),
        (9, "http://notgood.example", "x"), (9, "http://notgood.example", "x"),
    ]
    pages = spark.createDataFrame([(*r, "v") for r in rows], "page_id long, url string, html string, verdict string")
    got = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()]
    assert sorted(got) == [
        (1, "good.example", "/a", "good.example/", "allow"),
        (2, "sub.good.example", "/bad/1", "good.example/bad/", "block"),
        (3, "bad.example", "/", "bad.example/", "block"),
        (4, "farm.example", "/1", None, "block"),
        (5, "friend.example", "/1", None, "allow"),
        (6, "worse.bad.example", "/x", "bad.example/", "block"),
        (7, "", "", None, "allow"), (8, "", "", None, "allow"),
        (9, "notgood.example", "", None, "allow"), (9, "notgood.example", "", None, "allow"),
    ]
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_hosts_that_link_to_a_blocked_one_are_blocked_however_many(spark):
    link = "<a href='http://bad.example/'>x</a>"
    rows = [(0, "http://bad.example/", "")] + [(k, f"http://farm{k}.example/", link) for k in range(1, 21)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in url_filter.judge_urls(pages, RULES).collect()} == {"block"}


def test_hosts_of_one_domain_are_joined_without_pages_of_the_domain(spark):
    rules = [url_filter.UrlRule(f"h{k}.deep.farm.example", "/", "block") for k in range(8)]
    hosts = [f"h{k}.deep.farm.example" for k in range(9)] + ["h9.other.example", "10.0.0.1", "10.1.0.1"]
    pages = spark.createDataFrame([(k, f"http://{h}/", "") for k, h in enumerate(hosts)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == dict.fromkeys(range(9), "block") | dict.fromkeys((9, 10, 11), "allow")


def test_hosts_below_a_shared_name_are_not_related(spark):
    rules = [url_filter.UrlRule(f"bad{k}.{name}", "/", "block") for k in range(3) for name in ("co.uk", "pages.example")]
    hosts = [r.host for r in rules] + ["innocent.co.uk", "www.innocent.co.uk", "innocent.pages.example", "www.bad1.co.uk"]
    pages = spark.createDataFrame([(h, f"http://{h}/", "") for h in hosts], "page_id string, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, shared=["pages.example"]).collect()}
    assert {h for h, v in got.items() if v == "allow"} == {"innocent.co.uk", "www.innocent.co.uk", "innocent.pages.example"}


def made_up_findings(spark, seed: str):
    """Invented keys in assignments, and checksums and names elsewhere; none is a real credential."""
    key = F.sha2(F.concat(F.lit(seed), F.col("id")), 256)
    return spark.range(600).select(
        F.when(F.col("id") % 3 == 0, F.substring(key, 1, 40)).when(F.col("id") % 3 == 1, F.substring(key, 1, 40))
        .otherwise(F.concat(F.lit("example_session_value_"), F.col("id"))).alias("finding"),
        F.when(F.col("id") % 3 == 0, 'token = "').when(F.col("id") % 3 == 1, "commit ").otherwise("see ").alias("before"),
        F.when(F.col("id") % 3 == 0, '"').otherwise(" ").alias("after"), F.lit(None).cast("string").alias("path"),
        (F.col("id") % 3 == 0).cast("double").alias("label"),
    )


def test_secret_filter_on_held_out_findings_and_odd_rows(spark):
    model = secret_scan.train_filter(made_up_findings(spark, "train"), trees=10, depth=5)
    judged = model.transform(secret_scan.with_features(made_up_findings(spark, "held out")))
    assert judged.filter("label = prediction").count() >= 0.98 * 600
    key = "0123456789abcdef" * 2 + "deadbeef"  # made up for this test
    rows = [(1, f'x token = "{key}" y'), (2, f"fixed in commit {key} today"), (3, None), (4, ""), (5, "w " * 20_000),
            (6, f'token = "{key}"'), (6, f'token = "{key}"')]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, probability double")
    found = secret_scan.scan_secrets(docs, model).collect()
    assert sorted((r.doc_id, r.start, r.length, r.secret) for r in found) == [
        (1, 11, 40, True), (2, 16, 40, False), (6, 9, 40, True), (6, 9, 40, True)
    ]
    assert secret_scan.scan_secrets(docs.limit(0), model).count() == 0
    twice = spark.createDataFrame([(1, f'in commit {key} ß\U0001f600 token = "{key}" not {key}0')], "doc_id long, text string")
    found = secret_scan.scan_secrets(twice, model).collect()
    assert sorted((r.start, r.length, r.secret) for r in found) == [(10, 40, False), (63, 40, True), (109, 41, False)]


def test_places_of_a_string(spark):
    # invented values, one with the characters that end a quoted pattern
    rows = [("ab\\E.c$1", "ab\\E.c$1 ab\\E.c$1x,ab\\E.c$1"), ("key1", "no"), ("key1", "akey1 key12 é=key1"), ("a.a.a", "a.a.a.a")]
    found = spark.createDataFrame(rows, "finding string, text string").select(secret_scan.places("finding", "text").alias("at"))
    assert [r["at"] for r in found.collect()] == [[0, 19], [], [14], [0, 2]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 90), max_size=60))
def test_packing_holds_every_id_once_without_padding(lengths):
    sequences = packing.pack_pieces(lengths, window=16)
    places = sorted((p.doc, p.start, p.length) for s in sequences for p in s)
    assert [x for doc, start, n in places for x in [(doc, k) for k in range(start, start + n)]] == [
        (doc, k) for doc, n in enumerate(lengths) for k in range(n)
    ]
    sizes = [sum(p.length for p in s) for s in sequences]
    assert all(n <= 16 and n & (n - 1) == 0 for n in sizes)
    assert sum(n < 16 for n in sizes) <= 4


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 31)), max_size=60))
def test_tightest_open_window(steps):
    tree, rooms = packing.OpenWindows(31), []
    for k, (put, room) in enumerate(steps):
        if put:
            tree.put(k, room)
            rooms.append(room)
        else:
            found = tree.take(room)
            best = min((r for r in rooms if r >= room), default=None)
            assert (found and found[1]) == best
            if found:
                rooms.remove(best)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no vocabulary file")
@settings(deadline=None, max_examples=150)
@given(st.lists(st.text(st.sampled_from("aBé.,'s1 \n\tß中\xa0é!")), max_size=4))
def test_words_tokenize_as_their_text(texts):
    tokenizer = packing.word_tokenizer(TOKENIZER)
    whole = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode([t.encode() for t in texts])] == whole


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no vocabulary file")
def test_words_in_letters_of_any_script_have_the_ids_of_the_vocabulary():
    small = [c for c in map(chr, range(0x20000)) if c.isalpha() and c.islower()]
    words = ["".join(small[k : k + 3]) for k in range(0, len(small), 3)]
    tokenizer = packing.WordTokenizer(TOKENIZER)
    expected = [tokenizer.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode([w.encode() for w in words])] == expected


def test_packed_documents_can_be_put_together_again(spark):
    rng = random.Random(2)
    texts = {k: " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(rng.randint(1, 900))) for k in range(60)}
    texts |= {60: None, 61: "", 62: "long " * 40_000}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, length int")
    pieces = packing.pack(docs, TOKENIZER, block_tokens=20_000).collect()
    tokenizer = packing.word_tokenizer(TOKENIZER).tokenizer
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for k, text in texts.items():
        parts = sorted(by_doc[k], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.token_ids) for p in parts), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no vocabulary file")
def test_pipeline_stages_on_odd_rows(spark, scratch):
    rng = random.Random(6)

    def words(n: int) -> list[str]:
        return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n)]

    item, passage = " ".join(words(30)), words(70)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    base = words(45)
    texts = {
        1: " ".join(words(200)), 2: " ".join(words(40) + passage), 3: " ".join(words(45) + passage), 4: " ".join(words(20)) + " " + item,
        5: " ".join(base), 6: " ".join(base[:-1] + ["other"]), 7: None, 8: "", 9: "a | b | " * 30, 10: " ".join(passage),
    }
    docs = spark.createDataFrame([(k, t, None, "s", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        nothing = stage(spark, docs.limit(0), scratch)
        assert nothing.schema.names == docs.columns and nothing.count() == 0
        stage(spark, docs, scratch).write.parquet(path := f"{scratch}/{len(left)}")
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{1, 2, 3, 4, 5, 6, 10}, {1, 2, 3, 4, 5, 6}, {1, 2, 3, 4, 5}, {1, 2, 3, 5}]
    cut = {r.doc_id: r for r in docs.collect()}
    assert cut[3].text == " ".join(texts[3].split()[:45]) and cut[3].n_chars == len(cut[3].text) and cut[2].text == texts[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r.doc_id for r in packed.collect()} == {1, 2, 3, 5}


def test_article_parts_with_names_of_their_own_stay():
    html = (
        b'<article><header class="site-header">Menu</header><h2 id="related-work">Related work</h2><h2 class="section-header">Part</h2>'
        b'<p><svg class="icon"/>After a sign</p><div class="cookie-notice">Cookies</div><div class="nav_menu top">Links</div><p>End</p></article>'
    )
    assert html_text.read_page(html).lines == ["Related work", "Part", "After a sign", "End"]


def test_places_and_surroundings_of_long_strings(spark):
    """Every string here is made up."""
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(60, 80))) + "7" * rng.randint(1, 3)
    keys = [key()[-rng.randint(20, 80):] for _ in range(40)] + ["no" * 40]
    text = "é " + "".join(rng.choice(keys) + rng.choice([" ", "\n", ' is "', ", and then some more words that are long: "]) for _ in range(200))
    found = secret_scan.candidates(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string"), "doc_id", "text", F.lit(None)).collect()
    expected = [(m.start(), m[0]) for m in re.finditer(r"[a-z0-9]{20,}", text) if m[0] != keys[-1]]
    assert sorted((r.start, r.finding) for r in found) == expected
    for r in found:
        assert r.before == text[max(0, r.start - 40) : r.start] and r.after == text[r.start + len(r.finding) :][:20]


def test_many_long_strings_take_little_time(spark):
    """Hashes of a made-up lock file."""
    text = "\n".join(f"package-{k} sha256:{hashlib.sha256(str(k).encode()).hexdigest()}" for k in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    assert secret_scan.candidates(docs, "doc_id", "text", F.lit(None)).count() == 20_000
    assert time.monotonic() - began < 30
