"""Quality rules, licence scan and pseudonyms on small made-up texts."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tessera.llm import license_scan, pseudonyms
from tessera.llm.quality_rules import DEFAULT_RULES, TextMeasures, apply_rules, estimate_rules, keep_good, order_rules

WORDS = "river stone lamp garden window letter morning bridge paper cloud market road bread winter story field glass door".split()
GOOD = " ".join(f"{a} {b}" for a in WORDS[:9] for b in WORDS[9:])


@pytest.fixture(scope="module")
def odd(spark):
    """NULL, empty, very long and repeated rows, with a column named like one of the results."""
    rows = [(1, GOOD, "x"), (1, GOOD, "x"), (2, None, None), (3, "", "y"), (4, (GOOD + "\n") * 400, "z"), (None, GOOD, None),
            (5, "a | b | c | " * 40, None), (6, GOOD.upper(), None), (7, "go " * 60, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def slow_measures(text: str) -> tuple[int, ...]:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:k] for k, x in enumerate(lines)), len(repeated))


@given(st.text(st.sampled_from("ab é\n\t#|　\x1c"), max_size=120))
def test_measures_match_their_definitions(text):
    m = TextMeasures(text.encode())
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == slow_measures(text)


def test_order_of_rules_changes_time_but_not_verdicts(odd):
    figures = estimate_rules(odd)
    assert set(figures) == {r.name for r in DEFAULT_RULES}
    ordered = order_rules(DEFAULT_RULES, {r.name: (1.0, k / 10) for k, r in enumerate(DEFAULT_RULES)})
    assert [r.name for r in ordered] == [r.name for r in reversed(DEFAULT_RULES)]
    one, other = (sorted(apply_rules(odd, rules).select("doc_id", "kept").collect(), key=str) for rules in (DEFAULT_RULES, ordered))
    assert one == other


def test_quality_verdicts_of_odd_rows(spark, odd):
    kept = {r.doc_id: r.kept for r in apply_rules(odd, DEFAULT_RULES).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False, None: True, 5: False, 6: False, 7: False}
    rest = keep_good(odd, DEFAULT_RULES)
    assert rest.schema == odd.schema and sorted(r.doc_id or 0 for r in rest.collect()) == [0, 1, 1]
    empty = odd.limit(0)
    assert estimate_rules(empty) == {} and apply_rules(empty, DEFAULT_RULES, measures=["n_words"]).count() == 0


def test_licence_labels(spark):
    texts = {
        1: "Some text. Released under the MIT License.",
        2: "Licensed under the Apache License, Version 2.0. And again: Apache license version 2!",
        3: "Photos: CC BY-NC 4.0",
        4: "This work is licensed under the GNU General Public License, version 3.",
        5: "Redistribution and use in source or binary form, with or without modification, are allowed",
        6: "the license of the general version and the public work",
        7: None, 8: "", 9: "x " * 50_000 + "under the MIT license",
    }
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in texts.items()], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert {k: r.labels for k, r in got.items()} == {
        1: ["mit"], 2: ["apache-2"], 3: ["cc-by-nc"], 4: ["gpl-3"], 5: [], 6: [], 7: [], 8: [], 9: ["mit"]
    }
    assert got[2].places == [3, 10] and got[9].places == [50_000] and got[7].n_words == 0
    assert all((r.score > 0) == bool(r.labels) and 0 <= r.score <= 1 for r in got.values())
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


# Made-up personal data: documented test card and account numbers, 555 phone numbers, example hosts.
PRIVATE = ["4111111111111111", "4111 1111 1111 1111", "+1 (212) 555-0143", "212-555-0143", "ann.lee7@mail.example.com", "10.20.30.40",
           "1984-02-29", "31/12/1999", "03/25/2024", "+47 22 12 34 56", "+4722123456", "a" * 70 + ".b9@mail.example.com", "078-05-1120", "GB82 WEST 1234 5698 7654 32"]
HARMLESS = ["4111111111111112", "1.2.3.999", "1985-02-29", "000-12-3456", "version 1.2.3", "GB82 WEST 1234 5698 7654 33", "12345"]


def test_pseudonyms_keep_the_format_link_equal_values_and_reverse():
    change = pseudonyms.Pseudonyms(b"a key for this test").change
    for value in PRIVATE:
        text, found = change(f"before {value} after {value}.")
        first, second = re.fullmatch(r"before (.*) after (.*)\.", text).groups()
        assert len(found) == 2 and first == second != value
        if "." not in value or "@" in value:
            assert re.sub(r"\d", "9", re.sub(r"[a-z]", "a", first)) == re.sub(r"\d", "9", re.sub(r"[a-z]", "a", value))
        assert change(first)[1], "a pseudonym is valid itself"
        assert not value.startswith("+47") or first.startswith("+47"), "the country code stays"
        assert change(text, back=True)[0] == f"before {value} after {value}."
    for value in HARMLESS:
        assert change(f"see {value} here") == (f"see {value} here", [])


def test_long_names_and_month_first_dates_change_throughout():
    change = pseudonyms.Pseudonyms(b"k").change
    name = change("a" * 500 + "@mail.example.com")[0].partition("@")[0]
    assert len(name) == 500 and all(set(name[k : k + 20]) != {"a"} for k in range(0, 500, 20))
    days = [f"{m:02}/{d}/2001" for m in range(1, 13) for d in range(13, 29)]
    moved = [change(d)[0] for d in days]
    assert len(set(moved)) == len(days) and all(int(d[3:5]) > 12 for d in moved)
    assert [change(d, back=True)[0] for d in moved] == days


def test_text_without_spaces_takes_time_in_proportion():
    text = "a1b2c3.d" * 200_000
    assert pseudonyms.Pseudonyms(b"k").change(text) == (text, [])


@given(st.integers(2, 10**6), st.data())
def test_permutation_reverses_for_any_size(size, data):
    p = pseudonyms.Permutation(b"k", "kind")
    value = data.draw(st.integers(0, size - 1))
    assert 0 <= p.move(value, size) < size and p.move(p.move(value, size), size, back=True) == value


def test_small_permutation_is_one_to_one():
    p = pseudonyms.Permutation(b"k", "kind")
    assert sorted(p.move(v, 97) for v in range(97)) == list(range(97))


def test_pseudonymised_odd_rows(odd, spark):
    docs = odd.unionAll(spark.createDataFrame([(8, "call +1 (212) 555-0143 ñ", "w")], odd.schema))
    got = pseudonyms.pseudonymise(docs, b"key")
    rows = {r.doc_id: r for r in got.collect()}
    assert got.count() == docs.count() and rows[2].text is None and rows[3].text == "" and rows[1].text == GOOD
    assert [tuple(v) for v in rows[8]["values"]] == [(5, 22, "phone")] and rows[8].text.endswith(" ñ")
    assert pseudonyms.pseudonymise(docs.limit(0), b"key").count() == 0
    with pytest.raises(ValueError):
        pseudonyms.Pseudonyms(b"")
