"""Licence notices against plain statements of the rules, on texts made up for the tests."""

import re

from conftest_llm import corpus, prose

from dialsense.llm import licenses

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def words(text):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def phrases(text):
    w = words(text)
    return sorted((i, label) for phrase, label in PHRASES.items() for p in [phrase.split()] for i in range(len(w)) if w[i:i + len(p)] == p)


def notices(spark, *texts):
    found = licenses.scan_licenses(corpus(spark, list(texts))).collect()
    return [[(n["start"], n["end"], n["label"]) for n in r["notices"]] for r in sorted(found, key=lambda r: r["doc"]["doc_id"])]


def test_phrases_stand_at_every_place(spark):
    texts = [None, "", "--", "cc by", "CC-BY cc_by\ncc BY", "acc by", "cc byte", "cc\u00a0by", "ÀLL rights reserved", "all rights\x00reserved",
             "General Public\n\n License", "all rights all rights reserved", prose(1, 9000) + " cc by", "all rights reserved. " * 500]
    got = {r["doc"]["doc_id"]: r for r in licenses.scan_licenses(corpus(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert got[i]["n_words"] == len(words(text)), text
        assert [(p["start"], p["label"]) for p in got[i]["phrases"]] == phrases(text), text


def test_the_surer_or_longer_notice_stays(spark):
    assert notices(
        spark,
        "Licensed under the Apache License, Version 2.0.",
        "the GNU Lesser General Public License v2.1 applies",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "MIT license, GPL v3",
        "Released under the Frog Pond License",
        "license mit general",
    ) == [[(3, 8, "apache-2.0")], [(1, 8, "lgpl-2.1")], [(0, 8, "gpl-3.0")], [(0, 2, "mit"), (2, 4, "gpl-3.0")], [(0, 6, "other-license")], []]


def test_rules_are_tried_in_order(spark):
    rules = licenses.read_rules("# made up\nname first red( [^ ]+)?\nname second red blue green\nhint third blue green\n")
    found = licenses.scan_licenses(corpus(spark, ["red blue green", "a red", "reds blue green"]), rules).collect()
    assert [[(n["start"], n["end"], n["label"]) for n in r["notices"]] for r in found] == [[(0, 2, "first"), (1, 3, "third")], [(1, 2, "first")], [(1, 3, "third")]]


def test_every_rule_can_match():
    for rule in licenses.RULES:
        assert rule.kind in licenses.CERTAINTY and re.compile(rule.pattern)
        assert licenses._first_word(rule.pattern)


def test_odd_and_empty_tables(spark, odd, empty):
    assert licenses.scan_licenses(odd).count() == odd.count()
    assert licenses.scan_licenses(empty).count() == 0
