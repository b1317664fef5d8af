"""Spelling variants against a plain statement of the rule, on words made up for the tests."""

import collections
import itertools
import random
import re
import zlib

import pytest
from conftest_llm import corpus, prose

from dialsense.llm import spelling


def apart_by_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(words):
    near = {w: [v for v in words if apart_by_one(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w
    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def made_up(count, letters, seed, lengths=(5, 9)):
    r = random.Random(seed)
    words = {"".join(r.choice(letters) for _ in range(r.randint(*lengths))): r.choice([3, 3, 5, 8, 20, 90]) for _ in range(count)}
    return words | {w * 60: 4 for w in list(words)[:3]} | {w * 60 + "a": 9 for w in list(words)[:3]}


@pytest.mark.parametrize("large", [None, 200])
def test_variants_match_a_plain_search(spark, monkeypatch, large):
    words = made_up(700, "abcé", 5)
    if large:  # hot halves are then split into parts that are compared pairwise
        monkeypatch.setattr(spelling, "LARGE_BLOCK", large)
    got = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == variants(words)


def test_near_sets_of_one_length(spark):
    words = ["".join(p) + "b" * extra for p in itertools.product("ab", repeat=5) for extra in (0, 1)]
    near, _ = spelling.near_sets(words, words, 5)
    for i, w in enumerate(words):
        found = {words[j] for j in range(len(words)) if near[i, j // 64] >> j % 64 & 1}
        assert found == {v for v in words if apart_by_one(w, v) and min(len(w), len(v)) == 5}


def test_words_of_documents(spark):
    texts = [None, "", "Ab1cdEFG ÉtÉs×é " * 40, "straße " * 700, prose(3, 4000), "x" * 5000]
    counts = collections.Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate({c: c + 32 for c in range(65, 91)})
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    got = spelling.frequent_words(spelling.words_with_typos(corpus(spark, texts)))
    assert {r["word"]: r["n"] for r in got.collect()} == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def test_odd_and_empty_tables(odd, empty):
    words = spelling.frequent_words(spelling.words_with_typos(odd))
    assert spelling.group_variants(words).count() == words.count() > 0
    assert spelling.group_variants(spelling.frequent_words(spelling.words_with_typos(empty))).count() == 0
