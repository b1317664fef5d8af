"""Phrase mining against a plain statement of the rule, on texts made up for the tests."""

import collections
import random
import re

import pyarrow as pa
import pytest
from conftest_llm import SCHEMA

from dialsense.llm import collocations


def mined(texts, least, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({i: i + 32 for i in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + size] for p, a in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if a >= f[p[i:i + size]]}
        scored = []
        for p, a in found.items():
            if p not in inner:
                value, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-value, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (value, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -value))
    return rows


def made_up(count, seed):
    r = random.Random(seed)
    words = ["a", "b", "É", "é", "C", "c", "dd", "\x01", "a b", "😀", "x-y", "ha"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!?"]
    return [(r.choice(["en", "en", None, "de"]), "".join(r.choice(words[:r.choice([3, 12])]) + r.choice(ends) for _ in range(r.randint(0, 60)))) for _ in range(count)]


@pytest.mark.parametrize("least, top, parts", [(4, 1000, 5), (2, 30, 1)])
def test_phrases_match_a_plain_count(spark, least, top, parts):
    texts = made_up(150, least) + [("en", None), ("xx", "ha " * 3000), ("xx", "one two three four five six." * 9), (None, "")]
    docs = spark.createDataFrame([(i, t, lang, "s", 0, "x", "y") for i, (lang, t) in enumerate(texts)], SCHEMA).repartition(parts)
    assert {tuple(r) for r in collocations.mine_phrases(docs, least, top).collect()} == mined(texts, least, top)


def test_slices_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE", 10)
    texts = ["abc", None, "", "é" * 30, "abcdefghij", "k", None, "lm"]
    slices = [s["text"].to_pylist() for s in collocations._slices(iter([pa.RecordBatch.from_pydict({"text": texts})]))]
    assert sum(slices, []) == texts and len(slices) > 3
    assert all(len(s) == 1 or sum(len((t or "").encode()) for t in s) <= 10 for s in slices)


def test_scores_are_exact_beyond_64_bits(spark):
    a, total, l, r = 9_000_000_000_001, 8_000_000_000_000_003, 9_000_000_000_007, 9_100_000_000_001
    row = spark.range(1).selectExpr(f"{a}L AS n", f"{total}L AS total", f"array({l}L) AS left", f"array({r}L) AS right", "2 AS size")
    found = row.select(collocations.score(row["size"], row["n"], row["total"], row["left"], row["right"], 5).alias("s")).first()["s"]
    assert (found["score"], found["cut"]) == (1000 * a * total // (l * r), 1)


def test_odd_and_empty_tables(odd, empty):
    assert collocations.mine_phrases(odd, 10).where("lang = 'en'").count() > 0
    assert collocations.mine_phrases(empty).count() == 0
