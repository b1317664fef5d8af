"""Numbers linked to companies, against a plain statement of the rule. All names are made up for the test."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from dialsense import jobs
from dialsense.functions.text import latin_letters
from dialsense.plans import companies

LABELLED = "number long, text string, label string, count long"


def company_of(linked):
    return {r["number"]: tuple(r)[1:] for r in linked.collect()}


def plain_links(rows, min_weight):
    """The same by dictionaries and sets; names are in small Latin letters once lower-cased."""
    weights = collections.defaultdict(collections.Counter)
    names = collections.defaultdict(collections.Counter)
    for number, text, label, count in rows:
        weights[number][label] += count
        if label == "org":
            names[number][text] += count
    names = {n: c for n, c in names.items() if c.total() >= min_weight and c.total() >= max(weights[n].values())}
    texts = {t for c in names.values() for t in c}
    found = collections.Counter(w for t in texts for w in set(t.lower().split()))
    most = max(companies.COMMON_NAMES, companies.COMMON_SHARE * len(texts))
    holders = collections.defaultdict(set)
    for number, counts in names.items():
        for word in " ".join(counts).lower().split():
            holders[word].add(number)
    telling = {t: min(((found[w], w) for w in t.lower().split() if found[w] <= most and len(holders[w]) > 1), default=(0, None))[1] for t in texts}
    goes_by, together = {}, collections.Counter()
    for number, counts in names.items():
        words = collections.Counter()
        for text, n in counts.items():
            if telling[text]:
                words[telling[text]] += n
        goes_by[number] = {w: n for w, n in words.items() if n >= companies.WORD_ENTRIES and n >= companies.WORD_SHARE * counts.total()}
        together.update((a, b) for a in goes_by[number] for b in goes_by[number] if a < b)
    root = {w: w for words in goes_by.values() for w in words}
    for _ in root:
        for (a, b), n in together.items():
            if n >= companies.SHARED_NUMBERS:
                root[a] = root[b] = min(root[a], root[b])
    groups = collections.defaultdict(list)
    for number, words in goes_by.items():
        groups[root[min(words, key=lambda w: (-words[w], w))] if words else number].append(number)
    result = {}
    for numbers in groups.values():
        total = sum((names[n] for n in numbers), collections.Counter())
        name = min(total, key=lambda t: (-total[t], t))
        result |= {n: (min(numbers), name, len(numbers)) for n in numbers}
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_links_match_the_plain_rule(spark, seed):
    r = random.Random(seed)
    words = ["".join(r.choices("bdklmnaeio", k=6)).title() for _ in range(70)]
    rows = []
    for number in range(150):
        at = r.randrange(60)
        for _ in range(r.randint(1, 6)):
            word = words[at + r.choice([0, 0, 0, 1, 2])] if r.random() < 0.8 else r.choice(words)
            text = r.choice(["Ltd {}", "{} Bank", "{}", "Taxi {} Ltd", "Ltd"]).format(word)
            rows.append((number, text, r.choice(["org"] * 6 + ["person", "other"]), r.randint(1, 4)))
    want = plain_links(rows, 5)
    assert len({c for c, _, _ in want.values()}) < len(want) - 20
    assert company_of(companies.link_companies(spark.createDataFrame(rows, LABELLED), 5)) == want


def test_scripts_former_names_and_numbers_on_their_own(spark):
    common = [(1000 + i, f"Ltd Firm{i}", "org", 9) for i in range(30)]
    rows = [(1, "Ltd Mika", "org", 9), (2, "Мика Банк", "org", 5), (3, "Mika", "org", 4), (3, "Orion", "org", 4), (4, "Ltd Orion", "org", 3), (4, "Mika Taxi", "org", 3),
            (5, "Orion", "org", 7), (6, "Ltd", "org", 8), (7, "Ltd", "org", 8), (8, "Mika", "org", 2), (9, "Mika", "org", 6), (9, "Anna", "person", 7)]
    got = company_of(companies.link_companies(spark.createDataFrame(rows + common, LABELLED)))
    # Two numbers go by both Mika and Orion; 6 and 7 only have a common word; 8 and 9 aren't companies.
    assert {n: c for n, c in got.items() if n < 1000} == {**{n: (1, "Orion", 5) for n in (1, 2, 3, 4, 5)}, 6: (6, "Ltd", 1), 7: (7, "Ltd", 1)}
    assert companies.link_companies(spark.createDataFrame([], LABELLED)).count() == 0


def test_long_chains_of_names_end_at_one_root(spark):
    chain = [(2 * i + k, f"w{j:02}") for i in range(40) for k in (0, 1) for j in (i, i + 1)]
    roots = companies.same_words(spark.createDataFrame(chain, "number long, word string")).collect()
    assert len(roots) == 41 and {r["root"] for r in roots} == {"w00"}


def test_latin_letters(spark):
    names = spark.createDataFrame([("Щука Объём",), ("Юлия Жар",), ("Mika 7",), (None,)], "name string")
    assert [r[0] for r in names.select(latin_letters(F.col("name"))).collect()] == ["shchuka obem", "yuliya zhar", "mika 7", None]


def test_every_company_number_has_one_company(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        root = f"{data_dir}/{scale}"
        linked = jobs.link_company_numbers(spark, root).collect()
        assert sorted(r["number"] for r in linked) == sorted(r["number"] for r in jobs.company_directory(spark, root).collect())
