"""Votes and verdicts on hand-worked cases (rows and lexicon made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from dialsense.functions.tags import vote_tags
from dialsense.operators.contacts import current_contacts, name_variants
from dialsense.plans.classify import classify_numbers

LEXICON = [("Acme", "B-ORG"), ("Llc", "I-ORG"), ("Anna", "B-PERSON"), ("Smith", "I-PERSON")]
NAMES = {"O": ("ACME", "LLC.", "h-o"), "P": ("anna", "SMITH", "h-p"), "X": ("do not", "answer", "h-x"),
         "N": ("Acme", None, "h-n")}


def _day(d):
    return None if d is None else dt.datetime(2024, 1, d)


def _rows(number, spec):
    """Rows from 'O*5' (five owners) or 'O@7/2' (owner 7 on day 2; '-' is NULL)."""
    out, owner = [], 1000
    for item in spec.split():
        name = NAMES[item[0]]
        if "*" in item:
            for _ in range(int(item[2:])):
                owner += 1
                out.append((number, name[0], name[1], name[2], owner, _day(1)))
        else:
            who, day = item[2:].split("/")
            out.append((number, name[0], name[1], name[2], None if who == "-" else int(who),
                        _day(None if day == "-" else int(day))))
    return out


CASES = [  # rows of one number, variants, label, weight, status
    ("O*5", 1, "org", 5, 1),
    ("O*4 P*3", 2, "org", 4, 0),
    ("O*5 P*4 X*4", 3, "org", 5, 1),
    ("O*5 P*6", 2, "person", 6, 0),
    ("O*5 P*5", 2, "org", 5, 1),
    ("P*2 X*2", 2, "other", 2, 0),
    ("O*4 O@7/1 P@7/2", 2, "org", 4, 0),
    ("O*3 O@7/2 O@7/2", 1, "org", 5, 1),
    ("O@0/1 O@0/2 O@-/1 O@-/2 O@0/-", 1, "org", 5, 1),
    ("O*4 O@7/-", 1, "org", 4, 0),
    ("N*6", 1, "other", 6, 0),
]

CONTACTS_DDL = ("number long, first_name string, last_name string, name_hash string, profile_id long, "
                "created_at timestamp")


def test_golden_verdicts(spark):
    rows = [r for i, (spec, *_) in enumerate(CASES) for r in _rows(i, spec)]
    rows += _rows(99, "O@7/-")  # only an owned row without a time: no variants, no verdict
    contacts = spark.createDataFrame(rows, CONTACTS_DDL)
    lexicon = spark.createDataFrame([("m", t, g) for t, g in LEXICON], "model string, token string, tag string")
    got = {r.number: (r.n_variants, r.label, r.weight, r.status) for r in classify_numbers(contacts, lexicon, "m").collect()}
    assert got == {i: tuple(c[1:]) for i, c in enumerate(CASES)}


def test_golden_votes(spark):
    cases = [(["B-PER", "I-PER"], "person"), (["B-ORG", "E-ORG", "O"], "org"), (["B-ORG", "O", "O"], "other"),
             (["B-ORG", "B-PERSON"], "person"), (["S-ORG", "O"], "org"), (["B-PERCENT"], "person"),
             (["B-LOC"], "other"), ([], "person")]
    df = spark.createDataFrame([(t,) for t, _ in cases], "tags array<string>")
    assert [r[0] for r in df.select(vote_tags(F.col("tags"))).collect()] == [c[1] for c in cases]


def test_variant_spelling_is_smallest_pair_from_one_row(spark):
    rows = [(1, "b", "a", "h", 0, None), (1, None, "z", "h", 0, None), (1, "a", None, "h", 0, None),
            (1, "x", "y", None, 0, None), (1, "q", "r", None, 0, None)]
    variants = name_variants(current_contacts(spark.createDataFrame(rows, CONTACTS_DDL)))
    got = {r.name_hash: (r.first_name, r.last_name, r["count"]) for r in variants.collect()}
    assert got == {"h": (None, "z", 3), None: ("q", "r", 2)}
