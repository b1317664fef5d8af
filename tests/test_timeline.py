"""Status changes over time, against judging each month's entries on their own. Entries are made up for the test."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from dialsense import jobs
from dialsense.plans.classify import classify_numbers
from dialsense.plans.timeline import status_timeline
from dialsense.schemas import CONTACTS, TAG_LEXICON
from dialsense.session import work_root

MONTHS = [dt.datetime(2023, 11, 1), dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)]


def entries(seed, numbers=12):
    r = random.Random(seed)
    names = [("Acme", "Ltd"), ("ACME", "Ltd"), ("Anna", "Bell"), ("anna", "Ltd"), (None, "Acme"), ("spam", "")]
    times = [None, *[m + dt.timedelta(days=d, seconds=-s) for m in MONTHS[:-1] for d in (0, 9, 31) for s in (0, 1)]]
    rows = [(number, *r.choice(names), r.choice(["h1", "h2", None]), r.choice([None, 0, 1, 2, 3]), r.choice(times)) for number in range(1, numbers + 1) for _ in range(r.randint(1, 30))]
    return [row for row in rows if row[5] is None or row[5] < MONTHS[-1]]


@pytest.mark.parametrize("seed", [1, 2])
def test_changes_match_judging_every_month(spark, seed):
    contacts = spark.createDataFrame(entries(seed), CONTACTS).cache()
    lexicon = spark.createDataFrame([(jobs.DEFAULT_MODEL, token, tag) for token, tag in (("Acme", "B-ORG"), ("Ltd", "I-ORG"), ("Anna", "B-PER"), ("Bell", "I-PER"))], TAG_LEXICON)
    want, status = set(), {}
    for end in [None, *MONTHS[1:]]:
        seen = contacts.where(F.col("created_at").isNull() if end is None else F.col("created_at").isNull() | (F.col("created_at") < F.lit(end)))
        for r in classify_numbers(seen, lexicon, min_weight=3).collect():
            if r.status != status.get(r.number, 0):
                want.add((r.number, end and MONTHS[MONTHS.index(end) - 1].date(), r.status, r.label, r.weight))
            status[r.number] = r.status
    got = {tuple(r) for r in status_timeline(contacts, lexicon, min_weight=3).collect()}
    assert len(want) > 3 and got == want


def test_entries_without_times_or_none_at_all(spark):
    lexicon = spark.createDataFrame([(jobs.DEFAULT_MODEL, "Acme", "B-ORG")], TAG_LEXICON)
    rows = [(7, "Acme", "", h, None, None) for h in ("a", "a", "b", "b", "b")] + [(7, "acme", "x", "b", None, None)]
    assert [tuple(r) for r in status_timeline(spark.createDataFrame(rows, CONTACTS), lexicon).collect()] == [(7, None, 1, "org", 6)]
    assert status_timeline(spark.createDataFrame([], CONTACTS), lexicon).count() == 0


def test_last_status_is_the_verdict_of_today(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    last = {}
    for r in sorted(jobs.company_status_timeline(spark, root).collect(), key=lambda r: (r.number, r.month or dt.date.min)):
        assert r.status != last.get(r.number, 0)
        last[r.number] = r.status
    assert {n for n, s in last.items() if s} == {r.number for r in jobs.classify_all_numbers(spark, root).collect() if r.status}


def test_no_table_is_written_on_the_way(spark):
    """Spans and months are worked out where a variant's entries lie, however many months its spellings last."""
    lexicon = spark.createDataFrame([(jobs.DEFAULT_MODEL, "Acme", "B-ORG")], TAG_LEXICON)
    before = set(os.listdir(work_root(spark)))
    status_timeline(spark.createDataFrame(entries(3), CONTACTS), lexicon).collect()
    assert set(os.listdir(work_root(spark))) == before


def test_equal_names_of_many_owners_are_added_up(spark):
    """A busy number: hundreds of owners and ownerless entries under two spellings of one variant, some repeated, one outdated."""
    lexicon = spark.createDataFrame([(jobs.DEFAULT_MODEL, "Acme", "B-ORG"), (jobs.DEFAULT_MODEL, "Anna", "B-PER")], TAG_LEXICON)
    rows = [(7, "Anna", "", "h", owner, MONTHS[0]) for owner in range(1, 301)] + [(7, "Acme", "", "h", owner, MONTHS[2]) for owner in range(1, 301)] * 2
    rows += [(7, "Acme", "", "h", None, None)] * 40 + [(None, "Acme", "", None, 0, None)] * 5 + [(7, "Anna", "", "h", 1, None)]
    got = status_timeline(spark.createDataFrame(rows, CONTACTS), lexicon).collect()
    assert {tuple(r) for r in got} == {(7, None, 1, "org", 40), (None, None, 1, "org", 5)}


@pytest.mark.parametrize("one, other", [("h", "H"), ("", None), ("h", "h "), ("0a", "0A")])
def test_name_hashes_are_shuffled_short_and_stay_apart(spark, one, other):
    """Of one variant, all entries would count for its smallest spelling, which is no company's."""
    lexicon = spark.createDataFrame([(jobs.DEFAULT_MODEL, "Acme", "B-ORG")], TAG_LEXICON)
    contacts = spark.createDataFrame([(8, "Acme", "", one, None, None), (8, "Aaron", "Bo", other, None, None)] * 5, CONTACTS)
    found = status_timeline(contacts, lexicon)
    assert [tuple(r) for r in found.collect()] == [(8, None, 1, "org", 5)]
    assert "unhex(md5(cast(name_hash" in found._jdf.queryExecution().optimizedPlan().toString()
