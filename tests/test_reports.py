"""Reports on verdicts and the batches beyond the plain lexicon, against plain Python over small tables."""

import collections
import datetime as dt
import os

import pytest

from dialsense import jobs
from dialsense.operators import sinks as S
from dialsense.operators.tagging import lexicon_loader, save_lexicon
from dialsense.plans.batch import reclassify_drifted
from dialsense.plans.classify import classify_numbers
from dialsense.plans.reports import compare_taggers
from dialsense.schemas import CONTACTS, TAG_LEXICON


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_company_directory(spark, root):
    names = collections.defaultdict(collections.Counter)
    for r in jobs.attach_labels(spark, root).collect():
        if r["label"] == "org":
            names[r["number"]][r["text"]] += r["count"]
    want = {}
    for r in jobs.classify_all_numbers(spark, root).where("status = 1").collect():
        found = names[r["number"]]
        best = min(found, key=lambda text: (-found[text], text))
        want[r["number"]] = (best, found[best], len(found), r["weight"])
        assert r["weight"] == found.total()
    assert {r[0]: tuple(r)[1:] for r in jobs.company_directory(spark, root).collect()} == want


def test_compare_taggers(spark, root):
    got = {r["number"]: r for r in jobs.compare_taggers(spark, root).collect()}
    assert {n: r["mult_status"] for n, r in got.items()} == {r["number"]: r["status"] for r in jobs.classify_all_numbers(spark, root).collect()}
    assert all(r["agree"] == (len(set(tuple(r)[1:5])) == 1) for r in got.values())


def test_compare_taggers_works_out_names_once(spark):
    """Made-up contacts with missing names, hashes and owners, repeated rows and two spellings of one hash."""
    lexicon = spark.createDataFrame([("first", "Acme", "B-ORG"), ("first", "Anna", "B-PER"), ("second", "Anna", "B-ORG")], TAG_LEXICON)
    rows = [(1, "Acme", "", "a", owner, jobs.NOW) for owner in (1, 2, 3, None, None, 0)] * 2 + [(1, None, "Bell", None, 4, jobs.NOW), (1, "Anna", "", "b", 5, None)]
    rows += [(2, name, "", "c", None, None) for name in ("Anna", "acme", "Anna", "anna", "Anna")] + [(None, None, None, None, None, None)]
    saved_lexicon = save_lexicon(lexicon)
    for contacts in (spark.createDataFrame(rows, CONTACTS), spark.createDataFrame([], CONTACTS)):
        found = compare_taggers(contacts, {"one": "first", "two": "second"}, lexicon_loader(saved_lexicon), saved_lexicon)
        one, two = ({r["number"]: r["status"] for r in classify_numbers(contacts, lexicon, model).collect()} for model in ("first", "second"))
        assert {r["number"]: tuple(r)[1:] for r in found.collect()} == {n: (one[n], two[n], one[n] == two[n]) for n in one}
        assert "name_hash" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_source_agreement(spark, root):
    verdicts = {r["number"]: r["weight"] if r["label"] == "org" else 0 for r in jobs.classify_all_numbers(spark, root).collect()}
    flags = [r for r in spark.read.parquet(f"{root}/company_flags.parquet").collect() if r["phone_number"] in verdicts]
    got = {(r["type"], r["min_weight"]): tuple(r)[2:] for r in jobs.source_agreement(spark, root).collect()}
    assert got.keys() == {(t, w) for t in ("ban", "tag", "incoming_call", "moderation") for w in range(1, 21)}
    for (kind, least), values in got.items():
        cases = collections.Counter((verdicts[r["phone_number"]] >= least, r["status"] == 1) for r in flags if r["type"] == kind)
        both, names, source, neither = (cases[c] for c in ((True, True), (True, False), (False, True), (False, False)))
        assert values == (cases.total(), both, names, source, neither, both / (both + names) if both + names else None,
                          both / (both + source) if both + source else None)


def test_requests_by_language_change_the_same_rows(spark, root):
    def keys(df):
        return {(r["phone_number"], r["type"], r["updated_at"]) for r in df.collect()}
    assert keys(jobs.classify_requests_by_language(spark, root)) == keys(jobs.classify_request_batch(spark, root))


def test_drifted_numbers_are_classified_once(spark, root, tmp_path):
    contacts, lexicon, log, flags = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("contact_entries", "tag_lexicon", "conversion_log", "company_flags"))
    store = S.BatchStore(spark, str(tmp_path / "store"), log, flags)
    reclassify_drifted(store, 0, contacts, lexicon, jobs.NOW)
    first = {(r[0], r[1]): tuple(r)[2:] for r in store.verdicts().collect()}
    moved = {r["number"]: r["n_variants"] for r in jobs.variant_drift_report(spark, root).where("moved").collect()}
    status = {r["number"]: r["status"] for r in jobs.classify_all_numbers(spark, root).collect()}
    want = {(r[0], r[1]): tuple(r)[2:] for r in flags.collect()} | {(n, "contacts"): (status[n], jobs.NOW) for n in moved}
    assert moved and first == want
    assert {r["phone_number"]: r["count"] for r in store.new_runs().collect()} == moved
    reclassify_drifted(store, 1, contacts, lexicon, jobs.NOW + dt.timedelta(days=9))
    assert store.new_runs().count() == len(moved)
    assert {(r[0], r[1]): tuple(r)[2:] for r in store.verdicts().collect()} == first
