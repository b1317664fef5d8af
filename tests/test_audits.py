"""The audit jobs against plain Python over the smallest tables."""

import collections
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dialsense import jobs
from dialsense.functions.text import title_case


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def test_verdict_history(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    commits = {r["batch_id"]: r["committed_at"].replace(tzinfo=None) for r in _rows(root, "batch_commits")}
    verdicts = {(r["phone_number"], r["batch_id"], r["status"]) for r in _rows(root, "batch_verdicts")}
    want = collections.defaultdict(list)
    for at, batch, number, status in sorted((commits[b], b, n, s) for n, b, s in verdicts if b in commits):
        want[number].append((at, batch, status))
    got = jobs.verdict_history(spark, root).collect()
    assert len(got) == len(want) > 0
    for r in got:
        rows = want[r["phone_number"]]
        drops = [b[0] for a, b in zip(rows, rows[1:]) if (a[2], b[2]) == (1, 0)]
        assert (r["batch_ids"], r["statuses"], r["n_drops"]) == ([x[1] for x in rows], [x[2] for x in rows], len(drops))
        assert (r["last_drop_at"] is None) == (not drops)


def test_shard_request_skew(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    accepted = [(r["shard"], r["received_at"].replace(minute=0, second=0, microsecond=0), r["number"]) for r in jobs.decode_requests(spark, root).where("accepted").collect()]
    numbers, hours = collections.defaultdict(collections.Counter), collections.Counter(a[1] for a in accepted)
    for shard, hour, number in accepted:
        numbers[shard, hour][number] += 1
    got = {(r["shard"], r["hour"]): tuple(r)[2:] for r in jobs.shard_request_skew(spark, root).collect()}
    assert got.keys() == numbers.keys()
    for key, c in numbers.items():
        top = min(c, key=lambda n: (-c[n], n))
        assert got[key] == (c.total(), len(c), top, c[top], c.total() / hours[key[1]])


def test_lexicon_conflicts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tags = collections.defaultdict(set)
    for r in _rows(root, "tag_lexicon"):
        tags[r["token"]].add(r["tag"])
    weights = collections.Counter()
    for r in jobs.distinct_name_texts(spark, root).collect():
        for token in r["text"].split(" "):
            weights[token] += r["n_rows"]
    got = jobs.lexicon_conflicts(spark, root).collect()
    assert {r["token"] for r in got} == {t for t, found in tags.items() if len(found) > 1}
    assert all(r["n_rows"] == weights[r["token"]] for r in got)


def test_small_roman_numerals_stay_small(spark):
    row = spark.sql("SELECT 'ⅷ век ivan ⅷa 3ⅷ' AS t").select(title_case(F.col("t"))).first()
    assert row[0] == "ⅷ Век Ivan ⅷA 3ⅷ"
