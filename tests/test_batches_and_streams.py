"""Request batches and streams: against a request-by-request replay, across splits and restarts."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dialsense import jobs
from dialsense.operators.history import run_counts
from dialsense.operators.history_sql import REFRESH_GATE_SQL
from dialsense.plans import batch as B
from dialsense.plans.classify_sql import CLASSIFY_ALL_NUMBERS_SQL
from dialsense.sources import shards as SH
from dialsense.sources.requests import decode_requests
from dialsense.sources.tables import read_table
from dialsense.streaming import requests as ST

from helpers import duck

NOW = jobs.NOW


def py_replay(c0, n, k):
    c = c0
    for _ in range(k if n > 0 else 0):
        if c == 0 or 0.85 < c / n < 1.15:
            c += 1
    return c - c0


@pytest.fixture(scope="module")
def expected(spark, data_dir):
    """New runs per number and the verdict table after one batch, worked out independently."""
    root = f"{data_dir}/sf0.01"
    con = duck(root)
    gate = {r[0]: (r[1], r[2]) for r in con.sql(REFRESH_GATE_SQL).fetchall()}
    status = {r[0]: r[4] for r in con.sql(CLASSIFY_ALL_NUMBERS_SQL).fetchall()}
    asked = collections.Counter(r.number for r in decode_requests(read_table(spark, root, "number_requests"))
                                .where("accepted").collect())
    runs = {}
    for number, k in asked.items():
        n, c0 = gate.get(number, (0, 0))
        runs[number] = (py_replay(c0, n, k), n)
    table = {(r[0], r[1]): (r[2], r[3]) for r in con.sql("SELECT * FROM company_flags").fetchall()}
    for number, (new, _) in runs.items():
        if new > 0:
            table[(number, "contacts")] = (status[number], NOW)
    return runs, table


def _table(df):
    return {(r.phone_number, r.type): (r.status, r.updated_at) for r in df.collect()}


def test_batch_matches_replay(spark, data_dir, expected):
    runs, table = expected
    root = f"{data_dir}/sf0.01"
    store = jobs._store(spark, root, "test-batch")
    contacts = SH.read_shards(spark, jobs._shard_store(spark, root))
    requests = read_table(spark, root, "number_requests")
    lexicon = read_table(spark, root, "tag_lexicon")
    B.run_batch(store, 0, requests, contacts, lexicon, NOW)
    assert _table(store.verdicts()) == table
    log = store.new_runs().collect()
    assert collections.Counter(r.phone_number for r in log) == {k: v[0] for k, v in runs.items() if v[0] > 0}
    assert all(r["count"] == runs[r.phone_number][1] for r in log)
    B.run_batch(store, 0, requests, contacts, lexicon, NOW)  # a replayed batch adds nothing
    assert store.new_runs().count() == len(log)
    skipped = {r.number for r in spark.read.parquet(f"{store.path}/skipped").collect()}
    assert skipped == {k for k, v in runs.items() if v[1] == 0}


def _split(data_dir, target, parts):
    table = pq.read_table(f"{data_dir}/sf0.01/number_requests.parquet")
    size = -(-table.num_rows // parts)
    os.makedirs(target, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_stream_equals_batch_across_a_restart(spark, data_dir, expected, tmp_path):
    _, table = expected
    root = f"{data_dir}/sf0.01"
    staged = _split(data_dir, str(tmp_path / "staged"), 4)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    store = jobs._store(spark, root, "test-stream")
    contacts = SH.read_shards(spark, jobs._shard_store(spark, root))
    lexicon = read_table(spark, root, "tag_lexicon")
    checkpoint = f"{store.path}/_checkpoint"
    for group in (staged[:2], staged[2:]):  # the stream stops after two files and resumes later
        for path in group:
            os.link(path, incoming / os.path.basename(path))
        stream = ST.request_stream(spark, str(incoming), files_per_trigger=1)
        ST.classify_requests(stream, store, contacts, lexicon, checkpoint).awaitTermination()
    got = _table(store.verdicts())
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in table.items()}
    changed = {k for k, v in got.items() if v[1] > dt.datetime(2025, 3, 31)}
    assert changed == {k for k, v in table.items() if v[1] == NOW}
    assert store.commits().count() == 4


def test_ingest_and_hourly_streams_keep_every_row(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    staged = _split(data_dir, str(tmp_path / "requests"), 3)
    decoded = decode_requests(read_table(spark, root, "number_requests"))
    out = str(tmp_path / "ingest")
    for _ in range(2):  # a second start finds nothing new and repeats nothing
        ST.ingest_requests(ST.request_stream(spark, os.path.dirname(staged[0]), 1), out).awaitTermination()
    accepted = spark.read.parquet(f"{out}/accepted").select("request_id", "received_at", "number", "shard")
    want = decoded.where("accepted").select("request_id", "received_at", "number", "shard")
    assert collections.Counter(map(tuple, accepted.collect())) == collections.Counter(map(tuple, want.collect()))
    assert spark.read.parquet(f"{out}/rejected").count() == decoded.where("not accepted").count()
    hourly_out = str(tmp_path / "hourly")
    ST.monitor_hourly(ST.request_stream(spark, os.path.dirname(staged[0]), 1), hourly_out).awaitTermination()
    got = {r.window_start: (r.n_accepted, r.n_rejected) for r in ST.read_hourly(spark, hourly_out).collect()}
    hours = decoded.groupBy(F.date_trunc("hour", "received_at").alias("h")).agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
    assert got == {r.h: (r.a, r.r) for r in hours.collect()}


def test_hourly_monitor_resumes_without_double_counting(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    staged = _split(data_dir, str(tmp_path / "staged"), 3)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    out = str(tmp_path / "hourly")
    for group in (staged[:2], staged[2:]):  # stop after two files, restart with the third
        for path in group:
            os.link(path, incoming / os.path.basename(path))
        ST.monitor_hourly(ST.request_stream(spark, str(incoming), 1), out).awaitTermination()
    got = {r.window_start: (r.n_accepted, r.n_rejected) for r in ST.read_hourly(spark, out).collect()}
    decoded = decode_requests(read_table(spark, root, "number_requests"))
    hours = decoded.groupBy(F.date_trunc("hour", "received_at").alias("h")).agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
    assert got == {r.h: (r.a, r.r) for r in hours.collect()}


@pytest.mark.parametrize("few", [True, False])
def test_requested_numbers_are_broadcast_or_left_to_the_replay(spark, data_dir, monkeypatch, few):
    root = f"{data_dir}/sf0.001"
    want = jobs.classify_request_batch(spark, root).collect()
    monkeypatch.setattr(B, "fits", lambda numbers: few)
    got = B.plan_batch(jobs._t(spark, root, "number_requests"), jobs._all_shards(spark, root), lambda shards: run_counts(jobs._t(spark, root, "conversion_log")),
                           jobs._t(spark, root, "tag_lexicon"))
    assert ("broadcast" in got["variants"]._jdf.queryExecution().analyzed().toString().lower()) == few
    changed = {(r["number"], r["status"]) for r in got["verdicts"].collect()}
    assert changed and changed == {(r[0], r[2]) for r in want if r[1] == "contacts" and r[3] == jobs.NOW}
