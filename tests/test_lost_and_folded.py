"""Folding committed batches into the verdict table, and requests that were never answered. Rows are made up for the test."""

import datetime as dt
import random

import pytest

from dialsense import jobs
from dialsense.operators import sinks as S
from dialsense.operators.history import lost_requests
from dialsense.schemas import BATCH_COMMITS, BATCH_VERDICTS, COMPANY_FLAGS
from dialsense.sources.requests import decode_requests
from dialsense.streaming import requests as ST

from helpers import norm, rows

DAY = dt.datetime(2025, 3, 1)


def test_folding_in_several_goes_gives_the_same_table(spark):
    r = random.Random(3)
    flags = spark.createDataFrame([(n, t, r.randint(0, 1), DAY + dt.timedelta(r.randint(0, 9))) for n in range(9) for t in ("contacts", "ban")], COMPANY_FLAGS)
    verdicts = spark.createDataFrame([(b, n, r.randint(0, 1)) for b in range(12) for n in r.sample(range(12), 4)], BATCH_VERDICTS)
    commits = [(b, DAY + dt.timedelta(b // 2)) for b in range(10)]  # pairs of batches commit in one second; two never do
    at_once = S.fold_verdicts(flags, verdicts.union(verdicts.limit(5)), spark.createDataFrame(commits, BATCH_COMMITS))
    in_turn = flags
    for part in (commits[:3], commits[3:4], commits[4:], commits[:6]):
        in_turn = S.fold_verdicts(in_turn, verdicts, spark.createDataFrame(part, BATCH_COMMITS))
    assert rows(at_once) == rows(in_turn)
    assert at_once.groupBy("phone_number", "type").count().where("count > 1").isEmpty()


def test_readers_see_whole_versions(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        S.published(spark, path)
    old = S.publish(spark.range(3), path)
    spark.range(1).write.parquet(f"{path}/version-2-stopped")
    (tmp_path / "table" / "version-2-stopped" / "_SUCCESS").unlink()  # as after a crash during the write
    assert S.published(spark, path).count() == 3
    assert S.publish(spark.range(5), path).count() == 5
    assert old.count() == 3


def test_lost_requests_are_due_and_unanswered(spark):
    second = dt.timedelta(seconds=1)
    accepted = spark.createDataFrame([(1, 10, DAY + second), (1, 10, DAY), (2, 10, DAY + 2 * second), (3, 11, DAY), (4, 12, DAY), (5, 13, DAY), (6, 14, DAY + second / 2)],
                                     "request_id long, number long, received_at timestamp")
    gate = spark.createDataFrame([(10, True), (11, False), (13, True), (14, True)], "number long, should_run boolean")
    answered = spark.createDataFrame([(10, DAY + second), (14, DAY)], "number long, updated_at timestamp_ntz")
    # 10 was answered after its first request; 11's gate is shut; 12 has no contacts; 14 was answered in the same second.
    got = lost_requests(accepted, gate, answered)
    assert sorted(norm(tuple(r)) for r in got.collect()) == [(2, 10, DAY + 2 * second), (5, 13, DAY)]


def test_lost_requests_go_back_to_the_queue(spark, data_dir, tmp_path):
    lost = jobs.lost_requests(spark, f"{data_dir}/sf0.001")
    assert not lost.isEmpty()
    ST.requeue(lost, str(tmp_path / "queue"))
    again = decode_requests(spark.read.parquet(str(tmp_path / "queue"))).where("accepted")
    assert rows(again, lost.columns) == rows(lost)
