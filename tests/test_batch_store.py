"""The batch store over many batches: folding, late ids, and streams that take turns."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dialsense.operators.sinks import BatchStore, StoreTaken
from dialsense.schemas import COMPANY_FLAGS, CONTACTS, NEW_RUN_LOG, REQUESTS, RUN_LOG, TABLES
from dialsense.sources.shards import read_shards, write_shards
from dialsense.streaming import requests as ST

DAY = dt.datetime(2025, 3, 1)
NUMBERS = [79001000000 + i for i in range(5)] + [88005550123]


def written(spark, path, batches, fold_after):
    log = spark.createDataFrame([(1, 4, NUMBERS[0]), (2, 9, NUMBERS[0]), (3, None, NUMBERS[1])], RUN_LOG)
    flags = spark.createDataFrame([(NUMBERS[0], "contacts", 0, DAY), (NUMBERS[2], "ban", 1, DAY)], COMPANY_FLAGS)
    store = BatchStore(spark, path, log, flags, fold_after).prepare()
    for i, rows in enumerate(batches):
        runs = spark.createDataFrame([(n, i + 1, 1) for n, _ in rows], NEW_RUN_LOG)
        store.write_batch(i, runs, spark.createDataFrame([(n, "contacts", s, DAY + dt.timedelta(i)) for n, s in rows], COMPANY_FLAGS))
    return store


def test_folding_changes_no_result(spark, tmp_path):
    r = random.Random(1)
    batches = [[(n, r.randint(0, 1)) for n in r.sample(NUMBERS, r.randint(0, 4))] for _ in range(5)]
    plain, folded = written(spark, str(tmp_path / "plain"), batches, 100), written(spark, str(tmp_path / "folded"), batches, 2)
    assert [part for part, _ in folded._parts()] == [-1, 1, 3] and len(plain._parts()) == 1
    for read in ("verdicts", "run_state", "new_runs", "run_history", "commits", "batches"):
        for before in ([None, 0, 1, 2, 3, 5] if read in ("verdicts", "run_state", "new_runs") else [None]):
            args = {} if before is None else {"before": before}
            assert sorted(map(str, getattr(folded, read)(**args).collect())) == sorted(map(str, getattr(plain, read)(**args).collect())), (read, before)
    shard = str(NUMBERS[0])[:5]
    assert {x[0] for x in folded.run_state([shard]).collect()} <= set(NUMBERS[:5])


def test_folded_batches_are_final(spark, tmp_path):
    store = written(spark, str(tmp_path), [[(NUMBERS[0], 1)], [], [(NUMBERS[0], 0)]], 3)
    before = sorted(map(str, store.batches().collect()))
    none, some = (spark.createDataFrame(rows, COMPANY_FLAGS) for rows in ([], [(NUMBERS[0], "contacts", 1, DAY)]))
    runs = spark.createDataFrame([(NUMBERS[0], 1, 1)], NEW_RUN_LOG)
    store.write_batch(1, runs, some)  # a replay of a committed batch
    assert sorted(map(str, store.batches().collect())) == before
    spark.createDataFrame([], "x int").write.parquet(f"{store.path}/after-9-stopped/run_state")  # a fold that never ended
    store.write_batch(3, runs, none)
    late = written(spark, str(tmp_path / "late"), [], 1)
    late.write_batch(5, runs, some)
    with pytest.raises(ValueError):
        late.write_batch(3, runs, none)
    assert store.run_counts().where(F.col("phone_number") == NUMBERS[0]).first()["n_runs"] == 5


def test_a_new_checkpoint_loses_no_request(spark, tmp_path):
    def message(i):
        return (i, f'{{"number": {NUMBERS[i]}}}', DAY)

    contacts = spark.createDataFrame([(n, "Acme", "Ltd", "h", None, DAY) for n in NUMBERS for _ in range(5)], CONTACTS)
    write_shards(contacts, str(tmp_path / "shards"), 2)
    lexicon = spark.createDataFrame([("ner_ontonotes_bert_mult", word, "B-ORG") for word in ("Acme", "Ltd")], TABLES["tag_lexicon"])
    store = BatchStore(spark, str(tmp_path / "store"), spark.createDataFrame([], RUN_LOG), spark.createDataFrame([], COMPANY_FLAGS), fold_after=3).prepare()

    def run(queue, checkpoint):
        stream = ST.request_stream(spark, str(tmp_path / queue), files_per_trigger=1)
        ST.classify_requests(stream, store, read_shards(spark, str(tmp_path / "shards")), lexicon, str(tmp_path / checkpoint)).awaitTermination()

    for queue, numbers in (("first", [0, 1]), ("second", [2, 3])):
        for i in numbers:
            spark.createDataFrame([message(i)], REQUESTS).coalesce(1).write.mode("append").parquet(str(tmp_path / queue))
        run(queue, f"{queue}-checkpoint")
    assert {r["phone_number"]: r["status"] for r in store.verdicts().collect()} == dict.fromkeys(NUMBERS[:4], 1)
    assert store.commits().count() == 4
    # The first stream may not go on beside the second: its requests would be judged against a history it can't see.
    spark.createDataFrame([message(4)], REQUESTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "first"))
    with pytest.raises(Exception, match=StoreTaken.__name__):
        run("first", "first-checkpoint")
    spark.createDataFrame([message(5)], REQUESTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "second"))
    run("second", "second-checkpoint")
    assert {r["phone_number"] for r in store.verdicts().collect()} == {*NUMBERS[:4], NUMBERS[5]}
