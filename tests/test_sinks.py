"""The verdict table: upsert on its key, rule checks, and batch visibility."""

import datetime as dt

from pyspark.sql import functions as F

from dialsense.operators.sinks import BatchStore, upsert_flags, validate_flags

T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 3, 10)
FLAGS_DDL = "phone_number long, type string, status int, updated_at timestamp_ntz"


def _flags(spark, rows):
    return spark.createDataFrame(rows, FLAGS_DDL)


def test_golden_upserts(spark):
    before = _flags(spark, [(2, "contacts", 1, T0), (3, "contacts", 1, T0), (4, "ban", 1, T0),
                            (5, "contacts", 1, T0)])
    verdicts = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0)], "number long, status int")
    got = sorted(tuple(r) for r in upsert_flags(before, verdicts, T1).collect())
    assert got == [(1, "contacts", 1, T1), (2, "contacts", 0, T1), (3, "contacts", 1, T1), (4, "ban", 1, T0),
                   (4, "contacts", 0, T1), (5, "contacts", 1, T0)]
    again = sorted(tuple(r) for r in upsert_flags(upsert_flags(before, verdicts, T1), verdicts, T1).collect())
    assert again == got


def test_rule_violations(spark):
    # Deliberately broken verdict rows, made up for the test.
    rows = [(None, "ban", 1, T0), (-4, "contacts", 2, None), (7, "Contacts", 0, T0), (8, "tag", 1, T0),
            (8, "tag", 0, T0), (9, "moderation", None, T0)]
    got = sorted((r.phone_number or 0, r.type, r.rule) for r in validate_flags(_flags(spark, rows)).collect())
    assert got == sorted([(0, "ban", "null_phone"), (-4, "contacts", "bad_phone"), (-4, "contacts", "bad_status"),
                          (-4, "contacts", "null_updated_at"), (7, "Contacts", "bad_type"),
                          (8, "tag", "duplicate_key"), (8, "tag", "duplicate_key"), (9, "moderation", "bad_status")])


def test_uncommitted_batch_is_invisible_and_retry_counts_once(spark, tmp_path):
    log = spark.createDataFrame([(1, 2, 5)], "id long, count int, phone_number long")
    base = _flags(spark, [(5, "contacts", 0, T0)])
    store = BatchStore(spark, str(tmp_path / "store"), log, base)
    runs = spark.createDataFrame([(5, 2, 1), (6, 1, 1)], "phone_number long, count int, run_seq long")
    changes = _flags(spark, [(5, "contacts", 1, T1), (6, "contacts", 0, T1)])
    runs.write.parquet(f"{store.path}/runs/batch_id=0")  # written, then a crash before the commit
    assert store.new_runs().count() == 0
    assert sorted(tuple(r) for r in store.verdicts().collect()) == [(5, "contacts", 0, T0)]
    for _ in range(2):  # the retry, and a replay of the same batch
        store.write_batch(0, runs, changes)
    assert store.new_runs().count() == 2
    assert store.run_history().where(F.col("phone_number") == 5).count() == 2
    assert store.run_history(before=0).count() == 1
    assert sorted(tuple(r) for r in store.verdicts().collect()) == [(5, "contacts", 1, T1), (6, "contacts", 0, T1)]
