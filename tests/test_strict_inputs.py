"""Bad messages, replayed batches, changed files and many languages. All inputs are made up for the test."""

import pytest
from pyspark.sql import functions as F

from dialsense import jobs
from dialsense.operators import language
from dialsense.operators.sinks import BatchStore
from dialsense.schemas import COMPANY_FLAGS, CONTACTS, NEW_RUN_LOG
from dialsense.sources.files import folder_stamp
from dialsense.sources.requests import decode_requests
from dialsense.sources.tables import SchemaMismatch, _file_path, check_every_file


@pytest.mark.parametrize("body, number, reason", [
    ('{"number": 5}', 5, None),
    ('{"number": 5}]', None, "invalid_json"),
    ('{"number": 5}] junk [', None, "invalid_json"),
    ('{"number": "79001000017\\n"}', None, "bad_format"),
    ('{"number": "79001000017\\u2028"}', None, "bad_format"),
    ('{"number": "79001000017\\u0085"}', None, "bad_format"),
    ('{"number": ' + "9" * 1100 + "}", None, "out_of_range"),
])
def test_bodies_never_stop_the_job(spark, body, number, reason):
    rows = spark.createDataFrame([(1, body, None)], "request_id long, body string, received_at timestamp")
    got = decode_requests(rows).first()
    assert (got["number"], got["reject_reason"]) == (number, reason)


def test_a_replay_leaves_a_committed_batch_alone(spark, tmp_path):
    empty_log = spark.createDataFrame([], "phone_number long, id long, count int")
    store = BatchStore(spark, str(tmp_path / "store"), empty_log, spark.createDataFrame([], COMPANY_FLAGS))
    runs = spark.createDataFrame([tuple(7 for _ in NEW_RUN_LOG)], NEW_RUN_LOG)
    store.write_batch(3, runs, spark.createDataFrame([], COMPANY_FLAGS))
    store.write_batch(3, runs.limit(0), spark.createDataFrame([], COMPANY_FLAGS))
    assert store.new_runs().count() == 1


def test_readers_see_committed_batches_only(spark, tmp_path):
    empty_log = spark.createDataFrame([], "phone_number long, id long, count int")
    flags = spark.createDataFrame([], COMPANY_FLAGS)
    store = BatchStore(spark, str(tmp_path / "store"), empty_log, flags)
    runs = spark.createDataFrame([(79001000017, 2, 1), (79001000017, 2, 2), (78005550123, 1, 1)], NEW_RUN_LOG)
    store.write_batch(0, runs, flags)
    # A batch that stopped after its log rows and before its marker.
    runs.withColumn("shard", F.lit("79001")).write.parquet(f"{store.path}/runs/batch_id=1")
    assert sorted(map(tuple, store.batches().collect())) == [(0, 3, 0, True), (1, 3, 0, False)]
    assert store.new_runs().count() == 3
    assert sorted(map(tuple, store.run_counts().collect())) == [(78005550123, 1), (79001000017, 2)]
    assert sorted(map(tuple, store.run_counts(["79001"]).collect())) == [(79001000017, 2)]


@pytest.mark.parametrize("folder", ["plain", "with blank + 5% [ü]"])
def test_every_file_must_have_every_column(spark, tmp_path, folder):
    whole = spark.createDataFrame([(79001000017, "A", "B", "h", None, None)], CONTACTS)
    good, bad = str(tmp_path / folder / "good"), str(tmp_path / folder / "bad")
    whole.write.parquet(good)
    check_every_file(spark, _file_path(good), CONTACTS)  # a column without values is no fault
    whole.write.parquet(bad)
    whole.drop("profile_id").write.mode("append").parquet(bad)
    with pytest.raises(SchemaMismatch, match="profile_id"):
        check_every_file(spark, _file_path(bad), CONTACTS)


def test_contacts_in_a_folder_with_a_blank(spark, tmp_path):
    whole = spark.createDataFrame([(79001000017, "A", "B", "h", None, None)], CONTACTS)
    whole.write.parquet(str(tmp_path / "my tables" / "contact_entries.parquet"))
    found = jobs.contacts_schema_check(spark, str(tmp_path / "my tables"))
    assert {r["problem"]: r["n_rows"] for r in found.collect()}["good"] == 1


def test_a_stamp_changes_with_the_files_behind_a_uri(spark, tmp_path):
    path = f"file://{tmp_path}/t.parquet"
    spark.range(5).write.parquet(path)
    before = folder_stamp(spark, path)
    spark.range(6).write.mode("overwrite").parquet(path)
    assert folder_stamp(spark, path) != before


def test_any_number_of_languages_gives_the_same_answers(spark, monkeypatch):
    samples = spark.createDataFrame([("en", "the house the"), ("de", "das haus das"), ("fr", "la maison 😀")], "lang string, text string")
    profiles = language.fit_profiles(samples)
    texts = spark.createDataFrame([("the haus",), ("maison",), ("das",), ("😁",)], "text string")
    wide = {r["text"]: r["detected"] for r in language.detect_texts(texts, language.prepare_detector(profiles)).collect()}
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    assert {r["text"]: r["detected"] for r in language.detect_texts(texts, language.prepare_detector(profiles)).collect()} == wide
    assert wide["😁"] is None


def test_large_ngram_tables_are_not_broadcast(spark):
    profiles = language.fit_profiles(spark.createDataFrame([("en", "the house the"), ("de", "das haus das")], "lang string, text string"))
    texts = spark.createDataFrame([("the haus",), ("das",), ("∑",)], "text string")
    small, large = language.prepare_detector(profiles), language.prepare_detector(profiles, broadcast_bytes=10)
    assert "ResolvedHint" in small.gains._jdf.queryExecution().analyzed().toString() and "ResolvedHint" not in large.gains._jdf.queryExecution().analyzed().toString()
    assert sorted(language.detect_texts(texts, small).collect()) == sorted(language.detect_texts(texts, large).collect())
